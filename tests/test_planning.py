"""Stock values, customer scores and demand forecasts on small hand-written tables, and six checks by hand-written values."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ordersight.plans import customers, forecast, integrity
from ordersight.sources.tables import TableSet
from tests.tables import table_set

DAY = dt.datetime(2024, 5, 1)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def movement(id, product_id, quantity, kind=1, hour=0, **more):
    at = DAY + dt.timedelta(hours=hour)
    return {"id": id, "transaction_type": kind, "transaction_created_date": at, "transaction_modified_date": at, "product_id": product_id, "quantity": quantity, **more}


def test_customer_scores_keep_ties_together(spark):
    order = lambda id, customer, days: {"id": id, "customer_id": customer, "order_date": DAY + dt.timedelta(days=days)}
    t = table_set(
        spark,
        customers=[{"id": i} for i in range(1, 7)],
        sales_orders=[order(1, 1, 0), order(2, 2, 1), order(3, 3, 1), order(4, 4, 1), order(5, 5, 9), order(6, 5, 2), order(7, 99, 3), order(8, None, 3)],
        order_details=[{"id": 1, "order_id": 2, "quantity": Decimal(1), "unit_price": Decimal("2"), "discount": 0.0}],
    )
    assert rows(customers.customer_rfm_scores(t), "customer_id", "order_count", "revenue", "recency_score", "frequency_score", "revenue_score") == [
        (1, 1, Decimal("0.00"), 1, 1, 1), (2, 1, Decimal("2.00"), 2, 1, 5), (3, 1, Decimal("0.00"), 2, 1, 1), (4, 1, Decimal("0.00"), 2, 1, 1), (5, 2, Decimal("0.00"), 5, 5, 1),
    ]


def test_forecasts_are_accurate_and_don_t_see_the_future(spark, sf001):
    t = TableSet(spark, sf001)
    made = forecast.demand_forecast(t).toPandas().sort_values(["product_id", "month"])
    before = forecast.demand_forecast(t, "2023-12", "2023-12").toPandas().set_index("product_id").actual_units
    actual = made.actual_units.astype(float)
    last_month = actual.groupby(made.product_id).shift().fillna(made.product_id.map(before).astype(float))
    assert ((made.forecast_units - actual) ** 2).sum() <= 0.9 * ((last_month - actual) ** 2).sum()
    known = t["sales_orders"].where(F.col("order_date") < F.lit("2024-06-01").cast("timestamp_ntz"))
    again = forecast.demand_forecast(t.with_frames(sales_orders=known)).toPandas().sort_values(["product_id", "month"])
    early = (made.month <= "2024-06").to_numpy()
    assert (made.forecast_units.to_numpy() == again.forecast_units.to_numpy())[early].all()


def test_keys_that_match_or_miss_their_parent(spark):
    t = table_set(
        spark, customers=[{"id": 1}], sales_orders=[{"id": 5, "customer_id": 1}, {"id": 6, "customer_id": 2}, {"id": 7, "customer_id": 2}, {"id": 8}],
        order_details=[{"id": 1, "order_id": 5}, {"id": 2, "order_id": 9}],
    )
    assert rows(integrity.orphan_rows(t)) == [("order_details", "order_id", 9, 1), ("sales_orders", "customer_id", 2, 2)]
    assert rows(integrity.blocked_key_changes(t)) == [("customers", 1, "sales_orders", "customer_id", 1), ("sales_orders", 5, "order_details", "order_id", 1)]


def test_missing_and_overlong_values(spark):
    t = table_set(spark, customers=[{"id": 1, "city": "x" * 51, "zip_postal_code": "1" * 16, "notes": "n" * 999}, {"id": 2, "city": "x" * 50}], shippers=[{"id": None}])
    assert rows(integrity.column_violations(t)) == [("customers", "city", "too_long", 1), ("customers", "zip_postal_code", "too_long", 1), ("shippers", "id", "null", 1)]


def test_references_to_many_keys_are_counted_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(integrity, "TASK_ROWS", 500)
    orders, lines = [{"id": i} for i in range(2000)], [{"id": i, "order_id": i if i < 2500 else 7} for i in range(4000)]
    t = table_set(spark, sales_orders=orders, order_details=lines)
    found = integrity.blocked_key_changes(t).withColumn("task", F.spark_partition_id()).collect()
    assert {r.key_value: r.row_count for r in found} == {i: 1501 if i == 7 else 1 for i in range(2000)}
    assert max(Counter(r.task for r in found).values()) < 1000
    assert sorted(r.fk_value for r in integrity.orphan_rows(t).collect()) == list(range(2000, 2500))
