"""Approximate jobs against exact answers computed here, within their stated error bounds."""

from pyspark.sql import functions as F

from ordersight.functions.measures import day_span, month_key
from ordersight.plans import customers, fulfilment, products
from ordersight.sources.tables import TableSet


def test_distinct_customers_per_month_within_five_percent(spark, sf001):
    t = TableSet(spark, sf001)
    exact = {
        r.month: r.n
        for r in t["sales_orders"].groupBy(month_key("order_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    approx = {r.month: r.approx_customers for r in customers.approx_distinct_customers_by_month(t).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_lead_time_quantiles_meet_the_rank_bound(spark, sf001):
    t = TableSet(spark, sf001)
    shipped = (
        t["sales_orders"].dropDuplicates(["id"]).where(F.col("shipped_date").isNotNull())
        .join(t["shippers"].select(F.col("id").alias("shipper_id")), "shipper_id")
        .select("shipper_id", day_span("shipped_date", "order_date").alias("days"))
    )
    days = {}
    for row in shipped.collect():
        days.setdefault(row.shipper_id, []).append(row.days)
    for row in fulfilment.approx_lead_time_quantiles(t).collect():
        values, n = days[row.shipper_id], row.shipped_orders
        assert n == len(values)
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days)):
            assert sum(d < v for d in values) <= (q + 0.01) * n
            assert sum(d <= v for d in values) >= (q - 0.01) * n


def test_frequent_products_meet_the_share_bounds(spark, odd):
    t = TableSet(spark, odd)
    lines = t["order_details"].dropDuplicates(["id"]).where(F.col("product_id").isNotNull())
    counts = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    total = sum(counts.values())
    found = {r.product_id: r for r in products.approx_top_products(t).collect()}
    for product, n in counts.items():
        if n >= 0.01 * total:
            assert product in found
        if n < 0.005 * total:
            assert product not in found
    for product, row in found.items():
        assert abs(row.est_lines - counts[product]) <= 0.001 * total
        assert abs(row.est_share - 100 * row.est_lines / total) < 1e-9
