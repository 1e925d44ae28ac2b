"""Descriptions, backups and restores keep whatever columns a table is stored with."""

import os

from pyspark.sql import functions as F

from ordersight.operators.ids import assign_ids
from ordersight.plans.fulfilment import invoice_reconciliation, order_totals
from ordersight.plans.profiling import describe_tables
from ordersight.sources.report_store import daily_sales_report
from ordersight.sources.snapshot import backup_tables, current_table, restore_tables
from ordersight.sources.tables import TableSet, schema_of


def test_extra_and_reordered_columns_survive(spark, tmp_path):
    spark.sql("SELECT 'Ann' AS company, 7 AS id, DATE'2024-01-02' AS since").write.parquet(str(tmp_path / "in" / "customers.parquet"))
    t = TableSet(spark, str(tmp_path / "in"))
    described = [(r.table_name, r.position, r.column_name, r.data_type) for r in describe_tables(t, None).collect()]
    assert described == [("customers", 1, "company", "string"), ("customers", 2, "id", "int"), ("customers", 3, "since", "date")]
    backup_tables(t, str(tmp_path / "backup"), ["customers"])
    assert restore_tables(spark, str(tmp_path / "backup"), str(tmp_path / "out"), ["customers"]).first().matches
    restored = current_table(spark, str(tmp_path / "out"), "customers")
    assert restored.schema == t.stored("customers").schema
    assert restored.collect() == t.stored("customers").collect()


def test_ids_are_distinct_when_a_column_is_outside_the_order(spark):
    n = 1_100_000
    df = spark.range(n).select(F.lit(None).cast("long").alias("id"), (F.col("id") % 1000).alias("k"), F.rand(3).alias("other"))
    got = assign_ids(df, "id", ["k"]).agg(F.count_distinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(got) == (n, 1, n)


def test_totals_keep_all_places_until_they_are_rounded(spark):
    order = spark.createDataFrame([(1,)], "id long").selectExpr("id", "1Y AS status_id")
    line = spark.sql("SELECT 1L AS id, 1L AS order_id, 0.0050BD AS quantity, 1.0001BD AS unit_price, 0D AS discount")
    full = lambda df, name: spark.createDataFrame([], schema_of(name)).unionByName(df, allowMissingColumns=True)
    invoice = spark.sql("SELECT 1L AS id, 1L AS order_id, 0.01BD AS amount_due")
    t = TableSet(spark, None, {
        "sales_orders": full(order, "sales_orders"), "order_details": full(line, "order_details"), "invoices": full(invoice, "invoices"),
    })
    row = order_totals(t).first()
    assert (str(row.goods), str(row.total)) == ("0.01", "0.01")
    assert invoice_reconciliation(t).count() == 0


def test_a_rerun_computes_its_day_again(spark, sf001, tmp_path):
    import datetime as dt

    days = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    t, store = TableSet(spark, sf001), os.path.join(tmp_path, "store")
    before = daily_sales_report(t, days, store).groupBy("report_date").agg(F.sum("value").alias("v")).collect()
    fewer = t.with_frames(order_details=t["order_details"].where("id % 2 = 0"))
    after = daily_sales_report(fewer, days[:1], store).groupBy("report_date").agg(F.sum("value").alias("v")).collect()
    before, after = dict(map(tuple, before)), dict(map(tuple, after))
    assert after[days[0]] < before[days[0]] and after[days[1]] == before[days[1]]
