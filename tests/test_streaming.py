"""Streaming jobs over several batches, with copies across batches, late versions and restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ordersight.plans.sales import monthly_revenue
from ordersight.sources.tables import TableSet
from ordersight.streaming.ledger import run_stock_stream
from ordersight.streaming.order_lines import run_monthly_revenue


def test_monthly_revenue_stream_counts_each_line_once_across_batches_and_restarts(spark, odd):
    t = TableSet(spark, odd)
    lines = t["order_details"]
    source, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    # Copies of the same lines land in different files, hence different batches.
    copies = lines.where(F.col("id") % 5 == 0)
    lines.write.parquet(os.path.join(source, "a"))
    run_monthly_revenue(spark, os.path.join(source, "*"), t["sales_orders"], work, max_files_per_trigger=1)
    copies.write.parquet(os.path.join(source, "b"))
    result = run_monthly_revenue(spark, os.path.join(source, "*"), t["sales_orders"], work, max_files_per_trigger=1)
    expected = monthly_revenue(t)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_stock_stream_replaces_edited_movements_in_any_arrival_order(spark, odd):
    t = TableSet(spark, odd)
    feed = t["inventory_transactions"]
    source, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    newest_first = feed.where(F.col("transaction_modified_date") >= "2022-01-01")
    newest_first.write.parquet(os.path.join(source, "1"))
    run_stock_stream(spark, os.path.join(source, "*"), work, max_files_per_trigger=1)
    feed.exceptAll(newest_first).write.parquet(os.path.join(source, "2"))
    feed.write.parquet(os.path.join(source, "3"))
    result = run_stock_stream(spark, os.path.join(source, "*"), work, max_files_per_trigger=1)
    current = feed.groupBy("id").agg(F.max_by(F.struct("product_id", "transaction_type", "quantity"),
                                              "transaction_modified_date").alias("m")).select("m.*")

    def of(code):
        return F.sum(F.when(F.col("transaction_type") == code, F.col("quantity")).otherwise(0)).cast("bigint")

    expected = current.groupBy("product_id").agg(
        of(1).alias("purchased"), of(2).alias("sold"), of(3).alias("on_hold"), of(4).alias("waste")
    ).withColumn("available", F.col("purchased") - F.col("sold") - F.col("on_hold") - F.col("waste"))
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_stock_stream_follows_a_movement_to_another_product(spark):
    """Made-up movements: id 1 moves from product 7 to 8, and its old version arrives again."""
    from ordersight.sources.tables import schema_of

    schema = schema_of("inventory_transactions")

    def version(id, day, product, kind, quantity):
        row = {"id": id, "transaction_modified_date": dt.datetime(2024, 1, day), "product_id": product, "transaction_type": kind, "quantity": quantity}
        return tuple(row.get(f.name) for f in schema.fields)

    source, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    batches = [
        [version(1, 1, 7, 1, 10), version(2, 1, 9, 1, 5)],
        [version(1, 2, 8, 1, 12), version(3, 2, 9, 2, 2)],
        [version(1, 1, 7, 1, 10), version(2, 1, 9, 1, 5)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(source, str(i)))
        result = run_stock_stream(spark, os.path.join(source, "*"), work)
    assert sorted(map(tuple, result.collect())) == [(8, 12, 0, 0, 0, 12), (9, 5, 2, 0, 0, 3)]


def test_monthly_revenue_stream_registers_its_order_table_again_after_a_restart(spark, odd):
    t = TableSet(spark, odd)
    lines = t["order_details"]
    source, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    lines.where(F.col("id") % 2 == 0).write.parquet(os.path.join(source, "a"))
    run_monthly_revenue(spark, os.path.join(source, "*"), t["sales_orders"], work)
    # A new session knows nothing of the bucketed order table; forget it to act as one.
    (name,) = [x.name for x in spark.catalog.listTables() if x.name.startswith("order_months_")
               and os.path.abspath(work) in spark.sql(f"DESCRIBE TABLE EXTENDED {x.name}")
               .where("col_name = 'Location'").first()["data_type"]]
    spark.sql(f"DROP TABLE {name}")
    lines.where(F.col("id") % 2 != 0).write.parquet(os.path.join(source, "b"))
    result = run_monthly_revenue(spark, os.path.join(source, "*"), t["sales_orders"], work)
    assert spark.catalog.tableExists(name)
    expected = monthly_revenue(t)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_monthly_revenue_stream_shuffles_only_its_lines_to_the_bucketed_order_table(spark, odd, capsys):
    from ordersight.streaming.order_lines import start_monthly_revenue

    t = TableSet(spark, odd)
    work = tempfile.mkdtemp(prefix="work-")
    # Neither the planned nor the measured size may turn the join into a broadcast.
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    previous = {name: spark.conf.get(name, "10MB") for name in settings}
    for name in settings:
        spark.conf.set(name, "-1")
    try:
        query = start_monthly_revenue(spark, os.path.join(odd, "order_details*.parquet"), t["sales_orders"], work)
        query.awaitTermination()
        capsys.readouterr()
        query.explain()
        plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning(order_id") == 1
