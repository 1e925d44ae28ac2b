"""Monthly revenue kept up to date while order lines arrive as a stream.

The order months come from a static table written once into the job's work
folder, bucketed by order id into as many buckets as the session's shuffle
partitions: each micro-batch shuffles only its own lines to those buckets and
joins them bucket by bucket, instead of recomputing or re-shuffling the order
table every batch (small order tables are broadcast instead, by their
measured size).

Lines with their month are merged by id into a stored table in ranges of line
ids, so a copy that arrives in a later batch than the original still counts
once. Beside each range lies its revenue per month. A batch rewrites only the
ranges that it touches, and the stream itself keeps no state that grows with
the lines. One commit covers lines and revenue, and a batch replayed after a
failure changes nothing. Offsets live in the checkpoint folder, so a restarted
query continues where it stopped.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.measures import month_key, net_amount, whole_units
from ordersight.operators.dedup import once_per_key
from ordersight.sources import ranged, versions
from ordersight.sources.tables import schema_of


def _order_months(orders: DataFrame, work: str) -> DataFrame:
    """The (order_id, month) table of the stream's work folder, bucketed by order_id.

    Written on the first run; a restarted query, even in a new session,
    registers the same files again as a bucketed table under a name derived
    from the work folder.
    """
    spark = orders.sparkSession
    store = os.path.join(work, "order_months")
    name = "order_months_" + hashlib.sha1(os.path.abspath(work).encode()).hexdigest()[:16]
    current = versions.latest(spark, store)
    if current is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        months = once_per_key(orders, "id", ["order_date"]).select(
            F.col("id").cast("bigint").alias("order_id"), month_key("order_date").alias("month")
        )
        version, path = versions.new_version(spark, store)
        # One writing task per bucket keeps it to one file per bucket.
        months = months.repartition(buckets, "order_id")
        months.write.bucketBy(buckets, "order_id").sortBy("order_id").option("path", path).saveAsTable(name)
        # The bucket count travels with the files, for sessions that register them again.
        spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(path + "_buckets")
        versions.commit(spark, store, version, path)
    elif not spark.catalog.tableExists(name):
        buckets = spark.read.parquet(current[1] + "_buckets").first()["buckets"]
        spark.sql(
            f"CREATE TABLE {name} (order_id BIGINT, month STRING) USING parquet "
            f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {buckets} BUCKETS LOCATION '{current[1]}'"
        )
    return spark.table(name)


def start_monthly_revenue(
    spark: SparkSession,
    lines_source: str,
    orders: DataFrame,
    work: str,
    max_files_per_trigger: int | None = None,
):
    """Start the stream over the order-line files at `lines_source`; returns the query.

    Runs until the files present have been processed (available-now trigger).
    """
    reader = spark.readStream.schema(schema_of("order_details"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(lines_source)
    months = _order_months(orders, work)
    priced = lines.select("id", "order_id", net_amount().alias("net")).join(months, "order_id", "inner").select("id", "month", "net")

    def merge(batch: DataFrame, _: int) -> None:
        # Both the touched ranges and the merge read the batch; its join runs once.
        batch = batch.persist()
        ranged.merge(batch, os.path.join(work, "lines"), once_per_key, summary=_monthly_sums)
        batch.unpersist()

    return (
        priced.writeStream.foreachBatch(merge)
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def _monthly_sums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("range", "month").agg(F.sum("net").alias("net"))


def monthly_revenue_result(spark: SparkSession, work: str) -> DataFrame:
    """Monthly revenue of all lines merged so far: month, revenue in whole units."""
    ranges = ranged.read_summary(spark, os.path.join(work, "lines"), "month string, net decimal(38,12)")
    return ranges.groupBy("month").agg(whole_units(F.sum("net")).alias("revenue"))


def run_monthly_revenue(spark: SparkSession, lines_source: str, orders: DataFrame, work: str, **kwargs) -> DataFrame:
    """Process every line file available now, then return the current result."""
    query = start_monthly_revenue(spark, lines_source, orders, work, **kwargs)
    query.awaitTermination()
    return monthly_revenue_result(spark, work)
