"""Stock on hand kept up to date from the movement change feed read as a stream.

Each micro-batch is merged into a stored ledger that holds one current version
of every movement. The ledger lies in ranges of movement ids, and beside each
range lies its stock per product, counted anew whenever the range is rewritten.
One commit covers both, so stock always belongs to the ledger it came from.

Which version of a movement counts is decided by its modified date alone.
Copies, late versions, edits that move a movement to another product and
replayed batches all lead to the same stock, however the feed is cut into
batches. A restart goes on from the checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.plans.ledger import merge_ledger
from ordersight.sources.ranged import read_summary
from ordersight.sources.tables import schema_of

TYPES = ("purchased", "sold", "on_hold", "waste")
STOCK_SCHEMA = "product_id bigint, purchased bigint, sold bigint, on_hold bigint, waste bigint"


def stock_by_range(movements: DataFrame) -> DataFrame:
    """Units of each movement type per id range and product."""
    quantity = F.col("quantity").cast("bigint")
    sums = [F.sum(F.when(F.col("transaction_type") == code, quantity).otherwise(0)).alias(name) for code, name in enumerate(TYPES, start=1)]
    return movements.groupBy("range", F.col("product_id").cast("bigint").alias("product_id")).agg(*sums)


def start_stock_stream(spark: SparkSession, feed_source: str, work: str, max_files_per_trigger: int | None = None):
    """Start the stream over the movement files at `feed_source`; returns the query."""
    reader = spark.readStream.schema(schema_of("inventory_transactions"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    store = os.path.join(work, "ledger")
    return (
        reader.parquet(feed_source)
        .writeStream.foreachBatch(lambda batch, _: merge_ledger(batch, store, summary=stock_by_range))
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def stock_result(spark: SparkSession, work: str) -> DataFrame:
    """Current stock per product with any movement, and available = purchased - sold - on hold - waste."""
    ranges = read_summary(spark, os.path.join(work, "ledger"), STOCK_SCHEMA)
    stock = ranges.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(*[F.sum(c).alias(c) for c in TYPES])
    return stock.withColumn("available", F.col("purchased") - F.col("sold") - F.col("on_hold") - F.col("waste"))


def run_stock_stream(spark: SparkSession, feed_source: str, work: str, **kwargs) -> DataFrame:
    """Process every movement file available now, then return current stock."""
    start_stock_stream(spark, feed_source, work, **kwargs).awaitTermination()
    return stock_result(spark, work)
