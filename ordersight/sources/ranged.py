"""Stored tables kept up to date by id, in ranges of ids.

A store (see ``sources.versions``) lists, per range of ids, the folder that
holds the range's rows. A merge reads and rewrites only the ranges that its
batch touches, and carries every other range over from the version before by
reference. Ids increase over time, so a batch of new and recently changed rows
touches a few ranges however large the table has grown.

Beside each range may lie a summary of its rows, counted anew whenever the
range is rewritten. One commit covers both.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordersight.sources import versions

RANGES = "_ranges"
SUMMARY = "_summary"
RANGE_SIZE = 1 << 20
# Rows without an id share this range.
NO_ID = -1


def _range_of(range_size: int) -> F.Column:
    return F.coalesce(F.floor(F.col("id") / F.lit(range_size)), F.lit(NO_ID)).cast("bigint")


def range_folders(spark: SparkSession, store: str) -> DataFrame | None:
    """(range, path) of every id range in the newest committed version, or None."""
    current = versions.latest(spark, store)
    if current is None:
        return None
    return spark.read.parquet(os.path.join(current[1], RANGES))


def _paths(spark: SparkSession, store: str) -> list[str]:
    folders = range_folders(spark, store)
    return [] if folders is None else [row["path"] for row in folders.select("path").collect()]


def read(spark: SparkSession, store: str, schema) -> DataFrame:
    """All current rows; none if nothing was merged yet."""
    paths = _paths(spark, store)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_summary(spark: SparkSession, store: str, schema) -> DataFrame:
    """The summary rows of every id range, as `merge` stored them."""
    beside = [os.path.join(os.path.dirname(p), SUMMARY, os.path.basename(p)) for p in _paths(spark, store)]
    return spark.read.schema(schema).parquet(*beside) if beside else spark.createDataFrame([], schema)


def merge(
    batch: DataFrame,
    store: str,
    newest: Callable[[DataFrame], DataFrame],
    range_size: int = RANGE_SIZE,
    summary: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge a batch of rows with an `id` into the table at `store`.

    `newest` reduces old and new rows to those that count, one per id. The list
    of touched ranges, one number per range, is the only thing that reaches the
    driver. `summary` turns a range's rows, with their `range`, into rows that
    are stored beside it; it must keep at least one row for each range.
    """
    spark, schema = batch.sparkSession, batch.schema
    touched = sorted(row["range"] for row in batch.select(_range_of(range_size).alias("range")).distinct().collect())
    rewritten = set(touched)
    previous = range_folders(spark, store)
    kept = [] if previous is None else previous.collect()
    old_paths = [row["path"] for row in kept if row["range"] in rewritten]
    if old_paths:
        batch = spark.read.schema(schema).parquet(*old_paths).unionByName(batch)

    version, path = versions.new_version(spark, store)
    # Rows of a range meet in few tasks, so the number of files follows the data.
    ranged = newest(batch).withColumn("range", _range_of(range_size)).repartitionByRange("range", "id")
    ranged.write.partitionBy("range").parquet(path)
    if summary is not None:
        written = spark.read.schema(StructType([*schema.fields, StructField("range", LongType())])).parquet(path)
        summary(written).write.partitionBy("range").parquet(os.path.join(path, SUMMARY))
    folders = [(r["range"], r["path"]) for r in kept if r["range"] not in rewritten]
    folders += [(r, os.path.join(path, f"range={r}")) for r in touched]
    spark.createDataFrame(folders, "range bigint, path string").coalesce(1).write.parquet(os.path.join(path, RANGES))
    versions.commit(spark, store, version, path)
