"""Stored tables that grow by appended batches.

A store (see ``sources.versions``) names the folders that hold the table's
rows. Appending writes only the new rows, then commits a version that lists
the folders so far and the new one. Readers see a batch as a whole or not at
all, and an append that was repeated after a failure shows up once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordersight.sources import versions

PARTS = "_parts"


def _parts(spark: SparkSession, store: str) -> list[str]:
    current = versions.latest(spark, store)
    if current is None:
        return []
    return [row["path"] for row in spark.read.parquet(os.path.join(current[1], PARTS)).collect()]


def append(df: DataFrame, store: str) -> str:
    """Adds the rows of `df` to the table at `store`; returns the folder that holds them."""
    spark = df.sparkSession
    parts = _parts(spark, store)
    version, path = versions.new_version(spark, store)
    rows = os.path.join(path, "rows")
    df.write.parquet(rows)
    spark.createDataFrame([(p,) for p in [*parts, rows]], "path string").coalesce(1).write.parquet(os.path.join(path, PARTS))
    versions.commit(spark, store, version, path)
    return rows


def read(spark: SparkSession, store: str, schema) -> DataFrame | None:
    """All rows appended so far, or None if the store is new."""
    parts = _parts(spark, store)
    return spark.read.schema(schema).parquet(*parts) if parts else None


def read_or_start(given: DataFrame, store: str) -> DataFrame:
    """The table at `store`; a new store first takes over the rows of `given`."""
    spark = given.sparkSession
    if not _parts(spark, store):
        append(given, store)
    return read(spark, store, given.schema)
