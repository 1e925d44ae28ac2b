"""Versioned folders: replace a dataset by committing a new version, never by deleting.

A store folder holds data folders and a ``_commits`` folder. Writing a version
puts its data in a fresh folder, then writes a one-row commit marker naming
it; readers take the newest committed version. A write that fails part way
leaves no marker and is never read, so a job that loses executors and is
retried cannot expose half a dataset, and nothing an earlier run wrote is
removed. Old versions stay on disk until an operator's retention policy
clears them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"
_MARKER_SCHEMA = "version bigint, path string, committed_at timestamp_ntz"


def _finished(spark: SparkSession, store: str, pattern: str) -> list[str]:
    """Names of the finished commit markers that fit a pattern; no marker is read."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(store, _COMMITS, pattern, "_SUCCESS"))
    fs = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getParent().getName() for status in fs.globStatus(files) or []]


def latest(spark: SparkSession, store: str) -> tuple[int, str] | None:
    """(version, data path) of the newest committed version, or None."""
    names = _finished(spark, store, "*")
    if not names:
        return None
    # Only the newest version's marker is read; a repeated attempt may have left several.
    newest = os.path.join(store, _COMMITS, max(names).split("-")[0] + "-*")
    row = spark.read.schema(_MARKER_SCHEMA).parquet(newest).orderBy(F.desc("committed_at")).first()
    return row["version"], row["path"]


def is_committed(spark: SparkSession, store: str, version: int) -> bool:
    """Whether a version has a marker."""
    return bool(_finished(spark, store, f"{version:012d}-*"))


def next_version(spark: SparkSession, store: str) -> int:
    current = latest(spark, store)
    return 0 if current is None else current[0] + 1


def new_version(spark: SparkSession, store: str, version: int | None = None) -> tuple[int, str]:
    """A version number and a fresh, uncommitted data folder for it."""
    version = next_version(spark, store) if version is None else version
    return version, os.path.join(store, f"data-{version:012d}-{uuid.uuid4().hex}")


def commit(spark: SparkSession, store: str, version: int, path: str) -> None:
    """Make the data written at `path` the store's version `version`."""
    marker = spark.createDataFrame([(version, path, dt.datetime.now())], _MARKER_SCHEMA).coalesce(1)
    marker.write.parquet(os.path.join(store, _COMMITS, f"{version:012d}-{uuid.uuid4().hex}"))


def write_version(df: DataFrame, store: str, version: int | None = None, partition_by: list[str] | None = None) -> str:
    """Write `df` as a new version of `store` and commit it; returns the data path."""
    spark = df.sparkSession
    version, path = new_version(spark, store, version)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit(spark, store, version, path)
    return path


def read_latest(spark: SparkSession, store: str, schema=None) -> DataFrame | None:
    """The newest committed version of a store, or None if nothing was committed."""
    current = latest(spark, store)
    if current is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current[1])
