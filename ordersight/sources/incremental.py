"""Backups that hold only what changed since the last one, and restores from both.

Tables are compared as multisets of whole rows: a row that the backup holds
once and the table three times was added twice, and a changed row is one
removed and one added. NULL equals NULL. A difference has the table's columns
and `copies`, how many of the row were added, or removed if negative.

Both sides are summed up row by row in each task before anything is moved, so
a row repeated a billion times is no task's burden.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.sources import versions
from ordersight.sources.snapshot import copy_all, read_snapshot
from ordersight.sources.tables import TableSet

COPIES = "copies"
# Copies of a row are written out in stretches of this many.
STRETCH = 10_000


def _summed(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) != 0)


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the rows of `before` into those of `after`."""
    signed = before.withColumn(COPIES, F.lit(-1)).unionByName(after.withColumn(COPIES, F.lit(1)))
    return _summed(signed, before.columns)


def apply_difference(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of `before` with the changes made, copies included."""
    summed = _summed(before.withColumn(COPIES, F.lit(1)).unionByName(changes), before.columns)
    stretches = summed.withColumn("_first", F.explode(F.expr(f"sequence(1L, {COPIES}, {STRETCH}L)")))
    each = F.explode(F.expr(f"sequence(_first, least(_first + {STRETCH - 1}, {COPIES}))"))
    return stretches.withColumn("_copy", each).select(*before.columns)


def save_changes(t: TableSet, snapshot: str, target: str, tables: Sequence[str]) -> DataFrame:
    """Writes what changed since the newest snapshot as one version of `target`.

    Returns table_name, backup_rows, added_rows, removed_rows and current_rows,
    all but the last counted from the written backup and difference.
    """
    spark = t.spark
    manifest, data = read_snapshot(spark, snapshot)
    version, path = versions.new_version(spark, target)
    stored = {name: t.stored(name) for name in tables}
    old = {name: spark.read.schema(df.schema).parquet(os.path.join(data, name)) for name, df in stored.items()}
    copy_all({name: (difference(old[name], stored[name]), os.path.join(path, name)) for name in tables})
    versions.commit(spark, target, version, path)

    summaries = []
    for name in tables:
        copies = F.col(COPIES)
        total = lambda c: F.coalesce(F.sum(F.when(c > 0, c)), F.lit(0)).cast("bigint")
        changed = spark.read.parquet(os.path.join(path, name)).agg(total(copies).alias("added_rows"), total(-copies).alias("removed_rows"))
        changed = changed.withColumn("table_name", F.lit(name))
        now = stored[name].agg(F.count(F.lit(1)).alias("current_rows")).withColumn("table_name", F.lit(name))
        summaries.append(changed.join(now, "table_name"))
    counted = reduce(DataFrame.unionByName, summaries).join(manifest.withColumnRenamed("row_count", "backup_rows"), "table_name")
    return counted.select("table_name", "backup_rows", "added_rows", "removed_rows", "current_rows")


def restore_changed(spark: SparkSession, snapshot: str, changes: str, target: str, tables: Sequence[str]) -> None:
    """Restores tables from the newest snapshot and the newest changes saved after it, as one version of `target`."""
    _, data = read_snapshot(spark, snapshot)
    current = versions.latest(spark, changes)
    if current is None:
        raise FileNotFoundError(f"no changes committed in {changes}")
    version, path = versions.new_version(spark, target)
    read = lambda folder, name: spark.read.parquet(os.path.join(folder, name))
    copy_all({name: (apply_difference(read(data, name), read(current[1], name)), os.path.join(path, name)) for name in tables})
    versions.commit(spark, target, version, path)
