"""Full backups of the table set, and restores checked against the backup's manifest.

A snapshot is one committed version of a snapshot folder (see
``sources.versions``): every table copied whole, plus a manifest of row
counts counted from the written files. Backing up to a folder that holds a
snapshot commits a newer one, which from then on is the snapshot readers
see.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersight.session import fresh_folder
from ordersight.sources import versions
from ordersight.sources.tables import TABLE_NAMES, TableSet, job

MANIFEST = "_manifest"
# The tables' schemas as they were stored, for restores to declare.
SCHEMAS = "_schemas"


def copy_all(copies: dict[str, tuple[DataFrame, str]], parallel: int = 4) -> None:
    """Write each frame to its path; independent writes are submitted as concurrent Spark jobs.

    Small tables then share the cluster instead of waiting for each other;
    large ones are split into tasks by Spark as usual.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for future in [pool.submit(df.write.parquet, path) for df, path in copies.values()]:
            future.result()


def _counts(spark: SparkSession, path: str, tables: Sequence[str], column: str) -> DataFrame:
    """Rows in each table written under `path`, counted from the files."""
    counts = [
        spark.read.parquet(os.path.join(path, name)).agg(F.count(F.lit(1)).alias(column)).select(
            F.lit(name).alias("table_name"), column
        )
        for name in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def backup_tables(t: TableSet, folder: str, tables: Sequence[str] = TABLE_NAMES) -> DataFrame:
    """Copy every table whole into a new snapshot of `folder`; returns its manifest.

    The tables and their manifest form one version, committed after all of
    them are written.
    """
    spark = t.spark
    version, path = versions.new_version(spark, folder)
    tables_stored = {name: t.stored(name) for name in tables}
    copy_all({name: (df, os.path.join(path, name)) for name, df in tables_stored.items()})
    schemas = [(name, df.schema.json()) for name, df in tables_stored.items()]
    spark.createDataFrame(schemas, "table_name string, schema string").coalesce(1).write.parquet(os.path.join(path, SCHEMAS))
    _counts(spark, path, tables, "row_count").coalesce(1).write.parquet(os.path.join(path, MANIFEST))
    versions.commit(spark, folder, version, path)
    return spark.read.parquet(os.path.join(path, MANIFEST))


def read_snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """The newest snapshot's manifest and the folder holding its tables."""
    current = versions.latest(spark, folder)
    if current is None:
        raise FileNotFoundError(f"no snapshot committed in {folder}")
    return spark.read.parquet(os.path.join(current[1], MANIFEST)), current[1]


def restore_tables(
    spark: SparkSession, folder: str, target: str, tables: Sequence[str] = TABLE_NAMES
) -> DataFrame:
    """Restore each table of the newest snapshot into `target`, replacing what stood before.

    Tables are read with the schemas stored in the snapshot and committed together as a
    new version of `target`. Returns table_name, restored_rows (counted from
    the restored files), manifest_rows and matches.
    """
    manifest, data = read_snapshot(spark, folder)
    rows = spark.read.parquet(os.path.join(data, SCHEMAS)).collect()
    schemas = {name: StructType.fromJson(json.loads(schema)) for name, schema in rows}
    version, path = versions.new_version(spark, target)
    copy_all(
        {
            name: (spark.read.schema(schemas[name]).parquet(os.path.join(data, name)), os.path.join(path, name))
            for name in tables
        }
    )
    versions.commit(spark, target, version, path)
    joined = _counts(spark, path, tables, "restored_rows").join(
        manifest.withColumnRenamed("row_count", "manifest_rows"), "table_name", "left"
    )
    return joined.select(
        "table_name", "restored_rows", "manifest_rows",
        F.coalesce(F.col("restored_rows") == F.col("manifest_rows"), F.lit(False)).alias("matches"),
    )


def current_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The restored table as it now stands in `target`."""
    current = versions.latest(spark, target)
    if current is None:
        raise FileNotFoundError(f"nothing restored in {target}")
    return spark.read.parquet(os.path.join(current[1], name))


@job
def snapshot_backup(t: TableSet, folder: str | None = None) -> DataFrame:
    """Back up the whole table set into `folder` (a fresh one if not given); returns the manifest."""
    return backup_tables(t, folder or fresh_folder(t.spark, "snapshot"))
