"""The order database in the catalog: creating its typed, empty tables, and listing what a database holds."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.session import fresh_folder
from ordersight.sources.tables import TABLE_NAMES, TableSet, job


def create_tables(
    t: TableSet,
    database: str,
    location: str,
    replace: bool = False,
    tables: Sequence[str] = TABLE_NAMES,
) -> DataFrame:
    """Create `database` with one empty table per name, typed like the given table.

    With `replace`, an existing namespace of that name is dropped first. Each
    table is stored under `location`. Returns the new catalog described:
    table_name, position, column_name, data_type, row_count.
    """
    spark = t.spark
    if replace:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    described = []
    for name in tables:
        qualified = f"`{database}`.`{name}`"
        spark.catalog.createTable(
            f"{database}.{name}", path=os.path.join(location, name), source="parquet", schema=t.stored(name).schema
        )
        created = spark.table(qualified)
        rows = [(name, i, f.name, f.dataType.simpleString()) for i, f in enumerate(created.schema.fields, start=1)]
        columns = spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
        count = created.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        described.append(columns.join(count, "table_name", "inner"))
    return reduce(DataFrame.unionByName, described)


@job
def schema_create(t: TableSet, database: str | None = None, replace: bool = True) -> DataFrame:
    """Create the order database's namespace (dropped first with `replace`) and describe it."""
    name = database or f"order_db_{uuid.uuid4().hex[:12]}"
    return create_tables(t, name, fresh_folder(t.spark, "catalog"), replace=replace)


def list_tables(spark: SparkSession, database: str | None = None, folder: str | None = None) -> DataFrame:
    """Every table found in a catalog namespace, or among the parquet tables of a folder, with its number of columns.

    Nothing but the place is given: tables that the library doesn't know are
    listed too, and so are empty ones. Only metadata is read.
    """
    if database is None:
        t = TableSet(spark, folder)
        found = {name: t.stored(name) for name in t.names()}
    else:
        tables = [x.name for x in spark.catalog.listTables(database) if not x.isTemporary]
        found = {name: spark.table(f"`{database}`.`{name}`") for name in tables}
    rows = [(name.lower(), len(df.columns)) for name, df in found.items()]
    return spark.createDataFrame(rows, "table_name string, column_count int")
