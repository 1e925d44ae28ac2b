"""First looks at the data: labelled row counts and table descriptions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.sources.tables import TABLE_NAMES, TableSet, job

MAIN_TABLES = ("customers", "sales_orders", "products", "inventory_transactions")


@job
def table_row_counts(t: TableSet, tables: Sequence[str] = MAIN_TABLES) -> DataFrame:
    """Rows as stored, copies included, per table; an empty table gives 0."""
    frames = [
        t[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, frames)


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in MAIN_TABLES
)

DESCRIBED = ("CUSTOMERS", "sales_orders", "Products", "inventory_transactions")


def resolve_table_name(name: str, known: Sequence[str] = TABLE_NAMES) -> str:
    """The known table a name refers to, whatever its letter case."""
    matches = [k for k in known if k.lower() == name.lower()]
    if not matches:
        raise KeyError(f"no table named {name!r}")
    return matches[0]


@job
def describe_tables(t: TableSet, names: Sequence[str] | None = DESCRIBED) -> DataFrame:
    """Stored columns and types of the named tables, or of all with `names=None`; letter case of names doesn't matter."""
    rows = []
    known = t.names()
    for name in known if names is None else names:
        table = resolve_table_name(name, known)
        for position, field in enumerate(t.stored(table).schema.fields, start=1):
            rows.append((table.lower(), position, field.name, field.dataType.simpleString(), field.nullable))
    schema = "table_name string, position int, column_name string, data_type string, nullable boolean"
    return t.spark.createDataFrame(rows, schema)
