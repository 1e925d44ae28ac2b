"""Building small table sets by hand for tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ordersight.sources.tables import TABLE_DDL, TableSet, schema_of


def table_set(spark: SparkSession, **rows: list[dict]) -> TableSet:
    """A TableSet whose tables hold the given rows (dicts; missing columns are NULL).

    Tables not given are empty.
    """
    frames = {}
    for name in TABLE_DDL:
        schema = schema_of(name)
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return TableSet(spark, None, frames)
