"""Reading tables or query results from the operational relational database.

Reads are split into parallel range queries on a numeric column, so a large
table arrives as many partitions instead of through one connection.
Credentials come from the caller and are never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
    **options: str,
) -> dict[str, str]:
    """The reader options for one table, or for a query when the text starts with SELECT."""
    opts: dict[str, str] = {"url": url, "fetchsize": str(fetch_size)}
    if table_or_query.lstrip().lower().startswith("select"):
        opts["dbtable"] = f"({table_or_query}) AS extract"
    else:
        opts["dbtable"] = table_or_query
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    opts.update({k: str(v) for k, v in options.items()})
    return opts


def read_database(spark: SparkSession, url: str, table_or_query: str, **kwargs) -> DataFrame:
    """A table or query result read in parallel through JDBC; see ``jdbc_options``."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table_or_query, **kwargs)).load()


def bounds_query(table: str, column: str) -> str:
    """A query for the range of `column`, to choose partition bounds for a read."""
    return f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
