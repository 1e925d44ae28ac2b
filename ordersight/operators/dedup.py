"""Removing repeated copies and reading change feeds.

Raw extracts repeat some rows. Where rows equal in a key are identical copies,
keeping one row per key is a hash aggregation on that key: each task drops the
copies it holds before the shuffle, so even a key repeated across a third of
the input sends at most one row per task to the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def once_per_key(df: DataFrame, key: str | Sequence[str] = "id", columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key value, for tables whose rows equal in the key are copies.

    Projecting to `columns` first keeps the shuffle narrow.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        df = df.select(*dict.fromkeys([*keys, *columns]))
    return df.dropDuplicates(keys)


def current_versions(
    feed: DataFrame,
    key: str = "id",
    version: str = "transaction_modified_date",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The latest version of each key in a change feed.

    Rows equal in key and version are identical copies, so taking the row with
    the largest version is well defined. ``max_by`` is a partial aggregate:
    every task reduces its versions of a key to one before the shuffle, which
    keeps heavily edited keys from piling up in one task; arrival order plays
    no part.
    """
    cols = list(columns) if columns is not None else feed.columns
    others = [c for c in cols if c not in (key, version)]
    latest = feed.groupBy(key).agg(
        F.max_by(F.struct(F.col(version), *[F.col(c) for c in others]), F.col(version)).alias("_v")
    )
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols if c != key]).select(*cols)
