"""Reading the corpus tables, and small helpers that every operator shares."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.session import fresh_folder

# Characters between words: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\v\f\r"
A_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def unused_name(df: DataFrame, base: str) -> str:
    """A column name that `df` doesn't have yet, so helper columns never clash with its own."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once to the shared work folder and read back.

    The copy cuts the lineage: later steps read it from storage that all
    executors share, so a lost executor costs no recomputation and every
    reader sees the same rows.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_grouped(rows: DataFrame, grouped: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Joins rows with a table that was grouped by `key`, so that a key with many rows is split over tasks.

    Spark splits a hot key only where both sides are moved for the join. A grouped
    table lies in its key's partitions already and would stay there, and all rows
    of a hot key would follow it into one task. Wrapped in a struct, the key is new
    to Spark, and the small grouped side is moved as well.

    Null keys meet each other, unlike in a plain join.
    """
    wrapped = unused_name(rows, "wrapped_key")
    few = grouped.select(F.struct(F.col(key).alias("k")).alias(wrapped), *(c for c in grouped.columns if c != key))
    return rows.withColumn(wrapped, F.struct(F.col(key).alias("k"))).join(few, wrapped, how).drop(wrapped)


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for a null text.

    Plain replacements and a one-character split cost a quarter of a split by pattern.
    """
    text = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")
