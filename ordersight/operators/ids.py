"""Giving keyless rows increasing ids without a single-partition window.

A global row_number() puts every row in one task. Instead, the keyless rows
are range-partitioned on the ordering columns, so each partition holds one
contiguous stretch of the order, and sorted within each partition. A row's
position inside its partition comes from monotonically_increasing_id(), whose
low bits count rows in partition order; each partition's offset is the
running total of the partition sizes before it, a table of one row per
partition joined back by broadcast. The ranged rows are checkpointed, since a
second plan of them could draw other range bounds and sizes wouldn't fit. The numbering is the same on every run,
because the range key ends with each row's position in the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordersight.session import checkpoint_root

_ROW_BITS = 33


def assign_ids(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    partitions: int | None = None,
    top: int | None = None,
) -> DataFrame:
    """Fill NULL `key` values with max(existing key) + 1, + 2, ... in `order_by` order.

    `top` continues after that key instead, for rows that will join a table
    which holds the keys so far. Ordering is ascending with NULLs first. Existing keys, repeated or not,
    are kept; rows keep their columns and order of columns. `df` should be
    a scan (or other deterministic input): rows equal in every ordering
    column are told apart by their position in the input, so a large group
    of such rows is spread over several partitions and numbered the same way
    if a partition is recomputed.
    """
    columns = df.columns
    top = df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar() if top is None else F.lit(top)
    keyed = df.where(F.col(key).isNotNull())
    keyless = df.where(F.col(key).isNull()).withColumn("_tie", F.monotonically_increasing_id())
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*[F.asc_nulls_first(c) for c in order_by], F.asc("_tie")]
    ranged = (
        keyless.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS))
    )
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint()
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_part", "inner").withColumn(
        key, (top + F.col("_offset") + F.col("_row") + 1).cast("bigint")
    )
    return keyed.select(*columns).unionByName(numbered.select(*columns))


def largest_id(df: DataFrame, key: str = "id") -> int:
    """The largest key of a table, 0 if it has none."""
    return df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
