"""Counting how many groups (orders) each pair of items appears in together.

A group's items are dealt into blocks of about `BLOCK` items, and the group is
joined with itself once for each pair of its blocks. So a join key never holds
more than two blocks, whatever the group's size, and a very large group is
spread over as many tasks as it has pairs of blocks. An ordinary group is a
single block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 64


def pair_counts(baskets: DataFrame, group_col: str, item_col: str, min_groups: int = 1) -> DataFrame:
    """Pairs of distinct items (item_a < item_b) found together in at least `min_groups` groups.

    `baskets` holds one row per group and item (repeats are removed here).
    Items in fewer than `min_groups` groups are dropped first, since no pair
    containing them can qualify.
    """
    distinct = baskets.select(F.col(group_col).alias("group_key"), F.col(item_col).alias("item")).where(
        F.col("item").isNotNull()
    ).distinct()
    frequent = distinct.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_groups)
    kept = distinct.join(frequent.select("item"), "item", "left_semi")
    blocks = kept.groupBy("group_key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = kept.join(blocks, "group_key").withColumn("block", F.expr("pmod(xxhash64(item), blocks)"))
    left = dealt.select("group_key", F.col("block").alias("low"), F.explode(F.expr("sequence(block, blocks - 1)")).alias("high"), F.col("item").alias("a"))
    right = dealt.select("group_key", F.explode(F.expr("sequence(0L, block)")).alias("low"), F.col("block").alias("high"), F.col("item").alias("b"))
    # Within one block each pair would be met twice.
    pairs = left.join(right, ["group_key", "low", "high"]).where("low < high OR a < b")
    return (
        pairs.groupBy(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("groups"))
        .where(F.col("groups") >= min_groups)
    )
