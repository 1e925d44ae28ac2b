"""Pair counting agrees with listing every pair, for groups of any size."""

import itertools
import random
from collections import Counter

from ordersight.operators.cooccurrence import pair_counts


def _brute(baskets, min_groups):
    by_group = {}
    for g, item in baskets:
        if item is not None:
            by_group.setdefault(g, set()).add(item)
    counts = Counter(p for items in by_group.values() for p in itertools.combinations(sorted(items), 2))
    return {p: n for p, n in counts.items() if n >= min_groups}


def test_large_and_small_groups_agree_with_brute_force(spark):
    rng = random.Random(7)
    baskets = [(g, rng.randrange(40)) for g in range(60) for _ in range(rng.randrange(1, 25))]
    baskets += [(999, i) for i in range(40)] * 2 + [(5, None)]
    df = spark.createDataFrame(baskets, "g long, item long")
    got = {(r.item_a, r.item_b): r.groups for r in pair_counts(df, "g", "item", 2).collect()}
    assert got == _brute(baskets, 2)


def test_one_group_of_thousands_of_items(spark):
    n = 2500
    big = spark.range(n).selectExpr("1L AS g", "id AS item").union(spark.range(100).selectExpr("2L", "id"))
    got = pair_counts(big, "g", "item", 1).selectExpr("count(*)", "sum(groups)", "count_if(item_a < item_b)").first()
    assert tuple(got) == (n * (n - 1) // 2, n * (n - 1) // 2 + 100 * 99 // 2, n * (n - 1) // 2)
