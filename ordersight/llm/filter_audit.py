"""How quality filters interact: what each removes, alone and after others, in every order.

Each document gets a mask with one bit per filter that it fails. Documents are
then only counted: per part of the corpus, how many have each of the 32 masks.
Those counts answer every question. A walk through all sets of filters in
Gray-code order switches one filter at a time; each mask keeps a counter of the
active filters it fails, and its documents leave or return when that counter
leaves or reaches zero. The survivors of all 32 sets are kept, and each step of
each order is the difference of two of them.

Texts are compared by their SHA-256 digests, so no text is moved.

Defined results: a null text is an empty one, and a null part the empty string;
where ids repeat, a document is a copy only of a smaller id's text; a null id
counts as larger than all others; documents without a label are neither good
nor toxic; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import join_grouped, read_table, stored, words_of

# Each filter by its letter, with the condition under which a document fails it.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of its words are distinct",
    "C": "more than 2 % capital letters",
    "D": "holds a symbol",
    "E": "repeats the text of a smaller id",
}
LETTERS = "".join(FILTERS)
SETS = 1 << len(LETTERS)
# Parts of the corpus walked through together; each makes one row per order and step.
PARTS = 64
COUNTS = ("documents", "good", "toxic")
RESULT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
    "good_lost bigint, toxic_lost bigint, shapley bigint"
)


def failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone."""
    words = words_of(text)
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_masks(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """`part, cells`: for each part an array of masks with the number of all, good and toxic documents."""
    bit = lambda letter: 1 << LETTERS.index(letter)
    text = F.coalesce("text", F.lit(""))
    own = sum((F.when(fails, bit(letter)).otherwise(0) for letter, fails in failures(text).items()), F.lit(0))
    marked = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), own.alias("own"), F.sha2(text.cast("binary"), 256).alias("digest"))
    marked = stored(marked, "filter-masks")

    first = marked.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    marked = join_grouped(marked, first, "digest").select("doc_id", "part", (F.col("own") + F.when(copies, bit("E")).otherwise(0)).alias("mask"))

    labelled = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    counted = marked.join(labelled, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("documents"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    return counted.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under each set of filters, from counts by part, mask and kind."""
    left = np.zeros_like(cells)
    running, failing, active = cells.sum(axis=1), np.zeros(SETS, dtype=int), 0
    left[:, 0] = running
    for step in range(1, SETS):
        switched = step & -step
        active ^= switched
        fails = np.flatnonzero(np.arange(SETS) & switched)
        if active & switched:
            running = running - cells[:, fails[failing[fails] == 0]].sum(axis=1)
            failing[fails] += 1
        else:
            failing[fails] -= 1
            running = running + cells[:, fails[failing[fails] == 0]].sum(axis=1)
        left[:, active] = running
    return left


def all_steps() -> list[tuple[str, int, int, int]]:
    """Every order, step, set of filters before the step, and the filter that it adds."""
    steps = []
    for order in permutations(range(len(LETTERS))):
        before = 0
        for step, added in enumerate(order, 1):
            steps.append(("".join(LETTERS[i] for i in order), step, before, 1 << added))
            before |= 1 << added
    return steps


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """For each part, order of filters and step: what the step removes and what it shares with other filters.

    `shapley` adds up what the step's filter removes over all orders.
    """
    steps = all_steps()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, places, before, added = (np.array(column) for column in zip(*steps))
        singles = 1 << np.arange(len(LETTERS))
        for batch in (b.slice(i, PARTS) for b in batches for i in range(0, b.num_rows, PARTS)):
            parts = batch.column("part").to_pylist()
            cells = np.zeros((len(parts), SETS, len(COUNTS)), dtype=np.int64)
            for i, counted in enumerate(batch.column("cells").to_pylist()):
                for cell in counted:
                    cells[i, cell["mask"]] = [cell[c] for c in COUNTS]
            left = survivors(cells)
            lost = left[:, before] - left[:, before | added]
            removed, documents = lost[..., 0], left[..., 0]
            shapley = np.zeros((len(parts), SETS), dtype=np.int64)
            for single in singles:
                for others in (s for s in range(SETS) if not s & single):
                    orders_with = factorial(others.bit_count()) * factorial(len(LETTERS) - 1 - others.bit_count())
                    shapley[:, single] += orders_with * (documents[:, others] - documents[:, others | single])
            rest = SETS - 1 - added
            columns = [
                documents[:, before | added], removed, documents[:, [0]] - documents[:, added] - removed,
                documents[:, rest] - documents[:, [SETS - 1]], lost[..., 1], lost[..., 2], shapley[:, added],
            ]
            names = [pa.array(np.repeat(np.array(parts, dtype=object), len(steps)), pa.string()), pa.array(np.tile(orders, len(parts)), pa.string())]
            arrays = [*names, pa.array(np.tile(places, len(parts)), pa.int32()), *(pa.array(c.ravel(), pa.int64()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, [column.split()[0] for column in RESULT.split(", ")])

    return count_masks(docs, labels, part).mapInArrow(walk, RESULT)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
