"""Removal of long word sequences that the corpus holds more than once.

A window of 35 words is removed from every place if it starts anywhere else.
Each window is filed under its minimizer: of the 8-word k-mers in it, the one
with the least hash. Equal windows choose the same k-mer, so they always meet.
Neighbouring windows mostly share theirs, and make one row, a path, together.

* A k-mer with a single path holds nothing repeated.
* Where all paths of a k-mer are equal, they are repeated as a whole, and
  settled as one span in all their places.
* Only where they differ are windows spelled out, at their coordinates in the
  source texts, and joined on the hash of all their words.

Windows count as equal if the 64-bit hashes of all their words agree; the words
themselves aren't moved to compare them. Among a trillion different windows,
some 50,000 may be removed because they share a hash with another.

K-mers are aggregated in each task before anything is moved, and the joins that
follow have one row per k-mer or window on one side, so a passage that a third
of all documents share can be split over many tasks.

Very long texts are worked through in slices; a task needs about ten times the
size of its longest text.

Defined results: null, blank and short texts lose nothing; of equal rows each
counts as a document, so both lose all their windows; an empty table stays
empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import join_grouped, read_table, stored
from ordersight.llm.words import SPACES, Words, alphabet, chunks, find_words, stretch_hashes

WINDOW = 35
KMER = 8
# Windows that start in a slice are looked at together.
SLICE_WORDS = 1 << 20
LETTERS = alphabet(SPACES)


def window_paths(codes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each path: the text, its first window's word, its number of windows, and the hashes of its k-mer and its words.

    `codes` are the words of some texts, each of which begins at one of `begins`; the last of these is the end.
    """
    reach = WINDOW - KMER + 1
    n = len(codes) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 5
    starts = np.arange(len(codes) - KMER + 1)
    kmers = stretch_hashes(codes, starts, starts + KMER)
    # The upper half of the hash decides, then the place: equal windows choose alike.
    least = (kmers & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[reach - width :][:n])
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    inside = text[:n] == text[WINDOW - 1 :]
    new = np.ones(n, dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    # A path ends before the next one, or at the last window of its text.
    last = np.minimum(np.append(first[1:], n), begins[text[first] + 1] - WINDOW + 1)
    paths = stretch_hashes(codes, first, last + WINDOW - 1)
    return text[first], first, last - first, kmers[chosen[first]].view(np.int64), paths.view(np.int64)


def sliced_paths(words: Words) -> Iterator[tuple[np.ndarray, ...]]:
    """The paths of all texts, with places counted from each text's first word; long texts in overlapping slices.

    A path cut by a slice differs from its uncut copies, so their windows are spelled out and meet all the same.
    """
    for start in range(0, len(words.codes), SLICE_WORDS):
        codes = words.codes[start : start + SLICE_WORDS + WINDOW - 1]
        text, first, *rest = window_paths(codes, np.clip(words.first - start, 0, len(codes)))
        yield text, first + start - words.first[text], *rest


def with_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def find_paths(keyed: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                for text, *columns in sliced_paths(find_words(part.column("text"), LETTERS)):
                    yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(text)), *map(pa.array, columns)], ["key", "first", "n", "kmer", "path"])

    return keyed.select("key", "text").mapInArrow(find, "key bigint, first bigint, n bigint, kmer bigint, path bigint")


def spell_windows(marked: DataFrame) -> DataFrame:
    """The hash of each window in the spans `branching` of a text."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = find_words(part.column("text"), LETTERS)
                spans = part.column("branching")
                text = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy(zero_copy_only=False))
                first, n = (x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten())
                row = np.repeat(text, n)
                place = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                at = words.first[row] + place
                hashes = stretch_hashes(words.codes, at, at + WINDOW).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(row)), pa.array(place), pa.array(hashes)], ["key", "first", "window"])

    return marked.select("key", "text", "branching").mapInArrow(spell, "key bigint, first bigint, window bigint")


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """For each key, `spans`: first window and number of windows of all repeated stretches."""
    paths = find_paths(keyed)
    kmers = paths.groupBy("kmer").agg(F.count("*").alias("places"), F.min("path").alias("a"), F.max("path").alias("b"))
    kmers = kmers.where("places > 1").select("kmer", (F.col("a") != F.col("b")).alias("branches"))
    span = F.struct("first", "n")
    marks = join_grouped(paths, kmers, "kmer").groupBy("key").agg(
        F.collect_set(F.when(~F.col("branches"), span)).alias("settled"), F.collect_set(F.when(F.col("branches"), span)).alias("branching")
    )
    marks = stored(marks, "repeated-paths")
    windows = spell_windows(keyed.join(marks.where(F.size("branching") > 0).select("key", "branching"), "key"))
    twice = windows.groupBy("window").agg(F.count("*").alias("places")).where("places > 1").select("window")
    found = join_grouped(windows, twice, "window").groupBy("key").agg(F.collect_set("first").alias("found"))
    single = F.transform("found", lambda first: F.struct(first.alias("first"), F.lit(1).cast("bigint").alias("n")))
    none = F.array().cast("array<struct<first: bigint, n: bigint>>")
    both = marks.select("key", "settled").join(found, "key", "left")
    return both.select("key", F.concat("settled", F.coalesce(single, none)).alias("spans")).where(F.size("spans") > 0)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """`doc_id, n_words, n_removed, text` for every document; the words left are joined by one space."""
    keyed = with_key(docs)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                counts, removed, texts = [], [], []
                for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    words = (text or "").encode().split()
                    counts.append(len(words))
                    if spans:
                        gone = np.zeros(len(words) + 1, dtype=np.int64)
                        first, n = np.array([(s["first"], s["n"]) for s in spans]).T
                        np.add.at(gone, first, 1)
                        np.add.at(gone, first + n + WINDOW - 1, -1)
                        words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
                    removed.append(counts[-1] - len(words))
                    texts.append(b" ".join(words).decode())
                arrays = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "text"])

    joined = keyed.join(repeated_spans(keyed), "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of the rest."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
