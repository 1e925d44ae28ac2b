"""Benchmark decontamination: finding test questions and answers in documents.

Items and documents are normalised alike: A-Z in lower case, every run of
other ASCII characters than letters and digits one separator. A document word
is hit if it lies in 13 consecutive words of an item (or in a whole shorter
item). Any 13 words hold one of the item's 7-word seeds, which start at every
seventh word. An Aho-Corasick automaton finds all seeds in one scan of a text,
and each find is extended in both directions as far as text and item agree. So
the automaton needs a tenth of the memory that all windows would take. Places
are counted in words and are mapped back to the original text.

The items travel to every task: a benchmark is a set of questions, and doesn't
grow with the corpus. Documents are read once whatever its size; if it has more
than `BLOCK_SEEDS` seeds, several automata scan each batch of texts in turn.

Defined results: a null or wordless document has no words and isn't
contaminated; a null or wordless item has no window; items with equal texts
are all reported; repeated documents each get a row; an empty benchmark leaves
every document clean.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ordersight.llm.tables import read_table, unused_name
from ordersight.llm.words import chunks

WINDOW = 13
# With one seed at every `SEED`th word, each window holds a whole one.
SEED = (WINDOW + 1) // 2
# An automaton takes about 2 kB a seed.
BLOCK_SEEDS = 100_000
# A document is contaminated when at least one word in this many lies inside a window.
ONE_WORD_IN = 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Each byte as it stands in normalised text: separators become spaces, A-Z lower case.
NORMAL = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

# `spans` are the first and last word of each stretch inside windows, counted from 0.
FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("spans", ArrayType(StructType([StructField("first", LongType()), StructField("last", LongType())]))),
    StructField("items", ArrayType(LongType())),
])
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.int64())),
])


def normalised_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def item_blocks(benchmark: DataFrame, limit: int) -> list[list[tuple[int, list[bytes]]]]:
    """The items' words, in blocks of about `limit` seeds."""
    blocks, seeds = [[]], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        if words := normalised_words(text):
            if seeds >= limit:
                blocks.append([])
                seeds = 0
            blocks[-1].append((item, words))
            seeds += len(words) // SEED + 1
    return blocks


def build_automaton(block: list[tuple[int, list[bytes]]]) -> ahocorasick.Automaton:
    """An automaton over the seeds of a block; each knows its length in words and its places: item and first word."""
    places = defaultdict(list)
    for number, (_, words) in enumerate(block):
        if len(words) < WINDOW:
            places[b" ".join(words)].append((number, 0))
        else:
            for first in range(0, len(words) - SEED + 1, SEED):
                places[b" ".join(words[first : first + SEED])].append((number, first))
    automaton = ahocorasick.Automaton()
    for seed, found in places.items():
        automaton.add_word(f" {seed.decode()} ", (seed.count(b" ") + 1, found))
    automaton.make_automaton()
    return automaton


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans of words as one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def agreement(text: list[bytes], item: list[bytes], at: int, place: int) -> tuple[int, int]:
    """The longest stretch of `text` around word `at` that agrees with `item` around word `place`, as first and following word."""
    shift, first, end = at - place, at, at
    while first > max(shift, 0) and text[first - 1] == item[first - 1 - shift]:
        first -= 1
    while end < min(len(text), len(item) + shift) and text[end] == item[end - shift]:
        end += 1
    return first, end


def scan_text(automaton: ahocorasick.Automaton, block: list[tuple[int, list[bytes]]], text: str | None) -> tuple[int, list[tuple[int, int]], set[int]]:
    """Number of words, stretches inside windows, and items found."""
    words = normalised_words(text)
    normal = f" {b' '.join(words).decode()} "
    spans, items, at, seen, reached = [], set(), 0, 0, {}
    for end, (length, places) in automaton.iter(normal) if len(automaton) else ():
        # Words that end up to here; matches come in order of their ends.
        seen, at = seen + normal.count(" ", at, end), end
        for number, place in places:
            item, wanted = block[number]
            # Seeds of one stretch are all at the same distance from their places in the item.
            line = number, seen - length - place
            if reached.get(line, 0) >= seen:
                continue
            first, reached[line] = agreement(words, wanted, seen - length, place)
            if reached[line] - first >= min(WINDOW, len(wanted)):
                spans.append((first, reached[line] - 1))
                items.add(item)
    return len(words), united(spans), items


def scan_documents(docs: DataFrame, benchmark: DataFrame, keep: list[str], name: str, limit: int = BLOCK_SEEDS) -> DataFrame:
    """The columns `keep` of `docs`, and a struct `name` of what was found in `text`."""
    blocks = item_blocks(benchmark, limit)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = build_automaton(blocks[0]) if len(blocks) == 1 else None
        for batch in batches:
            # Several automata are built anew for each batch, so it isn't cut up then.
            for part in chunks(batch) if only is not None else [batch]:
                found = [(0, [], set()) for _ in range(part.num_rows)]
                for block in blocks:
                    automaton = only if only is not None else build_automaton(block)
                    for i, text in enumerate(part.column("text").to_pylist()):
                        n_words, spans, items = scan_text(automaton, block, text)
                        found[i] = n_words, found[i][1] + spans, found[i][2] | items
                rows = [
                    {"n_words": n, "spans": [{"first": a, "last": b} for a, b in united(spans)], "items": list(items)} for n, spans, items in found
                ]
                yield pa.RecordBatch.from_arrays([*map(part.column, keep), pa.array(rows, FOUND_ARROW)], [*keep, name])

    kept = StructType([docs.schema[c] for c in keep])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(scan, StructType([*kept, StructField(name, FOUND)]))


def _hit_words(name: str) -> Column:
    return F.aggregate(f"{name}.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(name: str) -> Column:
    return (_hit_words(name) > 0) & (ONE_WORD_IN * _hit_words(name) >= F.col(f"{name}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    name = unused_name(docs, "found")
    return scan_documents(docs, benchmark, docs.columns, name).where(~is_contaminated(name)).drop(name)


def original_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of words as first and following character of the original text."""
    places = [m.span() for m in WORD.finditer(text)]
    return [(places[first][0], places[last][1]) for first, last in spans]


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    items = F.sort_array(F.transform("found.items", lambda i: i.cast("string")))
    return scan_documents(docs, benchmark, ["doc_id"], "found").select(
        "doc_id", "found.n_words", _hit_words("found").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated("found").alias("contaminated"),
    )
