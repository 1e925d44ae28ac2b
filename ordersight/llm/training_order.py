"""Token sequences written to storage in the order a training run reads them.

Documents are tokenized, joined end to end within a task and cut into sequences
of one length. Every sequence gets a number without gaps, and a keyed Feistel
network maps the numbers onto places in the training order: a permutation that
needs no shared state and no sort by random keys. The network permutes a power
of four; a place beyond the last sequence is put through it again until it
falls inside (cycle-walking).

Places are grouped into shards. Each shard is one file of records of equal
size, so a run that stopped at any place can go on from there by skipping
whole shards and seeking once. Spark's own writer commits the files, so they
can lie in any store it knows, and a failed task leaves nothing behind.

Tokenized sequences are stored once before they are numbered; a lost executor
costs neither their order nor their numbers.

Defined results: a null or empty text is just an end id; repeated rows are
written each; the last sequence of a task is padded; an empty table gives no
shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.llm.packing import END_ID, LENGTH, TEXT_BYTES, default_vocabulary, word_tokenizer
from ordersight.llm.tables import read_table, stored
from ordersight.llm.words import chunks, mix
from ordersight.session import fresh_folder

PAD_ID = 0
KEY = 20_240_917
SHARD_SEQUENCES = 4096
ROUNDS = 6

SEQUENCES = "task bigint, number bigint, doc_ids array<bigint>, n_tokens bigint, ids_crc32 bigint, ids binary"


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The place of each number below n in a permutation of 0 to n - 1 chosen by the key."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)) * np.uint64(ROUNDS + 1))
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """Sequences of `length` 16-bit ids, compressed, with the ids of the documents in each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pack = word_tokenizer(vocabulary), zstandard.ZstdCompressor(3).compress
        if len(tokenizer.ends) > 1 << 16:
            raise ValueError(f"{vocabulary} has ids beyond 16 bits")
        task, number, rest = TaskContext.get().partitionId(), 0, np.zeros(0, "<u2")
        held: list[tuple[int | None, int]] = []  # documents in `rest` and the place after each

        def take(tokens: np.ndarray) -> tuple:
            nonlocal number, held
            ids = [doc for doc, _ in held]
            last = held[-1] if held[-1][1] > length else None
            held = [(last[0], last[1] - length)] if last else []
            record = np.full(length, PAD_ID, "<u2")
            record[: len(tokens)] = tokens
            number += 1
            return task, number - 1, ids, len(tokens), zlib.crc32(record.tobytes()), pack(record.tobytes())

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary()]
            names = [f.split()[0] for f in SEQUENCES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for part in chunks(batch, size=TEXT_BYTES):
                rows, (ids, edges) = [], tokenizer.encode(part.column("text"))
                for doc, first, last in zip(part.column("doc_id").to_pylist(), edges, edges[1:]):
                    rest = np.concatenate([rest, ids[first:last].astype("<u2"), np.array([END_ID], "<u2")])
                    held.append((doc, len(rest)))
                    whole = len(rest) // length * length
                    rows += [take(rest[i : i + length]) for i in range(0, whole, length)]
                    rest = rest[whole:]
                if rows:
                    yield batch_of(rows)
        if len(rest):
            yield batch_of([take(rest)])

    return docs.select("doc_id", "text").mapInArrow(cut, SEQUENCES)


def in_training_order(sequences: DataFrame, key: int = KEY, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Adds `slot`, the place in the training order, with its `shard` and `record` there.

    Only one row per task is numbered in one go.
    """
    counts = sequences.groupBy("task").agg(F.count("*").alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select("task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "sequence-starts")
    n = starts.agg(F.sum("n")).first()[0] or 0

    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, key))

    placed = sequences.join(starts.drop("n"), "task").withColumn("slot", place(F.col("start") + F.col("number"))).drop("start")
    return placed.withColumn("shard", F.expr(f"slot div {per_shard}")).withColumn("record", F.col("slot") % per_shard)


def write_shards(placed: DataFrame, folder: str) -> None:
    """One file per shard: its records in order, each the sequence's 16-bit ids and a newline."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(map(unpacked, batch.column("ids").to_pylist()), pa.binary())], ["shard", "ids"])

    ranged = placed.select("shard", "slot", "ids").repartitionByRange("shard").sortWithinPartitions("shard", "slot")
    records = ranged.select("shard", "ids").mapInArrow(unpack, "shard bigint, ids binary")
    records.select("shard", F.col("ids").cast("string").alias("value")).write.partitionBy("shard").text(folder)


def read_shards(spark: SparkSession, folder: str, first_slot: int = 0, length: int = LENGTH, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """`slot, ids` from a place in the training order on; earlier shards aren't opened."""
    stride = 2 * length + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content").to_pylist()):
                skip = max(0, first_slot - shard * per_shard)
                records = [np.frombuffer(content, "<u2", length, i).astype("i4") for i in range(skip * stride, len(content), stride)]
                slots = range(shard * per_shard + skip, shard * per_shard + skip + len(records))
                yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(records, pa.list_(pa.int32()))], ["slot", "ids"])

    files = spark.read.format("binaryFile").load(folder).where(F.col("shard") >= first_slot // per_shard)
    return files.select(F.col("shard").cast("bigint"), "content").mapInArrow(read, "slot bigint, ids array<int>")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token shards in training order; returns where each sequence went."""
    sequences = stored(token_sequences(read_table(spark, folder, "documents"), default_vocabulary()), "token-sequences")
    placed = in_training_order(sequences)
    write_shards(placed, fresh_folder(spark, "training-shards"))
    return placed.select("slot", "shard", "record", "doc_ids", "n_tokens", "ids_crc32")
