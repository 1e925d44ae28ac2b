"""Exact nearest vectors by inner product, found through approximations (a vector-approximation file).

Every vector is approximated by cells: each component is cut to one byte, with
a cell width of its own per vector, so one outlier doesn't coarsen the others.
A cell bounds each component from both sides, which bounds the inner product
with any query. One scan over the small cells therefore rules out almost all
vectors: those whose upper bound lies under the query's k-th best lower bound.
Exact vectors are read only for the others, those with the best bounds first
in rank, and decide the result. Nothing is missed.

The scan meets blocks of queries with lanes of cells. A pair of them is one
unit of work of bounded size; both sides are copied to the pairs they take part
in and stream through, so a task holds one block of queries and one batch of
cells, and no row of the result depends on how the work is split.

Defined results: vectors that are null or empty, or hold a null or non-finite
component, take no part; vectors are compared only with those of their length;
a query with fewer than k partners returns them all; equal scores go by the
smaller id; rows that share an id aren't partners of each other, and one of
them is asked; a score beyond 64 bits is null and comes last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordersight.llm.tables import read_table, stored
from ordersight.llm.vectors import integer_vectors, matrix

K = 5
# Every row whose id this divides is a query.
ONE_QUERY_IN = 50
# Bytes of query vectors in a block, and vectors in a lane.
BLOCK_BYTES = 1 << 25
LANE_VECTORS = 1 << 14
BATCH_BYTES = 1 << 21
# Queries and cells multiplied at a time.
TILE = 1024
# Candidates that a task keeps before it drops those ruled out meanwhile.
HELD = 1 << 20

_BOUNDS = "query_id bigint, vec_id bigint, lower double, upper double"


def to_cells(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector its cell width, and its cells as bytes: width * cell <= component < width * (cell + 1)."""
    reach = np.maximum(x.max(axis=1) // 128, (-1 - x.min(axis=1)) // 128) + 1
    widths = np.maximum(reach, 1)
    return widths, (x // widths[:, None]).astype(np.int8)


class Bounds:
    """Bounds on the inner products of a block of queries with the cells seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.k = ids, k
        positive, negative = np.maximum(queries, 0).sum(axis=1), np.minimum(queries, 0).sum(axis=1)
        # Sums of whole numbers are exact while they fit a number's digits; beyond, rounding widens the bounds.
        largest = 128 * float((positive - negative).max(initial=0))
        self.queries = queries.astype(np.float32 if largest < 1 << 24 else np.float64)
        self.slack = 0.0 if largest < 1 << 52 else largest * queries.shape[1] * 2.0**-51
        self.positive, self.negative = positive, negative
        self.certain = np.full(len(ids), -np.inf)
        self.held: list[tuple[np.ndarray, ...]] = []
        self.n_held = 0

    def scan(self, ids: np.ndarray, widths: np.ndarray, cells: np.ndarray) -> None:
        cells, spare = cells.astype(self.queries.dtype).T, widths - 1.0
        for start in range(0, len(self.ids), TILE):
            part = slice(start, start + TILE)
            inner = (self.queries[part] @ cells).astype(np.float64) * widths
            slack = self.slack * widths
            lower = inner + self.negative[part, None] * spare - slack
            upper = inner + self.positive[part, None] * spare + slack
            own = self.ids[part, None] == ids
            lower[own], upper[own] = -np.inf, -np.inf
            if np.isneginf(self.certain[part]).any() and len(ids) >= self.k:
                best = np.partition(lower, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
                self.certain[part] = np.maximum(self.certain[part], best)
            query, vector = np.nonzero((upper >= self.certain[part, None]) & ~own)
            self.held.append((query + start, ids[vector], lower[query, vector], upper[query, vector]))
            self.n_held += len(query)
            if self.n_held > HELD:
                self._drop_ruled_out()

    def _drop_ruled_out(self) -> None:
        query, vector, lower, upper = (np.concatenate(c) for c in zip(*self.held))
        order = np.lexsort((-lower, query))
        query, vector, lower, upper = (c[order] for c in (query, vector, lower, upper))
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.certain[query[last]] = np.maximum(self.certain[query[last]], lower[last])
        keep = upper >= self.certain[query]
        self.held, self.n_held = [(query[keep], vector[keep], lower[keep], upper[keep])], int(keep.sum())

    def candidates(self) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        self._drop_ruled_out()
        query, vector, lower, upper = self.held[0]
        names = [column.split()[0] for column in _BOUNDS.split(", ")]
        for i in range(0, len(query), 1 << 16):
            part = slice(i, i + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(c[part]) for c in (self.ids[query], vector, lower, upper)], names)


def _pack(vectors: DataFrame, places: int, copies: int, is_cells: bool) -> DataFrame:
    """Vectors as bytes, in batches of one length; each batch has its block or lane, and a copy for every pair that it takes part in."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() * 7919
        for batch in batches:
            lengths = batch.column("x").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                most = max(1, BATCH_BYTES // (8 * length))
                for part in (rows[i : i + most] for i in range(0, len(rows), most)):
                    ids, x = batch.column("vec_id").to_numpy()[part], matrix(batch.column("x").take(pa.array(part)))
                    widths, content = to_cells(x) if is_cells else (np.zeros(0, np.int64), x)
                    place += 1
                    columns = [length, place % places, is_cells, ids.tobytes(), widths.tobytes(), content.tobytes()]
                    types = [pa.int32()] * 2 + [pa.bool_()] + [pa.binary()] * 3
                    yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)], ["length", "place", "is_cells", "ids", "widths", "content"])

    packed = vectors.mapInArrow(pack, "length int, place int, is_cells boolean, ids binary, widths binary, content binary")
    copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    own, other = ("lane", "block") if is_cells else ("block", "lane")
    return packed.withColumnRenamed("place", own).withColumn(other, copy).select("length", "block", "lane", "is_cells", "ids", "widths", "content")


def possible_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """`query_id, vec_id, lower, upper` for all pairs that a scan of the cells can't rule out."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block, waiting = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                here = row["length"], row["block"], row["lane"]
                if here != pair:
                    if block:
                        yield from block.candidates()
                    pair, block, waiting = here, None, []
                ids = np.frombuffer(row["ids"], np.int64)
                if not row["is_cells"]:
                    waiting.append((ids, np.frombuffer(row["content"], np.int64).reshape(len(ids), -1)))
                    continue
                if waiting:
                    block, waiting = Bounds(*(np.concatenate(c) for c in zip(*waiting)), k), []
                if block:
                    block.scan(ids, np.frombuffer(row["widths"], np.int64), np.frombuffer(row["content"], np.int8).reshape(len(ids), -1))
        if block:
            yield from block.candidates()

    n_queries, longest = queries.agg(F.count("*"), F.max(F.size("x"))).first()
    n_vectors = vectors.count()
    blocks = -(-n_queries * 8 * (longest or 1) // BLOCK_BYTES) or 1
    lanes = -(-n_vectors // LANE_VECTORS) or 1
    met = _pack(queries, blocks, lanes, False).unionByName(_pack(vectors, lanes, blocks, True))
    key = ["length", "block", "lane"]
    return met.repartition(*key).sortWithinPartitions(*key, "is_cells").mapInArrow(scan, _BOUNDS)


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """For each row of `queries` the `k` other vectors with the largest inner products: `query_id, rank, vec_id, score`.

    Both tables have columns `vec_id` and `embedding`.
    """
    vectors = stored(integer_vectors(embeddings), "vectors")
    asked = stored(integer_vectors(queries).dropDuplicates(["vec_id"]), "query-vectors")
    by_query = Window.partitionBy("query_id")
    ranked = possible_neighbours(vectors, asked, k).withColumn("place", F.row_number().over(by_query.orderBy(F.desc("lower"))))
    certain = F.max(F.when(F.col("place") == k, F.col("lower"))).over(by_query)
    reached = ranked.withColumn("certain", certain).where("certain IS NULL OR upper >= certain").select("query_id", "vec_id").distinct()

    exact = reached.join(vectors, "vec_id").join(asked.select(F.col("vec_id").alias("query_id"), F.col("x").alias("q")), "query_id")
    exact = exact.where(F.size("x") == F.size("q"))
    product = F.zip_with("x", "q", lambda a, b: F.try_multiply(a, b))
    score = F.aggregate(product, F.lit(0).cast("bigint"), lambda total, p: F.try_add(total, p))
    best = by_query.orderBy(F.desc_nulls_last("score"), "vec_id")
    scored = exact.select("query_id", "vec_id", score.alias("score")).withColumn("rank", F.row_number().over(best))
    return scored.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % ONE_QUERY_IN == 0))
