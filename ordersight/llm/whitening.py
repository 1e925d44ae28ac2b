"""Whitening of embeddings: uncorrelated components of equal variance.

Components are the leading eigenvectors of the vectors' covariance, found by
contour integration (``llm.eigen``). Repeated vectors would pull components
towards themselves, so the covariance counts each distinct vector once.

Spark makes the passes over the data: distinct vectors, their sums, the
products of what is left after taking off the mean, and the projection of
every row. Only sums reach the driver, at most one number per pair of
dimensions.

Defined results: rows whose vector is null or empty, or holds a null or
non-finite component, are left out, and so are vectors of another length than
most (the longer if equally many); repeated rows are returned each; where the
vectors span fewer dimensions than components are asked for, only those are
returned; an empty table, or one with a single distinct vector, gives no rows;
a deviation beyond 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.eigen import largest_eigenpairs
from ordersight.llm.tables import read_table, stored
from ordersight.llm.vectors import integer_vectors, matrix

COMPONENTS = 4
WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
_LONGEST = float(1 << 62)


def add_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of a table of numbers that `measure` takes from a block of them.

    Each task adds up its own blocks; the lines of their tables are then added in as many tasks as there are lines.
    """
    arrow = pa.list_(pa.int64() if kind == "bigint" else pa.float64())

    def lines(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), arrow)], ["line", "amounts"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                measured = measure(matrix(batch.column("x")))
                total = measured if total is None else total + measured
        yield from lines({} if total is None else dict(enumerate(total)))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, amounts in zip(batch.column("line").to_pylist(), matrix(batch.column("amounts"))):
                totals[line] = totals[line] + amounts if line in totals else amounts
        yield from lines(totals)

    schema = f"line int, amounts array<{kind}>"
    rows = vectors.select("x").mapInArrow(partial, schema).repartition("line").mapInArrow(whole, schema).collect()
    return np.array([row.amounts for row in sorted(rows, key=lambda row: row.line)])


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each row the sum over its dimensions of (n * x - sum) squared, exactly."""
    if len(x) and ((n * np.abs(x.astype(float)) + np.abs(sums.astype(float))) ** 2).sum(axis=1).max() > _LONGEST:
        whole = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
        return [v if v < 1 << 63 else None for v in whole]
    return ((n * x - sums) ** 2).sum(axis=1).tolist()


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: its whitened value, and what is known about the component and the vector.

    `n` is the number of distinct vectors, `explained` the component's share of all variance. `identity_error` is how far
    the whitened values' covariance, measured once more over the distinct vectors, is from the identity.
    """
    spark = embeddings.sparkSession
    vectors = integer_vectors(embeddings)
    lengths = vectors.groupBy(F.size("x").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    if lengths is None:
        return spark.createDataFrame([], WHITENED)
    vectors = vectors.where(F.size("x") == lengths.d)
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")

    counted = add_up(distinct, lambda x: np.append(len(x), x.sum(axis=0))[None], "bigint")[0]
    n, sums = int(counted[0]), counted[1:]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = add_up(distinct, products, "double") / n
    values, directions = largest_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return spark.createDataFrame([], WHITENED)
    scaled = directions / np.sqrt(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        whitened = (x - mean) @ scaled
        return whitened.T @ whitened

    error = float(np.abs(add_up(distinct, whitened_products, "double") / n - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"))
            row = np.repeat(np.arange(len(x)), k)
            whole = len(x) * k
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(whole, n)), pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(row)),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(whole, error)),
            ], [column.split()[0] for column in WHITENED.split(", ")])

    return vectors.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(read_table(spark, folder, "embeddings"))
