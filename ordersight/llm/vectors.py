"""Embedding vectors as whole numbers, which are compared and summed exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components are counted in steps of one over this.
STEPS = 256


def integer_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`vec_id, x` for each usable row: every component times `STEPS`, rounded down.

    Rows whose vector is null or empty, or holds a null, NaN or infinite component, are left out.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))
    return df.where((F.size(vector) > 0) & finite).select(F.col(key).alias("vec_id"), x.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists are equally long, as one row per list."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
