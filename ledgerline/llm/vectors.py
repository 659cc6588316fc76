"""Vectors as Spark columns and as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: str = "embedding") -> Column:
    """Vectors that have a direction: not null, not zero, without null, NaN or infinite components."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce(F.forall(column, finite) & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow column in double precision; they must have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype("float64")
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def dimensions(vectors: DataFrame) -> int:
    """The length of the vectors, 0 for an empty table."""
    row = vectors.where(usable()).select(F.size("embedding").alias("n")).first()
    return row.n if row else 0
