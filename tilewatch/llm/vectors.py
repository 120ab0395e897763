"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for an array without null, infinite or not-a-number components; false for null."""
    # A difference with itself is not a number for infinite components, and for those only.
    return F.col(vector).isNotNull() & F.coalesce(F.forall(vector, lambda x: F.coalesce(x - x == 0, F.lit(False))), F.lit(False))


def longest(vectors: DataFrame, vector: str) -> int:
    """Number of components of the longest vector, 0 without rows."""
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row for each list; components that a list lacks are 0."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out
