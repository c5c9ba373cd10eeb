"""Vectors between Spark and numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: str = "embedding") -> Column:
    """Whether a vector has a length above zero and only finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def common_length(vectors: DataFrame, column: str = "embedding") -> int:
    """The commonest number of components (0 without rows; the smaller of two as common)."""
    sizes = vectors.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), "d").first()
    return sizes["d"] if sizes else 0


def matrix(column) -> np.ndarray:
    """A column of equally long lists, Arrow or pandas, as a matrix of doubles."""
    if not len(column):
        return np.zeros((0, 0))
    if hasattr(column, "flatten"):
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.stack([np.asarray(x, np.float64) for x in column])


def unpacked(column) -> np.ndarray:
    """Vectors stored as bytes of 32-bit floats, as a matrix of doubles."""
    return np.frombuffer(b"".join(column), "<f4").reshape(len(column), -1).astype(np.float64)
