"""Embedding columns as numpy matrices, and which embeddings can be used at all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str, limit: float = float("inf")) -> Column:
    """Whether a vector has components, all of them numbers of a size below ``limit``; false for null."""
    bad = F.exists(vector, lambda c: F.coalesce(F.isnan(c) | (F.abs(c) >= limit), F.lit(True)))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of an Arrow list column without nulls, by length: their positions and a matrix of doubles."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        same = vectors if len(at) == len(vectors) else vectors.take(pa.array(at))
        yield at, same.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(at), length)
