"""Whitening of embeddings with an exact covariance from bit planes.

Components are rounded to integers.  A batch of rows is shifted to start at
zero in each dimension and cut into bit planes; a plane packs one bit of one
dimension across 64 rows into a word.  The AND of two planes counts the rows
with both bits, so weighted counts give every cross-product exactly, whatever
the order and size of batches.  Sums stay integers until the covariance is
centred; only then is it divided and decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwater.llm.tables import stored
from cropwater.llm.vectors import matrices, usable

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
# Larger components leave the range in which all steps are exact.
LIMIT = 2.0**34
CHUNK = 1 << 16
EXACT = pa.decimal128(38, 0)


def integers(vectors: np.ndarray, scale: int = SCALE, offset: int = OFFSET) -> np.ndarray:
    return np.floor(scale * vectors).astype(np.int64) + offset


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the columns of ``x`` and of the products of all pairs of columns, as Python integers."""
    rows, dims = x.shape
    low = x.min(axis=0)
    shifted = x - low
    width = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((dims, width, -(-rows // 64) * 8), np.uint8)
    for bit in range(width):
        packed = np.packbits((shifted >> bit & 1).astype(np.uint8).T, axis=1)
        planes[:, bit, : packed.shape[1]] = packed
    words = planes.reshape(dims * width, -1).view(np.uint64)
    both = np.zeros((dims * width, dims * width), np.int64)
    for at, plane in enumerate(words):
        both[at:, at] = both[at, at:] = np.bitwise_count(words[at:] & plane).sum(axis=1, dtype=np.int64)
    weighted = (both.reshape(dims, width, dims, width) @ (1 << np.arange(width, dtype=np.int64))).astype(object)
    products = sum(weighted[:, bit] << bit for bit in range(width))
    sums, low = shifted.sum(axis=0).astype(object), low.astype(object)
    products = products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return sums + rows * low, products


class Whitening(NamedTuple):
    """A fit to ``rows`` integer vectors: their sums, and the eigenvectors (columns) and eigenvalues kept."""

    rows: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> tuple[list[Decimal], np.ndarray]:
        """Each row's squared distance from the mean, times ``rows`` squared, and its whitened components."""
        base = np.array([s // self.rows for s in self.sums], np.int64)
        rest = np.array([s % self.rows for s in self.sums], np.int64)
        near = x - base
        whitened = (near - rest / self.rows) @ (self.vectors / np.sqrt(self.values))
        n = self.rows
        # 64 bits hold these sums for usual embeddings; Python integers hold all others.
        wide = near if np.abs(near).max(initial=0) < 2**20 and n < 2**31 else near.astype(object)
        squares, mixed = (wide * wide).sum(axis=1), (wide * rest.astype(wide.dtype)).sum(axis=1)
        fixed = sum(int(r) ** 2 for r in rest)
        return [Decimal(n * n * int(s) - 2 * n * int(m) + fixed) for s, m in zip(squares, mixed)], whitened


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the column ``vector``; None without rows.

    Each task adds up its batches and returns one table of sums; Spark adds
    these, and what reaches the driver has the size of the covariance.  Only
    vectors of the commonest length count (of the longest, if lengths tie).
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for _, found in matrices(batch["vector"]):
                for start in range(0, len(found), CHUNK):
                    x = integers(found[start : start + CHUNK])
                    total = totals.setdefault(x.shape[1], [0, 0, 0])
                    for k, part in enumerate((len(x), *cross_products(x))):
                        total[k] = total[k] + part
        for dims, (rows, sums, products) in totals.items():
            first, second = np.triu_indices(dims)
            row = np.concatenate([[-1], np.full(dims, -1), first])
            column = np.concatenate([[-1], np.arange(dims), second])
            values = [Decimal(int(v)) for v in (rows, *sums, *products[first, second])]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), dims)), pa.array(row), pa.array(column),
                                              pa.array(values, EXACT)], ["dims", "row", "col", "value"])

    parts = vectors.mapInArrow(scatter, "dims long, row long, col long, value decimal(38, 0)")
    sums = stored(parts.groupBy("dims", "row", "col").agg(F.sum("value").cast("decimal(38, 0)").alias("value")), "covariance")
    largest = sums.where("col = -1").orderBy(F.desc("value"), F.desc("dims")).first()
    if largest is None:
        return None
    dims, n = largest.dims, int(largest.value)
    total, products = [0] * dims, np.zeros((dims, dims), object)
    for entry in sums.where((F.col("dims") == dims) & (F.col("col") >= 0)).toLocalIterator():
        if entry.row < 0:
            total[entry.col] = int(entry.value)
        else:
            products[entry.row, entry.col] = products[entry.col, entry.row] = int(entry.value)
    centred = n * products - np.outer(np.array(total, object), np.array(total, object))
    covariance = (centred / (n * n)).astype(np.float64)
    values, found = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values)[:components] if values[k] > values[-1] * dims * np.finfo(float).eps]
    return Whitening(n, total, found[:, order], values[order], float(np.trace(covariance)))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened principal components of every usable vector.

    ``embeddings`` has ``vec_id`` and ``embedding``; a component c counts as
    floor(1024 c) + 100000.  Returns a row for each vector and component, from
    1 by falling variance: ``vec_id``, ``component``, ``n`` (vectors fitted),
    ``deviation`` (decimal: n squared times the squared distance from the mean,
    exact), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error``, by how much the covariance of what is returned differs
    from the identity.

    Vectors that are null, empty, of another length than most, or hold null,
    non-finite or gigantic (2^34 and more) components are left out.  There are
    as many components as the vectors have directions that vary: none for one
    vector or for copies of one, so no rows.  Repeated rows count one by one.
    An empty table gives an empty one.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector")).where(usable("vector", LIMIT))
    model = fit(vectors.select("vector"), components)
    schema = "vec_id long, deviation decimal(38, 0), whitened array<double>"
    kept = 0 if model is None else len(model.values)
    if not kept:
        scored, error, shares = embeddings.sparkSession.createDataFrame([], schema), 0.0, [0.0]
    else:
        def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                deviation, whitened = model.apply(integers(next(matrices(batch["vector"]))[1]))
                offsets = pa.array(np.arange(0, whitened.size + 1, kept, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(deviation, EXACT), pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))],
                    ["vec_id", "deviation", "whitened"])

        same_length = vectors.where(F.size("vector") == len(model.sums))
        scored = stored(same_length.mapInArrow(transform, schema), "whitened")
        pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
        moments = scored.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
        error = max(abs(m - (i == j)) for m, (i, j) in zip(moments, pairs))
        shares = [float(v) / model.trace for v in model.values]
    return (scored.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows if model else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.array(*map(F.lit, shares))[F.col("at")].alias("explained"),
                    F.lit(error).alias("identity_error")))
