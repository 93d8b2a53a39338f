"""Near-duplicate embeddings by randomly rotated binary codes.

Each vector is rotated at random several times and only the signs are kept: one
bit a dimension and rotation, about 40 bytes in all.  A code and its stored
correction factor give back the vector plus an error that is zero on average
and at a right angle to the vector.  Codes of different rotations have
independent errors, so the inner product of two vectors, estimated from one
rotation of each, is unbiased and its spread is known.  Pairs whose confidence
bound stays below the wanted cosine are settled by their codes alone; only the
vectors of the other pairs are fetched and compared exactly.

Vectors meet in buckets: runs of code bits are keys, as many as it takes for a
pair at the wanted cosine to share one with probability ``recall``.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwater.llm.components import connected_components
from cropwater.llm.tables import small_side, stored
from cropwater.llm.vectors import matrices, usable

MIN_COSINE = 0.98
RECALL = 0.999
# Standard errors between an estimate and the bound that settles a pair.
CONFIDENCE = 5.0
# Vectors of one bucket compared in one piece, and those of all labels that share a key on average.
BLOCK, BUCKET = 1000, 2048
CODED = "vec_id long, label int, high long, low long, keys array<long>, code binary"
CELL = ["label", "key", "block_a", "block_b"]


class Plan(NamedTuple):
    """How codes are made and cut into keys: ``bands`` keys of ``width`` bits, at least ``rotations`` rotations."""

    cosine: float
    bands: int
    width: int
    rotations: int = 3

    def turns(self, dims: int) -> int:
        return max(self.rotations, math.ceil(self.bands * self.width / dims))


def plan_for(rows: int, cosine: float = MIN_COSINE, recall: float = RECALL) -> Plan:
    """Keys long enough for buckets of bounded size on average, and enough of them for the recall.

    A random rotation gives two vectors at an angle different signs in a
    dimension with probability angle / pi.
    """
    width = min(40, max(0, math.ceil(math.log2(max(rows, 1) / BUCKET))))
    agree = (1 - math.acos(cosine) / math.pi) ** width
    return Plan(cosine, 1 if agree > recall else math.ceil(math.log(1 - recall) / math.log(1 - agree)), width)


@lru_cache(maxsize=8)
def rotation_matrices(dims: int, count: int) -> np.ndarray:
    """``count`` random rotations, always the same ones."""
    random = np.random.default_rng(dims)
    return np.stack([np.linalg.qr(random.standard_normal((dims, dims)))[0] for _ in range(count)])


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(vectors: np.ndarray, plan: Plan) -> tuple[np.ndarray, np.ndarray]:
    """Keys (a column a band) and codes (bytes: sign bits, then a correction factor for each rotation)."""
    count, dims = vectors.shape
    turns = plan.turns(dims)
    rotated = np.einsum("nd,rde->nre", unit(vectors), rotation_matrices(dims, turns), optimize=True)
    signs = (rotated > 0).reshape(count, -1)
    factors = np.abs(rotated).sum(axis=2) / math.sqrt(dims)
    bits = signs[:, : plan.bands * plan.width].reshape(count, plan.bands, plan.width)
    keys = bits @ (1 << np.arange(plan.width, dtype=np.int64)) + (np.arange(plan.bands) + (dims << 8) << 40)
    codes = np.hstack([np.packbits(signs, axis=1), np.ascontiguousarray(factors, np.float32).view(np.uint8)])
    return keys.astype(np.int64), codes


def estimates(codes: np.ndarray, dims: int, turns: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased inner products of all pairs of codes, and the standard error of each if its true value is ``cosine``."""
    packed = -(-turns * dims // 8)
    signs = np.unpackbits(codes[:, :packed], axis=1, count=turns * dims).reshape(-1, turns, dims).astype(np.float32)
    factors = np.ascontiguousarray(codes[:, packed:]).view(np.float32)
    decoded = np.einsum("nrd,red->rne", (2 * signs - 1) / (math.sqrt(dims) * factors[:, :, None]),
                        rotation_matrices(dims, turns).astype(np.float32), optimize=True)
    total = decoded.sum(axis=0)
    # Only codes of different rotations have independent errors.
    products = (total @ total.T - sum(d @ d.T for d in decoded)) / (turns * (turns - 1))
    spread = np.maximum(1 / factors.astype(np.float64) ** 2 - 1, 0).mean(axis=1)
    either, both = spread[:, None] + spread, spread[:, None] * spread
    variance = ((1 - cosine**2) * either / turns + 2 * both / (turns * (turns - 1))) / max(dims - 1, 1)
    return products, np.sqrt(variance)


def open_pairs(cell: pa.Table, plan: Plan) -> np.ndarray:
    """Pairs of a cell, as a matrix, that codes can't settle and that no other cell compares."""
    key = cell["key"][0].as_py()
    dims, band = key >> 48, key >> 40 & 255
    codes = np.frombuffer(b"".join(cell["code"].to_pylist()), np.uint8).reshape(len(cell), -1)
    turns = plan.turns(dims)
    products, error = estimates(codes, dims, turns, plan.cosine)
    pairs = products + CONFIDENCE * error >= plan.cosine
    np.fill_diagonal(pairs, False)
    if cell["block_a"][0] != cell["block_b"][0]:
        block = cell["block"].to_numpy()
        pairs &= block[:, None] != block
    if pairs.any() and band:
        # A pair counts in the first band whose key it shares.
        bits = np.unpackbits(codes, axis=1, count=band * plan.width).reshape(len(cell), band, plan.width)
        for earlier in np.moveaxis(bits @ (1 << np.arange(plan.width, dtype=np.int64)), 1, 0):
            pairs &= earlier[:, None] != earlier
    return pairs


def cells_of(coded: DataFrame) -> DataFrame:
    """Every vector in each cell where it has to be compared.

    A bucket of up to ``BLOCK`` vectors is one cell.  A larger one is dealt into
    blocks, and each pair of blocks is a cell, spread over tasks by its own key.
    """
    members = coded.select("node", "label", "code", F.explode("keys").alias("key"))
    large = stored(members.groupBy("label", "key").count().where(F.col("count") > BLOCK)
                   .select("label", "key", F.ceil(F.col("count") / BLOCK).alias("blocks")), "large-buckets")
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    return (members.join(small_side(large, 40), ["label", "key"], "left")
            .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1)))
            .select("node", "label", "key", F.least("block", "other").alias("block_a"),
                    F.greatest("block", "other").alias("block_b"), "block", "code")
            .repartition(*CELL))


def vector_links(rows: DataFrame, coded: DataFrame, plan: Plan) -> DataFrame:
    """Links of ``coded`` vectors (one row for each different vector: ``node``, ``copies``, ...).

    Returns ``a``, ``b`` and ``links``: the rows that ``a`` is linked to in one
    cell, and one of the vectors that links connect it with there, so that all
    ``a`` and ``b`` connect what all links connect.
    """

    def unsettled(cell: pa.Table) -> pa.Table:
        return cell.filter(pa.array(open_pairs(cell, plan).any(axis=1)))

    def compared(cell: pa.Table) -> pa.Table:
        (_, vectors), = matrices(cell["vector"].combine_chunks())
        vectors = unit(vectors)
        linked = open_pairs(cell.drop_columns("vector"), plan) & (vectors @ vectors.T >= plan.cosine)
        node, links = cell["node"].to_numpy(), linked @ cell["copies"].to_numpy()
        root, left = np.arange(len(node)), links > 0
        while left.any():
            first = int(left.argmax())
            reached = front = np.arange(len(node)) == first
            while front.any():
                front = linked[front].any(axis=0) & ~reached
                reached = reached | front
            root[reached] = first
            left &= ~reached
        kept = links > 0
        return pa.table({"a": node[kept], "b": node[root[kept]], "links": links[kept]})

    cells = cells_of(coded)
    close = stored(cells.groupBy(*CELL).applyInArrow(unsettled, cells.schema), "unsettled-vectors")
    wanted = stored(close.select("node").distinct().join(coded, "node").select("node", "copies", "first_id", "high", "low"),
                    "wanted-vectors")
    found = (rows.join(small_side(wanted, 64).withColumnRenamed("first_id", "vec_id"), ["vec_id", "high", "low"])
             .groupBy("node").agg(F.first("copies").alias("copies"), F.first("vector").alias("vector")))
    return (close.join(found, "node").repartition(*CELL).groupBy(*CELL)
            .applyInArrow(compared, "a long, b long, links long"))


def near_duplicates(embeddings: DataFrame, cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Every vector's links to vectors with the same label and a cosine of at least ``cosine``.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``.  Returns
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest ``vec_id`` that links lead to, its own included) and ``kept`` (the
    row is the one that names its component).  A pair right at ``cosine`` is
    found with probability ``recall``, closer ones more surely, copies always;
    no link is below ``cosine``.  Rows whose id, label or vector is null, or
    whose vector is empty, zero or holds null or non-finite components, link
    with nothing, and so do vectors of different lengths.  Repeated rows count
    one by one.  An empty table gives an empty one.
    """
    plan = plan_for(embeddings.count(), cosine, recall)
    rows = embeddings.select("vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").alias("vector"))
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vector")
             & F.exists("vector", lambda c: c != 0))
    # 128 bits stand for a label and vector, so that copies meet without carrying their vectors along.
    rows = rows.where(sound).select("vec_id", "label", "vector", F.xxhash64("label", "vector").alias("high"),
                                    F.xxhash64("vector", "label", F.lit(1)).alias("low"))

    def coded_batches(batches):
        for batch in batches:
            for at, vectors in matrices(batch["vector"]):
                keys, codes = encode(vectors, plan)
                same = batch.take(pa.array(at))
                offsets = pa.array(np.arange(0, keys.size + 1, plan.bands, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [same["vec_id"], same["label"], same["high"], same["low"],
                     pa.ListArray.from_arrays(offsets, pa.array(keys.ravel())),
                     pa.array([c.tobytes() for c in codes], pa.binary())],
                    ["vec_id", "label", "high", "low", "keys", "code"])

    marked = stored(rows.mapInArrow(coded_batches, CODED), "vector-codes")
    coded = stored(marked.groupBy("high", "low").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("keys").alias("keys"), F.first("code").alias("code"))
        .withColumn("node", F.monotonically_increasing_id()), "different-vectors")
    links = stored(vector_links(rows, coded, plan), "vector-links")
    classes = connected_components(links.select("a", "b"))
    linked = (coded.select("node", "high", "low", "first_id", "copies")
              .join(links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node"), "node", "left")
              .where("copies > 1 or links > 0").join(classes, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = stored(linked.join(names, "component").select(
        "high", "low", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"), "linked-vectors")
    of_rows = marked.select("vec_id", "high", "low").join(small_side(result, 48), ["high", "low"], "left")
    alone = embeddings.select("vec_id", "label", F.col("embedding").alias("vector")).where(~sound).select("vec_id")
    return of_rows.select("vec_id", "n_links", "component_id").unionByName(
        alone, allowMissingColumns=True).select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"))
