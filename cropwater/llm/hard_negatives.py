"""Hard negatives for contrastive training: near misses of each anchor and positive.

Scores are inner products of integer vectors, exact in 64 bits.  Anchors go
through the table in blocks of bounded size.  Each task multiplies a block with
its tiles of candidates by Strassen's recursion and keeps the best few in heaps
that merge: tile by tile in the task, then across tasks.  A first pass finds
each anchor's positives, a second one the negatives whose scores fall in the
window that each positive sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwater.llm.tables import stored
from cropwater.llm.vectors import matrices, usable
from cropwater.session import work_path

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# Negatives score between these percentages of the positive's score.
WINDOW = (50, 95)
# Larger components could overflow a 64-bit score.
LIMIT = 2.0**15
# Components of one block of anchors, and rows of an anchor and candidate tile.
BLOCK_VALUES, ANCHOR_TILE, CANDIDATE_TILE = 1 << 21, 1024, 4096
LEAF = 32
NOTHING = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, with seven products of quarters instead of eight."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        # Doubles hold these sums exactly, and multiply faster.
        if inner * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) < 2**53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    product = np.empty((2 * r, 2 * c), np.int64)
    product[:r, :c], product[:r, c:] = p1 + p4 - p5 + p7, p3 + p5
    product[r:, :c], product[r:, c:] = p2 + p4, p1 - p2 + p3 + p6
    return product[:rows, :columns]


class Heaps:
    """The best ``size`` candidates of each of ``count`` lists: highest score first, ties by smaller id."""

    def __init__(self, count: int, size: int):
        self.scores = np.full((count, size), NOTHING)
        self.ids = np.zeros((count, size), np.int64)

    def merge(self, at: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer each list of ``at`` a row of ``scores``; ``ids`` rise along it, NOTHING marks who can't enter."""
        size = self.scores.shape[1]
        lists = np.flatnonzero((scores >= self.scores[at, -1:]).any(axis=1) & (scores.max(axis=1) > NOTHING))
        if not len(lists):
            return
        offered = scores[lists]
        if offered.shape[1] > size:
            # All that reach the size-th best score may tie with it, and the smallest ids of these win.
            least = np.partition(offered, -size, axis=1)[:, -size][:, None]
            above, level = offered > least, offered == least
            take = above | (level & (np.cumsum(level, axis=1) <= size - above.sum(axis=1, keepdims=True)))
            chosen = np.nonzero(take)[1].reshape(len(lists), size)
        else:
            chosen = np.broadcast_to(np.arange(offered.shape[1]), offered.shape)
        lists = lists + at.start
        scores = np.hstack([self.scores[lists], np.take_along_axis(offered, chosen, axis=1)])
        ids = np.hstack([self.ids[lists], ids[chosen]])
        order = np.lexsort((ids, ~scores), axis=1)[:, :size]
        self.scores[lists] = np.take_along_axis(scores, order, axis=1)
        self.ids[lists] = np.take_along_axis(ids, order, axis=1)


class Anchors:
    """A block of anchors as arrays, small enough for every task."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["vec_id"].to_numpy(np.int64)
        self.labels = rows["label"].to_numpy(np.int64)
        self.vectors = np.array(rows["vector"].tolist(), np.int64)


Enter = Callable[[slice, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[slice, np.ndarray]]]


def best_candidates(items: DataFrame, anchors: Anchors, lists: int, size: int, enter: Enter) -> DataFrame:
    """The best ``size`` rows of ``items`` in ``lists`` lists for each anchor: ``list``, ``id``, ``score``, ``rank``.

    ``enter`` gets a tile's anchors (a slice), scores, ids and labels, and gives
    the scores that each group of lists may take, NOTHING for all others.
    """
    shared = items.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        heaps = Heaps(len(block.ids) * lists, size)
        for batch in batches:
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy().astype(np.int64)
            for at, vectors in matrices(batch["vector"]):
                if vectors.shape[1] != block.vectors.shape[1]:
                    continue
                order = np.argsort(ids[at])
                at, candidates = at[order], vectors[order].astype(np.int64)
                for start in range(0, len(at), CANDIDATE_TILE):
                    tile, part = candidates[start : start + CANDIDATE_TILE].T, at[start : start + CANDIDATE_TILE]
                    for first in range(0, len(block.ids), ANCHOR_TILE):
                        rows = slice(first, min(first + ANCHOR_TILE, len(block.ids)))
                        scores = strassen(block.vectors[rows], tile)
                        for entered, allowed in enter(rows, scores, ids[part], labels[part]):
                            heaps.merge(entered, allowed, ids[part])
        found = np.nonzero(heaps.scores > NOTHING)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(heaps.ids[found]), pa.array(heaps.scores[found])],
                                         ["list", "id", "score"])

    order = Window.partitionBy("list").orderBy(F.desc("score"), "id")
    return (items.mapInArrow(search, "list long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size))


def mine_block(items: DataFrame, anchors: Anchors, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """Hard negatives of one block of anchors."""
    count = len(anchors.ids)

    def same_label(rows, scores, ids, labels):
        other = (anchors.labels[rows, None] == labels) & (anchors.ids[rows, None] != ids)
        yield rows, np.where(other, scores, NOTHING)

    found = best_candidates(items, anchors, 1, positives, same_label).toPandas()
    # Lists of negatives lie side by side by the positive's rank.
    positive_ids, positive_scores = (np.full((positives, count), NOTHING) for _ in range(2))
    place = found["rank"].to_numpy(np.int64) - 1, found["list"].to_numpy(np.int64)
    positive_ids[place], positive_scores[place] = found["id"], found["score"]
    known = positive_scores > NOTHING
    # With whole numbers, low * p <= 100 * s <= high * p holds from a rounded-up to a rounded-down bound.
    least = -(-window[0] * np.where(known, positive_scores, 0) // 100)
    most = np.where(known, window[1] * np.where(known, positive_scores, 0) // 100, NOTHING)

    def in_window(rows, scores, ids, labels):
        other = np.where(anchors.labels[rows, None] != labels, scores, NOTHING)
        for rank in range(positives):
            fits = (other >= least[rank, rows, None]) & (other <= most[rank, rows, None])
            yield slice(rank * count + rows.start, rank * count + rows.stop), np.where(fits, other, NOTHING)

    pairs = pd.DataFrame({"list": np.arange(positives * count), "anchor_id": np.tile(anchors.ids, positives),
                          "positive_id": positive_ids.ravel(), "positive_score": positive_scores.ravel()})[known.ravel()]
    mined = best_candidates(items, anchors, positives, negatives, in_window)
    schema = "list long, anchor_id long, positive_id long, positive_score long"
    return (mined.join(F.broadcast(items.sparkSession.createDataFrame(pairs, schema)), "list")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def mine(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW) -> DataFrame:
    """Hard negatives for each anchor and positive.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; a component c
    counts as floor(256 c).  Rows for which ``is_anchor`` holds are compared to
    all others.  An anchor's positives are its ``positives`` best rows of the
    same label.  For each, the best ``negatives`` rows of other labels come back
    whose score lies within ``window`` percent of the positive's, ranked from 1;
    a positive without any has no row.  Ties go to the smaller ``vec_id``.

    Rows whose id, label or vector is null, or whose vector is empty or holds
    null, non-finite or gigantic (2^15 and more) components take no part.
    Vectors of different lengths don't meet.  Rows that share a ``vec_id`` count as one, the
    one with the smallest label and vector.  An empty table gives an empty one.
    """
    spark = embeddings.sparkSession
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding", LIMIT)
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("int"))
    rows = embeddings.where(sound).select("vec_id", F.struct(F.col("label").cast("int").alias("label"), whole.alias("vector")).alias("row"))
    items = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "integer-vectors")
    anchors = stored(items.where(is_anchor).withColumn("length", F.size("vector")), "anchors")
    out = work_path(spark, "llm/hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for length, count in anchors.groupBy("length").count().collect():
        blocks = -(-count * length // BLOCK_VALUES)
        for number in range(blocks):
            block = anchors.where((F.col("length") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number))
            held = block.select("vec_id", "label", "vector").toPandas()
            if len(held):
                mine_block(items, Anchors(held), positives, negatives, window).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)
