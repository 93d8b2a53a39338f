"""Near-duplicate lines across documents: MinHash bands, exact Jaccard check, one line kept per component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwater.llm.components import connected_components
from cropwater.llm.qgrams import code_points, grouped, pieces, qgram_hashes
from cropwater.llm.tables import bucket_cells, small_side, stored

SHINGLE_CHARS = 8
SIMILARITY = 0.8
# Nine bands of four minima find 99 % of the pairs at a similarity of 0.8 and nearly all above 0.85.
BANDS, BAND_ROWS = 9, 4
# Fewer shingles than this can't reach the similarity without being equal.
MIN_SHINGLES = 4
MULTIPLIERS = np.random.default_rng(7).integers(0, 2**31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
BAND_MIX = np.random.default_rng(8).integers(0, 2**62, (BANDS, BAND_ROWS + 1), np.uint64) * np.uint64(2) + np.uint64(1)

LINES = "doc_id long, position int, line_id long, repeated boolean, bands array<long>"


def normal(line: str) -> str:
    """What lines are compared by: lower case without surrounding white space."""
    return line.strip().lower()


def band_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which lines have enough shingles, and their band keys (one row each).

    A long line is hashed in pieces; the minima of its pieces are its own.
    """
    minima, owners = [np.empty((0, len(MULTIPLIERS)), np.uint32)], [np.empty(0, np.int64)]
    long_enough = (i for i, line in enumerate(lines) if len(line) >= SHINGLE_CHARS + MIN_SHINGLES - 1)
    numbers = list(long_enough)
    for group in grouped(pieces((lines[i] for i in numbers), SHINGLE_CHARS - 1)):
        lengths = np.array([len(piece) for _, _, piece in group])
        hashes = qgram_hashes(code_points("".join(piece for _, _, piece in group)), SHINGLE_CHARS)
        # Shingles that reach into the next piece don't count.
        within = np.ones(lengths.sum(), bool)
        ends = np.cumsum(lengths)
        for back in range(1, SHINGLE_CHARS):
            within[ends - back] = False
        hashes = (hashes[within[: len(hashes)]] >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate([[0], np.cumsum(lengths - SHINGLE_CHARS + 1)[:-1]])
        minima.append(np.stack([np.minimum.reduceat(hashes * m, starts) for m in MULTIPLIERS], axis=1))
        owners.append(np.array([number for number, _, _ in group]))
    mins, owner = np.concatenate(minima), np.concatenate(owners)
    if not len(owner):
        return np.empty(0, np.int64), np.empty((0, BANDS), np.int64)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    bands = np.minimum.reduceat(mins, first).reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    keys = (bands * BAND_MIX[:, :BAND_ROWS]).sum(axis=2, dtype=np.uint64) + BAND_MIX[:, BAND_ROWS]
    keys ^= keys >> np.uint64(31)
    return np.array(numbers, np.int64), (keys * BAND_MIX[0, 0]).view(np.int64)


def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with a word of every document, by its hash and band keys, without its text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            ids, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
            docs, positions, hashes, repeated, fresh = [], [], [], [], {}
            for doc_id, text in zip(ids, texts):
                seen = set()
                for position, line in enumerate((text or "").split("\n")):
                    if line := normal(line):
                        line_id = xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass"))
                        docs.append(doc_id)
                        positions.append(position)
                        hashes.append(line_id)
                        repeated.append(line_id in seen)
                        seen.add(line_id)
                        # Copies within the batch need their bands once.
                        fresh.setdefault(line_id, (len(docs) - 1, line))
            rows = np.array([row for row, _ in fresh.values()], np.int64)
            numbers, keys = band_keys([line for _, line in fresh.values()])
            counts = np.zeros(len(docs) + 1, np.int32)
            counts[rows[numbers] + 1] = BANDS
            yield pa.RecordBatch.from_arrays([
                pa.array(docs, pa.int64()), pa.array(positions, pa.int32()),
                pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(repeated, pa.bool_()),
                pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), pa.array(keys.ravel())),
            ], names=["doc_id", "position", "line_id", "repeated", "bands"])


def similar_lines(cell: list[dict]) -> list[dict[str, int]]:
    """Links between the lines of a cell that connect what all pairs of enough Jaccard similarity connect."""
    shingles = {}
    for row in cell:
        # 64-bit hashes stand for the shingles: sets of numbers are compared faster than sets of strings.
        shingles[row["line_id"]] = set(qgram_hashes(code_points(normal(row["line"] or "")), SHINGLE_CHARS).tolist())
    left, links = list(shingles), []
    while left:
        reached = [left.pop()]
        while reached and left:
            at = reached.pop()
            own, near, far = shingles[at], [], []
            for other in left:
                theirs = shingles[other]
                alike = min(len(own), len(theirs)) >= SIMILARITY * max(len(own), len(theirs), 1) and (
                    (shared := len(own & theirs)) >= SIMILARITY * (len(own) + len(theirs) - shared))
                (near if alike else far).append(other)
            links += [{"a": at, "b": other} for other in near]
            reached += near
            left = far
    return links


def line_links(docs: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Link different lines of enough similarity (``a``, ``b``: line ids)."""

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def verified(cells: pd.Series) -> pd.Series:
        return pd.Series([similar_lines(list(c)) for c in cells])

    banded = lines.select("line_id", F.explode("bands").alias("key"))
    shared = stored(banded.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"))
                    .where("low < high").select("key"), "shared-bands")
    members = stored(banded.join(small_side(shared, 24), "key").distinct(), "band-members")
    # Near copies share most of their bands; buckets with the same members are checked once.
    alike = (members.groupBy("key").agg(F.count("*").alias("n"), F.min("line_id").alias("low"),
                                        F.max("line_id").alias("high"), F.bit_xor("line_id").alias("mix"))
             .groupBy("n", "low", "high", "mix").agg(F.min("key").alias("key")).select("key"))
    cells = stored(bucket_cells(members.join(alike, "key"), ["key"], F.col("line_id"), 200), "band-cells")
    wanted = stored(firsts.join(cells.select("line_id").distinct(), "line_id").groupBy("first_doc")
                    .agg(F.collect_list(F.struct("line_id", "first_position")).alias("wanted")), "wanted-lines")
    texts = (docs.join(small_side(wanted, 32 + 24 * F.size("wanted")), F.col("doc_id") == F.col("first_doc"))
             .select(F.split("text", "\n").alias("lines"), "wanted")
             .select(F.explode(F.transform("wanted", lambda w: F.struct(
                 w["line_id"].alias("line_id"), F.get("lines", w["first_position"]).alias("line")))).alias("w"))
             .select("w.*"))
    return (cells.join(texts, "line_id").groupBy("key", "cell_a", "cell_b")
            .agg(F.collect_list(F.struct("line_id", "line")).alias("cell"))
            .select(F.explode(verified("cell")).alias("link")).select("link.*"))


def duplicate_lines(docs: DataFrame) -> DataFrame:
    """Positions (from 0) of the lines of each document that repeat an earlier line.

    Lines are equal by their normal form, or near duplicates by a Jaccard
    similarity of at least 0.8 between their sets of eight-character shingles.
    Each component of such links keeps one line: the first one of the document
    with the smallest ``doc_id``.  Returns ``doc_id`` and ``dropped`` (array);
    documents that lose nothing have no row.  Lines without a word are never
    duplicates.  Rows without a ``doc_id`` are left out, and rows that share
    one count as the same document.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    lines = stored(docs.mapInArrow(read_lines, LINES), "lines")
    # Equal lines come together by their hash: 64 bits, so that two different lines of a billion rarely meet.
    firsts = stored(lines.where("not repeated").groupBy("line_id").agg(
        F.min("doc_id").alias("first_doc"), F.min_by("position", "doc_id").alias("first_position"),
        F.count("*").alias("copies")), "first-lines")
    classes = connected_components(line_links(docs, lines, firsts)).withColumnRenamed("node", "line_id")
    linked = firsts.join(classes, "line_id")
    keepers = linked.groupBy("component").agg(F.min(F.struct("first_doc", "first_position")).alias("keeper"))
    keep = (linked.join(keepers, "component").select("line_id", "keeper.*")
            .unionByName(firsts.where("copies > 1").join(classes, "line_id", "left_anti")
                         .select("line_id", "first_doc", "first_position")))
    copies = (lines.where("not repeated").join(keep, "line_id")
              .where("doc_id <> first_doc or position <> first_position").select("doc_id", "position"))
    return (copies.unionByName(lines.where("repeated").select("doc_id", "position"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("position")).alias("dropped")))


def without_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``doc``, with ``clean_text``, ``n_lines`` and ``n_dropped`` lines.

    A null text stays null.  See ``duplicate_lines`` for what is dropped.
    """
    dropped = stored(duplicate_lines(docs), "dropped-lines").select(F.col("doc_id").alias("dropped_id"), "dropped")
    marked = docs.select(F.struct("*").alias("doc")).join(
        small_side(dropped, 48 + 4 * F.size("dropped")), F.col("doc.doc_id") == F.col("dropped_id"), "left")
    lines = F.split("doc.text", "\n")
    staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    kept = F.array_join(F.transform(staying, lambda at: F.get(lines, at)), "\n")
    return marked.select("doc", F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(kept).alias("clean_text"),
                         F.size(F.coalesce(lines, F.array())).alias("n_lines"),
                         F.size(F.coalesce("dropped", F.array().cast("array<int>"))).alias("n_dropped"))


def drop_duplicate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without duplicate lines; documents that lose their last word with them go."""
    cleaned = without_duplicate_lines(docs).where(r"n_dropped = 0 or clean_text rlike '\\S'")
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return cleaned.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
