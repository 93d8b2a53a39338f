"""Near-duplicate documents by SimHash fingerprints joined on pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwater.llm.components import connected_components
from cropwater.llm.tables import bucket_cells, small_side, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 6
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    Words are separated by ASCII white space, A-Z count as a-z.  A bit is set
    if it is set in over half of the shingles' XXH64 values; repeated shingles
    count each time.  A text shorter than a shingle is one shingle, a text
    without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for start in range(0, total, 1 << 16):
        part = np.fromiter(islice(hashes, 1 << 16), np.uint64, min(1 << 16, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row of ``docs``."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Bit masks, as signed numbers, of every choice of ``blocks - max_bits`` blocks.

    Two fingerprints that differ in at most ``max_bits`` bits differ in as many
    blocks at most, so they agree under one of the masks.
    """
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(block, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(fingerprints: np.ndarray, max_bits: int) -> list[dict[str, int]]:
    """Links of at most ``max_bits`` bits that connect what all such links connect."""
    left, links = fingerprints, []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= max_bits
            links += [{"a": int(at), "b": int(b)} for b in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Link distinct fingerprints that differ in at most ``max_bits`` bits (``a``, ``b``).

    Candidates share a block key; the Hamming distance is checked inside cells
    of bounded size, which return a spanning forest of their links instead of
    every pair.
    """

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def verified(cells: pd.Series) -> pd.Series:
        return pd.Series([near_links(np.unique(np.asarray(c, np.int64)), max_bits) for c in cells])

    keys: list[Column] = [F.col("fingerprint").bitwiseAND(F.lit(m)) for m in block_masks(max_bits, blocks)]
    members = fingerprints.select("fingerprint", F.posexplode(F.array(*keys)).alias("mask", "key"))
    # Dealt out anew, the cells of one large bucket don't stay in the task that split it.
    cells = (bucket_cells(members, ["mask", "key"], F.col("fingerprint")).repartition("mask", "key", "cell_a", "cell_b")
             .groupBy("mask", "key", "cell_a", "cell_b").agg(F.collect_list("fingerprint").alias("cell")))
    return cells.select(F.explode(verified("cell")).alias("link")).select("link.*")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    blocks: int = BLOCKS) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; groups are the connected components.  Returns ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` of the group.  Null and empty texts have fingerprint zero and
    are linked like any other.  Repeated rows are returned as often as given.
    Rows without a ``doc_id`` take part, but never name a group: a group of
    them alone has a null ``component_id``.  An empty table gives an empty one.
    """
    marked = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    first = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(first, max_bits, blocks)).withColumnRenamed("node", "fingerprint")
    groups = first.join(linked, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates.

    Rows that repeat a ``doc_id`` count as one document and one row stays.
    Rows without a ``doc_id`` can't be told apart and all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
    touched = stored(repeated.where("doc_id is not null and (rows > 1 or doc_id <> component_id)")
                     .select(F.col("doc_id").alias("touched_id"), (F.col("doc_id") == F.col("component_id")).alias("stays")),
                     "near-duplicates")
    marked = (docs.select(F.struct("*").alias("doc"))
              .join(small_side(touched, 32), F.col("doc.doc_id") == F.col("touched_id"), "left"))
    kept = marked.where("touched_id is null").select("doc.*")
    if not touched.where("stays").isEmpty():
        order = Window.partitionBy("touched_id").orderBy("doc.text")
        kept = kept.unionByName(marked.where("stays").withColumn("nth_row", F.row_number().over(order))
                                .where("nth_row = 1").select("doc.*"))
    return kept
