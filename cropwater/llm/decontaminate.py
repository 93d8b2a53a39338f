"""Benchmark passages inside documents, found by the q-gram lemma and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropwater.llm.qgrams import code_points, grouped, pieces, qgram_hashes

Q = 8
# Edits allowed for each character of a passage.
EDIT_RATE = 0.1
# Passages are searched in blocks of about so many characters, each a scan of the documents.
BLOCK_CHARS = 4_000_000
TABLE_BITS = 22
# Pairs aligned in one matrix.
ALIGNED_PAIRS = 1024
MATCH = "array<struct<item_id: long, start: int, end: int, edits: int>>"


def plain(text: str | None) -> str:
    """Lower case and every white-space character as a space, each character in its place."""
    lowered = (text or "").lower()
    if len(lowered) != len(text or ""):
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for space in "\n\t\r\v\f\xa0":
        lowered = lowered.replace(space, " ")
    return lowered


def align(passages: list[np.ndarray], texts: list[np.ndarray], limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between each passage and any stretch of its text, and where that stretch ends.

    Only the diagonals on which a stretch with up to ``limits`` edits can start
    are computed, character by character, for all pairs in one matrix; a stretch
    that lost characters at its start needs as many before it.  Pairs
    leave it once all their diagonals need more edits, which they report then.
    """
    lengths, sizes = (np.array([len(x) for x in side]) for side in (passages, texts))
    width = int(np.maximum(1, sizes - lengths + 1 + np.minimum(limits, lengths)).max())
    letters = np.zeros((len(passages), int(lengths.max())), np.uint32)
    padded = np.full((len(texts), max(int(sizes.max()), width + letters.shape[1])), 0xFFFFFFFF, np.uint32)
    for row, (passage, text) in enumerate(zip(passages, texts)):
        letters[row, : len(passage)], padded[row, : len(text)] = passage, text
    edits, ends = np.zeros(len(passages), np.int64), np.zeros(len(passages), np.int64)
    steps, costs, left = np.arange(width, dtype=np.int32), np.zeros((len(passages), width), np.int32), np.arange(len(passages))
    for i in range(letters.shape[1] + 1):
        done = lengths[left] == i
        if i % 8 == 0 or done.any():
            done |= costs.min(axis=1) > limits[left]
            best = costs[done].argmin(axis=1)
            edits[left[done]] = costs[done, best]
            ends[left[done]] = np.minimum(sizes[left[done]], lengths[left[done]] + best)
            costs, letters, padded, left = costs[~done], letters[~done], padded[~done], left[~done]
            if not len(left):
                break
        moved = costs + (padded[:, i : i + width] != letters[:, i : i + 1])
        moved[:, :-1] = np.minimum(moved[:, :-1], costs[:, 1:] + 1)
        costs = np.minimum.accumulate(moved - steps, axis=1) + steps
    return edits, ends


class PassageIndex:
    """The q-grams of a block of passages, sorted by hash."""

    def __init__(self, items: list[tuple[int, str]], q: int, edit_rate: float):
        self.q = q
        self.items = [(item_id, p) for item_id, text in items if len(p := plain(text).strip()) >= q]
        self.length = np.array([len(p) for _, p in self.items], np.int64)
        # An edit breaks q q-grams at most; with more edits a match could share none.
        self.budget = np.minimum((self.length * edit_rate).astype(np.int64), (self.length - q) // q)
        self.needed = self.length - q + 1 - q * self.budget
        self.codes = [code_points(p) for _, p in self.items]
        grams = [qgram_hashes(codes, q) for codes in self.codes]
        hashes = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(self.items)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.present = np.zeros(1 << TABLE_BITS, bool)
        self.present[hashes >> np.uint64(64 - TABLE_BITS)] = True
        self.overlap = int((self.length + 5 * self.budget + 2).max(initial=0))

    def candidates(self, text: str) -> list[tuple[int, int]]:
        """Items and first diagonals of the bands that share enough q-grams with an item, best bands first.

        A match's q-grams lie on neighbouring diagonals, at most the edit budget
        apart, so one of two half-overlapping series of bands holds them all.
        """
        hashes = qgram_hashes(code_points(text), self.q)
        at = np.flatnonzero(self.present[hashes >> np.uint64(64 - TABLE_BITS)])
        low = np.searchsorted(self.hashes, hashes[at])
        count = np.searchsorted(self.hashes, hashes[at], "right") - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.item[entry]
        step = self.budget[item] + 1
        band = (np.repeat(at, count) - self.offset[entry] + self.length[item] + step) // step
        keys, shared = np.unique(np.concatenate([(item << 40) + band, (item << 40) + band - 1]), return_counts=True)
        item, band = keys >> 40, keys & ((1 << 40) - 1)
        enough = shared >= self.needed[item]
        first = (band - 1) * (self.budget[item] + 1) - self.length[item]
        best = np.argsort(-shared[enough], kind="stable")
        return list(zip(item[enough][best].tolist(), first[enough][best].tolist()))

    def matches(self, text: str) -> set[tuple[int, int, int, int]]:
        """Verified matches in a text: item, start, end, edits."""
        found, starts, at = set(), {}, 0
        candidates = self.candidates(text)
        # A passage may have lost characters where the text starts.
        margin = int(self.budget.max(initial=0))
        codes = np.concatenate([np.full(margin, 0xFFFFFFFF, np.uint32), code_points(text)])
        # The best candidates come first and mostly settle those beside them, so later groups can be larger.
        size = 16
        while at < len(candidates):
            group, at, size = candidates[at : at + size], at + size, min(4 * size, ALIGNED_PAIRS)
            open_pairs = []
            for item, first in group:
                budget, length = int(self.budget[item]), int(self.length[item])
                # Bands beside a match see the same stretch of text again.
                if any(abs(first + budget - start) <= 4 * (budget + 1) for start in starts.get(item, ())):
                    continue
                begin, end = max(-margin, first - budget), max(0, first + 4 * budget + 2 + length)
                exact = text.find(self.items[item][1], max(0, begin), end)
                if exact >= 0:
                    found.add((self.items[item][0], exact, exact + length, 0))
                    starts.setdefault(item, []).append(exact)
                else:
                    open_pairs.append((item, begin, codes[begin + margin : end + margin]))
            if not open_pairs:
                continue
            budgets = np.array([self.budget[item] for item, _, _ in open_pairs])
            edits, ends = align([self.codes[item] for item, _, _ in open_pairs], [region for _, _, region in open_pairs], budgets)
            for k in np.argsort(edits, kind="stable"):
                item, begin, _ = open_pairs[k]
                start = max(0, begin + int(ends[k]) - int(self.length[item]))
                if edits[k] <= budgets[k] and not any(abs(start - s) <= 4 * (budgets[k] + 1) for s in starts.get(item, ())):
                    found.add((self.items[item][0], start, begin + int(ends[k]), int(edits[k])))
                    starts.setdefault(item, []).append(start)
        return found


def passage_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's passages in blocks of bounded size; only one block at a time is held."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text)
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def block_matches(items: list[tuple[int, str]], q: int, edit_rate: float) -> Column:
    """The matches of one block of passages in the column ``text``."""

    @F.pandas_udf(MATCH)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(items, q, edit_rate)
        for texts in batches:
            found: list[set] = [set() for _ in texts]
            if index.items:
                parts = pieces(map(plain, texts), index.overlap)
                for group in grouped(parts):
                    # A run of spaces keeps passages from matching across two texts.
                    gap, starts, at = " " * index.overlap, [], 0
                    for _, _, piece in group:
                        starts.append(at)
                        at += len(piece) + len(gap)
                    for item_id, start, end, edits in index.matches(gap.join(piece for _, _, piece in group)):
                        k = int(np.searchsorted(starts, (start + end) // 2, "right")) - 1
                        shift = group[k][1] - starts[k]
                        found[group[k][0]].add((item_id, start + shift, end + shift, edits))
            yield pd.Series([[dict(zip(("item_id", "start", "end", "edits"), m)) for m in sorted(f)] for f in found])

    return search("text")


def find_passages(docs: DataFrame, benchmark: DataFrame, q: int = Q, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Every stretch of a document that holds a benchmark passage with few edits.

    A passage of n characters matches with up to ``edit_rate`` x n edits, and
    with fewer where more could break all its q-grams.  Case and the kind of
    white space don't count.  Returns ``doc_id``, ``item_id``, ``start``,
    ``end`` (character positions; with edits, ``start`` may be off by as many)
    and ``edits``; documents without a match have no row.  Null and empty texts hold nothing, passages shorter than ``q``
    characters are too short to tell and match nothing, repeated rows match as
    often as they come, and an empty benchmark gives an empty result.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start int, end int, edits int")
    for items in passage_blocks(benchmark):
        hits = docs.select("doc_id", F.explode(block_matches(items, q, edit_rate)).alias("hit"))
        found = found.unionByName(hits.select("doc_id", "hit.*"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, q: int = Q, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Keep the documents that hold no benchmark passage."""
    for items in passage_blocks(benchmark):
        docs = docs.where(F.size(block_matches(items, q, edit_rate)) == 0)
    return docs
