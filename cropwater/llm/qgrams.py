"""Character q-grams of text as vectors of hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
# Characters that are hashed together; small enough for the processor's cache.
GROUP_CHARS = 1 << 18


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def qgram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A well-mixed 64-bit hash of every ``q`` neighbouring characters."""
    n = len(codes) - q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    wide = codes.astype(np.uint64)
    hashes = wide[:n].copy()
    for i in range(1, q):
        hashes *= BASE
        hashes += wide[i : n + i]
    hashes ^= hashes >> np.uint64(29)
    hashes *= BASE
    hashes ^= hashes >> np.uint64(32)
    return hashes


def pieces(texts: Iterable[str], overlap: int, size: int = GROUP_CHARS) -> Iterator[tuple[int, int, str]]:
    """Cut texts into pieces of at most ``size`` new characters: text number, offset, piece.

    Neighbouring pieces share ``overlap`` characters, so whatever is at most one
    longer lies whole in one of them.
    """
    for number, text in enumerate(texts):
        for start in range(0, max(1, len(text) - overlap), size):
            yield number, start, text[start : start + size + overlap]


def grouped(parts: Iterable[tuple[int, int, str]], size: int = GROUP_CHARS) -> Iterator[list[tuple[int, int, str]]]:
    """Collect pieces into lists of about ``size`` characters."""
    group, held = [], 0
    for part in parts:
        group.append(part)
        held += len(part[2])
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group
