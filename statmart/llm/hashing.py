"""Hashed words and character n-grams of many texts at once, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_STEP = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_table(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out


_kept_powers = lru_cache(maxsize=2)(_power_table)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64. Tables of the usual length are kept, longer ones are not."""
    usual = 1 << 19
    return (_kept_powers(base, usual) if n <= usual else _power_table(base, n))[:n]


class TextBlock:
    """Code points of texts in a row; each text is closed by a line feed."""

    def __init__(self, texts: list[str]) -> None:
        self.n = len(texts)
        self.points = np.frombuffer("".join([t + "\n" for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, self.n))

    def words(self, space: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of code points that are not white space (or not `space`)."""
        if space is None:
            space = (self.points == 32) | ((self.points >= 9) & (self.points <= 13))
        edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
        return edge[::2], edge[1::2]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each position."""
        return np.searchsorted(self.ends, positions, "right")

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span; equal strings have equal hashes wherever they stand."""
        n = len(self.points)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.points.astype(np.uint64) + np.uint64(1)) * _powers(_STEP, n), out=sums[1:])
        back = _powers(pow(_STEP, -1, 1 << 64), n + 1)
        return mixed((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))

    def ngram_codes(self, order: int, bits: int) -> np.ndarray:
        """A code below 2 ** bits for the n-gram that begins at each position."""
        codes = np.full(len(self.points), order, np.uint32)
        for i in range(order):
            codes[: len(codes) - i] = codes[: len(codes) - i] * np.uint32(0x01000193) + self.points[i:]
        codes *= np.uint32(0x9E3779B1)
        return (codes ^ (codes >> np.uint32(15))) & np.uint32((1 << bits) - 1)


def text_slices(texts: list[str], max_chars: int = 250_000) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about `max_chars` characters, to bound the arrays made at once."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
