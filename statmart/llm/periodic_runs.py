"""Periodic runs: stretches of a text that repeat the same few or many words over and over."""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.hashing import TextBlock, text_slices

#: Least words of a run, and least periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: A prime below 2 ** 31 with roots of unity of every order up to 2 ** 27, and a generator.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
#: Numbers transformed at once.
TRANSFORM = 1 << 18


def _root_powers(order: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of this order."""
    root = pow(GENERATOR, (PRIME - 1) // order, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < order // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the result stands in bit-reversed order."""
    p, (m, size) = np.uint64(PRIME), rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(m, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % p, (a + p - b) * _root_powers(2 * half, False) % p], axis=2)
        half //= 2
    return rows.reshape(m, size)


def _transform_back(rows: np.ndarray) -> np.ndarray:
    p, (m, size) = np.uint64(PRIME), rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(m, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _root_powers(2 * half, True) % p
        rows = np.stack([(a + b) % p, (a + p - b) % p], axis=2)
        half *= 2
    return rows.reshape(m, size) * np.uint64(pow(size, -1, PRIME)) % p


def squared_differences(blocks: np.ndarray, windows: np.ndarray, offsets: int) -> np.ndarray:
    """For each row and offset, the sum of squared differences of a block and that part of its window.

    Block and window hold so small numbers that the sum of their products stays below the prime,
    so the result is exact. Rows of `windows` are at most twice as long as those of `blocks`.
    """
    length = blocks.shape[1]
    left, right = np.zeros((2, len(blocks), 2 * length), np.uint64)
    left[:, :length] = blocks[:, ::-1]
    right[:, : windows.shape[1]] = windows
    products = _transform_back(_transform(left) * _transform(right) % np.uint64(PRIME))[:, length - 1 : length - 1 + offsets]
    squares = np.cumsum(np.pad(windows.astype(np.int64) ** 2, ((0, 0), (1, 0))), axis=1)
    inside = squares[:, length : length + offsets] - squares[:, :offsets]
    return (blocks.astype(np.int64) ** 2).sum(1)[:, None] + inside - 2 * products.astype(np.int64)


def _next_occurrences(words: np.ndarray, block: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of `block` words that recur `block // 2 + 1` to `block` words later, and the least such distance.

    Words count by small codes first; where codes agree, the words themselves are compared.
    """
    codes = np.pad(words % np.uint64(isqrt(PRIME // block) - 1) + np.uint64(1), (0, 2 * block))
    first, offsets = block // 2 + 1, block - block // 2
    found, distances = [starts[:0]], [starts[:0]]
    inside = np.arange(block)
    for at in range(0, len(starts), max(1, TRANSFORM // (2 * block))):
        some = starts[at : at + max(1, TRANSFORM // (2 * block))]
        windows = codes[some[:, None] + np.arange(first, 2 * block)]
        equal = squared_differences(codes[some[:, None] + inside], windows, offsets) == 0
        while True:
            hit = equal.any(1)
            some, equal = some[hit], equal[hit]
            if not len(some):
                break
            offset = equal.argmax(1)
            later = some + first + offset
            inbound = later + block <= len(words)
            same = inbound.copy()
            same[inbound] = (words[some[inbound, None] + inside] == words[later[inbound, None] + inside]).all(1)
            found.append(some[same])
            distances.append(later[same] - some[same])
            equal[np.arange(len(some)), offset] = False
            some, equal = some[~same], equal[~same]
    return np.concatenate(found), np.concatenate(distances)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in a row of word hashes, as rows of start, end and period.

    A run is a stretch with smallest period q, at least 6 words and 4 q long, that can't be
    extended. `words` holds texts of at most `longest` words, each closed by a value that occurs
    once. At each dyadic scale, blocks of L words are searched for in what follows them. A run of
    period L/2 < q <= L holds a whole block and its next occurrence, whose distance is the period,
    as the block is no shorter. That distance is then extended both ways while words a period apart
    agree. Blocks with a word that doesn't recur within L words can't recur either and are passed over.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    gaps = np.full(n, n)
    gaps[order[:-1][again]] = np.diff(order)[again]
    runs: dict[tuple[int, int], int] = {}
    block, halves = 1, gaps  # largest gap in each half of a block
    while MIN_PERIODS * (block // 2 + 1) <= longest:
        step = max(1, block // 2)
        widest = halves if block == 1 else np.maximum(halves[:-1], halves[1:])
        starts = np.flatnonzero(widest <= block) * step
        starts = starts[starts + block <= n]
        if len(starts):
            at, distance = _next_occurrences(words, block, starts)
            for q in np.unique(distance).tolist():
                breaks = np.flatnonzero(words[:-q] != words[q:])
                after = np.unique(np.searchsorted(breaks, at[distance == q]))
                first = np.where(after > 0, breaks[after - 1] + 1, 0)
                last = breaks[after] + q
                for a, b in zip(first.tolist(), last.tolist(), strict=True):
                    if b - a >= max(MIN_WORDS, MIN_PERIODS * q):
                        runs.setdefault((a, b), q)
        if block > 1:
            halves = np.pad(halves, (0, len(halves) % 2), constant_values=n)
            halves = np.maximum(halves[::2], halves[1::2])
        block *= 2
    return np.array(sorted((a, b, q) for (a, b), q in runs.items()), np.int64).reshape(-1, 3)


def runs_of_texts(texts: list[str]) -> list[np.ndarray]:
    """The runs of each text, rows of start, end and period in words, by start, then period."""
    out = []
    for a, b in text_slices(texts):
        block = TextBlock(texts[a:b])
        start, end = block.words()
        upto = np.searchsorted(start, block.ends)  # words up to the end of each text
        closing = np.arange(b - a, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        words = np.insert(block.span_hashes(start, end) & ~np.uint64(1), upto, closing)  # words are even, closing marks odd
        runs = find_runs(words, int(np.diff(upto, prepend=0).max(initial=0)))
        closed = upto + np.arange(b - a)
        text = np.searchsorted(closed, runs[:, 0])
        begun = np.concatenate([[0], closed[:-1] + 1])
        runs[:, :2] -= begun[text][:, None]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0], text))]
        out += np.split(runs, np.cumsum(np.bincount(text, minlength=b - a))[:-1])
    return out


def collapsed(text: str, runs: np.ndarray) -> str:
    """The words of the text, joined by one space, without what repeats the first period of a run."""
    words = text.encode("utf-8", "surrogatepass").split()  # splits bytes at ASCII white space only
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def detect_runs(docs: DataFrame) -> DataFrame:
    """Add `runs`, an array of (start, length, period) in words, and `collapsed`, the text without their repeats.

    Words are what ASCII white space parts. Runs are ordered by start, then period. Whole texts are
    searched, each by itself in the task that reads it, so nothing is shuffled. A null or empty
    text has no runs and collapses to an empty one. Columns of these two names are replaced,
    others stay; repeated rows are searched each.
    """

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        runs = runs_of_texts(texts)
        return pd.DataFrame({
            "start": [r[:, 0] for r in runs], "length": [r[:, 1] - r[:, 0] for r in runs], "period": [r[:, 2] for r in runs],
            "collapsed": [collapsed(t, r) for t, r in zip(texts, runs, strict=True)],
        })

    kept = docs.drop("runs", "collapsed")
    found = kept.select("*", search("text").alias("_found"))
    runs = F.arrays_zip("_found.start", "_found.length", "_found.period")
    return found.select(*[F.col(f"`{c}`") for c in kept.columns], runs.alias("runs"), F.col("_found.collapsed").alias("collapsed"))
