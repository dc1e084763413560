"""Sparse multinomial logistic regression over hashed n-grams, trained with FTRL."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.hashing import TextBlock, text_slices


@dataclass(frozen=True)
class NgramSpace:
    """Which n-grams count as features. Each order has its own block of 2 ** bits columns."""

    characters: tuple[int, ...] = (1, 2, 3)
    words: bool = False
    lower_case: bool = True
    bits: int = 16

    @property
    def size(self) -> int:
        return (len(self.characters) + self.words) << self.bits

    def streams(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each kind of feature, the columns met in text order and the end of each text's run."""
        block = TextBlock([t.lower() for t in texts] if self.lower_case else texts)
        for i, order in enumerate(self.characters):
            yield block.ngram_codes(order, self.bits) + np.uint32(i << self.bits), block.ends
        if self.words:
            start, end = block.words()
            codes = (block.span_hashes(start, end) & np.uint64((1 << self.bits) - 1)).astype(np.uint32)
            yield codes + np.uint32(len(self.characters) << self.bits), np.searchsorted(start, block.ends)


@dataclass
class LinearModel:
    """Class weights by column, already multiplied by the inverse document frequency."""

    space: NgramSpace
    classes: list
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    shift: float = 0.0
    notes: dict = field(default_factory=dict)

    def logits(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.classes)))
        for a, b in text_slices(texts):
            total = np.zeros(b - a)
            for codes, ends in self.space.streams(texts[a:b]):
                counts = np.diff(ends, prepend=0)
                total += counts
                if len(codes):
                    some = counts > 0
                    first = (ends - counts)[some]
                    for k in range(len(self.classes)):
                        out[a:b, k][some] += np.add.reduceat(self.weights[k][codes], first)
            out[a:b] /= np.maximum(total, 1)[:, None]
        return out + self.bias

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return softmax(self.logits(texts) / self.temperature + self.shift * np.arange(len(self.classes)))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def document_frequencies(texts: DataFrame, space: NgramSpace) -> tuple[np.ndarray, int]:
    """In how many rows of `text` each column occurs, over all rows, and the number of rows.

    Every task sends one row per column that it met, so what is shuffled is bounded by the tasks
    and the width of the space, not by the length of the texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(space.size + 1, np.int64), 0
        for batch in batches:
            texts = batch["text"].tolist()
            n += len(texts)
            for a, b in text_slices(texts):
                seen = np.zeros(space.size, bool)
                parts = [(codes, np.concatenate([[0], ends])) for codes, ends in space.streams(texts[a:b])]
                for i in range(b - a):
                    own = [codes[ends[i] : ends[i + 1]] for codes, ends in parts]
                    for codes in own:
                        seen[codes] = True
                    met = np.flatnonzero(seen) if sum(map(len, own)) > space.size else np.unique(np.concatenate(own))
                    found[met] += 1
                    seen[met] = False
        found[-1] = n
        met = np.flatnonzero(found)
        yield pd.DataFrame({"code": met, "n": found[met]})

    rows = texts.select("text").where("text IS NOT NULL").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    got = rows.toArrow().to_pandas()
    out = np.zeros(space.size + 1)
    out[got["code"]] = got["n"]
    return out[:-1], int(out[-1])


def train(
    space: NgramSpace,
    texts: list[str],
    labels: list,
    frequencies: tuple[np.ndarray, int] | None = None,
    l1: float = 1e-4,
    l2: float = 1e-4,
    rate: float = 0.5,
    epochs: int = 3,
    hold_out: int = 5,
) -> LinearModel:
    """Fit by follow-the-regularised-leader with elastic-net penalties, then calibrate.

    Features are relative n-gram frequencies times inverse document frequency (1 without
    `frequencies`). Every `hold_out`-th example is kept from fitting and sets the temperature, and
    for two classes the shift, that minimise the log loss there. One class or none gives a
    constant model.
    """
    classes = sorted(set(labels))
    idf = np.ones(space.size)
    if frequencies is not None:
        idf = np.log((frequencies[1] + 1) / (frequencies[0] + 1)) + 0.1
    width = len(classes)
    z, n = np.zeros((width, space.size)), np.zeros((width, space.size))
    zb, nb = np.zeros(width), np.zeros(width)
    model = LinearModel(space, classes, np.zeros((width, space.size), np.float32), np.zeros(width))
    if width < 2:
        return model
    target = np.array([classes.index(y) for y in labels])
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for a, b in text_slices(texts):
        parts = [(codes, np.concatenate([[0], ends])) for codes, ends in space.streams(texts[a:b])]
        for i in range(b - a):
            codes, counts = np.unique(np.concatenate([c[e[i] : e[i + 1]] for c, e in parts]), return_counts=True)
            rows.append((codes.astype(np.int64), counts / max(1, counts.sum()) * idf[codes]))
    weights_of = lambda z, n: np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1e-4 + np.sqrt(n)) / rate + l2))
    order = np.random.default_rng(0)
    fit = np.array([i for i in range(len(rows)) if i % hold_out or len(rows) < 4 * hold_out])
    for _ in range(epochs):
        for i in order.permutation(fit):
            codes, x = rows[i]
            zi, ni = z[:, codes], n[:, codes]
            w, bias = weights_of(zi, ni), -zb / (1 + np.sqrt(nb)) * rate
            miss = softmax(w @ x + bias)
            miss[target[i]] -= 1
            g = miss[:, None] * x
            z[:, codes] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / rate * w
            n[:, codes] = ni + g * g
            zb += miss - (np.sqrt(nb + miss * miss) - np.sqrt(nb)) / rate * bias
            nb += miss * miss
    model.weights = (weights_of(z, n) * idf).astype(np.float32)
    model.bias = -zb / (1 + np.sqrt(nb)) * rate
    held = [i for i in range(len(rows)) if i % hold_out == 0]
    logits, y = model.logits([texts[i] for i in held]), target[held]
    loss = lambda t, s: -np.log(softmax(logits / t + s * np.arange(width))[np.arange(len(y)), y] + 1e-9).mean()
    shifts = np.linspace(-3, 3, 25) if width == 2 else [0.0]
    model.temperature, model.shift = min(((t, s) for t in np.geomspace(0.05, 20, 40) for s in shifts), key=lambda x: loss(*x))
    model.notes = {"held_out": len(y), "accuracy": float((logits.argmax(1) == y).mean()), "log_loss": float(loss(model.temperature, model.shift))}
    return model
