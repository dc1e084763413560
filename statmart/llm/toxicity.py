"""Toxicity from the nearest labelled examples, found through a block-max inverted index."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.hashing import TextBlock, mixed, text_slices
from statmart.llm.linear import document_frequencies
from statmart.llm.samples import labelled_sample

BLOCK = 256
NEIGHBOURS = 15


@lru_cache(maxsize=1)
def _breaks() -> np.ndarray:
    """For each code point, whether it parts words: all but letters and digits."""
    return np.array([not chr(i).isalnum() for i in range(0x110000)])


def _terms(texts: list[str]) -> tuple[TextBlock, list[tuple[np.ndarray, np.ndarray]]]:
    """Hashes and positions of lower-case words and of the first four and five letters of longer ones."""
    block = TextBlock([t.lower() for t in texts])
    start, end = block.words(_breaks()[block.points])
    found = [(block.span_hashes(start, end), start)]
    for n in (4, 5):
        long = end - start > n
        found.append((block.span_hashes(start[long], start[long] + n) ^ np.uint64(n), start[long]))
    return block, found


class TermSpace:
    """A vocabulary of term hashes; texts become runs of term numbers."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes, self.size = np.sort(hashes), len(hashes)

    def streams(self, texts: list[str]):
        block, found = _terms(texts)
        for hashes, at in found:
            term = np.searchsorted(self.hashes, hashes)
            known = self.hashes[np.minimum(term, self.size - 1)] == hashes if self.size else np.zeros(len(hashes), bool)
            yield term[known], np.searchsorted(at[known], block.ends)

    def vectors(self, texts: list[str], idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Terms and weights of each text, of length 1: (1 + log of the count) times idf."""
        out = []
        for a, b in text_slices(texts):
            parts = [(codes, np.concatenate([[0], ends])) for codes, ends in self.streams(texts[a:b])]
            for i in range(b - a):
                terms, n = np.unique(np.concatenate([c[e[i] : e[i + 1]] for c, e in parts]), return_counts=True)
                weight = (1 + np.log(n)) * idf[terms]
                out.append((terms, weight / max(np.sqrt((weight**2).sum()), 1e-12)))
        return out


class BlockMaxIndex:
    """Postings of examples by term, in blocks that know the largest weight of each term.

    Blocks are read in the order of the best cosine that they could hold, and reading stops once
    no further block can beat the `k`-th best example found: the result is exact.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> None:
        self.n, self.blocks = len(vectors), -(-len(vectors) // BLOCK)
        example = np.repeat(np.arange(self.n), [len(t) for t, _ in vectors])
        term = np.concatenate([t for t, _ in vectors] + [np.zeros(0, np.int64)]).astype(np.int64)
        weight = np.concatenate([w for _, w in vectors] + [np.zeros(0)])
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        cell = term[order] * self.blocks + self.example // BLOCK
        self.first = np.searchsorted(cell, np.arange(terms * self.blocks + 1))
        self.most = np.zeros(terms * self.blocks)
        np.maximum.at(self.most, cell, self.weight)
        self.most = self.most.reshape(terms, self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of the largest positive cosine, and these; of equals, the earliest."""
        bound = weights @ self.most[terms]
        found, values = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or (len(values) == k and bound[b] < values[-1] + 1e-12):
                break
            cells = terms * self.blocks + b
            count = self.first[cells + 1] - self.first[cells]
            at = np.repeat(self.first[cells] - np.cumsum(count) + count, count) + np.arange(count.sum())
            scores = np.bincount(self.example[at] - b * BLOCK, np.repeat(weights, count) * self.weight[at], BLOCK)
            hit = np.flatnonzero(scores > 0)
            hit = hit[hit + b * BLOCK != skip]
            found, values = np.concatenate([found, hit + b * BLOCK]), np.concatenate([values, scores[hit]])
            best = np.lexsort((found, -np.round(values, 12)))[:k]
            found, values = found[best], values[best]
        return found, values


class ToxicityModel:
    """Labelled examples, their index, and the curve from votes to probabilities."""

    def __init__(self, space: TermSpace, idf: np.ndarray, keys: np.ndarray, texts: list[str], labels: np.ndarray) -> None:
        self.space, self.idf = space, idf
        vectors = space.vectors(texts, idf)
        told = np.array([len(t) > 0 for t, _ in vectors], bool)
        self.rest = (labels[~told].sum() + 0.5) / ((~told).sum() + 1) if len(labels) else 0.0
        self.keys, self.labels = keys[told], labels[told].astype(float)
        self.prior = float(labels.mean()) if len(labels) else 0.0
        vectors = [v for v in vectors if len(v[0])]
        self.index = BlockMaxIndex(vectors, space.size)
        self.slope, self.offset = 1.0, 0.0
        votes = np.array([self.vote(*self.index.nearest(*v, NEIGHBOURS, skip=i)) for i, v in enumerate(vectors)])
        if len(votes):
            self.slope, self.offset = _logistic(votes, self.labels)

    def vote(self, found: np.ndarray, cosine: np.ndarray) -> float:
        """Log odds of the cosine-weighted share of toxic neighbours; the prior counts as one vote."""
        share = ((cosine * self.labels[found]).sum() + self.prior) / (cosine.sum() + 1)
        share = min(max(share, 1e-3), 1 - 1e-3)
        return float(np.log(share / (1 - share)))

    def score(self, texts: list[str]) -> tuple[list[float], list[list]]:
        scores, evidence = [], []
        for terms, weights in self.space.vectors(texts, self.idf):
            if not len(terms) or not self.index.n:
                scores.append(float(self.rest))
                evidence.append([])
                continue
            found, cosine = self.index.nearest(terms, weights, NEIGHBOURS)
            scores.append(float(1 / (1 + np.exp(-self.slope * self.vote(found, cosine) - self.offset))))
            evidence.append([self.keys[i] for i in found[:3]])
        return scores, evidence


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly damped logistic regression, by Newton steps."""
    w, rows = np.array([1.0, 0.0]), np.column_stack([x, np.ones_like(x)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        gradient = rows.T @ (p - y) + 0.1 * (w - [1.0, 0.0])
        w = w - np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), gradient)
    return float(max(w[0], 0.05)), float(w[1])


def telling_terms(texts: list[str], labels: np.ndarray, least: float = 25.0) -> np.ndarray:
    """Hashes of terms over three times as common in toxic texts: chi-square of `least` or more, in 5 texts or more."""
    terms_met, texts_met = [], []
    for a, b in text_slices(texts):
        block, found = _terms(texts[a:b])
        for hashes, at in found:
            text = (block.text_of(at) + a).astype(np.int32)
            once = np.unique(mixed(hashes + mixed(text.astype(np.uint64))), return_index=True)[1]
            terms_met.append(hashes[once])
            texts_met.append(text[once])
    if not terms_met:
        return np.zeros(0, np.uint64)
    terms, text = np.concatenate(terms_met), np.concatenate(texts_met)
    terms_met.clear()
    texts_met.clear()
    part, total, share = terms >> np.uint64(60), len(texts), labels.mean()
    telling = []
    for i in range(16):  # by leading bits, since counting sorts copies of all that it is given
        mine = part == i
        found, number, n = np.unique(terms[mine], return_inverse=True, return_counts=True)
        bad = np.bincount(number, labels[text[mine]].astype(float), len(found))
        spread = n * share * (1 - share) * (1 - n / total)
        telling.append(found[(n >= 5) & (bad > 3 * n * share) & ((bad - n * share) ** 2 >= least * np.maximum(spread, 1e-9)) & (spread > 0)])
    return np.concatenate(telling)


def train_toxicity_model(labels: DataFrame, docs: DataFrame, most: int = 8000) -> ToxicityModel:
    """Index labelled examples for scoring documents by their nearest neighbours.

    `labels` has doc_id and `toxic` (0 or 1), `docs` has doc_id and `text`. Examples are about
    `most` labelled documents, chosen by the hash of their id. Terms are words and word beginnings
    that are over three times as common in the toxic examples; their document frequencies are
    counted over all of `docs`. Rows without a label or a text teach nothing.
    """
    sample = labelled_sample(labels, docs, "toxic", most)
    texts, marks = sample["text"].tolist(), sample["toxic"].to_numpy(np.int64)
    space = TermSpace(telling_terms(texts, marks) if len(texts) else np.zeros(0, np.uint64))
    found, n = document_frequencies(docs, space) if space.size else (np.zeros(0), 0)
    return ToxicityModel(space, np.log((n + 1) / (found + 1)) + 0.1, sample["doc_id"].to_numpy(), texts, marks)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxic_score`, the probability of label 1, and `toxic_evidence`, keys of the nearest examples.

    The whole text is read. A text without any telling term, such as an empty or null one, gets
    the share of toxic examples among those that have none either, and no evidence. Columns of
    these two names are replaced, others stay.
    """

    @F.pandas_udf("toxic_score double, toxic_evidence array<string>")
    def score(texts: pd.Series) -> pd.DataFrame:
        scores, evidence = model.score(texts.fillna("").tolist())
        return pd.DataFrame({"toxic_score": scores, "toxic_evidence": [[str(k) for k in e] for e in evidence]})

    kept = docs.drop("toxic_score", "toxic_evidence")
    return kept.select("*", score("text").alias("_toxicity")).select(*[F.col(f"`{c}`") for c in kept.columns], "_toxicity.*")
