"""The interpolated bigram model against a plain one. All texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from statmart.llm.interpolated_lm import KnownCounts, bucket_of, learned_mixture, score_texts

BIG = (1 << 62) + 1


def plain_scores(rows: list[tuple]) -> dict:
    """Scores by dictionaries of all words and all pairs."""
    split = [(i, [None, *re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None], train) for i, text, train in rows]
    pairs = [(i, pair, train) for i, words, train in split for pair in zip(words, words[1:])]
    c2 = Counter(pair for _, pair, train in pairs if train)
    c1, cp = Counter(), Counter()
    for (before, word), n in c2.items():
        c1[word] += n
        cp[before] += n
    total, distinct = sum(c1.values()), len(c1)
    step = lambda n: round(4 * math.log2(n))
    cells = pd.DataFrame([(step(cp[a]), step(c1[b]), step(n), n) for (a, b), n in c2.items()], columns=["cp", "c1", "c2", "n"])
    weights = learned_mixture(cells, total, distinct)
    found = Counter()
    for i, (a, b), _ in pairs:
        w = weights[bucket_of(np.array([cp[a]]))[0]]
        found[i] += math.log10(w[0] * c2[a, b] / max(cp[a], 1) + w[1] * c1[b] / max(total, 1) + w[2] / (distinct + 1))
    return found


@pytest.mark.parametrize("known", [(1000, 1000), (12, 5), (0, 0)])
def test_every_word_is_a_context(spark, known):
    rng = np.random.default_rng(4)
    words = [f"W{i}" for i in range(40)]
    rows = [(BIG + i, " ".join(words[int(k)] for k in 40 * rng.random(30) ** 2), i % 4 != 0) for i in range(40)]
    rows += [(None, "w1 w2", True), (None, None, True), (7, "", False), (8, "new words new words w3", False), (9, "w1 w2 " * 50, None), (9, "w5", True)]
    scores = score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string, train boolean"), *known).collect()
    assert {r.doc_id: r.score for r in scores} == pytest.approx(plain_scores(rows), rel=1e-5)
    assert len(scores) == 44


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, train boolean")
    assert score_texts(spark, empty).count() == 0
    untrained = spark.createDataFrame([(1, "a b", False)], empty.schema)
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in score_texts(spark, untrained).collect()] == [(3, 0, 0)]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5000])
def test_counts_are_found_by_hash_in_few_steps(size):
    rng = np.random.default_rng(size)
    keys = np.unique(np.concatenate([rng.integers(0, 1 << 64, size, np.uint64), np.array([0, 1, (1 << 64) - 1], np.uint64)[:size]]))
    n = np.arange(1, len(keys) + 1) * (1 << 33)
    known = KnownCounts(pd.DataFrame({"key": keys.view(np.int64), "n": n}).sample(frac=1, random_state=1), "key")
    asked = np.concatenate([keys, keys + np.uint64(1), rng.integers(0, 1 << 64, 100, np.uint64), keys])
    want = dict(zip(keys.tolist(), n.tolist()))
    assert known.of(asked).tolist() == [want.get(k, 0) for k in asked.tolist()]
    assert np.diff(known.first).max() <= 16
