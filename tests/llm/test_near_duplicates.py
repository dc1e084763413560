"""Classes of near duplicates against a comparison of all pairs, on texts that the tests make up."""

import random

import numpy as np
import pytest

from statmart.llm import order_minhash
from statmart.llm.order_minhash import SIMILARITY, aligned_similarity, labelled_shingles, near_duplicates

WORDS = [f"w{i}" for i in range(400)]


def classes_of(texts: list[str]) -> list[int]:
    """The least number linked to each text, directly or not, after comparing all pairs."""
    flat, count = labelled_shingles(texts)
    shingles = np.split(flat, np.cumsum(count)[:-1])
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and aligned_similarity(shingles[i], shingles[j]) >= SIMILARITY:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.fixture
def tested(monkeypatch):
    """The numbers of pairs whose shingles are compared."""
    counts, verified = [], order_minhash._verified

    def counting(shingles, pairs):
        counts.append(pairs.count())
        return verified(shingles, pairs)

    monkeypatch.setattr(order_minhash, "_verified", counting)
    return counts


def test_marks_are_read_from_packed_bits():
    bitmap = np.zeros(2, np.int64)
    for place in (0, 63, 100):
        bitmap.view(np.uint64)[place // 64] |= np.uint64(1 << place % 64)
    ids = np.array([-128, 0, 1, 63, 100, 101, 191])
    assert order_minhash._marked(bitmap, ids).tolist() == [True, True, False, True, True, False, True]


def test_nearly_all_links_of_edited_texts_are_found(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(60):
        base = rng.choices(WORDS, k=rng.randint(40, 200))
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            for _ in range(max(1, len(copy) // rng.choice([50, 60, 90]))):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    want = classes_of(texts)
    found = dict(near_duplicates(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert all(want[found[i]] == want[i] for i in found)  # nothing is joined that should not be
    linked = [i for i in found if want[i] != i]
    assert len(linked) > 100 and np.mean([found[i] == want[i] for i in linked]) >= 0.98


def test_unlike_texts_that_share_a_passage_are_hardly_compared(spark, tested):
    rng = random.Random(5)
    passage = " ".join(rng.choices(WORDS, k=60))
    rows = [(i, " ".join(f"{i}x{k}" for k in range(rng.randint(30, 60))) + " " + passage) for i in range(1000)]
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id for r in found) and len(found) == 1000
    assert sum(tested) < 3000


def test_large_ids_beside_a_null_one_stay_exact(spark):
    big = 2**53
    rows = [(big, "a b c d e f"), (big + 1, "g h i j k l"), (None, "m n o p q r"), (big + 2, "a b c d e f")]
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted(found, key=str) == sorted([(big, big), (big + 1, big + 1), (None, None), (big + 2, big)], key=str)
