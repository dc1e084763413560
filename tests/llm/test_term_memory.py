"""Memory for finding the terms that tell toxic examples apart."""

import tracemalloc

import numpy as np

from statmart.llm.toxicity import telling_terms


def test_finding_telling_terms_needs_little_more_memory_than_the_terms():
    # Made-up words, most of them met in few texts.
    texts = [" ".join(f"w{(i * 7919 + j * 104729) % 1000003}x" for j in range(2000)) + " vile" * (i % 10 == 0) for i in range(300)]
    labels = (np.arange(300) % 10 == 0).astype(np.int64)
    telling_terms(["warm up"], np.array([1]))
    tracemalloc.start()
    try:
        found = telling_terms(texts, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found)
    assert peak < 60e6
