"""Word statistics against plain counting, on texts that the tests make up."""

import random
from collections import Counter

from statmart.llm.language import UNDETERMINED, identify_language, train_language_model
from statmart.llm.quality_rules import text_statistics


def plain_statistics(text: str) -> list[int]:
    words = text.encode().split()
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return [len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]


def test_statistics_equal_plain_counts_in_large_batches():
    rng = random.Random(6)
    texts = ["a a a a"] * 40 + ["".join(rng.choices(["a", "b", "é#", " ", " ", "\n", "\t"], k=rng.randint(0, 60))) for _ in range(20_000)]
    assert text_statistics(texts).values.tolist() == [plain_statistics(t) for t in texts]


def test_signs_and_numerals_are_no_letters(spark):
    rows = [(1, "der und", "de"), (2, "the and", "en"), (3, "² ½ Ⅷ 12 _ !", None), (4, "ª", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, train_language_model(docs)).collect()}
    assert found[3] == UNDETERMINED and found[4] in ("de", "en")
