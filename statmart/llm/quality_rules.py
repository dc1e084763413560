"""Quality filter: fixed rules on word statistics, then a calibrated n-gram classifier."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.hashing import TextBlock, mixed, text_slices
from statmart.llm.linear import LinearModel, NgramSpace, train
from statmart.llm.samples import labelled_sample

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def train_quality_model(labels: DataFrame, docs: DataFrame, most: int = 8000) -> LinearModel:
    """Fit hashed word and character n-gram logistic regression on labelled documents.

    `labels` has doc_id and `quality` (0 or 1), `docs` has doc_id and `text`. The examples are about
    `most` labelled documents chosen by the hash of their id; a fifth of them calibrates the
    probabilities. Rows without a label or a text teach nothing.
    """
    sample = labelled_sample(labels, docs, "quality", most)
    space = NgramSpace(characters=(2, 3), words=True, lower_case=False)
    return train(space, sample["text"].tolist(), sample["quality"].tolist())


def text_statistics(texts: list[str]) -> pd.DataFrame:
    """Word and line counts of each text. Words are runs without ASCII white space.

    `n_repeat_words` counts the words that lie in a three-word window found at least twice in the
    text; `n_dup_lines` the lines that hold a word and equal an earlier line.
    """
    out = np.zeros((len(texts), len(STATISTICS)), np.int64)
    for a, b in text_slices(texts):
        block = TextBlock(texts[a:b])
        start, end = block.words()
        text = block.text_of(start)
        count = lambda where, weights=None: np.bincount(where, weights, b - a).astype(np.int64)
        symbol = np.isin(block.points, np.array([ord(c) for c in SYMBOLS], np.uint32))
        out[a:b, 0], out[a:b, 1] = count(text), count(text, end - start)
        out[a:b, 2] = count(block.text_of(np.flatnonzero(symbol)))
        out[a:b, 3] = [_repeated_lines(t) for t in texts[a:b]]
        if len(start) > 2:
            word = block.span_hashes(start, end)
            first = np.flatnonzero(text[2:] == text[:-2])  # windows that lie in one text
            window = mixed(mixed(word[first] + np.uint64(1)) ^ (word[first + 1] * np.uint64(3) + word[first + 2] * np.uint64(5)))
            window = mixed(window + text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            order = np.argsort(window)
            same = np.diff(window[order]) == 0
            twice = first[np.union1d(order[1:][same], order[:-1][same])]
            covered = np.zeros(len(start), bool)
            for i in range(3):
                covered[twice + i] = True
            out[a:b, 4] = count(text[covered])
    return pd.DataFrame(out, columns=list(STATISTICS))


def judge_quality(docs: DataFrame, model: LinearModel, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Add the word statistics, `base_failed`, `quality_score` and `kept` to every document.

    `base_failed` marks texts of under 50 words and texts of which over half the words repeat. The
    others are kept if the model's probability of good quality reaches `min_probability`. A null
    text counts as empty. Without labels of both kinds the rules alone decide. Columns of these
    names are replaced, others stay.
    """
    names = [*STATISTICS, "quality_score"]

    @F.pandas_udf(", ".join(f"{n} long" for n in STATISTICS) + ", quality_score double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        good = model.probabilities(texts)[:, 1] if len(model.classes) == 2 else np.ones(len(texts))
        return text_statistics(texts).assign(quality_score=good)

    kept = docs.drop(*names, "base_failed", "kept")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    found = kept.select("*", measure("text").alias("_quality")).select(*[F.col(f"`{c}`") for c in kept.columns], "_quality.*")
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality_score") >= min_probability))


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))
