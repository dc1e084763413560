"""Word bigram model with deleted interpolation, counted over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.llm.hashing import TextBlock, mixed, text_slices
from statmart.llm.shared_folder import written

#: At most so many of the most frequent words, and of pairs of them, are known to every task; all others are counted through a shuffle.
COMMON_WORDS, COMMON_PAIRS = 1_000_000, 2_000_000
#: Stands for a missing doc_id while ids pass through arrays, which know no nulls.
NO_ID = -(1 << 63)
END = np.uint64(1)


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, and the number of tokens per text.

    Tokens are runs without ASCII white space, with A to Z in lower case, and one end per text.
    """
    block = TextBlock(texts)
    upper = (block.points >= 65) & (block.points <= 90)
    block.points = block.points + upper.astype(np.uint32) * np.uint32(32)
    start, end = block.words()
    upto = np.searchsorted(start, block.ends)
    return np.insert(block.span_hashes(start, end), upto, END), np.diff(upto, prepend=0) + 1


class KnownCounts:
    """Training counts of frequent words or pairs, by hash.

    The keys are sorted, and `first` tells where those with the same leading bits begin. As hashes are
    spread evenly, these are few, so that a look-up takes a step or two.
    """

    def __init__(self, table: pd.DataFrame, key: str) -> None:
        keys, counts = table[key].to_numpy(np.int64).view(np.uint64), table["n"].to_numpy(np.int64)
        order = np.argsort(keys)
        bits = max(len(keys).bit_length(), 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(keys[order], np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)
        # The last key has no count and ends every search.
        self.keys = np.append(keys[order], np.uint64((1 << 64) - 1))
        self.counts = np.append(counts[order], 0).astype(np.min_scalar_type(counts.max(initial=0)))

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, or 0 if it is not among them."""
        at = self.first[keys >> self.shift]
        met = self.keys[at]
        found = np.where(met == keys, self.counts[at], 0).astype(np.int64)
        left = np.flatnonzero(met < keys)
        at, keys = at[left], keys[left]
        while len(left):
            at = at + 1
            met = self.keys[at]
            hit, more = met == keys, met < keys
            found[left[hit]] = self.counts[at[hit]]
            left, at, keys = left[more], at[more], keys[more]
        return found


def most_frequent(spark_counts: DataFrame, key: str, most: int) -> KnownCounts:
    """All keys from the least count on that leaves `most` of them or fewer."""
    # Counts above the sixteenth doubling share their leading digits, so there are few levels.
    level = F.when(F.col("n") < 1 << 16, F.col("n")).otherwise(F.pow(F.lit(2.0), F.floor(F.log2("n"))).cast("long"))
    levels = spark_counts.groupBy(level.alias("level")).count().toArrow().to_pandas().sort_values("level", ascending=False)
    fit = levels["level"][levels["count"].cumsum() <= most]
    least = int(fit.min()) if len(fit) else 1 << 62
    return KnownCounts(spark_counts.where(F.col("n") >= least).select(key, "n").toArrow().to_pandas(), key)


def _before(words: np.ndarray) -> np.ndarray:
    """The token before each one. A text's first word follows an end, so that an end counts as often as texts start."""
    return np.concatenate([[END], words[:-1]])


def _pairs(words: np.ndarray) -> np.ndarray:
    return mixed(_before(words)) + words


def _steps(counts: np.ndarray) -> np.ndarray:
    """Counts in quarter octaves: 0 for 1, 4 for 2, 8 for 4."""
    return np.round(4 * np.log2(np.maximum(counts, 1))).astype(np.int64)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in text_slices(texts):
            yield batch.iloc[a:b], *tokens(texts[a:b])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=keys[order][:1] - 1 if len(keys) else 0))
    return keys[order][first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _counted(batches: Iterator[pd.DataFrame], keys_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pd.DataFrame]:
    """Each distinct key of a task's tokens with its count; merged whenever two million wait."""
    keys, counts, waiting = [], [], 0
    for _, words, _ in _slices(batches):
        found, n = np.unique(keys_of(words), return_counts=True)
        keys.append(found)
        counts.append(n)
        waiting += len(found)
        if waiting > 2_000_000:
            found, n = _summed(np.concatenate(keys), np.concatenate(counts))
            keys, counts, waiting = [found], [n], 0
            if len(found) > 1_000_000:
                yield pd.DataFrame({"key": found.view(np.int64), "n": n})
                keys, counts = [], []
    if keys:
        found, n = _summed(np.concatenate(keys), np.concatenate(counts))
        yield pd.DataFrame({"key": found.view(np.int64), "n": n})


def bucket_of(context: np.ndarray) -> np.ndarray:
    """One bucket for contexts never seen, then one per power of two of the context's count."""
    return np.where(context < 1, 0, 1 + np.floor(np.log2(np.maximum(context, 1)))).astype(int)


def mixture_weights(cells: pd.DataFrame, buckets: int, rounds: int = 50) -> np.ndarray:
    """Weights of bigram, unigram and uniform estimates per bucket, by expectation-maximisation.

    `cells` has `bucket`, the estimates `p2`, `p1` and `p0` of held-out tokens, and their number `n`.
    """
    weights = np.tile([0.4, 0.4, 0.2], (buckets, 1))
    p, n, bucket = cells[["p2", "p1", "p0"]].to_numpy(), cells["n"].to_numpy(float), cells["bucket"].to_numpy(int)
    for _ in range(rounds if len(p) else 0):
        parts = weights[bucket] * p
        parts *= (n / parts.sum(1))[:, None]
        summed = np.stack([np.bincount(bucket, parts[:, k], buckets) for k in range(3)], 1) + 1e-3
        weights = summed / summed.sum(1, keepdims=True)
    return weights


def learned_mixture(cells: pd.DataFrame, total: int, distinct: int) -> np.ndarray:
    """Mixture weights per bucket of contexts, from training tokens that are each taken out of all counts.

    `cells` has the number `n` of tokens whose context, word and pair counts are `cp`, `c1` and `c2`, in quarter octaves.
    """
    cp, c1, c2 = (2.0 ** (cells[c].to_numpy(float) / 4) - 1 for c in ("cp", "c1", "c2"))
    held_out = pd.DataFrame({"bucket": bucket_of(cp), "p2": np.minimum(c2 / np.maximum(cp, 1), 1), "p1": c1 / max(total - 1, 1), "p0": 1 / (distinct + 1), "n": cells["n"].to_numpy(float)})
    weights = mixture_weights(held_out, 65)
    weights[0, 0] = 0  # nothing follows a context that was never seen
    return weights / weights.sum(1, keepdims=True)


def score_texts(spark: SparkSession, docs: DataFrame, common_words: int = COMMON_WORDS, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Score the `text` of all documents with a model of those whose boolean `train` is true.

    P(word | previous) mixes three estimates: the bigram's relative frequency among all that follow
    the previous word, the word's own, and 1 / (distinct words + 1). Every word is a context. The
    mixture depends on how often the previous word occurs (one bucket per power of two) and is
    learned on held-out counts: each training token in turn is taken out of all counts and predicted.

    Gives per doc_id: `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
    probability by single words with 0.1 added to each count) and `score` (log10 probability by
    the model). A null text counts as empty; rows that share a doc_id, or have none, are added up.

    Frequent words and pairs are known to every task. Other pairs are shuffled, which brings a pair's
    occurrences together; only documents whose pair occurs elsewhere get a correction back. How many
    are known to tasks changes the work, never the result.
    """
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("train", F.lit(False)).alias("train")
    )
    seen = docs.where("train").select("text")
    words = seen.mapInPandas(lambda batches: _counted(batches, lambda words: words), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    words = written(words, spark, "lm-words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = most_frequent(words, "key", common_words)

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Tokens that have, or follow, a word unknown to tasks; those of one pair in one text together."""
        for rows, words, counts in _slices(batches):
            c1, before = known.of(words), _before(words)
            cp = np.where(before == END, known.of(np.array([END]))[0], np.concatenate([[0], c1[:-1]]))
            at = np.flatnonzero((c1 == 0) | (cp == 0))
            text = np.repeat(np.arange(len(rows)), counts)[at]
            _, one, n = np.unique(mixed(_pairs(words)[at] + mixed(text.astype(np.uint64))), return_index=True, return_counts=True)
            at, text = at[one], text[one]
            yield pd.DataFrame({
                "before": before[at].view(np.int64), "word": words[at].view(np.int64), "cp": cp[at], "c1": c1[at], "n": n,
                "doc_id": rows["doc_id"].to_numpy()[text], "train": rows["train"].to_numpy()[text],
            })

    # A word unknown to tasks has all its occurrences here; the others are spread by pair.
    trained, pair = F.when(F.col("train"), F.col("n")).otherwise(0), F.xxhash64("before", "word")
    summed = lambda count, key: F.when(F.col(count) > 0, F.col(count)).otherwise(F.sum(trained).over(Window.partitionBy(F.when(F.col(count) > 0, pair).otherwise(F.col(key)))))
    others = docs.mapInPandas(rare, "before long, word long, cp long, c1 long, n long, doc_id long, train boolean")
    others = others.withColumn("c2", F.sum(trained).over(Window.partitionBy("before", "word"))).withColumn("c1", summed("c1", "word")).withColumn("cp", summed("cp", "before"))
    others = written(others.groupBy("doc_id", "train", "cp", "c1", "c2").agg(F.sum("n").alias("n")), spark, "lm-rare-words")

    def known_pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where a token and the one before are known to tasks, and both counts."""
        c1 = known.of(words)
        cp = np.concatenate([known.of(np.array([END])), c1[:-1]])
        at = np.flatnonzero((c1 > 0) & (cp > 0))
        return at, cp[at], c1[at]

    def pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words, _ in _slices(batches):
            at, cp, c1 = known_pairs(words)
            pairs, one, n = np.unique(_pairs(words)[at], return_index=True, return_counts=True)
            yield pd.DataFrame({"key": pairs.view(np.int64), "steps": (_steps(cp[one]) * 256 + _steps(c1[one])).astype(np.int32), "n": n.astype(np.int32)})

    # Pairs met four times or more are told apart, to find the frequent ones; the rest only feed the mixture.
    pairs = seen.mapInPandas(pair_counts, "key long, steps int, n int").groupBy("key", "steps").agg(F.sum("n").alias("n"))
    pairs = written(pairs.groupBy(F.when(F.col("n") >= 4, F.col("key")).alias("key"), "steps", "n").agg(F.count("*").alias("pairs")), spark, "lm-pairs")
    steps = lambda c: F.round(4 * F.log2(c)).cast("int")
    met = pairs.select(F.expr("steps div 256").alias("cp"), (F.col("steps") % 256).alias("c1"), steps("n").alias("c2"), (F.col("n") * F.col("pairs")).alias("n"))
    met = met.unionByName(others.where("train").select(steps("cp").alias("cp"), steps("c1").alias("c1"), steps("c2").alias("c2"), "n"))
    mixture = learned_mixture(met.groupBy("cp", "c1", "c2").agg(F.sum("n").alias("n")).toArrow().to_pandas().sort_values(["cp", "c1", "c2"]), total, distinct)
    frequent = most_frequent(pairs.where("key IS NOT NULL"), "key", common_pairs)
    scale = mixture / np.array([1, max(total, 1), distinct + 1])
    divisor = total + 0.1 * (distinct + 1)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums over known pairs, and the pairs that are not frequent, which count as met in their own text only.

        `kind` is 0 for a held-out pair, 1 for a training pair, and 2 to 5 for the sums of a text.
        """
        for rows, words, counts in _slices(batches):
            at, cp, c1 = known_pairs(words)
            weight, pairs = scale[bucket_of(cp)], _pairs(words)[at]
            rest, one, c2 = weight[:, 1] * c1 + weight[:, 2], weight[:, 0] / cp, frequent.of(pairs)
            text, ids, train = np.repeat(np.arange(len(rows)), counts)[at], rows["doc_id"].to_numpy(), rows["train"].to_numpy()
            open_ = np.flatnonzero(c2 == 0)
            spread = np.cumsum(words)[np.cumsum(counts) - 1].view(np.int64)  # differs even between equal texts and ids
            score = np.log10(rest + one * np.where(c2 > 0, c2, train[text]))
            sums = [counts, np.bincount(text, minlength=len(rows)), np.bincount(text, np.log10((c1 + 0.1) / divisor), len(rows)), np.bincount(text, score, len(rows))]
            yield pd.DataFrame({
                "pair": np.concatenate([pairs[open_].view(np.int64), np.tile(spread, 4)]), "doc_id": np.concatenate([ids[text[open_]], np.tile(ids, 4)]),
                "value": np.concatenate([(one[open_] / rest[open_]).astype(np.float32), *sums]),
                "kind": np.concatenate([train[text[open_]], np.repeat([2, 3, 4, 5], len(rows))]).astype(np.int8),
            })

    # A pair's count adds up its training rows; the sums of texts only pass through.
    own = (F.col("kind") == 1).cast("int")
    first = docs.mapInPandas(scored, "pair long, doc_id long, value double, kind byte").withColumn("c2", F.sum(own).over(Window.partitionBy("pair")))
    correction = F.log10((1 + F.col("value") * F.col("c2")) / (1 + F.col("value") * own))
    of_kind = lambda k: F.when(F.col("kind") == k, F.col("value")).otherwise(0.0)
    first = first.where((F.col("kind") > 1) | (F.col("c2") != own)).select(
        "doc_id", of_kind(2).cast("long").alias("n_tokens"), of_kind(3).cast("long").alias("n_known"), of_kind(4).alias("base_score"),
        F.when(F.col("kind") < 2, correction).otherwise(of_kind(5)).alias("score"),
    )
    weight = lambda k: F.element_at(F.array(*[F.lit(float(x)) for x in scale[:, k]]), F.when(F.col("cp") < 1, 1).otherwise(F.floor(F.log2("cp")) + 2).cast("int"))
    probability = weight(0) * F.col("c2") / F.greatest("cp", F.lit(1)) + weight(1) * F.col("c1") + weight(2)
    other = others.select(
        "doc_id", F.lit(0).alias("n_tokens"), F.when(F.col("c1") > 0, F.col("n")).otherwise(0).alias("n_known"),
        (F.col("n") * F.log10((F.col("c1") + 0.1) / divisor)).alias("base_score"), (F.col("n") * F.log10(probability)).alias("score"),
    )
    sums = first.unionByName(other).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return sums.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
