"""Near-duplicate documents by Order MinHash over word shingles, verified by aligning them."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.llm.components import connected_components
from statmart.llm.hashing import TextBlock, mixed, text_slices
from statmart.llm.shared_folder import written

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches per document, and shingles per sketch.
SKETCHES, PER_SKETCH = 24, 3
#: Places of the bitmap that marks documents with candidates.
MARKS = 1 << 23
#: 64-bit words of a text's profile.
PROFILE = 16
#: Share of the shingles of two texts, taken together, that may belong to one of them only.
APART = (1 - SIMILARITY) / (1 + SIMILARITY)
#: Width of a band of like text sizes, as a logarithm, and how many bands away a similar text can lie.
BAND = 0.1
REACH = ceil(-log(SIMILARITY) / BAND)


def labelled_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts in a row, and the number of shingles per text.

    Words are lower case, parted by ASCII white space. A shingle's hash holds how often it stood
    before in its text, so the shingles of a text differ. A text of fewer words than a shingle is
    one shingle; a text without words has none.
    """
    block = TextBlock([t.lower() for t in texts])
    start, end = block.words()
    words = block.span_hashes(start, end)
    count = np.diff(np.searchsorted(start, block.ends), prepend=0)
    last = np.cumsum(count)
    shingles = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(texts)), shingles)
    first = np.arange(len(text)) + np.repeat(last - count - np.cumsum(shingles) + shingles, shingles)
    value = np.zeros(len(text), np.uint64)
    for i in range(SHINGLE):
        here = first + i < last[text]
        value[here] = mixed(value[here] * np.uint64(3) + words[first[here] + i])
    order = np.argsort(mixed(value + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = (value[order[1:]] != value[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    begun = np.flatnonzero(new)
    seen = np.zeros(len(order), np.uint64)
    seen[order] = np.arange(len(order)) - np.repeat(begun, np.diff(begun, append=len(order)))
    return mixed(value + seen * np.uint64(0xC2B2AE3D27D4EB4F)), shingles


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """For each of the random orders, a hash of its least shingles in the order of the text."""
    seeds = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64))[:, None]
    ranks = (shingles[None, :] ^ seeds) * np.uint64(0xD6E8FEB86659FD93)
    ranks ^= ranks >> np.uint64(32)
    if len(shingles) > PER_SKETCH:
        at = np.sort(np.argpartition(ranks, PER_SKETCH - 1, axis=1)[:, :PER_SKETCH], axis=1)
    else:
        at = np.tile(np.arange(len(shingles)), (SKETCHES, 1))
    value = seeds[:, 0].copy()
    for column in at.T:
        value = mixed(value * np.uint64(3) + shingles[column])
    return value.view(np.int64)


def profile(shingles: np.ndarray) -> np.ndarray:
    """For each of 64 * PROFILE groups of shingles, whether the text has an odd number of them, as bits.

    A shingle that only one of two texts has changes one bit, so they have at least as many such
    shingles as their profiles have different bits.
    """
    odd = np.bincount(shingles % (64 * PROFILE), minlength=64 * PROFILE) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that align in order, over all shingles of both texts; 0 if it can't reach `least`.

    As the shingles of a text differ, an alignment is a rising run among the shared ones. Texts of
    similarity `least` have so few other shingles that matches further apart than these can't
    belong to the alignment; they lie outside the band.
    """
    total = len(a) + len(b)
    _, i, j = np.intersect1d(a, b, return_indices=True)
    if not len(i) or len(i) < least * (total - len(i)) - 1e-9:
        return 0.0
    order = np.argsort(i)
    i, j = i[order], j[order]
    j = j[np.abs(i - j) <= total * (1 - least) / (1 + least) + 1]
    run: list[int] = []
    if len(j) and (np.diff(j) > 0).all():
        run = j
    else:
        for x in j.tolist():
            at = bisect_left(run, x)
            run[at : at + 1] = [x]
    similarity = len(run) / (total - len(run))
    return similarity if similarity >= least - 1e-12 else 0.0


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys, texts = batch["doc_id"].tolist(), batch["text"].tolist()
        for a, b in text_slices(texts):
            shingles, count = labelled_shingles(texts[a:b])
            parts = np.split(shingles, np.cumsum(count)[:-1])
            content = [" ".join(t.lower().split()) for t in texts[a:b]]
            yield pd.DataFrame({"doc_id": keys[a:b], "content": content, "sketches": [order_sketches(p) if len(p) else None for p in parts]})


def _marked(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the place of each id is marked. The bits stay packed, since the bitmap goes through the driver to every task."""
    place = ids % (64 * len(bitmap))
    return (bitmap[place // 64] >> (place % 64) & 1).astype(bool)


def _shingles_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id, shingles, their number `size` and `profile` of the documents with one of the ids, and of few others.

    The ids are marked in a bitmap of fixed size, so that the texts of other documents are passed
    over where they are read and not shuffled. Further ids on a marked place do no harm.
    """
    place = F.pmod("doc_id", F.lit(MARKS))
    bit = F.expr("shiftleft(1L, cast(place % 64 AS int))")
    marks = ids.select(place.alias("place")).groupBy(F.expr("place div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow().to_pandas()
    bitmap = np.zeros(MARKS // 64, np.int64)
    bitmap[marks["at"]] = marks["bits"]

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[_marked(bitmap, batch["doc_id"].to_numpy(np.int64))]
            keys, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for a, b in text_slices(texts):
                shingles, count = labelled_shingles(texts[a:b])
                parts = np.split(shingles.astype(np.uint32), np.cumsum(count)[:-1])
                yield pd.DataFrame({"doc_id": keys[a:b], "shingles": [p.tobytes() for p in parts], "size": count, "profile": [profile(p) for p in parts]})

    return docs.where("doc_id IS NOT NULL").mapInPandas(shingle, "doc_id long, shingles binary, size long, profile array<long>")


@F.pandas_udf(T.BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    read = lambda x: np.frombuffer(x, np.uint32)
    return pd.Series([aligned_similarity(read(x), read(y)) > 0 for x, y in zip(a, b, strict=True)], dtype=bool)


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the least doc_id among a document's direct and indirect near duplicates.

    Two texts are near duplicates if at least 0.8 of their five-word shingles align in order.
    Candidates share a sketch: the hash of the three shingles that come first in a random order,
    taken in the order of the text. Texts of equal words form one class at once, and only one of
    them goes on. Each text is first compared with the least document of a sketch, the one it shares
    most sketches with. Then all texts of a sketch are compared with its most typical ones, one for
    each size, which joins large groups by few comparisons. Last come all pairs that share a sketch,
    are not in one class by then and can be similar by their sizes, their profiles and the shingles that
    only one of them has. So no two texts that share a sketch stay apart untested.

    Every input row gives one row. Texts without words, null ones included, are classes of their
    own. Rows that share a doc_id, or have none, are joined in one class.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    named = docs.withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas has no integers with nulls
    rows = named.mapInPandas(_sketched, "doc_id string, content string, sketches array<long>")
    rows = rows.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("content", F.unhex(F.md5("content")))
    rows = written(rows, spark, "duplicates-sketches")
    texts = rows.where("sketches IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("node"), F.first("sketches").alias("sketches"))
    texts = written(texts, spark, "duplicates-texts")

    shared = texts.select("node", F.posexplode("sketches").alias("i", "sketch")).select("node", F.xxhash64("i", "sketch").alias("sketch"), "i")
    hubs = shared.groupBy("sketch", "i").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Most sketches belong to one text only; what follows reads the others.
    shared = written(shared.join(hubs, ["sketch", "i"]).select("sketch", "node", "hub"), spark, "duplicates-shared")
    pairs = shared.where("node <> hub").groupBy("node", "hub").agg(F.count("*").alias("n"))
    pairs = written(pairs, spark, "duplicates-pairs")

    paired = pairs.select(F.col("node").alias("doc_id")).unionByName(pairs.select(F.col("hub").alias("doc_id")))
    shingles = written(_shingles_of(docs, paired), spark, "duplicates-shingles")
    best = pairs.groupBy("node").agg(F.max_by("hub", F.struct("n", -F.col("hub"))).alias("hub"))
    links = written(_verified(shingles, best), spark, "duplicates-links")
    classes = connected_components(spark, links)
    tested, traits = best, None
    for every in (False, True):
        members = _parted(shared, classes)
        if traits is None:
            traits = written(_traits(shingles, members), spark, "duplicates-traits")
        untested = written(_untested(members, traits, every).join(tested, ["node", "hub"], "left_anti"), spark, "duplicates-untested")
        links = written(_verified(shingles, untested), spark, "duplicates-links")
        if not links.isEmpty():
            classes = connected_components(spark, classes.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links))
        tested = tested.unionByName(untested)

    named = texts.select("content", "node").join(classes, "node", "left").select("content", F.coalesce("root", "node").alias("class_id"))
    found = rows.select("doc_id", "content", F.col("sketches").isNotNull().alias("told")).join(named, "content", "left")
    return found.select("doc_id", F.when(F.col("told"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"))


def _parted(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """sketch, node and root of all texts of those sketches that are found in several classes."""
    members = shared.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parted = members.groupBy("sketch").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    return members.select("sketch", "node", "root").join(parted.select("sketch"), "sketch")


def _traits(shingles: DataFrame, members: DataFrame) -> DataFrame:
    """For each member: size, profile, and `excess`, its shingles that no other member has over those it may have for itself.

    Two similar texts have no positive sum of `excess`: their own shingles are at most a ninth of all.
    """
    rows = shingles.withColumnRenamed("doc_id", "node").join(members.select("node").distinct(), "node", "left_semi")
    pieces = rows.select("node", F.explode(_codes("shingles")).alias("shingle"))
    alone = pieces.groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("n")).where("n = 1").groupBy("node").agg(F.count("*").alias("alone"))
    excess = F.coalesce("alone", F.lit(0)) - APART * F.col("size")
    return rows.join(alone, "node", "left").select("node", "size", "profile", excess.alias("excess"))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _codes(shingles: pd.Series) -> pd.Series:
    return shingles.map(lambda x: np.frombuffer(x, np.uint32).astype(np.int64))


def _untested(members: DataFrame, traits: DataFrame, every: bool) -> DataFrame:
    """Pairs (node, hub), hub being less, that share a sketch, are in different classes and can be similar.

    These are all such pairs if `every`. Else the texts of a sketch are dealt into bands of like size,
    and each text is paired with the most typical one, that of least `excess`, of every band within
    reach. Pairs that differ too much in size, profile or excess are left out before any shingles are read.
    """
    members = members.join(traits, "node")
    least = members.groupBy("sketch").agg(F.min("excess").alias("_least"))
    members = members.join(least, "sketch").where(F.col("excess") + F.col("_least") <= 1e-6).drop("_least")
    members = members.withColumn("band", F.lit(0) if every else F.floor(F.log("size") / BAND).cast("int"))
    other = members
    if not every:
        other = members.groupBy("sketch", "band").agg(F.min_by(F.struct("node", "root", "size", "profile", "excess"), F.struct("excess", "node")).alias("chosen"))
        other = other.select("sketch", F.explode(F.sequence(F.col("band") - REACH, F.col("band") + REACH)).alias("band"), "chosen.*")
    other = other.select(*[F.col(c).alias(f"_{c}") for c in ("sketch", "band", "node", "root", "size", "profile", "excess")])
    differ = sum(F.bit_count(F.col("profile")[i].bitwiseXOR(F.col("_profile")[i])) for i in range(PROFILE))
    own = APART * (F.col("size") + F.col("_size")) + 1e-6
    near = (F.abs(F.col("size") - F.col("_size")) <= own) & (F.col("excess") + F.col("_excess") <= 1e-6) & (differ <= own)
    near &= (F.col("root") > F.col("_root")) if every else (F.col("root") != F.col("_root"))
    pairs = members.join(other, (F.col("_sketch") == F.col("sketch")) & (F.col("_band") == F.col("band")) & near)
    return pairs.select(F.greatest("node", "_node").alias("node"), F.least("node", "_node").alias("hub")).distinct()


def _verified(shingles: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (node, hub) of similar texts, as a and b."""
    one = shingles.select(F.col("doc_id").alias("node"), F.col("shingles").alias("left"))
    other = shingles.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("right"))
    return pairs.join(one, "node").join(other, "hub").where(_similar("left", "right")).select(F.col("node").alias("a"), F.col("hub").alias("b"))
