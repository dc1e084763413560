"""SimHash fingerprints of documents, and search within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms are runs without white space; longer ones are cut, so that unspaced scripts have terms too.
TERM = r"\S{1,16}"
BITS = 128


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The keys and `fingerprint`, 32 hexadecimal digits, one row for each distinct key.

    Every distinct term of a text votes once with its hash: for a set bit, else against it, with the
    square of its length as weight, since long words tell more. Bits with more votes for than against are set. All of a
    text counts. Texts without a term, null ones included, have the fingerprint zero. If rows share
    a key, their texts count as one. Two bit counters share a long, which halves the sums to keep.
    """
    terms = texts.select(*keys, F.explode_outer(F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), 0))).alias("_term"))
    weight = F.length("_term").cast("long") * F.length("_term")
    hashed = terms.select(*keys, weight.alias("_w"), F.xxhash64("_term").alias("_h0"), F.xxhash64("_term", F.lit(1)).alias("_h1"))
    pair = F.lit((1 << 32) + 1)
    sums = [F.sum(F.shiftrightunsigned(f"_h{h}", i).bitwiseAND(pair) * F.col("_w")).alias(f"_v{h}_{i}") for h in (0, 1) for i in range(32)]
    votes = hashed.groupBy(*keys).agg(F.sum("_w").alias("_w"), *sums)
    return votes.select(*keys, F.concat(_half(0), _half(1)).alias("fingerprint"))


def _half(h: int) -> Column:
    """16 digits from the 64 counters of one hash."""
    word = F.lit(0).cast("long")
    for i in range(32):
        both = F.col(f"_v{h}_{i}")
        low, high = both.bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(both, 32)
        for bit, count in ((i, low), (i + 32, high)):
            word = word.bitwiseOR(F.when(2 * count > F.col("_w"), F.lit(1 << bit if bit < 63 else -(1 << 63))).otherwise(F.lit(0)))
    return F.lower(F.lpad(F.hex(word), 16, "0"))


def _word(fingerprint: Column, h: int) -> Column:
    """One half of a fingerprint as a signed long."""
    at = 16 * h + 1
    digits = [F.conv(F.substring(fingerprint, at + i, 8), 16, 10).cast("long") for i in (0, 8)]
    return F.shiftleft(digits[0], 32).bitwiseOR(digits[1])


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    first, second = (F.bit_count(_word(a, h).bitwiseXOR(_word(b, h))) for h in (0, 1))
    return first + second


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits: 1 for equal fingerprints, about a half for unrelated texts."""
    return 1 - distance(a, b) / float(BITS)


def within_radius(queries: DataFrame, table: DataFrame, radius: int = 6) -> DataFrame:
    """All pairs of a query's and a table's distinct fingerprints that differ in `radius` bits at most.

    The digits are dealt into radius + 2 blocks. Two fingerprints within the radius agree on two
    blocks at least, so that a table for each choice of two blocks, joined on them, finds every
    pair. Both inputs have a column `fingerprint`; the result has `query`, `fingerprint`, `distance`.
    """
    if not 0 <= radius <= 14:
        raise ValueError("the radius must lie between 0 and 14")
    blocks = [(i * 32 // (radius + 2) + 1, (i + 1) * 32 // (radius + 2)) for i in range(radius + 2)]

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        part = lambda b: F.substring("fingerprint", b[0], b[1] - b[0] + 1)
        keys = [F.struct(F.lit(t).alias("t"), part(a).alias("a"), part(b).alias("b")) for t, (a, b) in enumerate(combinations(blocks, 2))]
        return rows.select("fingerprint").where("fingerprint IS NOT NULL").distinct().select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("_key"))

    pairs = keyed(queries, "query").join(keyed(table, "fingerprint"), "_key")
    near = pairs.withColumn("distance", distance(F.col("query"), F.col("fingerprint"))).where(F.col("distance") <= radius)
    return near.select("query", "fingerprint", "distance").distinct()
