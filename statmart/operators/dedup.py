"""De-duplication operators that keep an explicit order instead of relying on input order.

Spark rows have no implicit order, so "the first row per key" always names its ordering
column. Each operator is one partial-aggregating ``groupBy``: a hot key is combined map-side
before the shuffle, never gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Column | str
) -> DataFrame:
    """One row per key: ``cols`` taken from the row with the smallest ``order``."""
    order = F.col(order) if isinstance(order, str) else order
    picked = F.min_by(F.struct(*cols), order).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])


def collapse_max(df: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Merge repeated keys, taking each measure's maximum on its own (``{out: in}``)."""
    return df.groupBy(*keys).agg(*[F.max(src).alias(dst) for dst, src in measures.items()])


def count_duplicates(df: DataFrame, keys: Sequence[str], scope: Sequence[str]) -> DataFrame:
    """Per scope: ``duplicates`` (rows beyond the first per key) and ``keys_repeated``."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(*scope).agg(
        F.sum(F.col("_n") - 1).cast("long").alias("duplicates"),
        F.count_if(F.col("_n") > 1).alias("keys_repeated"),
    )
