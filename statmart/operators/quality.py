"""Integrity checks that return violations as DataFrames instead of failing a write.

Parquet tables enforce no key, so primary keys, foreign keys and column limits are queries
that run before a load. Each check computes all its counts in one aggregation per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def check_primary_key(df: DataFrame, keys: Sequence[str], scope: Sequence[str]) -> DataFrame:
    """Per scope: ``violations``, the rows beyond the first per key value, summed (> 0 only)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return per_key.groupBy(*scope).agg(F.sum(F.col("_n") - 1).cast("long").alias("violations"))


def check_foreign_key(
    child: DataFrame, parent: DataFrame, keys: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Per scope: ``orphans``, child rows whose key has no parent row (> 0 only).

    Child rows are counted per key first, so the join sees each key once.
    """
    per_key = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_key.join(parent.select(*keys), list(keys), "left_anti")
        .groupBy(*scope)
        .agg(F.sum("_n").alias("orphans"))
    )


def check_columns(df: DataFrame, rules: Sequence[tuple[str, str, object]], scope: str) -> DataFrame:
    """Count rule violations per scope in one aggregation.

    ``rules`` holds (column, rule, parameter): 'not_null'; 'length' with a character limit;
    'range' for 32-bit integers. Returns (scope, column_name, rule, violations > 0).
    """
    aggs = []
    for i, (col, rule, param) in enumerate(rules):
        c = F.col(col)
        if rule == "not_null":
            bad = c.isNull()
        elif rule == "length":
            bad = F.length(c) > F.lit(int(param))
        elif rule == "range":
            bad = (c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX))
        else:
            raise ValueError(f"unknown rule {rule!r}")
        aggs.append(F.count_if(bad).alias(f"_v{i}"))
    counts = df.groupBy(scope).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    F.col(f"_v{i}").alias("violations"),
                )
                for i, (col, rule, _) in enumerate(rules)
            ]
        )
    )
    return (
        counts.select(scope, stacked.alias("_r"))
        .select(scope, "_r.*")
        .filter(F.col("violations") > 0)
    )


def null_counts(df: DataFrame, cols: Sequence[str], scope: Sequence[str]) -> DataFrame:
    """Per scope and column: the number of nulls, zero counts included (one aggregation)."""
    counts = df.groupBy(*scope).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])
    )
    return counts.select(*scope, stacked.alias("_r")).select(*scope, "_r.*")
