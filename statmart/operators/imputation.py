"""Mean imputation in two levels: the group's mean, then the mean of the whole scope.

A missing value takes the mean of the observed values of its group. Values still missing
(their group has no observation) take the mean of *all* values of the scope after that
first fill, imputed ones included. Rows whose group key has a null part get no group fill
and count in the scope mean only when observed.

The plan is aggregate-and-join, never a window: one partial-aggregating ``groupBy`` gives
per-group statistics (one row per group, however large the group), the scope means are
derived from those statistics, and both are joined back on equality keys. A hot group
therefore never lands in a single task, and the joined side is as small as the number of
groups, which lets adaptive execution broadcast it when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_OBSERVED = "observed"
LEVEL_GROUP = "group"
LEVEL_SCOPE = "country"
LEVEL_NONE = "none"
#: Sums are taken in decimals, so that the order of rows can't tip a mean that ends in a half. They
#: hold 28 whole digits; values beyond count as missing in means, and sums beyond give no mean.
EXACT = "decimal(38,10)"


def impute_mean_cascade(
    df: DataFrame,
    value: str,
    group_cols: Sequence[str],
    scope_cols: Sequence[str],
    out: str = "filled",
) -> DataFrame:
    """Add ``out`` (the value after both fills), ``fill_level`` and ``fill_value``.

    ``group_cols`` are the grouping columns *within* a scope; ``scope_cols`` partition the data
    into independent scopes (for example one per country). ``fill_level`` is 'observed',
    'group', 'country' or 'none'; ``fill_value`` is the mean used before rounding, null for
    observed and unfilled values.
    """
    scope_cols, group_cols = list(scope_cols), list(group_cols)
    keys = scope_cols + group_cols
    v = F.col(value)
    stats = df.groupBy(*keys).agg(
        F.try_sum(v.try_cast(EXACT)).cast("double").alias("_s"),
        F.count(v.try_cast(EXACT)).alias("_n_obs"),
        F.count(F.lit(1)).alias("_n"),
    )
    key_complete = F.lit(True)
    for k in group_cols:
        key_complete = key_complete & F.col(k).isNotNull()
    fillable = key_complete & (F.col("_n_obs") > 0)
    filled_rows = F.when(fillable, F.col("_n") - F.col("_n_obs")).otherwise(F.lit(0))
    scope = stats.groupBy(*scope_cols).agg(
        F.try_divide(
            F.try_sum(
                (
                    F.col("_s")
                    + F.when(fillable, filled_rows * F.try_divide("_s", "_n_obs")).otherwise(0.0)
                ).try_cast(EXACT)
            ).cast("double"),
            F.sum(F.col("_n_obs") + filled_rows),
        ).alias("_scope_mean")
    )
    group_mean = stats.filter(fillable).select(
        *keys, F.try_divide("_s", "_n_obs").alias("_group_mean")
    )
    joined = df.join(group_mean, keys, "left").join(scope, scope_cols, "left")
    level = (
        F.when(v.isNotNull(), F.lit(LEVEL_OBSERVED))
        .when(F.col("_group_mean").isNotNull(), F.lit(LEVEL_GROUP))
        .when(F.col("_scope_mean").isNotNull(), F.lit(LEVEL_SCOPE))
        .otherwise(F.lit(LEVEL_NONE))
    )
    fill = F.when(v.isNull(), F.coalesce(F.col("_group_mean"), F.col("_scope_mean")))
    return (
        joined.withColumn("fill_level", level)
        .withColumn("fill_value", fill)
        .withColumn(out, F.coalesce(v.cast("double"), F.col("fill_value")))
        .drop("_group_mean", "_scope_mean")
    )
