"""Reusable DataFrame operators: imputation, de-duplication and integrity checks."""

from statmart.operators.dedup import collapse_max, count_duplicates, first_by
from statmart.operators.imputation import impute_mean_cascade
from statmart.operators.quality import (
    check_columns,
    check_foreign_key,
    check_primary_key,
    null_counts,
)

__all__ = [
    "check_columns",
    "check_foreign_key",
    "check_primary_key",
    "collapse_max",
    "count_duplicates",
    "first_by",
    "impute_mean_cascade",
    "null_counts",
]
