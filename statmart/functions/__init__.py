"""Column expressions: each takes and returns a ``Column`` and runs inside whole-stage codegen."""

from statmart.functions.codes import (
    PROVINCE_LABEL_PATTERN,
    QUARTER_PATTERN,
    normalize_code,
    pad_code,
    parse_quarter_year,
    parse_year,
    province_code_from_label,
    province_name_from_label,
    repair_by_year,
    repair_trailing_zero,
    split_cause,
    year_from_file_name,
)
from statmart.functions.numbers import (
    clean_count,
    clean_int,
    parse_share,
    round_half_even,
)
from statmart.functions.text import (
    blank_to_null,
    clean_text,
    nfc,
    nfd,
    strip_punctuation,
    ustrip,
)

__all__ = [
    "PROVINCE_LABEL_PATTERN",
    "QUARTER_PATTERN",
    "blank_to_null",
    "clean_count",
    "clean_int",
    "clean_text",
    "nfc",
    "nfd",
    "normalize_code",
    "pad_code",
    "parse_quarter_year",
    "parse_share",
    "parse_year",
    "province_code_from_label",
    "province_name_from_label",
    "repair_by_year",
    "repair_trailing_zero",
    "round_half_even",
    "split_cause",
    "strip_punctuation",
    "ustrip",
    "year_from_file_name",
]
