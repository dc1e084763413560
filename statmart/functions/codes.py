"""Code, label and period expressions: province codes, province labels, quarters, causes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.functions.text import _col, ustrip

# A province label: a one- or two-digit code, optional separators ('-', en dash, ':'), a name.
# Examples: '28 - Madrid', '28: Madrid', '28–Madrid', '4 Name'.
PROVINCE_LABEL_PATTERN = r"^\s*(\d{1,2})\s*[-–:]*\s*(.+?)\s*$"

# Unicode white space as a Java regex class (Java's plain \s is ASCII only).
_WS = r"[\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# A run of two or more white space characters, which separates a cause code from its name.
_SPACE_RUN = _WS + "{2,}"

# A quarter such as '2019T3'.
QUARTER_PATTERN = r"^(\d{4})T([1-4])$"

# The label pattern as run by Spark: white space is any Unicode white space character, as in a
# Python regular expression; digits are ASCII digits.
_LABEL = PROVINCE_LABEL_PATTERN.replace("\\s", _WS).replace("\\d", "[0-9]")


def pad_code(c: Column | str) -> Column:
    """Left-pad a code with '0' to 2 characters; longer codes are kept whole."""
    c = _col(c)
    return F.when(F.length(c) < 2, F.lpad(c, 2, "0")).otherwise(c)


def normalize_code(n: Column | str) -> Column:
    """Province code from a cleaned integer: floor-divide by 10 once if 100 or more, pad to 2.

    4 gives '04', 280 gives '28', 2800 gives '280'; null stays null.
    """
    n = _col(n)
    fixed = F.when(n >= 100, F.call_function("div", n, F.lit(10))).otherwise(n).cast("string")
    return F.lpad(fixed, F.greatest(F.length(fixed), F.lit(2)), F.lit("0"))


def repair_trailing_zero(n: Column | str) -> Column:
    """Legacy repair of inflated codes: divide by 10 when at least 10 and a multiple of 10."""
    n = _col(n)
    return F.when((n >= 10) & (n % 10 == 0), F.floor(n / 10)).otherwise(n).cast("long")


def repair_by_year(n: Column | str, year: Column | str, years=(2009, 2016)) -> Column:
    """Legacy repair of inflated municipality numbers: floor-divide by 10 in the given years."""
    n, year = _col(n), _col(year)
    return F.when(year.isin(list(years)), F.floor(n / 10)).otherwise(n).cast("long")


def province_code_from_label(label: Column | str) -> Column:
    """Two-character province code from a label such as '4 - Name'; null when it does not match."""
    # A matched code has one or two digits, so an empty one means that the label does not match.
    return F.lpad(F.nullif(F.regexp_extract(_col(label), _LABEL, 1), F.lit("")), 2, "0")


def province_name_from_label(label: Column | str) -> Column:
    """Province name from a label such as '04 - Name'; null when it does not match."""
    return F.nullif(F.regexp_extract(_col(label), _LABEL, 2), F.lit(""))


def parse_quarter_year(period: Column | str) -> Column:
    """Year of a quarter such as '2019T3' (after trimming); null for anything else."""
    return F.nullif(F.regexp_extract(ustrip(period), QUARTER_PATTERN, 1), F.lit("")).cast("long")


def parse_year(period: Column | str) -> Column:
    """Year of a period that is digits only (after trimming); null for anything else."""
    p = ustrip(period)
    return F.when(p.rlike(r"^[0-9]+$"), p.try_cast("long"))


def split_cause(cause: Column | str) -> tuple[Column, Column]:
    """Split a trimmed cause once at its first run of two or more white space characters.

    '007-019  II.Neoplasias' gives ('007-019', 'II.Neoplasias'); without such a run the whole
    text is the code and the name is null.
    """
    parts = F.split(ustrip(cause), _SPACE_RUN, 2)
    return F.get(parts, 0), F.get(parts, 1)


def year_from_file_name(file_name: Column | str) -> Column:
    """The first run of digits in a file name as an integer; null when there is none."""
    digits = F.regexp_extract(_col(file_name), r"[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("int"))
