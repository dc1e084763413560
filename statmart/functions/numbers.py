"""Number parsing expressions for locale-formatted cells.

Every parser is total: text that is not a number becomes null instead of raising, and
overflowing digit strings become null through ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.functions.text import UNICODE_SPACES, _col, delete_chars, ustrip

# Spellings of a missing value that some exports write out as text.
MISSING_TOKENS = ("", "nan", "None")

# Digits with optional '.' thousands groups and optional ',' decimals: 23, 23,4, 1.234,5.
_SHARE = r"^[0-9]+(\.[0-9]{3})*(,[0-9]+)?$"


def clean_int(c: Column | str) -> Column:
    """Integer cell: trim, delete '.' and Unicode white space, then digits only.

    ``2.467`` gives 2467, ``1 234`` gives 1234, ``007`` gives 7; empty, ``nan``, ``None``
    and any other text give null.
    """
    c = _col(c)
    plain = F.replace(c, F.lit("."), F.lit("")).try_cast("long")  # most cells, much faster than the general way
    return F.when(c.rlike(r"^[0-9.]*\z"), plain).otherwise(digits_to_long(delete_chars(c, "." + UNICODE_SPACES)))


def digits_to_long(s: Column) -> Column:
    """A non-empty string of ASCII digits as a long (null on overflow); anything else null.

    One expression chain that reads ``s`` once, so the optimizer can inline it (into pushed
    filters, for example) without multiplying the work.
    """
    return F.nullif(F.regexp_extract(s, r"^[0-9]+$", 0), F.lit("")).try_cast("long")


def clean_count(c: Column | str) -> Column:
    """Count cell: trim, delete '.' thousands marks, then digits only; else null.

    Unlike :func:`clean_int`, inner white space is not removed: ``1 234`` is null.
    """
    return digits_to_long(F.replace(ustrip(c), F.lit("."), F.lit("")))


def parse_share(c: Column | str) -> Column:
    """Percentage cell with decimal comma: ``23``, ``23,4``, ``1.234,5``; anything else null."""
    s = ustrip(c)
    num = F.replace(F.replace(s, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(s.rlike(_SHARE), num.try_cast("double"))


def round_half_even(c: Column | str) -> Column:
    """Round to a whole number, ties to even (2.5 gives 2, 3.5 gives 4)."""
    return F.bround(_col(c), 0).try_cast("long")
