"""Text cleaning expressions.

Spark's ``trim`` removes only ASCII spaces, so trimming here uses a Unicode-aware regular
expression: tabs, non-breaking spaces and other Unicode white space go too.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every Unicode white space character (the characters Python's str.isspace() accepts), so
# trimming and deleting white space are plain character-set operations instead of regexes.
UNICODE_SPACES = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Trim Unicode white space from both ends; null stays null."""
    return F.trim(_col(c), F.lit(UNICODE_SPACES))


def delete_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of the given characters."""
    return F.translate(_col(c), chars, "")


def strip_punctuation(c: Column | str) -> Column:
    """Delete ',' '(' and ')'; keep accents, hyphens, slashes and spacing. Null stays null."""
    c = _col(c)
    for mark in ",()":
        c = F.replace(c, F.lit(mark), F.lit(""))
    return c


def blank_to_null(c: Column | str) -> Column:
    """Turn the empty string into null."""
    c = _col(c)
    return F.when(c != "", c)


def clean_text(c: Column | str) -> Column:
    """Warehouse text: trimmed, and null becomes the empty string."""
    return F.coalesce(ustrip(c), F.lit(""))


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column | str) -> Column:
    """Unicode NFC normalisation, so decomposed and composed spellings compare equal.

    Spark SQL has no normalisation function, so this is a small Arrow-batched pandas UDF.
    """
    return _nfc(_col(c))


@F.pandas_udf(T.StringType())
def _nfd(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFD", v) if isinstance(v, str) else v)


def nfd(c: Column | str) -> Column:
    """Unicode NFD normalisation, which parts accents from their letters."""
    return _nfd(_col(c))
