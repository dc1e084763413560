"""Bring over-long population lines back when their fields can be read in exactly one way.

A line has too many fields when a name holds the separator or text follows the last column. A
reading gives one field to each number column and one or more neighbouring fields to each name. It
fits if all seven values are present and the total is the sum of its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions import blank_to_null, clean_int, normalize_code, strip_punctuation
from statmart.plans import staging as st
from statmart.sources.lines import FIELD_SEPARATOR

VALUES = ["CPRO", "CPRO_NAME", "MUN_NUMBER", "MUN_NAME", "POBLATION", "MALE", "FEMALE"]


def _readings(fields: Column, numbers: Column) -> Column:
    """The distinct fitting readings of a line, from its fields and what they are as numbers.

    They follow from where the municipality number and the total stand, so only places that hold
    numbers, and totals that are the sum of the next two, are combined.
    """
    n = F.size(fields)
    at = lambda i: F.get(numbers, i)
    name = lambda first, length: strip_punctuation(blank_to_null(F.array_join(F.slice(fields, first + 1, length), FIELD_SEPARATOR)))
    totals = F.filter(F.sequence(F.lit(4), n - 3), lambda i: at(i) == at(i + 1).cast("decimal(20,0)") + at(i + 2))
    places = F.filter(F.sequence(F.lit(2), n - 5), lambda i: at(i).isNotNull())

    def reading(place: Column, total: Column) -> Column:
        values = [normalize_code(at(F.lit(0))), name(F.lit(1), place - 1), at(place), name(place + 1, total - place - 1), at(total), at(total + 1), at(total + 2)]
        return F.struct(*[v.alias(c) for v, c in zip(values, VALUES, strict=True)])

    combined = F.flatten(F.transform(places, lambda p: F.transform(F.filter(totals, lambda t: t > p + 1), lambda t: reading(p, t))))
    return F.array_distinct(F.filter(combined, lambda r: r["CPRO"].isNotNull() & r["CPRO_NAME"].isNotNull() & r["MUN_NAME"].isNotNull()))


def repair_long_lines(parsed: DataFrame) -> DataFrame:
    """One row per over-long line of :func:`~statmart.plans.staging.parse_population`.

    ``readings`` counts the fitting readings that differ in their cleaned values; ``status`` is
    'repaired' for one, 'ambiguous' for more and 'unfit' for none. Only repaired lines have values.
    """
    lines = parsed.filter("over_long").select("LINE_ID", "COUNTRY", "YEAR", "FETCH_ID", "file_name", "line_no", "line", F.split("line", FIELD_SEPARATOR, -1).alias("_fields"))
    lines = lines.withColumn("_numbers", F.transform("_fields", clean_int))
    found = lines.withColumn("_found", _readings(F.col("_fields"), F.col("_numbers")))
    n = F.size("_found").cast("long")
    status = F.when(n == 1, "repaired").when(n > 1, "ambiguous").otherwise("unfit")
    only = F.when(n == 1, F.get("_found", F.lit(0)))
    return found.select("LINE_ID", "COUNTRY", "YEAR", status.alias("status"), n.alias("readings"), *[only[c].alias(c) for c in VALUES], "FETCH_ID", "file_name", "line_no", "line")


def with_repaired_lines(parsed: DataFrame, repairs: DataFrame) -> DataFrame:
    """The staged population rows with those of repaired lines added; all other rows stay as they are."""
    staged = st.drop_incomplete_population(parsed.filter(~F.col("over_long"))).select(*st.POPULATION_COLUMNS)
    return staged.unionByName(repairs.filter(F.col("status") == "repaired").select(*st.POPULATION_COLUMNS))
