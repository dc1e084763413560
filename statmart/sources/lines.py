"""Population files arrive as text lines; this module splits them into positional cells.

Line 1 of a population file is a title and line 2 its header, whose names drift between
years; data lines follow. Fields are ';'-separated with no quoting. Cells are addressed by
position, never by header name, so header drift cannot shift a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELD_SEPARATOR = ";"
# A population data line has seven fields: province code, province name, municipality
# number, municipality name, total, male, female.
POPULATION_FIELDS = 7
FIRST_DATA_LINE = 3
CELL_COLUMNS = [f"c{i}" for i in range(1, POPULATION_FIELDS + 1)]


def split_population_lines(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """Data lines (line 3 on) of the given downloads, split into cells.

    ``fetches`` carries fetch_id, country, file_name and year of the downloads to read; its
    rows are few (one per file), so the join is a broadcast chosen at run time. Output:
    line_id, fetch_id, country, file_name, year, line_no, line, n_fields, over_long, c1..c7.
    ``n_fields`` counts ';'-separated fields (an empty line has 1); a cell beyond the end of
    the line is null, an empty cell the empty string.
    """
    data = lines.filter(F.col("line_no") >= FIRST_DATA_LINE).join(fetches, "fetch_id")
    # Split once into a column; the cells below all read it.
    data = data.withColumn("_parts", F.split(F.col("line"), FIELD_SEPARATOR, -1))
    parts = F.col("_parts")
    return data.select(
        "line_id",
        "fetch_id",
        "country",
        "file_name",
        F.col("year").cast("int").alias("year"),
        "line_no",
        "line",
        F.size(parts).alias("n_fields"),
        (F.size(parts) > POPULATION_FIELDS).alias("over_long"),
        *[F.get(parts, i).alias(c) for i, c in enumerate(CELL_COLUMNS)],
    )


def parse_population_lines(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """Positional text cells of every data line, tagged with country, year and field count."""
    return split_population_lines(lines, fetches).select(
        "line_id", "fetch_id", "country", "year", "line_no", "n_fields", "over_long", *CELL_COLUMNS
    )


def quarantine_bad_lines(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """Data lines with more fields than the population layout, text unchanged."""
    return (
        split_population_lines(lines, fetches)
        .filter(F.col("over_long"))
        .select("line_id", "fetch_id", "country", "file_name", "line_no", "n_fields", "line")
    )
