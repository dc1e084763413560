"""Staging from the landed raw files alone: country, dataset and year come from a file's place and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions import year_from_file_name
from statmart.plans import staging as st
from statmart.sinks.raw import DEATHS_HEADER, SECTOR_HEADER
from statmart.sources.csv_records import FILE, read_records, record_cells
from statmart.sources.lines import CELL_COLUMNS, FIELD_SEPARATOR, FIRST_DATA_LINE

SECTOR_FILE, DEATHS_FILE = "economic_sector_province.csv", "death_causes_province.csv"


def stage_files(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The staged population, sector and deaths rows of the raw files.

    They equal those staged from the landing tables, but that row ids count within a file and an empty cell is a missing one.
    """
    other = ~F.col("file_name").isin(SECTOR_FILE, DEATHS_FILE)
    file_id = F.xxhash64(*FILE)
    cells = record_cells(read_records(spark, raw_dir, other).filter(F.col("record_no") >= FIRST_DATA_LINE), CELL_COLUMNS)
    lines = cells.select(
        file_id.alias("fetch_id"), F.col("record_no").alias("line_id"), F.col("record_no").alias("line_no"),
        F.concat_ws(FIELD_SEPARATOR, *[F.coalesce(c, F.lit("")) for c in CELL_COLUMNS]).alias("line"),
    )
    files = spark.read.schema("value string, country string, file_name string").text(raw_dir).filter(other).select(*FILE).distinct()
    files = files.select(file_id.alias("fetch_id"), *FILE, year_from_file_name("file_name").alias("year"))
    population = st.drop_incomplete_population(st.clean_population(lines, files)).select(*st.POPULATION_COLUMNS)

    table = lambda name, header: record_cells(read_records(spark, raw_dir, F.col("file_name") == name).filter(F.col("record_no") > 1), header)
    sector = st.stage_sector(None, table(SECTOR_FILE, SECTOR_HEADER))
    deaths = st.stage_deaths(None, table(DEATHS_FILE, DEATHS_HEADER).withColumnRenamed("record_no", "row_id"))
    return {"population": population, "sector": sector, "deaths": deaths}


def staged_totals(staged: dict[str, DataFrame]) -> DataFrame:
    """(COUNTRY, dataset, YEAR, rows, total) of staged tables; a null year is a group of its own."""
    out = None
    for dataset, df in staged.items():
        value = F.col("POBLATION" if dataset == "population" else "TOTAL")
        total = F.sum(value.try_cast("decimal(38,10)")).cast("double")  # exact, so the order of rows doesn't matter
        rows = df.groupBy("COUNTRY", "YEAR").agg(F.count(F.lit(1)).alias("rows"), total.alias("total"))
        rows = rows.select("COUNTRY", F.lit(dataset).alias("dataset"), F.col("YEAR").cast("long").alias("YEAR"), "rows", "total")
        out = rows if out is None else out.unionByName(rows)
    return out
