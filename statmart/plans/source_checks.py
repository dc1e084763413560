"""Checks of the built facts against their sources: unreadable rows, published totals, missing years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statmart.functions import (
    clean_count,
    clean_int,
    clean_text,
    parse_quarter_year,
    parse_year,
    province_code_from_label,
    split_cause,
    ustrip,
)
from statmart.plans import staging as st
from statmart.sources.deliveries import current_fetches, successful_fetches
from statmart.sources.lines import split_population_lines

ROW_COLUMNS = ["provincias", "periodo", "sector", "causa", "sexo", "total"]


def unreadable_rows(fetch_log: DataFrame, sector_rows: DataFrame, death_rows: DataFrame) -> DataFrame:
    """Sector and deaths rows of every successful download whose province label or period can't be parsed.

    The national and foreign rows that staging removes are left out; rows without a label stay in.
    Cells keep their text; a column that the dataset lacks is null.
    """
    fetches = successful_fetches(fetch_log).select("fetch_id", "country", "file_name")

    def unreadable(rows: DataFrame, dataset: str, excluded: tuple[str, ...], year: Column) -> DataFrame:
        label = ustrip("provincias")
        cells = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in ROW_COLUMNS]
        return (
            rows.filter(label.isNull() | ~F.lower(label).isin(list(excluded)))
            .withColumn("bad_province", province_code_from_label(label).isNull())
            .withColumn("bad_period", year.isNull())
            .filter("bad_province OR bad_period")
            .join(fetches, "fetch_id")
            .select(
                F.lit(dataset).alias("dataset"), "row_id", "fetch_id", "country", "file_name", "line_no",
                *cells, "bad_province", "bad_period",
            )
        )

    return unreadable(sector_rows, "sector", st.SECTOR_EXCLUDED_LABELS, parse_quarter_year("periodo")).unionByName(
        unreadable(death_rows, "deaths", st.DEATHS_EXCLUDED_LABELS, parse_year("periodo"))
    )


def published_population(fetch_log: DataFrame, population_lines: DataFrame) -> DataFrame:
    """(COUNTRY, YEAR, SEX, published): the national totals that close the current population files."""
    cells = split_population_lines(population_lines, current_fetches(fetch_log, "population"))
    blank = [F.coalesce(ustrip(c), F.lit("")) == "" for c in ("c1", "c3")]
    totals = cells.filter(~F.col("over_long") & blank[0] & blank[1] & (F.lower(ustrip("c4")) == "total"))
    series = F.explode(
        F.array(
            *[
                F.struct(F.lit(sex).alias("SEX"), clean_int(cell).alias("figure"))
                for sex, cell in (("Total", "c5"), ("Hombres", "c6"), ("Mujeres", "c7"))
            ]
        )
    )
    return (
        totals.filter(F.col("year").isNotNull())
        .select(F.col("country").alias("COUNTRY"), F.col("year").alias("YEAR"), series.alias("_s"))
        .groupBy("COUNTRY", "YEAR", "_s.SEX")
        .agg(F.max("_s.figure").alias("published"))
    )


def published_deaths(fetch_log: DataFrame, death_rows: DataFrame) -> DataFrame:
    """(COUNTRY, YEAR, SEX, DEATH_CAUSE_CODE, published, foreign_total) of the current deaths files."""
    national, foreign = st.DEATHS_EXCLUDED_LABELS
    fetches = current_fetches(fetch_log, "deaths").select("fetch_id", "country")
    label, figure = F.col("_label"), clean_count("total")
    return (
        death_rows.withColumn("_label", F.lower(ustrip("provincias")))
        .filter(label.isin(national, foreign))
        .join(fetches, "fetch_id")
        .groupBy(
            F.col("country").alias("COUNTRY"),
            parse_year("periodo").try_cast("int").alias("YEAR"),
            clean_text("sexo").alias("SEX"),
            clean_text(split_cause("causa")[0]).alias("DEATH_CAUSE_CODE"),
        )
        .agg(
            F.max(F.when(label == national, figure)).alias("published"),
            F.coalesce(F.sum(F.when(label == foreign, figure)), F.lit(0)).alias("foreign_total"),
            F.count_if(label == national).alias("_national"),
        )
        .filter((F.col("_national") > 0) & F.col("YEAR").isNotNull())
        .drop("_national")
    )


def reconcile_published_totals(
    fetch_log: DataFrame,
    population_lines: DataFrame,
    death_rows: DataFrame,
    fact_population: DataFrame,
    fact_deaths: DataFrame,
) -> DataFrame:
    """Each published national total beside the sum of its fact rows and the deaths abroad.

    ``gap`` is what the facts lack of the published figure; it is null where that figure can't be read.
    """
    measures = (("Total", "POPULATION_TOTAL"), ("Hombres", "MALE_TOTAL"), ("Mujeres", "FEMALE_TOTAL"))
    sums = fact_population.groupBy("COUNTRY", "YEAR").agg(*[F.sum(m).alias(m) for _, m in measures])
    built_population = sums.select(
        "COUNTRY", "YEAR",
        F.explode(F.array(*[F.struct(F.lit(s).alias("SEX"), F.col(m).alias("built")) for s, m in measures])).alias("_s"),
    ).select("COUNTRY", "YEAR", "_s.*")
    population = (
        published_population(fetch_log, population_lines)
        .join(built_population, ["COUNTRY", "YEAR", "SEX"], "left")
        .withColumn("dataset", F.lit("population"))
        .withColumn("DEATH_CAUSE_CODE", F.lit(None).cast("string"))
        .withColumn("foreign_total", F.lit(0).cast("long"))
    )
    series = ["COUNTRY", "YEAR", "SEX", "DEATH_CAUSE_CODE"]
    built_deaths = fact_deaths.groupBy(*series).agg(F.sum("TOTAL_DEATHS").alias("built"))
    deaths = published_deaths(fetch_log, death_rows).join(built_deaths, series, "left").withColumn("dataset", F.lit("deaths"))
    built = F.coalesce(F.col("built"), F.lit(0)).cast("long")
    return population.unionByName(deaths).select(
        "COUNTRY", "dataset", "YEAR", "SEX", "DEATH_CAUSE_CODE", "published", built.alias("built"), "foreign_total",
        (F.col("published") - built - F.col("foreign_total")).alias("gap"),
    )


def population_series_gaps(fetch_log: DataFrame, population_lines: DataFrame, fact_population: DataFrame) -> DataFrame:
    """Every year that a municipality's series lacks between its first and last, and why.

    Reasons: 'no_file', 'absent' (the file doesn't list the municipality), or the cleaning step that
    removed its line. Of several lines, the one that got furthest counts. Only lines that some step
    removes are grouped, since any other line gives the fact a row.
    """
    place = ["COUNTRY", "CPRO", "MUN_NUMBER"]
    series = Window.partitionBy(*place).orderBy("YEAR")
    gaps = (
        fact_population.select(
            *place,
            F.col("YEAR").alias("prev_year"),
            F.lead("YEAR").over(series).alias("next_year"),
            F.col("POPULATION_TOTAL").alias("prev_total"),
            F.lead("POPULATION_TOTAL").over(series).alias("next_total"),
        )
        .filter(F.col("next_year") > F.col("prev_year") + 1)
        .withColumn("YEAR", F.explode(F.sequence(F.col("prev_year") + 1, F.col("next_year") - 1)))
    )
    fetches = st.population_fetches(fetch_log)
    files = fetches.select(F.col("country").alias("COUNTRY"), F.col("year").cast("int").alias("YEAR")).distinct()
    steps = ["over_long", *[step for step, _ in st.POPULATION_DROPS], "total"]
    reached = F.when(F.col("over_long"), 1)
    for i, (_, needed) in enumerate([*st.POPULATION_DROPS, ("total", ("POBLATION",))], start=2):
        reached = reached.when(F.greatest(*[F.col(c).isNull() for c in needed], F.lit(False)), i)
    removed = (
        st.parse_population(population_lines, fetches)
        .select(
            "COUNTRY",
            F.col("CPRO").try_cast("int").alias("CPRO"),
            F.col("MUN_NUMBER").try_cast("int").alias("MUN_NUMBER"),
            F.col("YEAR").cast("int").alias("YEAR"),
            reached.alias("_step"),
        )
        .filter(F.col("_step").isNotNull())
        .groupBy(*place, "YEAR")
        .agg(F.max("_step").alias("_step"))
    )
    reason = (
        F.when(F.col("_file").isNull(), "no_file")
        .when(F.col("_step").isNull(), "absent")
        .otherwise(F.get(F.array(*[F.lit(s) for s in steps]), F.col("_step") - 1))
    )
    return (
        gaps.join(files.withColumn("_file", F.lit(True)), ["COUNTRY", "YEAR"], "left")
        .join(removed, [*place, "YEAR"], "left")
        .select(*place, "YEAR", reason.alias("reason"), "prev_year", "next_year", "prev_total", "next_total")
    )
