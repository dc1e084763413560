"""Staging: raw landing rows to typed, cleaned tables, one per dataset.

Each ``stage_*`` function is a pure, lazy DataFrame plan over the landing tables. Step order
is part of the semantics: national totals are removed before any mean is taken, and the
imputation means are taken before rows with unparsable keys are dropped.

Staged schemas (every table carries COUNTRY, codes as text, YEAR as BIGINT):

- population: COUNTRY, CPRO, CPRO_NAME, MUN_NUMBER, MUN_NAME, POBLATION, MALE, FEMALE, YEAR, LINE_ID
- territory:  COUNTRY, CODAUTO, CODAUTO_NAME, CPRO, CPRO_NAME, ROW_ID
- sector:     COUNTRY, CPRO, CPRO_NAME, ECONOMIC_SECTOR, YEAR, TOTAL
- deaths:     COUNTRY, SEX, YEAR, TOTAL, CPRO, CPRO_NAME, DEATH_CAUSE_CODE, DEATH_CAUSE_NAME, ROW_ID
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions import (
    blank_to_null,
    clean_count,
    clean_int,
    normalize_code,
    parse_quarter_year,
    parse_share,
    parse_year,
    province_code_from_label,
    province_name_from_label,
    repair_by_year,
    repair_trailing_zero,
    round_half_even,
    split_cause,
    strip_punctuation,
    ustrip,
)
from statmart.operators import first_by, impute_mean_cascade
from statmart.sources.deliveries import current_fetches, successful_fetches
from statmart.sources.lines import split_population_lines

POPULATION_COLUMNS = [
    "COUNTRY",
    "CPRO",
    "CPRO_NAME",
    "MUN_NUMBER",
    "MUN_NAME",
    "POBLATION",
    "MALE",
    "FEMALE",
    "YEAR",
    "LINE_ID",
]
TERRITORY_COLUMNS = ["COUNTRY", "CODAUTO", "CODAUTO_NAME", "CPRO", "CPRO_NAME", "ROW_ID"]
SECTOR_COLUMNS = ["COUNTRY", "CPRO", "CPRO_NAME", "ECONOMIC_SECTOR", "YEAR", "TOTAL"]
DEATHS_COLUMNS = [
    "COUNTRY",
    "SEX",
    "YEAR",
    "TOTAL",
    "CPRO",
    "CPRO_NAME",
    "DEATH_CAUSE_CODE",
    "DEATH_CAUSE_NAME",
    "ROW_ID",
]

# Labels removed before imputation, compared after trimming and lower-casing.
SECTOR_EXCLUDED_LABELS = ("total nacional",)
DEATHS_EXCLUDED_LABELS = ("nacional", "extranjero")

# The population drops, in order: (step name, columns that must be non-null).
POPULATION_DROPS = (
    ("sexes", ("MALE", "FEMALE")),
    ("municipality", ("MUN_NAME", "MUN_NUMBER")),
    ("province", ("CPRO", "CPRO_NAME")),
)


def _all_present(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _name(c: Column | str) -> Column:
    """Staged name: empty becomes null, else ',' '(' ')' are deleted; nothing else changes."""
    return strip_punctuation(blank_to_null(c))


# ---------------------------------------------------------------------------- population


def population_fetches(fetch_log: DataFrame, current_only: bool = True) -> DataFrame:
    """The population downloads to stage: current deliveries, or every successful one."""
    if current_only:
        return current_fetches(fetch_log, "population")
    return successful_fetches(fetch_log).filter(F.col("dataset") == "population").select(
        "fetch_id", "country", "file_name", "year"
    )


def parse_population(
    population_lines: DataFrame, fetches: DataFrame, repair_codes: bool = False
) -> DataFrame:
    """Every population data line with its cells cleaned and an ``over_long`` flag.

    Lines with more than seven fields are flagged, not dropped, so one pass over the raw text
    feeds staging, the quarantine and the cleaning logs. ``line`` keeps the raw text of
    flagged lines only. With ``repair_codes`` the legacy repairs apply: municipality numbers of
    the 2009 and 2016 files are floor-divided by 10, and a province code that is at least 10
    and a multiple of 10 is divided by 10 before normalisation.
    """
    cells = split_population_lines(population_lines, fetches)
    year = F.col("year").cast("long")
    # Each cell is cleaned once into its own column; the code normalisation and the repairs
    # then read that column (Catalyst keeps the projections apart rather than repeat the
    # cleaning inside every branch of the normalisation).
    cleaned = cells.select(
        "*",
        clean_int("c1").alias("_cpro"),
        clean_int("c3").alias("_mun"),
    )
    cpro, mun = F.col("_cpro"), F.col("_mun")
    if repair_codes:
        cleaned = cleaned.withColumn("_cpro", repair_trailing_zero("_cpro")).withColumn(
            "_mun", repair_by_year("_mun", year)
        )
    return cleaned.select(
        F.col("country").alias("COUNTRY"),
        normalize_code(cpro).alias("CPRO"),
        _name("c2").alias("CPRO_NAME"),
        mun.alias("MUN_NUMBER"),
        _name("c4").alias("MUN_NAME"),
        clean_int("c5").alias("POBLATION"),
        clean_int("c6").alias("MALE"),
        clean_int("c7").alias("FEMALE"),
        year.alias("YEAR"),
        F.col("line_id").alias("LINE_ID"),
        F.col("fetch_id").alias("FETCH_ID"),
        "file_name",
        "line_no",
        "n_fields",
        "over_long",
        F.when(F.col("over_long"), F.col("line")).alias("line"),
    )


def clean_population(
    population_lines: DataFrame, fetches: DataFrame, repair_codes: bool = False
) -> DataFrame:
    """Population data lines with numbers and names cleaned, before any row is dropped.

    Over-long lines (more than seven fields) are quarantined and absent.
    """
    return parse_population(population_lines, fetches, repair_codes).filter(~F.col("over_long"))


def drop_incomplete_population(cleaned: DataFrame) -> DataFrame:
    """Apply the three population drops: sexes, then municipality, then province."""
    cond = F.lit(True)
    for _, cols in POPULATION_DROPS:
        cond = cond & _all_present(cols)
    return cleaned.filter(cond)


def stage_population(
    fetch_log: DataFrame,
    population_lines: DataFrame,
    *,
    current_only: bool = True,
    repair_codes: bool = False,
    keep_fetch_id: bool = False,
) -> DataFrame:
    """Typed population staging rows, one per surviving municipality line."""
    fetches = population_fetches(fetch_log, current_only)
    staged = drop_incomplete_population(clean_population(population_lines, fetches, repair_codes))
    cols = POPULATION_COLUMNS + (["FETCH_ID"] if keep_fetch_id else [])
    return staged.select(*cols)


def province_name_lookup(territory: DataFrame) -> DataFrame:
    """(COUNTRY, CPRO) to the first non-null province name of the staged territory, by ROW_ID."""
    named = territory.filter(F.col("CPRO").isNotNull() & F.col("CPRO_NAME").isNotNull())
    return first_by(named, ["COUNTRY", "CPRO"], ["CPRO_NAME"], "ROW_ID").withColumnRenamed(
        "CPRO_NAME", "_LOOKUP_NAME"
    )


def stage_population_filled(
    fetch_log: DataFrame, population_lines: DataFrame, territory: DataFrame
) -> DataFrame:
    """As :func:`stage_population`, but a missing or blank province name is filled.

    Before the province drop, a CPRO_NAME that is null or only white space takes the name of
    the staged territory for the same country and code; rows still without a name, or with
    no code, are then dropped.
    """
    cleaned = clean_population(population_lines, population_fetches(fetch_log))
    before_province = cleaned.filter(_all_present(("MALE", "FEMALE", "MUN_NAME", "MUN_NUMBER")))
    blank = F.col("CPRO_NAME").isNull() | (ustrip("CPRO_NAME") == "")
    filled = before_province.join(
        province_name_lookup(territory), ["COUNTRY", "CPRO"], "left"
    ).withColumn(
        "CPRO_NAME", F.when(blank, F.col("_LOOKUP_NAME")).otherwise(F.col("CPRO_NAME"))
    )
    return filled.filter(_all_present(("CPRO", "CPRO_NAME"))).select(*POPULATION_COLUMNS)


# ----------------------------------------------------------------------------- territory


def stage_territory(territory_rows: DataFrame) -> DataFrame:
    """Typed territory rows: community and province codes and names, file order kept in ROW_ID."""
    return territory_rows.select(
        F.col("country").alias("COUNTRY"),
        clean_int("codauto").alias("CODAUTO"),
        strip_punctuation("codauto_name").alias("CODAUTO_NAME"),
        normalize_code(clean_int("cpro")).alias("CPRO"),
        strip_punctuation("cpro_name").alias("CPRO_NAME"),
        F.col("row_id").alias("ROW_ID"),
    )


# -------------------------------------------------------------------------------- sector


def _current_rows(rows: DataFrame, fetch_log: DataFrame | None, dataset: str) -> DataFrame:
    """Rows of current downloads with their country; without a log, all rows, which then carry it."""
    if fetch_log is None:
        return rows
    fetches = current_fetches(fetch_log, dataset).select("fetch_id", "country")
    return rows.join(fetches, "fetch_id")


def _exclude_labels(rows: DataFrame, labels) -> DataFrame:
    """Trim provincias into ``label`` and drop null labels and the listed ones, ignoring case."""
    return rows.withColumn("label", ustrip("provincias")).filter(
        F.col("label").isNotNull() & ~F.lower(F.col("label")).isin(list(labels))
    )


def sector_rows_imputed(fetch_log: DataFrame | None, sector_rows: DataFrame) -> DataFrame:
    """Current sector rows after the national-total exclusion, with the imputed value.

    Adds label (trimmed provincias), value (parsed share), fill_level, fill_value and
    TOTAL (rounded half to even after the fills).
    """
    rows = _exclude_labels(_current_rows(sector_rows, fetch_log, "sector"), SECTOR_EXCLUDED_LABELS)
    rows = rows.withColumn("value", parse_share("total"))
    imputed = impute_mean_cascade(rows, "value", ["label"], ["country"])
    return imputed.withColumn("TOTAL", round_half_even("filled"))


def sector_totals_removed(fetch_log: DataFrame, sector_rows: DataFrame) -> DataFrame:
    """(country, rows): current sector rows that are national totals."""
    totals = sector_rows.filter(F.lower(ustrip("provincias")).isin(list(SECTOR_EXCLUDED_LABELS)))
    return _current_rows(totals, fetch_log, "sector").groupBy("country").agg(F.count(F.lit(1)).alias("rows"))


def stage_sector(fetch_log: DataFrame | None, sector_rows: DataFrame) -> DataFrame:
    """Yearly mean employment share per province and sector, from the current quarterly file."""
    rows = sector_rows_imputed(fetch_log, sector_rows).select(
        F.col("country").alias("COUNTRY"),
        province_code_from_label("label").alias("CPRO"),
        province_name_from_label("label").alias("CPRO_NAME"),
        F.col("sector").alias("ECONOMIC_SECTOR"),
        parse_quarter_year("periodo").alias("YEAR"),
        "TOTAL",
    )
    keys = ["COUNTRY", "CPRO", "CPRO_NAME", "ECONOMIC_SECTOR", "YEAR"]
    return (
        rows.filter(_all_present(keys))
        .groupBy(*keys)
        .agg(F.avg(F.col("TOTAL").cast("double")).alias("TOTAL"))
    )


# -------------------------------------------------------------------------------- deaths


def death_rows_imputed(fetch_log: DataFrame | None, death_rows: DataFrame) -> DataFrame:
    """Current deaths rows after the national and foreign exclusions, with the imputed value."""
    rows = _exclude_labels(_current_rows(death_rows, fetch_log, "deaths"), DEATHS_EXCLUDED_LABELS)
    rows = rows.withColumn("value", clean_count("total"))
    imputed = impute_mean_cascade(rows, "value", ["label", "causa"], ["country"])
    return imputed.withColumn("TOTAL", round_half_even("filled"))


def stage_deaths(fetch_log: DataFrame | None, death_rows: DataFrame) -> DataFrame:
    """Typed deaths rows with imputed totals, province codes and split cause codes."""
    code, name = split_cause("causa")
    return death_rows_imputed(fetch_log, death_rows).select(
        F.col("country").alias("COUNTRY"),
        F.col("sexo").alias("SEX"),
        parse_year("periodo").alias("YEAR"),
        "TOTAL",
        province_code_from_label("label").alias("CPRO"),
        province_name_from_label("label").alias("CPRO_NAME"),
        code.alias("DEATH_CAUSE_CODE"),
        name.alias("DEATH_CAUSE_NAME"),
        F.col("row_id").alias("ROW_ID"),
    )
