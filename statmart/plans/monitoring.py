"""Monitoring plans over the landing zone and staging: shapes, null counts, funnels, audits.

Each function returns a DataFrame of counts. Every count that a cleaning step needs is taken
in a single aggregation with ``count_if``, so a profile costs one pass, not one per figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statmart.functions import (
    nfc,
    province_code_from_label,
    province_name_from_label,
    ustrip,
)
from statmart.operators import count_duplicates, null_counts as _null_counts
from statmart.plans import staging as st
from statmart.plans.warehouse import POPULATION_FACT_KEYS, population_fact_rows
from statmart.sources.deliveries import successful_fetches
from statmart.sources.lines import CELL_COLUMNS, POPULATION_FIELDS, split_population_lines

STAGED_POPULATION_CELLS = ["CPRO", "CPRO_NAME", "MUN_NUMBER", "MUN_NAME", "POBLATION", "MALE", "FEMALE"]
SECTOR_CELLS = ["provincias", "sector", "periodo", "total"]
DEATHS_CELLS = ["causa", "sexo", "provincias", "periodo", "total"]


def _ok_fetches(fetch_log: DataFrame) -> DataFrame:
    return successful_fetches(fetch_log).select("fetch_id", "country", "file_name", "year", "dataset")


# --------------------------------------------------------------------------------- shapes


def profile_shape(
    fetch_log: DataFrame, population_lines: DataFrame, sector_rows: DataFrame, death_rows: DataFrame
) -> DataFrame:
    """Per successful download with rows: data rows, widest row and missing cells."""
    ok = _ok_fetches(fetch_log)
    pop = split_population_lines(population_lines, ok.drop("dataset"))
    first7_empty = sum(
        (F.coalesce(F.col(c) == "", F.lit(False))).cast("long") for c in CELL_COLUMNS
    )
    absent = F.greatest(F.lit(POPULATION_FIELDS) - F.col("n_fields"), F.lit(0))
    pop_shape = pop.groupBy("fetch_id", "country", "file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("n_fields").alias("max_fields"),
        F.sum(first7_empty + absent).alias("missing_cells"),
    )

    def cells(rows: DataFrame, cols: list[str]) -> DataFrame:
        missing = sum(F.col(c).isNull().cast("long") for c in cols)
        return (
            rows.join(ok.select("fetch_id", "country", "file_name"), "fetch_id")
            .groupBy("fetch_id", "country", "file_name")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.lit(len(cols)).alias("max_fields"),
                F.sum(missing).alias("missing_cells"),
            )
        )

    out = pop_shape.unionByName(cells(sector_rows, SECTOR_CELLS)).unionByName(
        cells(death_rows, DEATHS_CELLS)
    )
    return out.select(
        "fetch_id",
        "country",
        "file_name",
        "rows",
        F.col("max_fields").cast("int").alias("max_fields"),
        F.col("missing_cells").cast("long").alias("missing_cells"),
    )


def null_counts(parsed_population: DataFrame) -> DataFrame:
    """Nulls per (country, year, column) of cleaned population lines, before any drop."""
    cleaned = parsed_population.filter(~F.col("over_long"))
    return _null_counts(cleaned, STAGED_POPULATION_CELLS, ["COUNTRY", "YEAR"]).select(
        F.col("COUNTRY").alias("country"), F.col("YEAR").alias("year"), "column_name", "nulls"
    )


def distinct_counts(population: DataFrame) -> DataFrame:
    """Distinct province names, provinces and municipalities per (COUNTRY, YEAR) of staging."""
    return population.groupBy("COUNTRY", "YEAR").agg(
        F.count_distinct("CPRO_NAME").alias("province_names"),
        F.count_distinct("CPRO").alias("provinces"),
        F.count_distinct("CPRO", "MUN_NUMBER").alias("municipalities"),
    )


# --------------------------------------------------------------------------------- funnel


def _population_funnel(parsed_population: DataFrame) -> DataFrame:
    """Rows left after each population step, per country, in one aggregation."""
    p = parsed_population
    ok = ~F.col("over_long")
    conds = [F.lit(True), ok]
    running = ok
    for _, cols in st.POPULATION_DROPS:
        for c in cols:
            running = running & F.col(c).isNotNull()
        conds.append(running)
    names = ["read", "parsed"] + [name for name, _ in st.POPULATION_DROPS]
    counts = p.groupBy("COUNTRY").agg(*[F.count_if(c).alias(f"_s{i}") for i, c in enumerate(conds)])
    return _stack_steps(counts, "population", names)


population_funnel = _population_funnel


def _stack_steps(counts: DataFrame, dataset: str, names: list[str]) -> DataFrame:
    steps = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("step_no"), F.lit(n).alias("step"), F.col(f"_s{i}").alias("rows")
                )
                for i, n in enumerate(names)
            ]
        )
    )
    return counts.select(
        F.col("COUNTRY").alias("country"), F.lit(dataset).alias("dataset"), steps.alias("_r")
    ).select("country", "dataset", "_r.step_no", "_r.step", F.col("_r.rows").cast("long").alias("rows"))


def _label_funnel(rows: DataFrame, labels) -> DataFrame:
    label = ustrip("provincias")
    kept = label.isNotNull() & ~F.lower(label).isin(list(labels))
    return rows.groupBy(F.col("country").alias("COUNTRY")).agg(
        F.count(F.lit(1)).alias("_s0"), F.count_if(kept).alias("_s1")
    )


def row_funnel(
    fetch_log: DataFrame,
    population_lines: DataFrame,
    sector_rows: DataFrame,
    death_rows: DataFrame,
    parsed_population: DataFrame | None = None,
    staged_sector: DataFrame | None = None,
    population_funnel: DataFrame | None = None,
) -> DataFrame:
    """Rows remaining after each cleaning step of population, sector and deaths, per country.

    Already computed pieces (the parsed population lines, the staged sector table, or the
    population funnel itself) can be passed in to avoid reading the raw rows again.
    """
    if population_funnel is None:
        if parsed_population is None:
            parsed_population = st.parse_population(population_lines, st.population_fetches(fetch_log))
        population_funnel = _population_funnel(parsed_population)
    if staged_sector is None:
        staged_sector = st.stage_sector(fetch_log, sector_rows)
    pop = population_funnel
    sec_rows = st._current_rows(sector_rows, fetch_log, "sector")
    sec = _label_funnel(sec_rows, st.SECTOR_EXCLUDED_LABELS).join(
        staged_sector.groupBy("COUNTRY").agg(F.count(F.lit(1)).alias("_s2")), "COUNTRY", "left"
    ).withColumn("_s2", F.coalesce(F.col("_s2"), F.lit(0)))
    sector = _stack_steps(sec, "sector", ["read", "excluded", "grouped"])
    dea_rows = st._current_rows(death_rows, fetch_log, "deaths")
    deaths = _stack_steps(_label_funnel(dea_rows, st.DEATHS_EXCLUDED_LABELS), "deaths", ["read", "excluded"])
    return pop.unionByName(sector).unionByName(deaths).withColumn("step_no", F.col("step_no").cast("int"))


# ----------------------------------------------------------------------------- duplicates


def count_population_duplicates(population: DataFrame) -> DataFrame:
    """Per country: staged rows beyond the first per municipality-year, and keys repeated."""
    rows = population_fact_rows(population)
    dups = count_duplicates(rows, POPULATION_FACT_KEYS, ["COUNTRY"])
    countries = population.select("COUNTRY").distinct()
    return countries.join(dups, "COUNTRY", "left").select(
        "COUNTRY",
        F.coalesce(F.col("duplicates"), F.lit(0)).cast("long").alias("duplicates"),
        F.coalesce(F.col("keys_repeated"), F.lit(0)).cast("long").alias("keys_repeated"),
    )


# ------------------------------------------------------------------------------- labels


def province_label_map(fetch_log: DataFrame, sector_rows: DataFrame, death_rows: DataFrame) -> DataFrame:
    """Every raw province label of successful sector and deaths downloads, with its code."""
    ok = _ok_fetches(fetch_log).select("fetch_id", "country")
    labels = sector_rows.select("fetch_id", "provincias").unionByName(
        death_rows.select("fetch_id", "provincias")
    )
    counted = (
        labels.join(ok, "fetch_id")
        .groupBy("country", F.col("provincias").alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.select(
        "country",
        "label",
        province_code_from_label("label").alias("cpro"),
        province_name_from_label("label").alias("cpro_name"),
        "rows",
    )


def top_parse_failures(fetch_log: DataFrame, sector_rows: DataFrame, death_rows: DataFrame, k: int = 50) -> DataFrame:
    """Per country, the ``k`` most frequent kept labels of current files that give no code."""
    sec = st._exclude_labels(st._current_rows(sector_rows, fetch_log, "sector"), st.SECTOR_EXCLUDED_LABELS)
    dea = st._exclude_labels(st._current_rows(death_rows, fetch_log, "deaths"), st.DEATHS_EXCLUDED_LABELS)
    rows = sec.select("country", "provincias", "label").unionByName(
        dea.select("country", "provincias", "label")
    )
    failing = rows.filter(province_code_from_label("label").isNull())
    counted = failing.groupBy("country", F.col("provincias").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("country").orderBy(F.col("rows").desc(), F.col("label").asc())
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("country", "label", "rows", F.col("rank").cast("int").alias("rank"))
    )


# ---------------------------------------------------------------------------- imputation


def imputation_audit(fetch_log: DataFrame, sector_rows: DataFrame, death_rows: DataFrame) -> DataFrame:
    """Every sector and deaths value that staging imputed: level, mean used, rounded value."""

    def audit(df: DataFrame, dataset: str) -> DataFrame:
        return df.filter(F.col("value").isNull()).select(
            F.lit(dataset).alias("dataset"),
            "row_id",
            "country",
            "label",
            F.col("fill_level").alias("level"),
            F.col("fill_value").alias("fill"),
            F.col("TOTAL").alias("value"),
        )

    return audit(st.sector_rows_imputed(fetch_log, sector_rows), "sector").unionByName(
        audit(st.death_rows_imputed(fetch_log, death_rows), "deaths")
    )


# ------------------------------------------------------------------------ names and codes


def municipality_name_changes(population: DataFrame) -> DataFrame:
    """Each spelling (NFC, trimmed) a municipality used, for municipalities with several.

    Rows are first reduced to distinct raw spellings per municipality, so the Unicode
    normalisation (a Python UDF) runs once per spelling, not once per row.
    """
    keys = ["COUNTRY", "CPRO", "MUN_NUMBER"]
    raw = population.groupBy(*keys, "MUN_NAME").agg(
        F.min("YEAR").alias("first_year"),
        F.max("YEAR").alias("last_year"),
        F.count(F.lit(1)).alias("rows"),
    )
    per_name = (
        raw.withColumn("_NAME", ustrip(nfc("MUN_NAME")))
        .groupBy(*keys, "_NAME")
        .agg(F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"), F.sum("rows").alias("rows"))
    )
    w = Window.partitionBy(*keys)
    return (
        per_name.withColumn("_names", F.count(F.lit(1)).over(w))
        .filter(F.col("_names") >= 2)
        .select(*keys, F.col("_NAME").alias("MUN_NAME"), "first_year", "last_year", "rows")
    )


def province_name_conflicts(
    territory: DataFrame, population: DataFrame, sector: DataFrame, deaths: DataFrame
) -> DataFrame:
    """Province codes carrying two or more distinct (trimmed) names across the staged datasets."""
    pairs = None
    for source, df in (
        ("territory", territory),
        ("population", population),
        ("sector", sector),
        ("deaths", deaths),
    ):
        p = df.select("COUNTRY", "CPRO", F.lit(source).alias("source"), ustrip("CPRO_NAME").alias("CPRO_NAME"))
        pairs = p if pairs is None else pairs.unionByName(p)
    counted = (
        pairs.filter(F.col("CPRO").isNotNull() & F.col("CPRO_NAME").isNotNull())
        .groupBy("COUNTRY", "CPRO", "source", "CPRO_NAME")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    names = counted.groupBy("COUNTRY", "CPRO").agg(
        F.count_distinct("CPRO_NAME").alias("_names")
    ).filter(F.col("_names") >= 2)
    return counted.join(names.drop("_names"), ["COUNTRY", "CPRO"], "left_semi")


# ---------------------------------------------------------------------------- approximate


def approx_distinct_profile(
    fetch_log: DataFrame,
    population_lines: DataFrame,
    sector_rows: DataFrame,
    death_rows: DataFrame,
    rsd: float = 0.01,
) -> DataFrame:
    """Approximate distinct non-null values of every raw cell column, per country and dataset.

    HyperLogLog++ sketches (``approx_count_distinct`` with relative standard deviation
    ``rsd``) merge map-side, so the profile is one pass over each table with a few kilobytes
    of state per group, whatever the cardinality.
    """
    ok = _ok_fetches(fetch_log)
    pop = split_population_lines(population_lines, ok.drop("dataset"))

    def profile(df: DataFrame, dataset: str, cols: list[str]) -> DataFrame:
        counts = df.groupBy("country").agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in cols])
        )
        return counts.select("country", F.lit(dataset).alias("dataset"), stacked.alias("_r")).select(
            "country", "dataset", "_r.column_name", F.col("_r.n").cast("double").alias("distinct_estimate")
        )

    ok_ids = ok.select("fetch_id", "country")
    return (
        profile(pop, "population", CELL_COLUMNS)
        .unionByName(profile(sector_rows.join(ok_ids, "fetch_id"), "sector", SECTOR_CELLS))
        .unionByName(profile(death_rows.join(ok_ids, "fetch_id"), "deaths", DEATHS_CELLS))
    )


# ------------------------------------------------------------------------------ scorecard


def data_quality_scorecard(
    fetch_log: DataFrame,
    missing_inputs: DataFrame,
    quarantined: DataFrame,
    imputed: DataFrame,
    duplicates: DataFrame,
    key_violations: DataFrame,
    orphans: DataFrame,
    column_violations: DataFrame,
    parts_mismatches: DataFrame,
    load_status: DataFrame,
) -> DataFrame:
    """One data quality row per country of the fetch log; absent counts are 0.

    Every input is already a per-row or per-group result; each is reduced to one count per
    country and joined on country, so the scorecard's joins are as small as the country list.
    """
    from statmart.sources.deliveries import is_ok

    base = fetch_log.groupBy("country").agg(F.count_if(~is_ok()).alias("failed_attempts"))

    def per_country(df: DataFrame, country: str, name: str, value=None) -> DataFrame:
        agg = F.count(F.lit(1)) if value is None else F.sum(value)
        return df.groupBy(F.col(country).alias("country")).agg(agg.cast("long").alias(name))

    parts = [
        per_country(missing_inputs, "country", "missing_files"),
        per_country(quarantined, "country", "quarantined_lines"),
        per_country(imputed, "country", "imputed_values"),
        per_country(duplicates, "COUNTRY", "population_duplicates", F.col("duplicates")),
        per_country(key_violations, "country", "key_violations", F.col("violations")),
        per_country(orphans, "country", "orphans", F.col("orphans")),
        per_country(column_violations, "country", "column_violations", F.col("violations")),
        per_country(parts_mismatches, "COUNTRY", "parts_mismatches"),
    ]
    loaded = load_status.groupBy("country").agg(F.bool_and("loaded").alias("loaded"))
    out = base
    for p in parts:
        out = out.join(p, "country", "left")
    out = out.join(loaded, "country", "left")
    counts = [
        "failed_attempts",
        "missing_files",
        "quarantined_lines",
        "imputed_values",
        "population_duplicates",
        "key_violations",
        "orphans",
        "column_violations",
        "parts_mismatches",
    ]
    return out.select(
        "country",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded"),
    )
