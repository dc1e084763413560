"""The load status of every daily run, kept for audits.

A run sees the downloads that had landed by then. Between two runs a country's current files seldom
change, so each state that they were ever in is staged and checked once, and the runs of its
interval share the result. The states of a country are told apart like countries of their own:
the builders and the gate work per country, so one pass checks all of them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.plans import staging as st
from statmart.plans.etl import run_concurrently
from statmart.plans.warehouse import (
    POPULATION_MEASURES,
    TABLE_NAMES,
    broken_rules,
    build_tables,
    dim_province,
    prepare_population,
    warehouse_gate,
)
from statmart.sinks.tables import write_replace
from statmart.sinks.workspace import Workspace, path_exists, remove_own_path
from statmart.sources.deliveries import successful_fetches
from statmart.sources.landing import Landing

FIRST_RUN = datetime(2025, 1, 2, 2, tzinfo=timezone.utc)
RUNS = 369
DAY_MICROS = 86_400_000_000
HISTORY_SCHEMA = "run_at timestamp, country string, loaded boolean, violations bigint, reasons string, last_loaded_at timestamp"


def file_intervals(fetch_log: DataFrame, first_run: datetime = FIRST_RUN, runs: int = RUNS) -> DataFrame:
    """(country, file_name, dataset, fetch_id, since, until): the runs, from 0, in which a download is its file's current one."""
    landed = F.unix_micros(F.coalesce("landed_at", "requested_at")) - F.unix_micros(F.lit(first_run))
    seen = F.greatest(F.ceil(landed / DAY_MICROS), F.lit(0)).cast("int")
    newest = F.max(F.struct("requested_at", "fetch_id", "dataset"))
    arrived = successful_fetches(fetch_log).withColumn("since", seen).filter(F.col("since") < runs)
    arrived = arrived.groupBy("country", "file_name", "since").agg(newest.alias("_new"))
    order = Window.partitionBy("country", "file_name").orderBy("since")
    current = F.max("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.lead("since").over(order), F.lit(runs))
    return arrived.select("country", "file_name", current["dataset"].alias("dataset"), current["fetch_id"].alias("fetch_id"), "since", until.alias("until"))


def country_states(files: DataFrame, countries: DataFrame, runs: int = RUNS) -> DataFrame:
    """(country, state, since, until): the intervals in which none of a country's current files changes; ``state`` names one."""
    starts = files.select("country", "since").unionByName(countries.select("country", F.lit(0).alias("since"))).distinct()
    until = F.coalesce(F.lead("since").over(Window.partitionBy("country").orderBy("since")), F.lit(runs))
    return starts.select("country", F.concat_ws("@", "country", "since").alias("state"), "since", until.alias("until"))


def doubtful_population(spark: SparkSession, population: DataFrame, provinces: DataFrame, run: str) -> DataFrame:
    """The staged population rows that decide which violations a load of any of the downloads (``FETCH_ID``) has.

    Tables built from population rows hold values of single rows, merged by municipality. So a municipality
    without a row that breaks a column limit or lacks its province can't fail in any state, and its rows
    are left out. The others, listed in the folder ``run``, keep all their rows. One row per download and year
    stays to tell what was staged.
    """
    keys = ["COUNTRY", "CPRO", "MUN_NUMBER"]
    rows = prepare_population(population)
    named = rows.withColumnsRenamed({source: measure for measure, source in POPULATION_MEASURES.items()})
    broken = named.filter(broken_rules("dim_municipality") + broken_rules("fact_population_municipality") > 0).select(*keys)
    strays = rows.select(*keys).join(provinces, ["COUNTRY", "CPRO"], "left_anti").select(*keys)
    first = rows.groupBy("FETCH_ID", "YEAR").agg(F.min_by(F.struct(*rows.columns), "LINE_ID").alias("_row")).select("_row.*")
    write_replace(broken.unionByName(strays).distinct(), f"{run}/doubtful")  # mostly few, which spares a shuffle of all rows
    return rows.join(spark.read.parquet(f"{run}/doubtful"), keys, "left_semi").unionByName(first)


def _stage_states(spark: SparkSession, landing: Landing, states: DataFrame, files: DataFrame, run: str) -> dict[str, DataFrame]:
    """The four staged datasets with the state in place of the country.

    Population lines are staged once per download, into the folder ``run``, and only those that the checks
    can find fault with are repeated for each state. Sector and deaths values depend on all rows of
    their dataset, so these are staged once for each set of current files.
    """
    held = files.withColumnsRenamed({"since": "_since", "until": "_until"}).join(states, "country")
    held = held.filter((F.col("_since") <= F.col("since")) & (F.col("since") < F.col("_until"))).select("state", "dataset", "fetch_id")

    def by_state(rows: DataFrame, of: DataFrame, key: str) -> DataFrame:
        columns = [c for c in rows.columns if c not in ("COUNTRY", key)]
        return rows.join(of, key).select(F.col("state").alias("COUNTRY"), *columns)

    def imputed(dataset: str, rows: DataFrame, stage) -> DataFrame:
        sets = held.filter(F.col("dataset") == dataset).groupBy("state").agg(F.sort_array(F.collect_list("fetch_id")).alias("_ids"))
        sets = sets.withColumn("_set", F.concat_ws(",", F.col("_ids").cast("array<string>")))
        members = sets.select(F.col("_set").alias("country"), F.explode("_ids").alias("fetch_id")).distinct()
        staged = stage(None, rows.join(members, "fetch_id")).withColumn("_set", F.col("COUNTRY"))
        return by_state(staged, sets.select("_set", "state"), "_set")

    population = st.stage_population(landing.fetch_log, landing.population_lines, current_only=False, keep_fetch_id=True)
    downloads = held.filter(F.col("dataset") == "population").select(F.col("fetch_id").alias("FETCH_ID"), "state")
    write_replace(population, f"{run}/population")
    territory = st.stage_territory(landing.territory_rows)
    population = doubtful_population(spark, spark.read.schema(population.schema).parquet(f"{run}/population"), dim_province(territory), run)
    territory = territory.withColumn("_country", F.col("COUNTRY"))
    return {
        "population": by_state(population, downloads, "FETCH_ID"),
        "territory": by_state(territory, states.select(F.col("country").alias("_country"), "state"), "_country"),
        "sector": imputed("sector", landing.sector_rows, st.stage_sector),
        "deaths": imputed("deaths", landing.death_rows, st.stage_deaths),
    }


def replay_runs(spark: SparkSession, landing: Landing, ws: Workspace) -> DataFrame:
    """The load status of every run: run_at, country, loaded, violations, reasons, last_loaded_at.

    A country is reported from the run on in which any of its rows can be staged.
    """
    run = ws.new_run()
    countries = landing.fetch_log.select("country").unionByName(landing.territory_rows.select("country")).distinct()
    files = file_intervals(landing.fetch_log)
    write_replace(country_states(files, countries), f"{run}/states")
    states = spark.read.parquet(f"{run}/states")
    try:
        staged = _stage_states(spark, landing, states, files, run)
        run_concurrently({n: (lambda n=n: write_replace(staged[n], f"{run}/staged/{n}")) for n in staged})
        stored = {n: spark.read.schema(df.schema).parquet(f"{run}/staged/{n}") for n, df in staged.items()}
        built = build_tables(stored["population"], stored["territory"], stored["sector"], stored["deaths"])
        run_concurrently({n: (lambda n=n: write_replace(built[n], f"{run}/built/{n}")) for n in TABLE_NAMES})
        gate = warehouse_gate({n: spark.read.schema(built[n].schema).parquet(f"{run}/built/{n}") for n in TABLE_NAMES})
        found = F.array_sort(F.collect_list(F.struct("check", "table_name", "violations")))
        failed = gate.groupBy(F.col("country").alias("state")).agg(F.sum("violations").alias("violations"), found.alias("_found"))
        reasons = F.array_join(F.transform("_found", lambda v: F.concat_ws(" ", v["check"], v["table_name"], v["violations"].cast("string"))), "; ")
        reported = None
        for df in stored.values():
            reported = df.select("COUNTRY") if reported is None else reported.unionByName(df.select("COUNTRY"))
        status = states.join(reported.distinct().withColumnRenamed("COUNTRY", "state"), "state").join(failed, "state", "left")
        daily = status.select("country", F.explode(F.sequence("since", F.col("until") - 1)).alias("_run"), "violations", reasons.alias("reasons"))
        at = F.timestamp_micros(F.unix_micros(F.lit(FIRST_RUN)) + F.col("_run").cast("long") * DAY_MICROS)
        daily = daily.select(at.alias("run_at"), "country", F.col("violations").isNull().alias("loaded"), F.coalesce("violations", F.lit(0)).cast("long").alias("violations"), F.coalesce("reasons", F.lit("")).alias("reasons"))
        upto = Window.partitionBy("country").orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)
        last = F.max(F.when(F.col("loaded"), F.col("run_at"))).over(upto)
        write_replace(daily.withColumn("last_loaded_at", last), ws.log("replayed_runs"))
    finally:
        remove_own_path(spark, run)
    return spark.read.schema(HISTORY_SCHEMA).parquet(ws.log("replayed_runs"))


def record_runs(spark: SparkSession, runs: DataFrame, history: str) -> DataFrame:
    """Add the runs that the stored history lacks, in one commit, and return the history."""
    if path_exists(spark, history):
        known = spark.read.schema(HISTORY_SCHEMA).parquet(history).select("run_at", "country")
        runs = runs.join(known, ["run_at", "country"], "left_anti")
    runs.select("run_at", "country", "loaded", "violations", "reasons", "last_loaded_at").write.mode("append").parquet(history)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history)
