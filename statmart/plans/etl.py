"""The batch jobs: land raw extracts, transform to staging, load the warehouse.

Each job reads its inputs, writes its tables to a :class:`~statmart.sinks.Workspace`, and
returns a small DataFrame read back from what it wrote. Jobs are idempotent: a rerun on the
same input replaces the same tables with the same rows, so a stopped run is finished by
running it again.

Lineage is cut on purpose at the written tables: staging is read back before the warehouse
is built, and the gate's verdict is written before any warehouse table is touched.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.plans import monitoring as mon
from statmart.plans import staging as st
from statmart.plans.reports import aggregate_country_year
from statmart.plans.warehouse import (
    TABLE_BY_NAME,
    TABLE_NAMES,
    build_tables,
    population_fact_rows,
    to_declared_types,
    warehouse_gate,
)
from statmart.sinks.tables import write_partitions, write_replace
from statmart.sinks.workspace import Workspace, path_exists, read_text, remove_own_path, replace_text
from statmart.sources.deliveries import check_missing_inputs
from statmart.sources.landing import Landing

log = logging.getLogger("statmart")

STAGING_DATASETS = ("population", "territory", "sector", "deaths")
QUARANTINE_COLUMNS = ["line_id", "fetch_id", "country", "file_name", "line_no", "n_fields", "line"]

STAGING_SCHEMAS = {
    "population": "COUNTRY string, CPRO string, CPRO_NAME string, MUN_NUMBER bigint, MUN_NAME string, "
    "POBLATION bigint, MALE bigint, FEMALE bigint, YEAR bigint, LINE_ID bigint",
    "territory": "COUNTRY string, CODAUTO bigint, CODAUTO_NAME string, CPRO string, CPRO_NAME string, ROW_ID bigint",
    "sector": "COUNTRY string, CPRO string, CPRO_NAME string, ECONOMIC_SECTOR string, YEAR bigint, TOTAL double",
    "deaths": "COUNTRY string, SEX string, YEAR bigint, TOTAL bigint, CPRO string, CPRO_NAME string, "
    "DEATH_CAUSE_CODE string, DEATH_CAUSE_NAME string, ROW_ID bigint",
}
COUNTRY_YEAR_TABLE = "agg_population_country_year"
LOAD_STATUS_SCHEMA = "country string, table_name string, rows bigint, loaded boolean"


class MissingInputError(RuntimeError):
    """A job's input table is absent; nothing was written."""


def run_concurrently(actions: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions from a thread pool; return their results by name.

    Spark schedules jobs submitted from several threads side by side, so many small
    independent writes share the cluster instead of queueing one behind another. The first
    failure is raised once every action has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(max_workers, max(1, len(actions)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
        results, error = {}, None
        for name, fut in futures.items():
            try:
                results[name] = fut.result()
            except Exception as exc:
                error = error or exc
    if error is not None:
        raise error
    return results


def require_inputs(landing: Landing) -> None:
    """Raise :class:`MissingInputError` if an expected file of any country was never downloaded."""
    missing = check_missing_inputs(landing.fetch_log).orderBy("country", "file_name").collect()
    if missing:
        raise MissingInputError("files missing: " + ", ".join(f"{r.country}/{r.file_name}" for r in missing))


# ---------------------------------------------------------------------------- staging


def read_staging(spark: SparkSession, ws: Workspace, dataset: str) -> DataFrame:
    return spark.read.schema(STAGING_SCHEMAS[dataset]).parquet(ws.staging(dataset))


def staged_tables(spark: SparkSession, ws: Workspace) -> dict[str, DataFrame]:
    """The four staging tables; raises :class:`MissingInputError` if one is absent or was not written to its end."""
    missing = [d for d in STAGING_DATASETS if not path_exists(spark, f"{ws.staging(d)}/_SUCCESS")]
    if missing:
        raise MissingInputError(f"staging tables missing: {', '.join(missing)}")
    return {d: read_staging(spark, ws, d) for d in STAGING_DATASETS}


def stage_population_job(spark: SparkSession, landing: Landing, ws: Workspace) -> DataFrame:
    """Write the population staging table, the quarantine of over-long lines and the logs.

    The population text is parsed once into a scratch table of this run; staging, the
    quarantine, the null counts and the population funnel all read that table.
    """
    run = ws.new_run()
    try:
        parsed_path = f"{run}/population_parsed"
        fetches = st.population_fetches(landing.fetch_log)
        write_replace(st.parse_population(landing.population_lines, fetches), parsed_path)
        parsed = spark.read.parquet(parsed_path)
        population = st.drop_incomplete_population(parsed.filter(~F.col("over_long")))
        write_replace(population.select(*st.POPULATION_COLUMNS), ws.staging("population"), sort_by=["COUNTRY"])
        write_replace(
            parsed.filter(F.col("over_long")).select(
                F.col("LINE_ID").alias("line_id"),
                F.col("FETCH_ID").alias("fetch_id"),
                F.col("COUNTRY").alias("country"),
                "file_name",
                "line_no",
                "n_fields",
                "line",
            ),
            ws.quarantine(),
        )
        write_replace(mon.null_counts(parsed), ws.log("population_null_counts"))
        write_replace(mon.population_funnel(parsed), ws.log("population_funnel"))
    finally:
        remove_own_path(spark, run)
    for r in spark.read.parquet(ws.log("population_funnel")).orderBy("country", "step_no").collect():
        log.info("population %s step %d %s: %d rows", r.country, r.step_no, r.step, r.rows)
    return read_staging(spark, ws, "population")


def stage_territory_job(spark: SparkSession, landing: Landing, ws: Workspace) -> DataFrame:
    write_replace(st.stage_territory(landing.territory_rows), ws.staging("territory"), sort_by=["COUNTRY"])
    return read_staging(spark, ws, "territory")


def stage_sector_job(spark: SparkSession, landing: Landing, ws: Workspace) -> DataFrame:
    """Write the sector staging table and log the rows removed as national totals."""
    for r in st.sector_totals_removed(landing.fetch_log, landing.sector_rows).collect():
        log.info("sector %s: %d rows removed as national totals", r.country, r.rows)
    write_replace(st.stage_sector(landing.fetch_log, landing.sector_rows), ws.staging("sector"), sort_by=["COUNTRY"])
    return read_staging(spark, ws, "sector")


def stage_deaths_job(spark: SparkSession, landing: Landing, ws: Workspace) -> DataFrame:
    write_replace(st.stage_deaths(landing.fetch_log, landing.death_rows), ws.staging("deaths"), sort_by=["COUNTRY"])
    return read_staging(spark, ws, "deaths")


def transform_to_staging(spark: SparkSession, landing: Landing, ws: Workspace) -> DataFrame:
    """Run the four staging jobs, replace the staging tables, and count staged rows.

    Returns (country, dataset, rows) for every country and dataset with staged rows. Any
    failing staging job raises, and the error stops the run.
    """
    run_concurrently(
        {
            "population": lambda: stage_population_job(spark, landing, ws),
            "territory": lambda: stage_territory_job(spark, landing, ws),
            "sector": lambda: stage_sector_job(spark, landing, ws),
            "deaths": lambda: stage_deaths_job(spark, landing, ws),
        }
    )
    funnel = mon.row_funnel(
        landing.fetch_log,
        landing.population_lines,
        landing.sector_rows,
        landing.death_rows,
        parsed_population=None,
        staged_sector=read_staging(spark, ws, "sector"),
        population_funnel=spark.read.parquet(ws.log("population_funnel")),
    )
    run_concurrently(
        {
            "funnel": lambda: write_replace(funnel, ws.log("row_funnel")),
            "counts": lambda: write_replace(staged_counts(spark, ws), ws.log("staged_rows")),
        }
    )
    for r in spark.read.parquet(ws.log("row_funnel")).filter(F.col("dataset") != "population").orderBy(
        "country", "dataset", "step_no"
    ).collect():
        log.info("%s %s step %d %s: %d rows", r.dataset, r.country, r.step_no, r.step, r.rows)
    return spark.read.parquet(ws.log("staged_rows"))


def staged_counts(spark: SparkSession, ws: Workspace) -> DataFrame:
    """(country, dataset, rows) over the written staging tables."""
    frames = [
        read_staging(spark, ws, d)
        .groupBy(F.col("COUNTRY").alias("country"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("country", F.lit(d).alias("dataset"), "rows")
        for d in STAGING_DATASETS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -------------------------------------------------------------------------- warehouse


def warehouse_schema(table: str) -> T.StructType:
    t = TABLE_BY_NAME[table]
    return T.StructType([T.StructField(c.name, T._parse_datatype_string(c.type)) for c in t.columns])


def current_loads(spark: SparkSession, ws: Workspace) -> dict:
    """The pointer to what readers see: the latest `load`, and for each of the `countries` the load that holds its rows."""
    return json.loads(read_text(spark, ws.current_loads()) or '{"load": null, "countries": {}}')


def read_warehouse(spark: SparkSession, ws: Workspace, table: str) -> DataFrame:
    """A stored warehouse table (all countries ever loaded), columns in declared order.

    Every load keeps its rows in partitions of its own, so the filter reads only the folders of
    each country's current load.
    """
    schema = warehouse_schema(table)
    by_load: dict[str, list[str]] = {}
    for country, load in current_loads(spark, ws)["countries"].items():
        by_load.setdefault(load, []).append(country)
    if not by_load or not path_exists(spark, ws.warehouse(table)):
        return spark.createDataFrame([], schema)
    current = F.lit(False)
    for load, countries in by_load.items():
        current |= (F.col("LOAD_ID") == load) & F.col("COUNTRY").isin(countries)
    stored = T.StructType([*schema.fields, T.StructField("LOAD_ID", T.StringType())])
    return spark.read.schema(stored).parquet(ws.warehouse(table)).filter(current).select(*schema.fieldNames())


def read_load_status(spark: SparkSession, ws: Workspace) -> DataFrame:
    """(country, table_name, rows, loaded) of the latest load."""
    load = current_loads(spark, ws)["load"]
    if load is None:
        return spark.createDataFrame([], LOAD_STATUS_SCHEMA)
    return spark.read.schema(LOAD_STATUS_SCHEMA).parquet(ws.load_status(load))


def loaded_countries(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Countries that the latest load loaded."""
    return read_load_status(spark, ws).filter(F.col("loaded")).select(F.col("country").alias("COUNTRY")).distinct()


def loaded_table(spark: SparkSession, ws: Workspace, table: str) -> DataFrame:
    """A warehouse table restricted to the countries the latest load loaded."""
    return read_warehouse(spark, ws, table).join(loaded_countries(spark, ws), "COUNTRY", "left_semi")


def loaded_warehouse(spark: SparkSession, ws: Workspace) -> dict[str, DataFrame]:
    return {t: loaded_table(spark, ws, t) for t in TABLE_NAMES}


def build_from_staging(spark: SparkSession, ws: Workspace) -> dict[str, DataFrame]:
    """The ten warehouse tables built (not gated) from the written staging tables."""
    s = staged_tables(spark, ws)
    return build_tables(s["population"], s["territory"], s["sector"], s["deaths"])


def table_counts(tables: dict[str, DataFrame], staged: dict[str, DataFrame]) -> DataFrame:
    """(country, table_name, rows) for every country with staged rows and every table, zeros included."""
    countries = None
    for df in staged.values():
        c = df.select(F.col("COUNTRY").alias("country"))
        countries = c if countries is None else countries.unionByName(c)
    countries = countries.distinct()
    counts = None
    for name in TABLE_NAMES:
        c = (
            tables[name]
            .groupBy(F.col("COUNTRY").alias("country"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table_name", F.lit(name))
        )
        counts = c if counts is None else counts.unionByName(c)
    names = countries.sparkSession.createDataFrame([(n,) for n in TABLE_NAMES], "table_name string")
    return (
        countries.crossJoin(F.broadcast(names))
        .join(counts, ["country", "table_name"], "left")
        .select("country", "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    )


def status_from_counts(counts: DataFrame, gate: DataFrame) -> DataFrame:
    """Add ``loaded``: true for countries without a gate violation."""
    failing = gate.select("country").distinct().withColumn("_failed", F.lit(True))
    return counts.join(failing, "country", "left").select(
        "country", "table_name", "rows", F.col("_failed").isNull().alias("loaded")
    )


def load_status(tables: dict[str, DataFrame], staged: dict[str, DataFrame], gate: DataFrame) -> DataFrame:
    """(country, table_name, rows, loaded) for every country with staged rows."""
    return status_from_counts(table_counts(tables, staged), gate)


def load_warehouse(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Build, validate per country, and replace the rows of the countries that pass.

    Fails before writing anything if a staging table is missing. The ten tables are built
    once into this run's scratch folder, so the checks, the row counts and the final writes
    all read small written tables instead of rebuilding them from staging. The rows of passing
    countries are then written beside those of earlier loads, which readers see until one
    pointer is switched at the end. So a load that stops at any point changes nothing, and
    failing countries keep their previous rows. Earlier loads stay on disk. The country-year
    aggregate is then replaced from the loaded population fact.
    """
    staged = staged_tables(spark, ws)
    plans = build_tables(staged["population"], staged["territory"], staged["sector"], staged["deaths"])
    run = ws.new_run()
    try:
        run_concurrently(
            {name: (lambda n=name: write_replace(plans[n], f"{run}/built/{n}")) for name in TABLE_NAMES}
        )
        tables = {name: spark.read.parquet(f"{run}/built/{name}") for name in TABLE_NAMES}
        run_concurrently(
            {
                "gate": lambda: write_replace(warehouse_gate(tables), f"{run}/gate"),
                "counts": lambda: write_replace(table_counts(tables, staged), f"{run}/counts"),
            }
        )
        gate = spark.read.parquet(f"{run}/gate")
        write_replace(status_from_counts(spark.read.parquet(f"{run}/counts"), gate), f"{run}/status")
        status = spark.read.parquet(f"{run}/status")
        passing = status.filter(F.col("loaded")).select(F.col("country").alias("COUNTRY")).distinct()
        load = uuid.uuid4().hex

        def store(name: str) -> None:
            rows = to_declared_types(tables[name], name).join(passing, "COUNTRY", "left_semi")
            write_partitions(rows.withColumn("LOAD_ID", F.lit(load)), ws.warehouse(name), ["LOAD_ID", "COUNTRY"])

        run_concurrently({name: (lambda n=name: store(n)) for name in TABLE_NAMES})
        write_replace(status, ws.load_status(load))
        countries = current_loads(spark, ws)["countries"] | {r.COUNTRY: load for r in passing.collect()}
        replace_text(spark, ws.current_loads(), json.dumps({"load": load, "countries": countries}))
        write_replace(gate, ws.log("warehouse_gate"))
        aggregate = aggregate_country_year(loaded_table(spark, ws, "fact_population_municipality"))
        write_replace(aggregate, ws.warehouse(COUNTRY_YEAR_TABLE), sort_by=["COUNTRY", "YEAR"])
        entered = population_fact_rows(staged["population"]).groupBy(F.col("COUNTRY").alias("country")).agg(F.count(F.lit(1)).alias("entered"))
        kept = status.filter(F.col("table_name") == "fact_population_municipality")
        for r in entered.join(kept, "country").filter("entered > rows").collect():
            log.warning("population %s: %d repeated rows merged", r.country, r.entered - r.rows)
    finally:
        remove_own_path(spark, run)
    status = read_load_status(spark, ws)
    for r in status.orderBy("country", "table_name").collect():
        log.info("load %s %s: %d rows, loaded=%s", r.country, r.table_name, r.rows, r.loaded)
    return status


# ------------------------------------------------------------------------------ landing


def land_raw_extracts(spark: SparkSession, landing: Landing, ws: Workspace) -> DataFrame:
    """Land every current extract as a comma-separated raw file and log each file's shape.

    The raw files are written from the landing rows, and the per-file log is a second,
    aggregating read of the same rows (cheaper at scale than storing an extra copy of every
    line). Returns (country, file_name, fetch_id, lines_written, quarantined, missing_cells).
    """
    from statmart.sinks import raw
    from statmart.sources.deliveries import current_files

    cur = current_files(landing.fetch_log)
    lines = (
        raw.population_raw_lines(landing.population_lines, cur.filter(F.col("dataset") == "population"))
        .unionByName(raw.table_raw_lines(landing.sector_rows, cur.filter(F.col("dataset") == "sector"), raw.SECTOR_HEADER))
        .unionByName(raw.table_raw_lines(landing.death_rows, cur.filter(F.col("dataset") == "deaths"), raw.DEATHS_HEADER))
    )
    run_concurrently(
        {
            "files": lambda: raw.write_raw_files(lines, ws.raw()),
            "log": lambda: write_replace(raw.landing_log(lines), ws.log("landing")),
        }
    )
    out = spark.read.parquet(ws.log("landing"))
    for r in out.orderBy("country", "file_name").collect():
        log.info(
            "landed %s/%s (fetch %d): %d lines, %d quarantined, %d missing cells",
            r.country, r.file_name, r.fetch_id, r.lines_written, r.quarantined, r.missing_cells,
        )
    return out


# ------------------------------------------------------------------------------ refresh


def refresh_end_to_end(spark: SparkSession, landing: Landing, ws: Workspace) -> DataFrame:
    """The scheduled run: land, stage and load, in that order, stopping at the first failure.

    Every stage replaces what it writes, so a run stopped at any point and started again ends
    in the same state as an uninterrupted run. A failed stage raises before later stages
    start, and the warehouse keeps its previous tables. Stage start, end and status are logged
    and kept in the ``refresh_runs`` log table.
    """
    import datetime as _dt

    stages = (
        ("land_raw_extracts", lambda: land_raw_extracts(spark, landing, ws)),
        ("transform_to_staging", lambda: transform_to_staging(spark, landing, ws)),
        ("load_warehouse", lambda: load_warehouse(spark, ws)),
    )
    records = []
    try:
        for name, run_stage in stages:
            started = _dt.datetime.now(_dt.timezone.utc)
            log.info("stage %s started", name)
            try:
                run_stage()
            except Exception:
                records.append((name, started, _dt.datetime.now(_dt.timezone.utc), "failed"))
                log.exception("stage %s failed; the run stops here", name)
                raise
            records.append((name, started, _dt.datetime.now(_dt.timezone.utc), "succeeded"))
            log.info("stage %s succeeded", name)
    finally:
        runs = spark.createDataFrame(records, "stage string, started_at timestamp, ended_at timestamp, status string")
        runs.write.mode("append").parquet(ws.log("refresh_runs"))
    return read_load_status(spark, ws)
