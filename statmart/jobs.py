"""One entry point per job or query, each taking ``(spark, landing_dir)``.

``landing_dir`` is a folder holding the five landing tables (see
:mod:`statmart.sources.landing`). Jobs that write use the landing zone's workspace under the
session's shared folder (``spark.checkpoint.dir``, see :mod:`statmart.sinks.workspace`).

Staging and the warehouse load are shared by many queries. :func:`ensure_staged` and
:func:`ensure_loaded` run them when the workspace does not yet reflect the landing zone's
current files (compared by a digest of file names, sizes and modification times), and reuse
the written tables otherwise, the way a scheduled pipeline serves its readers.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.plans import etl
from statmart.plans import monitoring as mon
from statmart.plans import reports as rp
from statmart.plans import source_checks as sc
from statmart.plans import staging as st
from statmart.plans import warehouse as wh
from statmart.sinks.workspace import Workspace, fingerprint, read_text, shared_root, workspace_for, write_text
from statmart.sources import deliveries as dv
from statmart.sources import lines as ln
from statmart.sources.landing import SCHEMAS, Landing, read_landing, table_path

# --------------------------------------------------------------------------- shared runs


def _landing(spark: SparkSession, landing_dir: str) -> tuple[Landing, Workspace]:
    return read_landing(spark, landing_dir), workspace_for(spark, landing_dir)


def _digest(spark: SparkSession, landing_dir: str) -> str:
    return fingerprint(spark, [table_path(landing_dir, n) for n in SCHEMAS])


def ensure_staged(spark: SparkSession, landing_dir: str) -> Workspace:
    """Make sure the workspace's staging tables reflect the landing zone; return the workspace.

    The check reads only file metadata; the landing zone is opened only when it changed.
    """
    ws = workspace_for(spark, landing_dir)
    digest = _digest(spark, landing_dir)
    if read_text(spark, ws.marker("staged")) != digest:
        write_text(spark, ws.marker("staged"), "")  # a run that stops must not pass for a finished one
        etl.transform_to_staging(spark, read_landing(spark, landing_dir), ws)
        write_text(spark, ws.marker("staged"), digest)
    return ws


def ensure_loaded(spark: SparkSession, landing_dir: str) -> Workspace:
    """Make sure the warehouse reflects the landing zone (staging, then load); return the workspace."""
    ws = ensure_staged(spark, landing_dir)
    staged = read_text(spark, ws.marker("staged"))
    if read_text(spark, ws.marker("loaded")) != staged:
        _load(spark, ws)
    return ws


def _load(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Load the warehouse and mark it with the state of the landing zone that staging started from."""
    staged = read_text(spark, ws.marker("staged"))
    write_text(spark, ws.marker("loaded"), "")
    out = etl.load_warehouse(spark, ws)
    write_text(spark, ws.marker("loaded"), staged)
    return out


def _staged(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    return etl.staged_tables(spark, ensure_staged(spark, landing_dir))


def _built(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """The ten warehouse tables built from staging, every country, not gated, declared types."""
    built = etl.build_from_staging(spark, ensure_staged(spark, landing_dir))
    return {name: wh.to_declared_types(df, name) for name, df in built.items()}


def _loaded(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    return etl.loaded_warehouse(spark, ensure_loaded(spark, landing_dir))


# ------------------------------------------------------------------------ the download log


def current_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dv.current_files(read_landing(spark, landing_dir).fetch_log)


def fetch_outcomes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dv.fetch_outcomes(read_landing(spark, landing_dir).fetch_log)


def check_missing_inputs(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dv.check_missing_inputs(read_landing(spark, landing_dir).fetch_log)


def late_landings(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dv.late_landings(read_landing(spark, landing_dir).fetch_log)


# ----------------------------------------------------------------------------- raw lines


def parse_population_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    L = read_landing(spark, landing_dir)
    return ln.parse_population_lines(L.population_lines, st.population_fetches(L.fetch_log, current_only=False))


def quarantine_bad_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write every over-long population line of every successful download to its own table."""
    L, ws = _landing(spark, landing_dir)
    fetches = st.population_fetches(L.fetch_log, current_only=False)
    etl.write_replace(ln.quarantine_bad_lines(L.population_lines, fetches), ws.table("quarantined_lines"))
    return spark.read.parquet(ws.table("quarantined_lines"))


def sector_rows_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the sector and deaths rows whose province label or period can't be parsed to their own table."""
    L, ws = _landing(spark, landing_dir)
    etl.write_replace(sc.unreadable_rows(L.fetch_log, L.sector_rows, L.death_rows), ws.quarantine("province_rows"))
    return spark.read.parquet(ws.quarantine("province_rows"))


def profile_shape(spark: SparkSession, landing_dir: str) -> DataFrame:
    L = read_landing(spark, landing_dir)
    return mon.profile_shape(L.fetch_log, L.population_lines, L.sector_rows, L.death_rows)


def province_label_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    L = read_landing(spark, landing_dir)
    return mon.province_label_map(L.fetch_log, L.sector_rows, L.death_rows)


def top_parse_failures(spark: SparkSession, landing_dir: str) -> DataFrame:
    L = read_landing(spark, landing_dir)
    return mon.top_parse_failures(L.fetch_log, L.sector_rows, L.death_rows)


def match_province_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The province that each sector and deaths label names, to place rows without a usable code and check the other codes."""
    from statmart.plans.province_names import match_province_names as match

    L = read_landing(spark, landing_dir)
    return match(L.fetch_log, L.sector_rows, L.death_rows, wh.dim_province(st.stage_territory(L.territory_rows)))


def imputation_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    L = read_landing(spark, landing_dir)
    return mon.imputation_audit(L.fetch_log, L.sector_rows, L.death_rows)


# ------------------------------------------------------------------------------- staging


def _stage_one(spark: SparkSession, landing_dir: str, job) -> DataFrame:
    """Replace one staging table. Until that is done, the staging tables don't count as finished, so a stopped job is made up for."""
    L, ws = _landing(spark, landing_dir)
    staged = read_text(spark, ws.marker("staged"))
    if staged:
        write_text(spark, ws.marker("staged"), "")
    digest = _digest(spark, landing_dir)
    out = job(spark, L, ws)
    if staged == digest:
        write_text(spark, ws.marker("staged"), digest)
    return out


def stage_population(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _stage_one(spark, landing_dir, etl.stage_population_job)


def stage_territory(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _stage_one(spark, landing_dir, etl.stage_territory_job)


def stage_sector(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _stage_one(spark, landing_dir, etl.stage_sector_job)


def stage_deaths(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _stage_one(spark, landing_dir, etl.stage_deaths_job)


def transform_to_staging(spark: SparkSession, landing_dir: str) -> DataFrame:
    digest = _digest(spark, landing_dir)  # before any input is read
    L, ws = _landing(spark, landing_dir)
    write_text(spark, ws.marker("staged"), "")
    out = etl.transform_to_staging(spark, L, ws)
    write_text(spark, ws.marker("staged"), digest)
    return out


def stage_raw_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land the raw files, stage population, sector and deaths from them alone, and count what was staged."""
    from statmart.plans import file_staging as fs

    L, ws = _landing(spark, landing_dir)
    etl.land_raw_extracts(spark, L, ws)
    staged = fs.stage_files(spark, ws.raw())
    paths = {name: ws.table(f"staged_from_files/{name}") for name in staged}
    etl.run_concurrently({name: (lambda n=name: etl.write_replace(staged[n], paths[n])) for name in staged})
    return fs.staged_totals({name: spark.read.schema(df.schema).parquet(paths[name]) for name, df in staged.items()})


def repair_long_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stage population with the over-long lines that can be read in one way; the others stay in a quarantine table."""
    from statmart.plans import line_repair as lr

    L, ws = _landing(spark, landing_dir)
    parsed = st.parse_population(L.population_lines, st.population_fetches(L.fetch_log))
    etl.write_replace(lr.repair_long_lines(parsed), ws.table("long_lines"))
    repairs = spark.read.parquet(ws.table("long_lines"))
    etl.write_replace(lr.with_repaired_lines(parsed, repairs), ws.table("population_with_repairs"), sort_by=["COUNTRY"])
    left = repairs.filter(F.col("status") != "repaired").select("LINE_ID", "FETCH_ID", "COUNTRY", "file_name", "line_no", "status", "line")
    etl.write_replace(left, ws.quarantine("unrepaired_lines"))
    return repairs.drop("FETCH_ID", "file_name", "line_no", "line")


def fill_province_from_lookup(spark: SparkSession, landing_dir: str) -> DataFrame:
    L = read_landing(spark, landing_dir)
    return st.stage_population_filled(L.fetch_log, L.population_lines, st.stage_territory(L.territory_rows))


def repair_inflated_codes(spark: SparkSession, landing_dir: str) -> DataFrame:
    L = read_landing(spark, landing_dir)
    return st.stage_population(L.fetch_log, L.population_lines, repair_codes=True)


def null_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    L = read_landing(spark, landing_dir)
    return mon.null_counts(st.parse_population(L.population_lines, st.population_fetches(L.fetch_log)))


def row_funnel(spark: SparkSession, landing_dir: str) -> DataFrame:
    L = read_landing(spark, landing_dir)
    return mon.row_funnel(L.fetch_log, L.population_lines, L.sector_rows, L.death_rows)


def distinct_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return mon.distinct_counts(_staged(spark, landing_dir)["population"])


def count_population_duplicates(spark: SparkSession, landing_dir: str) -> DataFrame:
    return mon.count_population_duplicates(_staged(spark, landing_dir)["population"])


def municipality_name_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return mon.municipality_name_changes(_staged(spark, landing_dir)["population"])


def province_name_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    s = _staged(spark, landing_dir)
    return mon.province_name_conflicts(s["territory"], s["population"], s["sector"], s["deaths"])


# ------------------------------------------------------------------- warehouse, as built


def _built_table(name: str):
    def run(spark: SparkSession, landing_dir: str) -> DataFrame:
        return _built(spark, landing_dir)[name]

    run.__name__ = name
    run.__doc__ = f"The {name} table built from staging for every country (before the gate)."
    return run


dim_autonomy = _built_table("dim_autonomy")
dim_province = _built_table("dim_province")
dim_time = _built_table("dim_time")
dim_sex = _built_table("dim_sex")
dim_death_cause = _built_table("dim_death_cause")
dim_economic_sector = _built_table("dim_economic_sector")
dim_municipality = _built_table("dim_municipality")
fact_deaths = _built_table("fact_deaths")
fact_economic_sector = _built_table("fact_economic_sector")


def fact_population(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The municipal population fact built from staging; logs the repeated keys merged."""
    ws = ensure_staged(spark, landing_dir)
    staged = etl.staged_tables(spark, ws)
    for r in mon.count_population_duplicates(staged["population"]).collect():
        if r.duplicates:
            etl.log.warning("population %s: %d repeated rows merged into %d keys", r.COUNTRY, r.duplicates, r.keys_repeated)
    return wh.to_declared_types(wh.fact_population(staged["population"]), "fact_population_municipality")


def check_primary_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    return wh.check_primary_keys(etl.build_from_staging(spark, ensure_staged(spark, landing_dir)))


def check_foreign_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    return wh.check_foreign_keys(etl.build_from_staging(spark, ensure_staged(spark, landing_dir)))


def check_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    return wh.check_column_limits(etl.build_from_staging(spark, ensure_staged(spark, landing_dir)))


def warehouse_gate(spark: SparkSession, landing_dir: str) -> DataFrame:
    return wh.warehouse_gate(etl.build_from_staging(spark, ensure_staged(spark, landing_dir)))


def check_total_equals_parts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.check_total_equals_parts(_built(spark, landing_dir)["fact_population_municipality"])


def reconcile_published_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    L, built = read_landing(spark, landing_dir), _built(spark, landing_dir)
    return sc.reconcile_published_totals(
        L.fetch_log, L.population_lines, L.death_rows, built["fact_population_municipality"], built["fact_deaths"]
    )


def population_series_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    L, built = read_landing(spark, landing_dir), _built(spark, landing_dir)
    return sc.population_series_gaps(L.fetch_log, L.population_lines, built["fact_population_municipality"])


def municipality_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.municipality_key(_built(spark, landing_dir)["dim_municipality"])


def approx_measure_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.approx_measure_quantiles(_built(spark, landing_dir)["fact_population_municipality"])


def population_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.population_outliers(_built(spark, landing_dir)["fact_population_municipality"])


def population_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.population_trend(_built(spark, landing_dir)["fact_population_municipality"])


# -------------------------------------------------------------------------------- load


def load_warehouse(spark: SparkSession, landing_dir: str, require_inputs: bool = False) -> DataFrame:
    """Load the warehouse; with ``require_inputs``, stop first if an expected file was never downloaded."""
    if require_inputs:
        etl.require_inputs(read_landing(spark, landing_dir))
    return _load(spark, ensure_staged(spark, landing_dir))


def sync_replica(spark: SparkSession, landing_dir: str, copied_at: datetime | None = None) -> DataFrame:
    """Copy the warehouse as of ``copied_at`` (default 1 July 2025, UTC) to a new replica, load all downloads, and sync the changes."""
    from statmart.plans import replica as rep

    L, own = _landing(spark, landing_dir)
    copied_at = copied_at or datetime(2025, 7, 1, tzinfo=timezone.utc)
    log = L.fetch_log.filter(F.col("requested_at") < F.lit(copied_at))
    ws = Workspace(own.new_run())  # both loads go to a warehouse of this run's own
    for seen in (replace(L, fetch_log=log), L):
        etl.transform_to_staging(spark, seen, ws)
        etl.load_warehouse(spark, ws)
        tables = {name: etl.read_warehouse(spark, ws, name) for name in wh.TABLE_NAMES}
        changes = rep.sync_replica(spark, ws.table("replica"), tables)
    return changes


def refresh_aggregates(spark: SparkSession, landing_dir: str, cutoff: datetime | None = None) -> DataFrame:
    """Store population totals as of ``cutoff`` (default 1 July 2025, UTC) and refresh them from the rows changed since."""
    from statmart.plans import history
    from statmart.plans import population_totals as pt

    L, ws = _landing(spark, landing_dir)
    cutoff = cutoff or datetime(2025, 7, 1, tzinfo=timezone.utc)
    run = ws.new_run()
    facts = {"old": L.fetch_log.filter(F.col("requested_at") < F.lit(cutoff)), "new": L.fetch_log}
    for name, log in facts.items():
        etl.write_replace(history.population_fact_from(L, log), f"{run}/{name}")
    old, new = (spark.read.parquet(f"{run}/{name}") for name in facts)
    return pt.refresh_totals(spark, old, new, ws.warehouse("agg_population_totals"), run)


def load_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replay the daily loads of 2025 and keep each run's status per country in a stored table."""
    from statmart.plans import load_history as lh

    L, ws = _landing(spark, landing_dir)
    return lh.record_runs(spark, lh.replay_runs(spark, L, ws), ws.table("load_history"))


# -------------------------------------------------------------------- reports (loaded)


def deaths_by_autonomy(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _loaded(spark, landing_dir)
    return rp.deaths_by_autonomy(w["fact_deaths"], w["dim_province"], w["dim_autonomy"])


def sector_share_by_autonomy(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _loaded(spark, landing_dir)
    return rp.sector_share_by_autonomy(w["fact_economic_sector"], w["dim_province"], w["dim_autonomy"])


def population_by_sex(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.population_by_sex(_loaded(spark, landing_dir)["fact_population_municipality"])


def territory_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _loaded(spark, landing_dir)
    return rp.territory_rollup(w["fact_population_municipality"], w["dim_province"])


def population_year_over_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.population_year_over_year(_loaded(spark, landing_dir)["fact_population_municipality"])


def deaths_year_over_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.deaths_year_over_year(_loaded(spark, landing_dir)["fact_deaths"])


def aggregate_country_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The country-year population aggregate, a warehouse table that each load replaces."""
    return spark.read.parquet(ensure_loaded(spark, landing_dir).warehouse(etl.COUNTRY_YEAR_TABLE))


def warehouse_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Publish the loaded warehouse as tables of schema ``dw``; return the dictionary of their columns."""
    from statmart.sinks import catalog

    catalog.publish_tables(spark, _loaded(spark, landing_dir), f"{shared_root(spark)}/statmart/{catalog.DATABASE}")
    return catalog.data_dictionary(spark)


def sector_estimate(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _loaded(spark, landing_dir)
    return rp.sector_estimate(w["fact_population_municipality"], w["fact_economic_sector"])


def star_join_population(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _loaded(spark, landing_dir)
    return rp.star_join_population(
        w["fact_population_municipality"], w["dim_municipality"], w["dim_province"], w["dim_autonomy"]
    )


def province_demography_panel(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _loaded(spark, landing_dir)
    return rp.province_demography_panel(w["fact_population_municipality"], w["fact_deaths"])


def mortality_rate_by_autonomy(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _loaded(spark, landing_dir)
    return rp.mortality_rate_by_autonomy(w["fact_deaths"], w["fact_population_municipality"], w["dim_province"])


def sector_workforce_by_autonomy(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _loaded(spark, landing_dir)
    return rp.sector_workforce_by_autonomy(
        w["fact_population_municipality"], w["fact_economic_sector"], w["dim_province"]
    )


def municipality_growth_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.municipality_growth_ranking(_loaded(spark, landing_dir)["fact_population_municipality"])


def population_concentration(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.population_concentration(_loaded(spark, landing_dir)["fact_population_municipality"])


def cause_share_by_province(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.cause_share_by_province(_loaded(spark, landing_dir)["fact_deaths"])


def sex_balance_by_municipality(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.sex_balance_by_municipality(_loaded(spark, landing_dir)["fact_population_municipality"])


# ------------------------------------------------------------- landing and full refresh


def land_raw_extracts(spark: SparkSession, landing_dir: str) -> DataFrame:
    L, ws = _landing(spark, landing_dir)
    return etl.land_raw_extracts(spark, L, ws)


def refresh_end_to_end(spark: SparkSession, landing_dir: str) -> DataFrame:
    digest = _digest(spark, landing_dir)  # before any input is read
    L, ws = _landing(spark, landing_dir)
    for name in ("staged", "loaded"):
        write_text(spark, ws.marker(name), "")
    out = etl.refresh_end_to_end(spark, L, ws)
    write_text(spark, ws.marker("staged"), digest)
    write_text(spark, ws.marker("loaded"), digest)
    return out


def jdbc_export(spark: SparkSession, landing_dir: str, url: str | None = None) -> DataFrame:
    """Copy the loaded warehouse into a SQL database over JDBC; returns rows per exported table.

    Without ``url`` the target is an in-memory Derby database inside this Spark process, which
    only this process can see: enough to prove the export round trip, not a shared database.
    """
    import uuid

    from statmart.sinks import jdbc

    w = _loaded(spark, landing_dir)
    props = {}
    if url is None:
        url = f"jdbc:derby:memory:statmart_{uuid.uuid4().hex[:12]};create=true"
        props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    names = jdbc.export_tables(w, url, props)
    return jdbc.exported_counts(spark, url, names, props)


# ----------------------------------------------------------------- history and revisions

def _default_moment():
    import datetime as _dt

    return _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)


def partitioned_facts(spark: SparkSession, landing_dir: str) -> DataFrame:
    from statmart.plans import history

    ws = ensure_loaded(spark, landing_dir)
    return history.partitioned_facts(spark, etl.loaded_warehouse(spark, ws), ws)


def incremental_load(spark: SparkSession, landing_dir: str, cutoff=None) -> DataFrame:
    from statmart.plans import history

    L, ws = _landing(spark, landing_dir)
    return history.incremental_population_load(spark, L, ws, cutoff or _default_moment())


def merge_population_revisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    from statmart.plans import history

    L, ws = _landing(spark, landing_dir)
    return history.merge_population_revisions(spark, L, ws)


def population_revisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    from statmart.plans import revisions

    L = read_landing(spark, landing_dir)
    return revisions.population_revisions(L.fetch_log, L.population_lines)


def population_as_of(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    from statmart.plans import revisions

    L = read_landing(spark, landing_dir)
    return revisions.population_as_of(L.fetch_log, L.population_lines, as_of or _default_moment())


def duplicate_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    from statmart.plans import deliveries

    L = read_landing(spark, landing_dir)
    return deliveries.duplicate_deliveries(L.fetch_log, L.population_lines, L.sector_rows, L.death_rows)


# ----------------------------------------------------------------------------- streams


def stream_stage_population(spark: SparkSession, landing_dir: str) -> DataFrame:
    from statmart import streaming

    L, ws = _landing(spark, landing_dir)
    return streaming.stream_stage_population(spark, table_path(landing_dir, "population_lines"), L.fetch_log, ws)


def stream_fetch_failures(spark: SparkSession, landing_dir: str) -> DataFrame:
    from statmart import streaming

    ws = workspace_for(spark, landing_dir)
    return streaming.stream_fetch_failures(spark, table_path(landing_dir, "fetch_log"), ws)


def stream_population_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    from statmart import streaming

    L, ws = _landing(spark, landing_dir)
    return streaming.stream_population_upsert(spark, table_path(landing_dir, "population_lines"), L.fetch_log, ws)


def stream_late_revisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    from statmart import streaming

    L, ws = _landing(spark, landing_dir)
    return streaming.stream_late_revisions(spark, table_path(landing_dir, "population_lines"), L.fetch_log, ws)


# ------------------------------------------------------------------ profiles and scores


def approx_distinct_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    L = read_landing(spark, landing_dir)
    return mon.approx_distinct_profile(L.fetch_log, L.population_lines, L.sector_rows, L.death_rows)


def data_quality_scorecard(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One quality row per country, over the landing zone, staging and the latest load.

    Key, foreign-key and column violations come from the gate's verdict that the load
    writes (violations per country, check and table), so the warehouse tables are not built
    again for the scorecard.
    """

    L = read_landing(spark, landing_dir)
    ws = ensure_loaded(spark, landing_dir)
    staged = etl.staged_tables(spark, ws)
    status = etl.read_load_status(spark, ws)
    gate = spark.read.schema("country string, check string, table_name string, violations bigint").parquet(
        ws.log("warehouse_gate")
    )
    pk = gate.filter(F.col("check") == "primary_key")
    fk = gate.filter(F.col("check") == "foreign_key").withColumnRenamed("violations", "orphans")
    cols = gate.filter(F.col("check") == "column")
    fact = wh.fact_population(staged["population"])
    return mon.data_quality_scorecard(
        L.fetch_log,
        dv.check_missing_inputs(L.fetch_log),
        spark.read.parquet(ws.quarantine()),
        mon.imputation_audit(L.fetch_log, L.sector_rows, L.death_rows),
        mon.count_population_duplicates(staged["population"]),
        pk,
        fk,
        cols,
        rp.check_total_equals_parts(fact),
        status,
    )
