"""Physical plan checks: pushdown, pruning, no single-partition windows, no Python in hot paths."""

import os

from statmart import jobs
from statmart.plans import etl
from statmart.plans import staging as st
from statmart.sinks import workspace_for
from statmart.sources import read_landing


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_population_scan_pushes_line_filter_and_prunes_columns(spark, sf001):
    L = read_landing(spark, sf001)
    plan = plan_of(st.stage_population(L.fetch_log, L.population_lines))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThanOrEqual(line_no,3)" in plan
    assert "ReadSchema: struct<line_id:bigint,fetch_id:bigint,line_no:int,line:string>" in plan
    assert "ReadSchema: struct<fetch_id:bigint,country:string,dataset:string,file_name:string,requested_at" in plan


def test_staging_runs_without_python(spark, sf001):
    L = read_landing(spark, sf001)
    for df in (
        st.stage_population(L.fetch_log, L.population_lines),
        st.stage_sector(L.fetch_log, L.sector_rows),
        st.stage_deaths(L.fetch_log, L.death_rows),
        st.stage_territory(L.territory_rows),
    ):
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_no_window_or_aggregate_collapses_to_one_partition(spark, sf001):
    for name in ("stage_sector", "stage_deaths", "imputation_audit", "top_parse_failures", "late_landings"):
        plan = plan_of(getattr(jobs, name)(spark, sf001))
        assert "SinglePartition" not in plan, name


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.top_parse_failures(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_warehouse_partitions_by_country(spark, sf001):
    ws = jobs.ensure_loaded(spark, sf001)
    load = etl.current_loads(spark, ws)["countries"]["XAET"]
    assert os.path.isdir(ws.warehouse("fact_population_municipality").replace("file:", "") + f"/LOAD_ID={load}/COUNTRY=XAET")
    plan = plan_of(etl.read_warehouse(spark, ws, "fact_population_municipality"))
    assert "(LOAD_ID" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
