"""Monitoring, revision, history and streaming queries against independent DuckDB SQL."""

import os

import pytest

from statmart import jobs
from statmart.plans import monitoring_sql as ms

from .conftest import assert_same, data_dir, duck

CASES = [
    ("province_label_map", ms.PROVINCE_LABEL_MAP_SQL),
    ("top_parse_failures", ms.TOP_PARSE_FAILURES_SQL),
    ("profile_shape", ms.PROFILE_SHAPE_SQL),
    ("null_counts", ms.NULL_COUNTS_SQL),
    ("distinct_counts", ms.DISTINCT_COUNTS_SQL),
    ("row_funnel", ms.ROW_FUNNEL_SQL),
    ("count_population_duplicates", ms.COUNT_POPULATION_DUPLICATES_SQL),
    ("municipality_name_changes", ms.MUNICIPALITY_NAME_CHANGES_SQL),
    ("province_name_conflicts", ms.PROVINCE_NAME_CONFLICTS_SQL),
    ("check_total_equals_parts", ms.CHECK_TOTAL_EQUALS_PARTS_SQL),
    ("municipality_key", ms.MUNICIPALITY_KEY_SQL),
    ("population_outliers", ms.POPULATION_OUTLIERS_SQL),
    ("population_trend", ms.POPULATION_TREND_SQL),
    ("partitioned_facts", ms.PARTITIONED_FACTS_SQL),
    ("merge_population_revisions", ms.MERGE_POPULATION_REVISIONS_SQL),
    ("population_revisions", ms.POPULATION_REVISIONS_SQL),
    ("population_as_of", ms.POPULATION_AS_OF_SQL),
    ("incremental_load", ms.INCREMENTAL_LOAD_SQL),
    ("duplicate_deliveries", ms.DUPLICATE_DELIVERIES_SQL),
    ("land_raw_extracts", ms.LAND_RAW_EXTRACTS_SQL),
    ("stream_stage_population", ms.STREAM_STAGE_POPULATION_SQL),
    ("stream_fetch_failures", ms.STREAM_FETCH_FAILURES_SQL),
    ("stream_population_upsert", ms.STREAM_POPULATION_UPSERT_SQL),
    ("stream_late_revisions", ms.STREAM_LATE_REVISIONS_SQL),
    ("data_quality_scorecard", ms.DATA_QUALITY_SCORECARD_SQL),
]


@pytest.mark.parametrize("zone", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, zone, name, sql):
    landing = os.path.join(data_dir(), zone)
    if not os.path.isdir(landing):
        pytest.skip(f"{zone} landing zone not present")
    assert_same(getattr(jobs, name)(spark, landing), duck(landing), sql)


def test_approx_distinct_profile_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = {}
    for col in ["c1", "c2", "c3", "c4", "c5", "c6", "c7"]:
        sql = (
            "SELECT f.country, count(DISTINCT x) FROM (SELECT fetch_id, string_split(line, ';')[%d] AS x FROM population_lines "
            "WHERE line_no >= 3) l JOIN fetch_log f USING (fetch_id) WHERE f.http_status = 200 GROUP BY 1" % int(col[1])
        )
        for country, n in con.sql(sql).fetchall():
            exact[(country, "population", col)] = n
    for table, dataset, cols in [
        ("sector_rows", "sector", ["provincias", "sector", "periodo", "total"]),
        ("death_rows", "deaths", ["causa", "sexo", "provincias", "periodo", "total"]),
    ]:
        for col in cols:
            sql = (
                f"SELECT f.country, count(DISTINCT r.{col}) FROM {table} r JOIN fetch_log f USING (fetch_id) "
                "WHERE f.http_status = 200 GROUP BY 1"
            )
            for country, n in con.sql(sql).fetchall():
                exact[(country, dataset, col)] = n
    got = {(r.country, r.dataset, r.column_name): r.distinct_estimate for r in jobs.approx_distinct_profile(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approx_measure_quantiles_rank_bounds(spark, sf001):
    fact = jobs.fact_population(spark, sf001).collect()
    groups = {}
    for r in fact:
        groups.setdefault((r.COUNTRY, r.YEAR), []).append(r.POPULATION_TOTAL)
    got = {(r.COUNTRY, r.YEAR): r for r in jobs.approx_measure_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        n = len(values)
        for q, v in ((0.5, got[key].p50), (0.99, got[key].p99)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (key, q, v)
