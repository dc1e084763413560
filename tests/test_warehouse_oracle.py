"""Warehouse tables, checks, the load and the reports against independent DuckDB SQL.

Runs on the regular landing zone and on the odd one (nulls, repeated rows, repeated keys).
"""

import os

import pytest

from statmart import jobs
from statmart.plans import reports_sql as rs
from statmart.plans import warehouse_sql as ws

from .conftest import assert_same, data_dir, duck

CASES = [
    ("dim_autonomy", ws.DIM_AUTONOMY_SQL),
    ("dim_province", ws.DIM_PROVINCE_SQL),
    ("dim_time", ws.DIM_TIME_SQL),
    ("dim_sex", ws.DIM_SEX_SQL),
    ("dim_death_cause", ws.DIM_DEATH_CAUSE_SQL),
    ("dim_economic_sector", ws.DIM_ECONOMIC_SECTOR_SQL),
    ("dim_municipality", ws.DIM_MUNICIPALITY_SQL),
    ("fact_deaths", ws.FACT_DEATHS_SQL),
    ("fact_economic_sector", ws.FACT_ECONOMIC_SECTOR_SQL),
    ("fact_population", ws.FACT_POPULATION_SQL),
    ("check_primary_keys", ws.CHECK_PRIMARY_KEYS_SQL),
    ("check_foreign_keys", ws.CHECK_FOREIGN_KEYS_SQL),
    ("check_columns", ws.CHECK_COLUMNS_SQL),
    ("warehouse_gate", ws.WAREHOUSE_GATE_SQL),
    ("load_warehouse", ws.LOAD_WAREHOUSE_SQL),
    ("transform_to_staging", ws.TRANSFORM_TO_STAGING_SQL),
    ("refresh_end_to_end", ws.LOAD_WAREHOUSE_SQL),
    ("deaths_by_autonomy", rs.DEATHS_BY_AUTONOMY_SQL),
    ("sector_share_by_autonomy", rs.SECTOR_SHARE_BY_AUTONOMY_SQL),
    ("population_by_sex", rs.POPULATION_BY_SEX_SQL),
    ("territory_rollup", rs.TERRITORY_ROLLUP_SQL),
    ("population_year_over_year", rs.POPULATION_YEAR_OVER_YEAR_SQL),
    ("deaths_year_over_year", rs.DEATHS_YEAR_OVER_YEAR_SQL),
    ("aggregate_country_year", rs.AGGREGATE_COUNTRY_YEAR_SQL),
    ("sector_estimate", rs.SECTOR_ESTIMATE_SQL),
    ("star_join_population", rs.STAR_JOIN_POPULATION_SQL),
    ("province_demography_panel", rs.PROVINCE_DEMOGRAPHY_PANEL_SQL),
    ("mortality_rate_by_autonomy", rs.MORTALITY_RATE_BY_AUTONOMY_SQL),
    ("sector_workforce_by_autonomy", rs.SECTOR_WORKFORCE_BY_AUTONOMY_SQL),
    ("municipality_growth_ranking", rs.MUNICIPALITY_GROWTH_RANKING_SQL),
    ("population_concentration", rs.POPULATION_CONCENTRATION_SQL),
    ("cause_share_by_province", rs.CAUSE_SHARE_BY_PROVINCE_SQL),
    ("sex_balance_by_municipality", rs.SEX_BALANCE_BY_MUNICIPALITY_SQL),
]


def _zones():
    return ["sf0.01", "odd"]


@pytest.mark.parametrize("zone", _zones())
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, zone, name, sql):
    landing = os.path.join(data_dir(), zone)
    if not os.path.isdir(landing):
        pytest.skip(f"{zone} landing zone not present")
    assert_same(getattr(jobs, name)(spark, landing), duck(landing), sql)
