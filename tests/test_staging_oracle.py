"""Staging and download-log queries against independent DuckDB SQL over the same tables."""

import os

import pytest

from statmart import jobs
from statmart.plans import staging_sql as ss
from statmart.sources import deliveries_sql as ds

from .conftest import assert_same, data_dir, duck

CASES = [
    ("current_files", ds.CURRENT_FILES_SQL),
    ("fetch_outcomes", ds.FETCH_OUTCOMES_SQL),
    ("check_missing_inputs", ds.CHECK_MISSING_INPUTS_SQL),
    ("late_landings", ds.LATE_LANDINGS_SQL),
    ("parse_population_lines", ss.PARSE_POPULATION_LINES_SQL),
    ("quarantine_bad_lines", ss.QUARANTINE_BAD_LINES_SQL),
    ("stage_population", ss.STAGE_POPULATION_SQL),
    ("repair_inflated_codes", ss.REPAIR_INFLATED_CODES_SQL),
    ("stage_territory", ss.STAGE_TERRITORY_SQL),
    ("fill_province_from_lookup", ss.FILL_PROVINCE_FROM_LOOKUP_SQL),
    ("stage_sector", ss.STAGE_SECTOR_SQL),
    ("stage_deaths", ss.STAGE_DEATHS_SQL),
    ("imputation_audit", ss.IMPUTATION_AUDIT_SQL),
]


@pytest.mark.parametrize("zone", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, zone, name, sql):
    landing = os.path.join(data_dir(), zone)
    if not os.path.isdir(landing):
        pytest.skip(f"{zone} landing zone not present")
    assert_same(getattr(jobs, name)(spark, landing), duck(landing), sql)
