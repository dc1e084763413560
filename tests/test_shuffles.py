"""What large jobs send between tasks."""

import glob

from statmart import jobs
from tests.landing_builder import LandingBuilder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_rows_of_downloads_to_compare_are_shuffled(spark, tmp_path):
    b = LandingBuilder()
    for fetch_id, day in ((1, 0), (2, 1)):
        b.fetch(fetch_id, "XA", "population", "pobmun2020.csv", day)
        b.population(fetch_id, ["title", "header", "1;P;1;M;5;2;3"])
    b.fetch(3, "XA", "population", "pobmun2020.csv", 2)
    b.population(3, ["title", "header", "1;P;1;M;6;3;3"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = jobs.duplicate_deliveries(spark, b.write(str(tmp_path)))
        assert "BroadcastHashJoin" in _plan(found)
        assert [tuple(r) for r in found.collect()] == [(2, "XA", "pobmun2020.csv", 1, 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
