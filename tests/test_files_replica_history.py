"""Staging from raw files, the replica and the load history, on a small landing zone worked out by hand.

All countries, places and figures are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from statmart import jobs
from statmart.plans import file_staging, load_history, replica
from statmart.plans.etl import STAGING_SCHEMAS
from statmart.plans.warehouse import TABLE_NAMES, build_tables, dim_province, warehouse_gate
from statmart.sources.csv_records import read_records, record_cells
from statmart.sources.landing import read_landing
from tests.landing_builder import LandingBuilder

HEADER = ["title", "CPRO;PROVINCIA;CMUN;NOMBRE;POB;HOMBRES;MUJERES"]


def landing(folder, revised_day: int = 200) -> str:
    b = LandingBuilder()
    for country, name in (("XAAA", 'Mill, "Old"\nTown '), ("XBBB", "Ford")):
        n = 10 if country == "XAAA" else 20
        b.fetch(n, country, "population", "pobmun2011.csv", 1)
        b.population(n, [*HEADER, f"1;North;1;{name};30;10;20", "1;North;2;Hill;5;2;3", "1;North;3;Gone;7;3;4"])
        b.fetch(n + 1, country, "population", "pobmun2011.csv", revised_day)
        b.population(n + 1, [*HEADER, f"1;North;1;{name};31;11;20", "1;North;2;Hill;5;2;3", "1;North;4;New;9;4;5", "1;a;b;c;d;e;f;g"])
        b.fetch(n + 2, country, "sector", "economic_sector_province.csv", 1)
        b.sector_file(n + 2, [("01 North", "Farms, fish\r\nand woods", "2011T1", "40,5"), ("01 North", "Farms, fish\r\nand woods", "2011T2", None)])
        b.fetch(n + 3, country, "deaths", "death_causes_province.csv", 1)
        big = str(10**18) if country == "XBBB" else "8"
        b.deaths_file(n + 3, [("001  Cause", "Hombres", "01 North", "2011", big), ("001  Cause", "Mujeres", "01 North", "2011", "")])
        b.territory_file(country, [("1", "Coast", "1", "North")])
    return b.write(str(folder))


@pytest.fixture(scope="module")
def zone(tmp_path_factory):
    return landing(tmp_path_factory.mktemp("zone"))


def test_counts_from_files_are_those_of_the_tables(spark, zone):
    got = {(r.COUNTRY, r.dataset, r.YEAR): (r.rows, r.total) for r in jobs.stage_raw_files(spark, zone).collect()}
    # The missing female deaths take the mean of the only other value.
    want = {("XAAA", "population", 2011): (3, 45.0), ("XAAA", "sector", 2011): (1, 40.0), ("XAAA", "deaths", 2011): (2, 16.0)}
    want |= {("XBBB", k[1], k[2]): v for k, v in want.items()} | {("XBBB", "deaths", 2011): (2, 2e18)}
    assert got == want
    names = file_staging.stage_files(spark, jobs.workspace_for(spark, zone).raw())
    assert {r.MUN_NAME for r in names["population"].filter("COUNTRY = 'XAAA'").collect()} == {'Mill "Old"\nTown ', "Hill", "New"}
    assert {r.ECONOMIC_SECTOR for r in names["sector"].collect()} == {"Farms, fish\r\nand woods"}


def test_records_survive_a_split_inside_quoted_cells(spark, tmp_path):
    rng = random.Random(2)
    cell = lambda: "".join(rng.choices(["a", "bc", ",", '"', "\n", "\r\n", " ", "é"], k=rng.randint(0, 12)))
    rows = [[cell(), cell(), str(i)] for i in range(400)]
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator="\n").writerows(rows)
    folder = tmp_path / "country=XAAA" / "file_name=any.csv"
    folder.mkdir(parents=True)
    (folder / "part-0.csv").write_bytes(text.getvalue().encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        got = record_cells(read_records(spark, str(tmp_path)), ["a", "b", "c"]).orderBy("record_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [[r.a, r.b, r.c] for r in got] == [[c or None for c in row] for row in rows]
    assert [r.record_no for r in got] == list(range(1, 401))


def test_only_the_wanted_files_are_read_and_their_text_is_not_shuffled_for_a_join(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        folder = tmp_path / "country=XAAA" / f"file_name={name}"
        folder.mkdir(parents=True)
        (folder / "part-0.csv").write_text('1,"x\ny"\n2,z\n3,w\n')
    records = read_records(spark, str(tmp_path), F.col("file_name") == "a.csv")
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "SortMergeJoin" not in plan
    assert sorted(tuple(r) for r in records.collect()) == [("XAAA", "a.csv", 1, '1,"x\ny"'), ("XAAA", "a.csv", 2, "2,z"), ("XAAA", "a.csv", 3, "3,w")]


def test_one_country_with_huge_values_does_not_stop_the_others(spark, zone):
    deaths = {(r.COUNTRY, r.SEX): r.TOTAL for r in jobs.stage_deaths(spark, zone).collect()}
    assert deaths == {("XAAA", "Hombres"): 8, ("XAAA", "Mujeres"): 8, ("XBBB", "Hombres"): 10**18, ("XBBB", "Mujeres"): 10**18}


def test_replica_gets_only_what_changed(spark, zone):
    rows = {(r.COUNTRY, r.table_name): tuple(r)[2:] for r in jobs.sync_replica(spark, zone).collect()}
    # Of three municipalities one changed, one stayed, one went and one came; XBBB never passes, as its deaths exceed 32 bits.
    assert rows[("XAAA", "fact_population_municipality")] == (1, 1, 1, 1)
    assert rows[("XAAA", "dim_municipality")] == (1, 0, 1, 2)
    assert rows[("XAAA", "dim_province")] == (0, 0, 0, 1)
    assert {c for c, _ in rows} == {"XAAA"}


def test_a_stopped_sync_changes_nothing_and_a_second_one_finds_nothing(spark, zone, tmp_path, monkeypatch):
    ws = jobs.ensure_loaded(spark, zone)
    tables = {n: jobs.etl.read_warehouse(spark, ws, n) for n in TABLE_NAMES}
    path, switch = str(tmp_path / "replica"), replica.replace_text

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(replica, "replace_text", stop)
    with pytest.raises(RuntimeError):
        replica.sync_replica(spark, path, tables)
    assert replica.read_replica(spark, path, "dim_time").count() == 0
    monkeypatch.setattr(replica, "replace_text", switch)
    first = replica.sync_replica(spark, path, tables).agg(F.sum("inserted"), F.sum("unchanged")).first()
    second = replica.sync_replica(spark, path, tables).agg(F.sum("unchanged"), F.sum(F.expr("inserted + updated + deleted"))).first()
    assert first[0] > 0 and tuple(first)[1] == 0 and tuple(second) == (first[0], 0)
    for name, df in tables.items():
        assert sorted(map(str, replica.read_replica(spark, path, name).collect())) == sorted(map(str, df.collect()))


def test_history_keeps_each_run_once(spark, zone):
    history = jobs.load_history(spark, zone)
    rows = {(r.run_at.strftime("%Y-%m-%d"), r.country): r for r in history.collect()}
    assert len(rows) == history.count() == 2 * load_history.RUNS
    assert all(r.loaded and r.violations == 0 and r.reasons == "" for (_, c), r in rows.items() if c == "XAAA")
    # Its files land on 2 January just after midnight, so the first run sees the deaths beyond 32 bits.
    bad = rows[("2025-01-02", "XBBB")]
    assert not bad.loaded and bad.violations == 2 and bad.reasons == "column fact_deaths 2" and bad.last_loaded_at is None
    assert jobs.load_history(spark, zone).count() == len(rows)


def test_only_doubtful_municipalities_are_checked_for_each_state(spark, tmp_path):
    row = lambda line, fetch, province, number, name, people: ("XAAA", province, "North", number, name, people, 1, 1, 2010 + fetch, line, fetch)
    rows = [row(1, 1, "01", 1, "Mill", 5), row(2, 1, "01", 2, "Hill", 5), row(3, 1, "01", 3, "Ford", 2**31), row(4, 1, "07", 4, "Lake", 5)]
    rows += [row(5, 2, "01", 1, "Mill", 6), row(6, 2, "01", 2, "Hill", 6), row(7, 2, "01", 3, "Ford", 6), row(8, 2, "01", 5, "N" * 201, 6)]
    population = spark.createDataFrame(rows, STAGING_SCHEMAS["population"] + ", FETCH_ID bigint")
    territory = spark.createDataFrame([("XAAA", 1, "Coast", "01", "North", 1)], STAGING_SCHEMAS["territory"])
    sector, deaths = (spark.createDataFrame([], STAGING_SCHEMAS[d]) for d in ("sector", "deaths"))
    kept = load_history.doubtful_population(spark, population, dim_province(territory), str(tmp_path))
    # Lines 1 and 5 are the first of their downloads; Hill never fails and is left out.
    assert {r.LINE_ID for r in kept.collect()} == {1, 3, 4, 5, 7, 8}
    violations = lambda df: sorted(map(tuple, warehouse_gate(build_tables(df, territory, sector, deaths)).collect()))
    for fetches in ([1], [2], [1, 2]):
        of = F.col("FETCH_ID").isin(fetches)
        found = violations(population.filter(of))
        assert found and violations(kept.filter(of)) == found


def test_intervals_follow_the_newest_request_that_has_landed(spark):
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)
    log = [(1, at(1), at(1)), (2, at(4), at(9)), (3, at(5), at(5, 3)), (4, at(6), None)]
    rows = [(i, "XAAA", "population", "pobmun2011.csv", requested, 200, landed) for i, requested, landed in log]
    df = spark.createDataFrame(rows, "fetch_id long, country string, dataset string, file_name string, requested_at timestamp, http_status int, landed_at timestamp")
    found = load_history.file_intervals(df).orderBy("since").select("fetch_id", "since", "until").collect()
    # Download 2 lands after newer ones and never counts; run 0 is on 2 January at 2:00.
    assert [tuple(r) for r in found] == [(1, 0, 4), (4, 4, 7), (4, 7, load_history.RUNS)]
