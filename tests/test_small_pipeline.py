"""The whole pipeline on a tiny made-up landing zone with hand-computed results.

Country XTST has a failed then successful download, a population file re-published with
revisions, an over-long line, incomplete lines, national and foreign rows, and values that
need both imputation levels. Country XBAD repeats a deaths row, so the gate blocks it.
"""

import os
import tempfile

import pytest

from statmart import jobs
from statmart.plans import etl
from statmart.sinks import Workspace
from statmart.sources import read_landing

from .landing_builder import LandingBuilder


def build(xbad_duplicate: bool = True) -> LandingBuilder:
    b = LandingBuilder()
    b.territory_file("XTST", [("1", "Norte, Alto", "4", "Álamo"), ("1", "Norte, Alto", "10", "Brezo (El)"), ("2", "Sur", "28", "Cañada")])
    b.fetch(1, "XTST", "population", "pobmun2008.csv", 1, status=None, error="read timed out")
    b.fetch(2, "XTST", "population", "pobmun2008.csv", 1, attempt=2)
    b.population(2, [
        "Cifras de población 2008;;;;;;",
        "CPRO;PROVINCIA;CMUN;NOMBRE;POB08;HOMBRES;MUJERES",
        "04;Álamo;001;Vega, La;2.460;1.200;1.260",
        "10;Brezo (El);001;Pinar;730;360;370",
        "28;Cañada;079;Villa Mayor;1.000.500;500.000;500.500",
        "28;Cañada;080;Sin Datos;90;;40",
        ";;;Total;1.003.780;501.560;502.170",
    ])
    b.fetch(3, "XTST", "population", "pobmun2009.csv", 2)
    b.population(3, [
        "Cifras de población 2009;;;;;;",
        "CPRO;PROVINCIA;CMUN;NOMBRE;POB09;VARONES;MUJERES",
        "04;Álamo;001;La Vega;2.400;1.200;1.200",
    ])
    b.fetch(4, "XTST", "population", "pobmun2009.csv", 200)
    b.population(4, [
        "Cifras de población 2009;;;;;;",
        "CPRO;PROVINCIA;CMUN;NOMBRE;POB09;VARONES;MUJERES",
        "04;Álamo;001;La Vega;2.500;1.220;1.280",
        "10;Brezo (El);001;Pinar;740;380;360",
        "10;Brezo (El);001;Pinar;745;370;375",
        "28;;079;Villa Mayor;1.001.000;500.200;500.800",
        "28;Cañada;081;Ancha;10;5;5;extra",
    ])
    b.fetch(5, "XTST", "sector", "economic_sector_province.csv", 3)
    b.sector_file(5, [
        ("Total Nacional", "Industria", "2008T1", "15"),
        ("04 Álamo", "Industria", "2008T1", "10"),
        ("04 Álamo", "Industria", "2008T2", ".."),
        ("04 Álamo", "Servicios", "2008T1", "71"),
        ("10 - Brezo", "Industria", "2008T1", None),
        ("28: Cañada", "Industria", "2008T1", "20"),
        ("28: Cañada", "Industria", "2008", "30"),
    ])
    b.fetch(6, "XTST", "deaths", "death_causes_province.csv", 4)
    b.deaths_file(6, [
        ("001-008  I.Infecciosas", "Hombres", "Nacional", "2008", "3.900"),
        ("001-008  I.Infecciosas", "Hombres", "04 Álamo", "2008", "1.200"),
        ("001-008  I.Infecciosas", "Mujeres", "04 Álamo", "2008", None),
        ("001-008  I.Infecciosas", "Hombres", "10 Brezo", "2008", "30"),
        ("001-008  I.Infecciosas", "Hombres", "Extranjero", "2008", "7"),
        ("009  Tumores  malignos", "Mujeres", "28 Cañada", "2010", "45"),
        ("099 Sin separador", "Hombres", "28 Cañada", "2008", "2"),
    ])
    b.territory_file("XBAD", [("1", "Uno", "1", "Prov")])
    b.fetch(7, "XBAD", "deaths", "death_causes_province.csv", 4)
    rows = [("000  Total", "Total", "01 Prov", "2008", "5")]
    if xbad_duplicate:
        rows.append(("000  Total", "Total", "01 Prov", "2008", "6"))
    b.deaths_file(7, rows)
    return b


@pytest.fixture(scope="module")
def landing():
    return build().write(tempfile.mkdtemp(prefix="statmart-small-"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_current_files_pick_latest_success(spark, landing):
    got = {(r.file_name): (r.fetch_id, r.deliveries, r.attempts, r.year) for r in jobs.current_files(spark, landing).collect() if r.country == "XTST"}
    assert got["pobmun2008.csv"] == (2, 1, 2, 2008)
    assert got["pobmun2009.csv"] == (4, 2, 2, 2009)
    assert got["economic_sector_province.csv"][3] is None


def test_fact_population_and_dimensions(spark, landing):
    fact = rows(jobs.fact_population(spark, landing), "CPRO", "MUN_NUMBER", "YEAR", "POPULATION_TOTAL", "MALE_TOTAL", "FEMALE_TOTAL")
    assert fact == [
        (4, 1, 2008, 2460, 1200, 1260),
        (4, 1, 2009, 2500, 1220, 1280),
        (10, 1, 2008, 730, 360, 370),
        (10, 1, 2009, 745, 380, 375),
        (28, 79, 2008, 1000500, 500000, 500500),
    ]
    assert rows(jobs.dim_municipality(spark, landing), "CPRO", "MUN_NUMBER", "MUN_NAME") == [
        (4, 1, "Vega La"), (10, 1, "Pinar"), (28, 79, "Villa Mayor"),
    ]
    assert rows(jobs.dim_time(spark, landing).filter("COUNTRY = 'XTST'"), "YEAR") == [(2008,), (2009,), (2010,)]
    parts = rows(jobs.check_total_equals_parts(spark, landing), "CPRO", "YEAR", "gap")
    assert parts == [(10, 2009, -10)]


def test_quarantine_and_funnel(spark, landing):
    q = rows(jobs.quarantine_bad_lines(spark, landing), "fetch_id", "line_no", "n_fields")
    assert q == [(4, 7, 8)]
    funnel = {(r.dataset, r.step): r.rows for r in jobs.row_funnel(spark, landing).collect() if r.country == "XTST"}
    assert funnel[("population", "read")] == 10
    assert funnel[("population", "parsed")] == 9
    assert funnel[("population", "sexes")] == 8
    assert funnel[("population", "municipality")] == 7
    assert funnel[("population", "province")] == 6
    assert funnel[("sector", "excluded")] == 6 and funnel[("sector", "grouped")] == 4
    assert funnel[("deaths", "read")] == 7 and funnel[("deaths", "excluded")] == 5


def test_sector_imputation_both_levels(spark, landing):
    got = rows(jobs.stage_sector(spark, landing), "CPRO", "ECONOMIC_SECTOR", "YEAR", "TOTAL")
    # Province 04: mean 40.5 fills the gap and rounds half to even (40); (10 + 40) / 2 = 25.
    # Province 10 has no value: the country mean after the group fill is 34.3, which rounds to 34.
    assert got == [("04", "Industria", 2008, 25.0), ("04", "Servicios", 2008, 71.0), ("10", "Industria", 2008, 34.0), ("28", "Industria", 2008, 20.0)]
    audit = rows(jobs.imputation_audit(spark, landing), "dataset", "label", "level", "fill", "value")
    assert audit == [
        ("deaths", "04 Álamo", "group", 1200.0, 1200),
        ("sector", "04 Álamo", "group", 40.5, 40),
        ("sector", "10 - Brezo", "country", 34.3, 34),
    ]


def test_gate_blocks_the_country_with_a_repeated_key(spark, landing):
    gate = rows(jobs.warehouse_gate(spark, landing), "country", "check", "table_name", "violations")
    assert gate == [("XBAD", "primary_key", "fact_deaths", 1)]
    status = {(r.country, r.table_name): (r.rows, r.loaded) for r in jobs.load_warehouse(spark, landing).collect()}
    assert status[("XTST", "fact_population_municipality")] == (5, True)
    assert status[("XBAD", "fact_deaths")] == (2, False)
    assert status[("XBAD", "dim_municipality")] == (0, False)


def test_reports_read_only_loaded_countries(spark, landing):
    got = rows(jobs.deaths_by_autonomy(spark, landing), "COUNTRY", "CODAUTO_NAME", "DEATH_CAUSE_CODE", "SEX", "TOTAL_DEATHS")
    assert got == [
        ("XTST", "Norte Alto", "001-008", "Hombres", 1230),
        ("XTST", "Norte Alto", "001-008", "Mujeres", 1200),
        ("XTST", "Sur", "009", "Mujeres", 45),
        ("XTST", "Sur", "099 Sin separador", "Hombres", 2),
    ]
    assert rows(jobs.sector_share_by_autonomy(spark, landing), "CODAUTO_NAME", "ECONOMIC_SECTOR", "YEAR", "TOTAL_VALUE") == [
        ("Norte Alto", "Industria", 2008, 29.5), ("Norte Alto", "Servicios", 2008, 71.0), ("Sur", "Industria", 2008, 20.0),
    ]
    assert rows(jobs.population_by_sex(spark, landing), "YEAR", "MALE_TOTAL", "FEMALE_TOTAL", "POPULATION_TOTAL") == [
        (2008, 501560, 502130, 1003690), (2009, 1600, 1655, 3245),
    ]
    roll = {(r.level, r.CODAUTO, r.CPRO, r.MUN_NUMBER): r.POPULATION_TOTAL for r in jobs.territory_rollup(spark, landing).collect() if r.YEAR == 2008}
    assert roll[("country", None, None, None)] == 1003690
    assert roll[("community", 1, None, None)] == 3190
    assert roll[("province", 2, 28, None)] == 1000500


def test_failing_country_keeps_previous_rows(spark):
    folder_clean = build(xbad_duplicate=False).write(tempfile.mkdtemp(prefix="statmart-clean-"))
    folder_dirty = build(xbad_duplicate=True).write(tempfile.mkdtemp(prefix="statmart-dirty-"))
    ws = Workspace(os.path.join(tempfile.mkdtemp(prefix="statmart-ws-"), "ws"))
    etl.transform_to_staging(spark, read_landing(spark, folder_clean), ws)
    first = {r.country: r.loaded for r in etl.load_warehouse(spark, ws).collect()}
    assert first == {"XTST": True, "XBAD": True}
    etl.transform_to_staging(spark, read_landing(spark, folder_dirty), ws)
    second = {r.country: r.loaded for r in etl.load_warehouse(spark, ws).collect()}
    assert second == {"XTST": True, "XBAD": False}
    stored = rows(etl.read_warehouse(spark, ws, "fact_deaths").filter("COUNTRY = 'XBAD'"), "TOTAL_DEATHS")
    assert stored == [(5,)]
    assert etl.loaded_table(spark, ws, "fact_deaths").filter("COUNTRY = 'XBAD'").count() == 0
    again = {r.country: r.loaded for r in etl.load_warehouse(spark, ws).collect()}
    assert again == second


def test_revisions_merge_latest_delivery(spark, landing):
    merged = rows(jobs.merge_population_revisions(spark, landing), "CPRO", "MUN_NUMBER", "YEAR", "POPULATION_TOTAL", "fetch_id")
    assert (4, 1, 2009, 2500, 4) in merged and (28, 79, 2009, 1001000, 4) not in merged
    rev = rows(jobs.population_revisions(spark, landing), "CPRO", "MUN_NUMBER", "old_total", "new_total")
    assert rev == [(4, 1, 2400, 2500), (10, 1, None, 745)]


def _raw_file_lines(ws, country, file_name):
    import glob

    folder = ws.raw().replace("file://", "").replace("file:", "") + f"/country={country}/file_name={file_name}"
    out = []
    for part in sorted(glob.glob(folder + "/part-*")):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_land_raw_extracts_round_trip(spark, landing):
    import csv

    from statmart.sinks import workspace_for

    log = {(r.country, r.file_name): (r.lines_written, r.quarantined, r.missing_cells) for r in jobs.land_raw_extracts(spark, landing).collect()}
    ws = workspace_for(spark, landing)
    pop = _raw_file_lines(ws, "XTST", "pobmun2009.csv")
    assert pop[2] == "04,Álamo,001,La Vega,2.500,1.220,1.280"
    assert len(pop) == 6 and not any("extra" in line for line in pop)
    assert log[("XTST", "pobmun2009.csv")] == (6, 1, 1)
    pop08 = _raw_file_lines(ws, "XTST", "pobmun2008.csv")
    assert list(csv.reader([pop08[2]])) == [["04", "Álamo", "001", "Vega, La", "2.460", "1.200", "1.260"]]
    assert log[("XTST", "pobmun2008.csv")] == (7, 0, 4)
    sector = _raw_file_lines(ws, "XTST", "economic_sector_province.csv")
    assert sector[0] == "provincias,sector,periodo,total"
    assert [row for row in csv.reader(sector[1:])] == [
        ["Total Nacional", "Industria", "2008T1", "15"],
        ["04 Álamo", "Industria", "2008T1", "10"],
        ["04 Álamo", "Industria", "2008T2", ".."],
        ["04 Álamo", "Servicios", "2008T1", "71"],
        ["10 - Brezo", "Industria", "2008T1", ""],
        ["28: Cañada", "Industria", "2008T1", "20"],
        ["28: Cañada", "Industria", "2008", "30"],
    ]
    assert log[("XTST", "economic_sector_province.csv")] == (8, 0, 1)


def test_create_star_schema_declares_ten_tables(spark):
    from statmart.plans import warehouse as wh

    location = tempfile.mkdtemp(prefix="statmart-db-")
    names = wh.create_star_schema(spark, "statmart_schema_test", location)
    assert len(names) == 10
    cols = [c.name for c in spark.catalog.listColumns("statmart_schema_test.fact_deaths")]
    assert cols == ["CPRO", "YEAR", "SEX", "DEATH_CAUSE_CODE", "TOTAL_DEATHS", "COUNTRY"]
    assert wh.create_star_schema(spark, "statmart_schema_test", location) == names


def test_landed_files_read_back_exactly(spark, landing):
    from pyspark.sql import functions as F

    from statmart.sinks import workspace_for
    from statmart.sources import csv_files

    jobs.land_raw_extracts(spark, landing)
    ws = workspace_for(spark, landing)
    lines = csv_files.read_landed_extracts(spark, ws.raw())
    pop = lines.filter((F.col("country") == "XTST") & (F.col("file_name") == "pobmun2008.csv"))
    cells = csv_files.csv_cells(pop, [f"c{i}" for i in range(1, 8)])
    got = [tuple(r[f"c{i}"] for i in range(1, 8)) for r in cells.orderBy("line_no").collect()]
    assert got[2] == ("04", "Álamo", "001", "Vega, La", "2.460", "1.200", "1.260")
    assert [r.line_no for r in cells.orderBy("line_no").collect()] == list(range(1, 8))
    sector = csv_files.csv_cells(
        lines.filter((F.col("country") == "XTST") & (F.col("file_name") == "economic_sector_province.csv") & (F.col("line_no") > 1)),
        ["provincias", "sector", "periodo", "total"],
    )
    assert [(r.line_no, r.provincias, r.total) for r in sector.orderBy("line_no").collect()][3:5] == [
        (5, "04 Álamo", "71"), (6, "10 - Brezo", None),
    ]


def test_a_load_that_stops_halfway_shows_only_old_tables(spark, monkeypatch):
    ws = Workspace(os.path.join(tempfile.mkdtemp(prefix="statmart-ws-"), "ws"))
    etl.transform_to_staging(spark, read_landing(spark, build().write(tempfile.mkdtemp(prefix="statmart-zone-"))), ws)
    etl.load_warehouse(spark, ws)
    seen = lambda: (
        rows(etl.loaded_table(spark, ws, "dim_time"), "YEAR"),
        rows(etl.loaded_table(spark, ws, "fact_population_municipality"), "CPRO", "YEAR", "POPULATION_TOTAL"),
    )
    before = seen()
    changed = build()
    changed.fetch(20, "XTST", "population", "pobmun2012.csv", 210)
    changed.population(20, ["t;;;;;;", "h;;;;;;", "04;Álamo;001;La Vega;9;4;5"])
    etl.transform_to_staging(spark, read_landing(spark, changed.write(tempfile.mkdtemp(prefix="statmart-zone-"))), ws)

    def stop_at_facts(df, path, *args):
        if "fact_" in path:
            raise OSError("disk lost")
        write(df, path, *args)

    write = etl.write_partitions
    monkeypatch.setattr(etl, "write_partitions", stop_at_facts)
    with pytest.raises(OSError):
        etl.load_warehouse(spark, ws)
    assert seen() == before
    monkeypatch.undo()
    etl.load_warehouse(spark, ws)
    times, facts = seen()
    assert (2012,) in times and (4, 2012, 9) in facts
