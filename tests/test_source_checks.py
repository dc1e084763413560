"""Checks of facts against their sources, and the named warehouse tables, with hand-worked results.

All places and figures are made up for the tests.
"""

import tempfile

import pytest

from statmart import jobs
from statmart.operators import check_foreign_key
from statmart.plans import etl

from .landing_builder import LandingBuilder
from .test_small_pipeline import build, rows

HEAD = ["Cifras de población;;;;;;", "CPRO;PROVINCIA;CMUN;NOMBRE;POB;HOMBRES;MUJERES"]


@pytest.fixture(scope="module")
def landing():
    return build().write(tempfile.mkdtemp(prefix="statmart-checks-"))


def test_unreadable_rows_of_every_delivery_are_kept(spark):
    b = LandingBuilder()
    b.fetch(1, "XQ", "sector", "economic_sector_province.csv", 1)
    b.fetch(2, "XQ", "sector", "economic_sector_province.csv", 2)
    b.fetch(3, "XQ", "deaths", "death_causes_province.csv", 2)
    b.fetch(4, "XQ", "deaths", "death_causes_province.csv", 3, status=500)
    b.sector_file(1, [(" total nacional", "Industria", "bad", "1"), ("Álamo", "Industria", "2011T3", "1")])
    b.sector_file(2, [("04 Álamo", "Industria", "2011", "1"), ("04 Álamo", "Industria", "2011T3", "1"), (None, None, None, None)])
    b.deaths_file(3, [("c", "s", "Nacional", None, "1"), ("c", "s", "", "2011", "1"), ("c", "s", "04 Álamo", "2011T3", " 1")])
    b.deaths_file(4, [("c", "s", "", "", "1")])
    folder = b.write(tempfile.mkdtemp(prefix="statmart-unreadable-"))
    found = jobs.sector_rows_quarantine(spark, folder)
    assert rows(found, "dataset", "row_id", "fetch_id", "bad_province", "bad_period") == [
        ("deaths", 2, 3, True, False),
        ("deaths", 3, 3, False, True),
        ("sector", 2, 1, True, False),
        ("sector", 3, 2, False, True),
        ("sector", 5, 2, True, True),
    ]
    cells = found.where("dataset = 'deaths' AND row_id = 3").first()
    assert (cells.total, cells.sector, cells.causa, cells.file_name) == (" 1", None, "c", "death_causes_province.csv")


def test_published_totals_are_compared_with_the_facts(spark, landing):
    found = jobs.reconcile_published_totals(spark, landing)
    assert rows(found, "dataset", "YEAR", "SEX", "published", "built", "foreign_total", "gap") == [
        ("deaths", 2008, "Hombres", 3900, 1230, 7, 2663),
        ("population", 2008, "Hombres", 501560, 501560, 0, 0),
        ("population", 2008, "Mujeres", 502170, 502130, 0, 40),
        ("population", 2008, "Total", 1003780, 1003690, 0, 90),
    ]


def test_each_missing_year_has_its_reason(spark):
    b = LandingBuilder()
    complete = HEAD + [f"04;Álamo;00{i};Lugar {i};{i}0;{i};{i}" for i in range(1, 8)]
    for fetch, year in ((1, 2008), (2, 2010), (3, 2011)):
        b.fetch(fetch, "XG", "population", f"pobmun{year}.csv", fetch)
    b.population(1, complete)
    b.population(2, HEAD + [
        "04;Álamo;002;Lugar 2;20;;2",
        "04;Álamo;003;Lugar 3;30;3;3;extra",
        "04;Álamo;004;;40;4;4",
        "04;;005;Lugar 5;50;5;5",
        "04;Álamo;006;Lugar 6;60;6;",
        "04;Álamo;006;Lugar 6;..;6;6",
        "04;Álamo;007;Nuevo nombre;70;7;7",
    ])
    b.population(3, complete)
    found = jobs.population_series_gaps(spark, b.write(tempfile.mkdtemp(prefix="statmart-gaps-"))).collect()
    reasons = {(r.MUN_NUMBER, r.YEAR): r.reason for r in found}
    assert len(found) == len(reasons) == 13
    assert {reasons[i, 2009] for i in range(1, 8)} == {"no_file"}
    assert [reasons.get((i, 2010)) for i in range(1, 8)] == [
        "absent", "sexes", "over_long", "municipality", "province", "total", None,
    ]
    around = {(r.prev_year, r.next_year, r.prev_total, r.next_total) for r in found if r.MUN_NUMBER == 3}
    assert around == {(2008, 2011, 30, 30)}


def test_loaded_tables_are_read_by_name(spark, landing):
    for _ in range(2):
        found = {(r.table_name, r.column_name): r for r in jobs.warehouse_catalog(spark, landing).collect()}
        assert len(found) == 38
        assert spark.table("dw.fact_population_municipality").count() == 5
        assert {r.COUNTRY for r in spark.table("dw.fact_deaths").collect()} == {"XTST"}
    year = found["fact_population_municipality", "YEAR"]
    assert (year.position, year.data_type, year.max_length, year.key_part, year.rows, year.distinct_values) == (4, "INT", None, True, 5, 2)
    name = found["dim_province", "CPRO_NAME"]
    assert (name.position, name.data_type, name.max_length, name.key_part, name.rows) == (4, "STRING", 200, False, 3)
    assert not found["dim_province", "CODAUTO"].key_part


def test_named_tables_are_found_again_by_a_new_catalog(spark, landing):
    from statmart.sinks import catalog

    location = tempfile.mkdtemp(prefix="statmart-named-")
    tables = etl.loaded_warehouse(spark, jobs.ensure_loaded(spark, landing))
    catalog.publish_tables(spark, tables, location, "statmart_named_one")
    catalog.publish_tables(spark, tables, location, "statmart_named_two")
    assert spark.table("statmart_named_two.fact_population_municipality").count() == 5


def test_load_replaces_the_country_year_table(spark, landing):
    found = jobs.aggregate_country_year(spark, landing)
    assert rows(found, "COUNTRY", "YEAR", "POPULATION_TOTAL", "MALE_TOTAL", "FEMALE_TOTAL", "municipalities", "provinces") == [
        ("XTST", 2008, 1003690, 501560, 502130, 3, 3),
        ("XTST", 2009, 3245, 1600, 1655, 2, 2),
    ]


def test_load_can_stop_on_missing_inputs(spark, landing):
    with pytest.raises(etl.MissingInputError, match="XTST/pobmun2010.csv"):
        jobs.load_warehouse(spark, landing, require_inputs=True)


def test_foreign_key_check_counts_rows_not_keys(spark):
    child = spark.createDataFrame([("A", 1), ("A", 1), ("A", 2), ("B", 2), ("B", None)], "COUNTRY string, CPRO int")
    parent = spark.createDataFrame([("A", 2), ("A", 2)], "COUNTRY string, CPRO int")
    assert rows(check_foreign_key(child, parent, ["COUNTRY", "CPRO"], ["COUNTRY"]), "COUNTRY", "orphans") == [("A", 2), ("B", 2)]


def test_changes_compare_only_consecutive_years(spark):
    from statmart.plans import reports as rp

    figures = [(2008, 10), (2009, 20), (2011, 40), (2012, 40), (2013, 50)]
    fact = spark.createDataFrame([("A", 1, 1, y, n) for y, n in figures],
                                 "COUNTRY string, CPRO int, MUN_NUMBER int, YEAR int, POPULATION_TOTAL int")
    assert sorted((r.YEAR, r.prev_total, r.change) for r in rp.population_year_over_year(fact).collect()) == [
        (2008, None, None), (2009, 10, 10), (2011, None, None), (2012, 40, 0), (2013, 40, 10),
    ]
    assert rows(rp.population_outliers(fact), "YEAR", "ratio") == [(2009, 2.0)]
    line = spark.createDataFrame([("A", 1, 1, y, 3 * (y - 2000)) for y in range(2008, 2013)], fact.schema)
    trend = rp.population_trend(line).first()
    assert (trend.years, round(trend.slope, 9), round(trend.projection_2025, 6), round(trend.r2, 9)) == (5, 3, 75, 1)
