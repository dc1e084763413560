"""Column functions on small hand-made cases, including awkward ones."""

import pytest
from pyspark.sql import functions as F

from statmart import functions as sf


def _eval(spark, expr_fn, values, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r.o for r in df.select("i", expr_fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_strip_punctuation(spark):
    assert _eval(spark, sf.strip_punctuation, ["Rioja, (La)", "Araba/Álava", None]) == ["Rioja La", "Araba/Álava", None]


def test_ustrip_removes_unicode_space(spark):
    assert _eval(spark, sf.ustrip, ["  a b\t", "  ", None]) == ["a b", "", None]


def test_clean_text(spark):
    assert _eval(spark, sf.clean_text, [" a ", None, "x "]) == ["a", "", "x"]


def test_clean_int(spark):
    values = ["2.467", "1 234", "007", "nan", "None", "abc", "", "  ", " 1.000.500 ", "-5", "99999999999999999999", None]
    assert _eval(spark, sf.clean_int, values) == [2467, 1234, 7, None, None, None, None, None, 1000500, None, None, None]


def test_clean_int_of_marks_and_line_breaks(spark):
    assert _eval(spark, sf.clean_int, ["12\n", "..", ".", "1.a", "1\u00a0234", "1.2\n3", "99999999999999999999.0"]) == [12, None, None, None, 1234, 123, None]


def test_clean_count_keeps_inner_space_as_invalid(spark):
    assert _eval(spark, sf.clean_count, ["1.200", " 45 ", "..", "nan", "1 234", None]) == [1200, 45, None, None, None, None]


def test_parse_share(spark):
    values = ["23", "23,4", "1.234,5", "12.5", "..", "", "7,", None]
    assert _eval(spark, sf.parse_share, values) == [23.0, 23.4, 1234.5, None, None, None, None, None]


def test_round_half_even(spark):
    assert _eval(spark, sf.round_half_even, [2.5, 3.5, 40.5, 34.3, -0.5, None], "double") == [2, 4, 40, 34, 0, None]


def test_normalize_code(spark):
    assert _eval(spark, sf.normalize_code, [4, 28, 280, 2800, 100, 0, None], "bigint") == ["04", "28", "28", "280", "10", "00", None]


def test_repair_trailing_zero(spark):
    assert _eval(spark, sf.repair_trailing_zero, [280, 100, 10, 28, 0, None], "bigint") == [28, 10, 1, 28, 0, None]


def test_repair_by_year(spark):
    df = spark.createDataFrame([(730, 2009), (730, 2016), (730, 2010), (None, 2009)], "n bigint, y bigint")
    got = [r.o for r in df.select(sf.repair_by_year("n", "y").alias("o")).collect()]
    assert got == [73, 73, 730, None]


@pytest.mark.parametrize(
    "label,code,name",
    [
        ("28 - Madrid", "28", "Madrid"),
        ("28: Madrid", "28", "Madrid"),
        ("28–Madrid", "28", "Madrid"),
        ("4 X", "04", "X"),
        ("04 - Name (Two) ", "04", "Name (Two)"),
        ("Madrid", None, None),
        ("28", "02", "8"),
        ("280 X", "28", "0 X"),
        ("", None, None),
        (None, None, None),
    ],
)
def test_province_label(spark, label, code, name):
    df = spark.createDataFrame([(label,)], "v string")
    r = df.select(sf.province_code_from_label("v").alias("c"), sf.province_name_from_label("v").alias("n")).first()
    assert (r.c, r.n) == (code, name)


def test_parse_quarter_year(spark):
    assert _eval(spark, sf.parse_quarter_year, ["2019T3", " 2019T4 ", "2019T5", "2019Q1", "2019", None]) == [
        2019, 2019, None, None, None, None,
    ]


def test_split_cause(spark):
    df = spark.createDataFrame(
        [("007-019  II.Neoplasias",), ("009  Tumores  malignos",), ("099 Sin separador",), ("  000  Total ",), (None,)],
        "v string",
    )
    code, name = sf.split_cause("v")
    got = [(r.c, r.n) for r in df.select(code.alias("c"), name.alias("n")).collect()]
    assert got == [
        ("007-019", "II.Neoplasias"),
        ("009", "Tumores  malignos"),
        ("099 Sin separador", None),
        ("000", "Total"),
        (None, None),
    ]


def test_year_from_file_name(spark):
    assert _eval(spark, sf.year_from_file_name, ["pobmun2011.csv", "economic_sector_province.csv", "x12y2020.csv"]) == [
        2011, None, 12,
    ]


def test_nfc(spark):
    decomposed = "Cãnada"
    assert _eval(spark, sf.nfc, [decomposed, None]) == ["Cãnada", None]
