"""Downloading a URL table into landing rows, with file:// URLs to made-up files."""

import os
import tempfile

from pyspark.sql import functions as F

from statmart.sources import fetch


def test_fetch_retries_and_numbers_lines(spark):
    folder = tempfile.mkdtemp(prefix="statmart-fetch-")
    # Made-up extract contents for the test.
    with open(os.path.join(folder, "pobmun2020.csv"), "w", encoding="utf-8") as fh:
        fh.write("Cifras 2020;;;;;;\nCPRO;PROVINCIA;CMUN;NOMBRE;POB20;HOMBRES;MUJERES\n04;Álamo;001;Vega, La;2.460;1.200;1.260\n")
    with open(os.path.join(folder, "economic_sector_province.csv"), "w", encoding="utf-8") as fh:
        fh.write('Provincias;Sector;Periodo;Total\n04 Álamo;Industria;2008T1;"10,5"\n10 Brezo;Servicios;2008T2\n')
    urls = spark.createDataFrame(
        [
            ("XFET", "population", "pobmun2020.csv", f"file://{folder}/pobmun2020.csv"),
            ("XFET", "sector", "economic_sector_province.csv", f"file://{folder}/economic_sector_province.csv"),
            ("XFET", "deaths", "death_causes_province.csv", f"file://{folder}/missing.csv"),
        ],
        "country string, dataset string, file_name string, url string",
    )
    fetched = fetch.fetch_files(urls, max_attempts=2, backoff_s=0.0, tasks=2).cache()
    log = {(r.file_name, r.attempt): r.http_status for r in fetch.fetch_log_of(fetched).collect()}
    assert log == {
        ("pobmun2020.csv", 1): 200,
        ("economic_sector_province.csv", 1): 200,
        ("death_causes_province.csv", 1): None,
        ("death_causes_province.csv", 2): None,
    }
    lines = fetch.file_lines(fetched)
    pop = lines.join(fetched.filter(F.col("dataset") == "population").select("fetch_id"), "fetch_id")
    assert [(r.line_no, r.line) for r in pop.orderBy("line_no").collect()] == [
        (1, "Cifras 2020;;;;;;"),
        (2, "CPRO;PROVINCIA;CMUN;NOMBRE;POB20;HOMBRES;MUJERES"),
        (3, "04;Álamo;001;Vega, La;2.460;1.200;1.260"),
    ]
    sector = fetch.csv_rows(
        lines.join(fetched.filter(F.col("dataset") == "sector").select("fetch_id"), "fetch_id"),
        ["provincias", "sector", "periodo", "total"],
    )
    assert [(r.line_no, r.provincias, r.total) for r in sector.orderBy("line_no").collect()] == [
        (2, "04 Álamo", "10,5"),
        (3, "10 Brezo", None),
    ]
    fetched.unpersist()


def test_file_lines_are_numbered_across_ordered_parts(spark):
    from statmart.sources import csv_files

    root = tempfile.mkdtemp(prefix="statmart-parts-")
    folder = os.path.join(root, "country=XPRT", "file_name=pobmun2021.csv")
    os.makedirs(folder)
    # Made-up file content, stored as three ordered parts as the raw landing job writes it.
    chunks = [["title,,,,,,", "header,,,,,,"], ["01,Uno,001,A,1,1,0", "01,Uno,002,B,2,1,1", "01,Uno,003,C,3,2,1"], ["01,Uno,004,D,4,2,2"]]
    for i, chunk in enumerate(chunks):
        with open(os.path.join(folder, f"part-{i:05d}.txt"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(chunk) + "\n")
    got = [(r.line_no, r.line) for r in csv_files.read_landed_extracts(spark, root).orderBy("line_no").collect()]
    assert got == list(enumerate([line for chunk in chunks for line in chunk], start=1))
