"""Repair of over-long population lines, and jobs that stop halfway. All places and figures are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from statmart import jobs
from statmart.plans import etl
from statmart.plans.line_repair import repair_long_lines
from statmart.plans.staging import parse_population
from tests.landing_builder import LandingBuilder
from tests.test_files_replica_history import landing


def plain_readings(line: str) -> set:
    """Try every way to give neighbouring fields to the two names."""
    fields, found = line.split(";"), set()

    def number(text):
        text = re.sub(r"[.\s]", "", text)
        return int(text) if re.fullmatch("[0-9]+", text) else None

    name = lambda parts: re.sub("[,()]", "", ";".join(parts)) if ";".join(parts) else None
    for a in range(1, len(fields)):
        for b in range(1, len(fields)):
            if a + b + 5 <= len(fields):
                q = 2 + a + b
                numbers = [number(fields[i]) for i in (0, 1 + a, q, q + 1, q + 2)]
                names = name(fields[1 : 1 + a]), name(fields[2 + a : q])
                if None not in numbers and None not in names and numbers[2] == numbers[3] + numbers[4]:
                    code = numbers[0] // 10 if numbers[0] >= 100 else numbers[0]
                    found.add((f"{code:02d}", names[0], numbers[1], names[1], *numbers[2:]))
    return found


def test_readings_equal_a_trial_of_all_alignments(spark):
    rng = random.Random(8)
    lines = ["4;North;East;7;Hill;9;4;5", "4;North;7;Hill;9;4;5;tail", "4;North;7;8;Hill;9;4;5", "4;North;7;Hill;9;4;4;x", "4;N;1;2;3;1;2;3;1;2", ";;;;;;;;"]
    lines += [";".join(rng.choice(["1", "2", "3", "4", "a", "(b)", "", "()", "1.0", " 5"]) for _ in range(rng.randint(8, 13))) for _ in range(1500)]
    rows = spark.createDataFrame([(i, 1, i + 3, line) for i, line in enumerate(lines)], "line_id long, fetch_id long, line_no int, line string")
    fetches = spark.createDataFrame([(1, "XAAA", "pobmun2011.csv", 2011)], "fetch_id long, country string, file_name string, year int")
    found = {r.LINE_ID: r for r in repair_long_lines(parse_population(rows, fetches)).collect()}
    assert len(found) == len(lines)
    statuses = []
    for i, line in enumerate(lines):
        want, r = plain_readings(line), found[i]
        assert r.readings == len(want), line
        values = (r.CPRO, r.CPRO_NAME, r.MUN_NUMBER, r.MUN_NAME, r.POBLATION, r.MALE, r.FEMALE)
        assert values == (next(iter(want)) if len(want) == 1 else (None,) * 7), line
        statuses.append(r.status)
    assert statuses[:4] == ["repaired", "repaired", "ambiguous", "unfit"] and set(statuses[6:]) == {"repaired", "ambiguous", "unfit"}


def test_repaired_lines_join_the_staged_ones(spark, tmp_path):
    b = LandingBuilder()
    b.fetch(1, "XAAA", "population", "pobmun2011.csv", 1)
    b.population(1, ["title", "header", "4;North;7;Hill;9;4;5", "4;North;8;Ford;9;4;5;tail", "4;North;7;8;Hill;9;4;5"])
    zone = b.write(str(tmp_path / "zone"))
    assert {r.LINE_ID: r.status for r in jobs.repair_long_lines(spark, zone).collect()} == {4: "repaired", 5: "ambiguous"}
    ws = jobs.workspace_for(spark, zone)
    assert {r.MUN_NAME for r in spark.read.parquet(ws.table("population_with_repairs")).collect()} == {"Hill", "Ford"}
    assert [r.LINE_ID for r in spark.read.parquet(ws.quarantine("unrepaired_lines")).collect()] == [5]


def stop(*_args, **_kwargs):
    raise RuntimeError("stopped")


def test_a_stopped_staging_job_is_made_up_for(spark, tmp_path, monkeypatch):
    zone = landing(tmp_path / "zone")
    want = sorted(map(str, jobs.dim_sex(spark, zone).collect()))
    with monkeypatch.context() as m:
        m.setattr(etl, "stage_deaths_job", stop)
        with pytest.raises(RuntimeError):
            jobs.stage_deaths(spark, zone)
    assert sorted(map(str, jobs.dim_sex(spark, zone).collect())) == want
