"""Reports on small facts worked out by hand. The figures are made up for the tests."""

from statmart.plans.reports import cause_share_by_province


def test_cause_shares_come_from_one_pass_over_the_fact(spark):
    rows = [("XAAA", 1, 2010, "Hombres", cause, n) for cause, n in (("000", 9), ("001", 2), ("001", 1), ("002", 1))]
    rows += [("XAAA", 1, 2010, "Mujeres", "001", 0), ("XAAA", 2, 2010, "Mujeres", "001", 5)]
    fact = spark.createDataFrame(rows, "COUNTRY string, CPRO int, YEAR int, SEX string, DEATH_CAUSE_CODE string, TOTAL_DEATHS int")
    shares = cause_share_by_province(fact)
    assert "Join" not in shares._jdf.queryExecution().executedPlan().toString()
    got = {(r.CPRO, r.SEX, r.DEATH_CAUSE_CODE): (r.deaths, r.share) for r in shares.collect()}
    assert got == {
        (1, "Hombres", "001"): (3, 0.75), (1, "Hombres", "002"): (1, 0.25), (1, "Mujeres", "001"): (0, None), (2, "Mujeres", "001"): (5, 1.0),
    }
