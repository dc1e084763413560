"""The download log: which delivery of each published file is current, and how downloads went.

A file can be downloaded more than once (retries, re-sends, revised editions). Every later
job reads only the *current* delivery of each file: the successful attempt with the latest
``requested_at``, ties going to the larger ``fetch_id``. The log has one row per attempt, so
all of these are single partial-aggregating ``groupBy`` passes over a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions import year_from_file_name

OK_STATUS = 200

# Files every country publishes: one population file per year 2008-2024, one quarterly
# employment-by-sector file and one deaths-by-cause file.
POPULATION_YEARS = range(2008, 2025)
EXPECTED_FILES = tuple(
    [f"pobmun{year}.csv" for year in POPULATION_YEARS]
    + ["economic_sector_province.csv", "death_causes_province.csv"]
)


def is_ok(status: Column | str = "http_status") -> Column:
    """True for a successful attempt; null status (timeout, reset) counts as failed."""
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce(status == OK_STATUS, F.lit(False))


def _order_key() -> Column:
    """Attempt order: later ``requested_at`` first, ties to the larger ``fetch_id``."""
    return F.struct(F.col("requested_at"), F.col("fetch_id"))


def successful_fetches(fetch_log: DataFrame) -> DataFrame:
    """Attempts with status 200, with ``year`` taken from the file name."""
    return fetch_log.filter(is_ok()).withColumn("year", year_from_file_name("file_name"))


def current_files(fetch_log: DataFrame) -> DataFrame:
    """The current delivery of every (country, file_name) with at least one successful attempt.

    Columns: country, dataset, file_name, year, fetch_id, requested_at, landed_at,
    deliveries (successful attempts), attempts (all attempts).
    """
    ok = is_ok()
    latest = F.max_by(
        F.when(ok, F.struct("fetch_id", "requested_at", "landed_at", "dataset")),
        F.when(ok, _order_key()),
    )
    return (
        fetch_log.groupBy("country", "file_name")
        .agg(
            latest.alias("cur"),
            F.count_if(ok).alias("deliveries"),
            F.count(F.lit(1)).alias("attempts"),
        )
        .filter(F.col("deliveries") > 0)
        .select(
            "country",
            F.col("cur.dataset").alias("dataset"),
            "file_name",
            year_from_file_name("file_name").alias("year"),
            F.col("cur.fetch_id").alias("fetch_id"),
            F.col("cur.requested_at").alias("requested_at"),
            F.col("cur.landed_at").alias("landed_at"),
            "deliveries",
            "attempts",
        )
    )


def current_fetches(fetch_log: DataFrame, dataset: str | None = None) -> DataFrame:
    """(fetch_id, country, file_name, year) of current deliveries, optionally of one dataset."""
    cur = current_files(fetch_log)
    if dataset is not None:
        cur = cur.filter(F.col("dataset") == dataset)
    return cur.select("fetch_id", "country", "file_name", "year")


def fetch_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Outcome of every published file after retries, with attempt and error counts."""
    last = F.max_by(F.struct("http_status", "error"), _order_key())
    return fetch_log.groupBy("country", "file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~is_ok()).alias("failures"),
        F.max(is_ok()).alias("ok"),
        last["http_status"].alias("last_status"),
        last["error"].alias("last_error"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def check_missing_inputs(fetch_log: DataFrame, expected_files=EXPECTED_FILES) -> DataFrame:
    """Every expected (country, file_name) without a successful attempt.

    The expected-files list is a fixed 19-row table, so crossing it with the distinct countries
    grows only with the number of countries. An empty result means all inputs are present.
    """
    spark = fetch_log.sparkSession
    expected = spark.createDataFrame([(f,) for f in expected_files], "file_name string")
    countries = fetch_log.select("country").distinct()
    wanted = countries.crossJoin(F.broadcast(expected))
    per_file = fetch_log.groupBy("country", "file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(is_ok()).alias("ok"),
        F.max_by("error", _order_key()).alias("last_error"),
    )
    return (
        wanted.join(per_file, ["country", "file_name"], "left")
        .filter(~F.coalesce(F.col("ok"), F.lit(False)))
        .select(
            "country",
            "file_name",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
            "last_error",
        )
    )


def late_landings(fetch_log: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Successful downloads whose body landed more than ``threshold_seconds`` after the request.

    ``delay_seconds`` keeps fractions. ``overtaken`` is true when another successful attempt of
    the same file was requested strictly later but landed earlier: the earliest landing among
    later requests, from a range window over the file's few attempts.
    """
    from pyspark.sql.window import Window

    ok = fetch_log.filter(is_ok()).select(
        "fetch_id", "country", "file_name", "requested_at", "landed_at"
    )
    delay = F.unix_micros("landed_at") - F.unix_micros("requested_at")
    requested_later = (
        Window.partitionBy("country", "file_name")
        .orderBy(F.unix_micros("requested_at"))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    return (
        ok.withColumn("_later_landed", F.min("landed_at").over(requested_later))
        .filter(delay > F.lit(int(threshold_seconds * 1_000_000)))
        .select(
            "fetch_id",
            "country",
            "file_name",
            "requested_at",
            "landed_at",
            (delay / F.lit(1_000_000.0)).alias("delay_seconds"),
            F.coalesce(F.col("_later_landed") < F.col("landed_at"), F.lit(False)).alias(
                "overtaken"
            ),
        )
    )
