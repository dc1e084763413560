"""Content comparison between downloads of the same file.

Two downloads have the same content when their rows, as (line number, text) for population
or (line number, all cells) for sector and deaths, are equal. Content is compared by an
order-independent digest per download (row count and sums of two row hashes), computed in
one partial aggregation. Matches are then confirmed row by row with an anti-join, so a hash
collision can never make two different downloads look equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.sources.deliveries import is_ok


def download_rows(population_lines: DataFrame, sector_rows: DataFrame, death_rows: DataFrame) -> DataFrame:
    """(fetch_id, line_no, content) of every row of every download; nulls encoded explicitly."""

    def enc(*cols):
        return F.to_json(F.array(*[F.col(c) for c in cols]))

    return (
        population_lines.select("fetch_id", "line_no", enc("line").alias("content"))
        .unionByName(
            sector_rows.select("fetch_id", "line_no", enc("provincias", "sector", "periodo", "total").alias("content"))
        )
        .unionByName(
            death_rows.select(
                "fetch_id", "line_no", enc("causa", "sexo", "provincias", "periodo", "total").alias("content")
            )
        )
    )


def duplicate_deliveries(
    fetch_log: DataFrame, population_lines: DataFrame, sector_rows: DataFrame, death_rows: DataFrame
) -> DataFrame:
    """Successful downloads whose content exactly repeats an earlier download of the same file.

    Downloads of one file with equal digests form a group; every member is compared with the
    group's earliest download only (never all pairs), confirmed row by row with an anti-join,
    and reported with that earliest download as ``same_as``. There are few downloads, so those to
    compare are sent to the tasks that read the rows, and only rows of these are shuffled.
    """
    ok = fetch_log.filter(is_ok()).select("fetch_id", "country", "file_name", "requested_at")
    rows = download_rows(population_lines, sector_rows, death_rows).join(ok.select("fetch_id"), "fetch_id", "left_semi")
    h = F.xxhash64("line_no", "content")
    h2 = F.hash("content", "line_no")
    digests = rows.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(h.cast("decimal(38,0)")).alias("_h1"),
        F.sum(h2.cast("long")).alias("_h2"),
    )
    group = ["country", "file_name", "rows", "_h1", "_h2"]
    d = ok.join(digests, "fetch_id")
    first = d.groupBy(*group).agg(F.min_by("fetch_id", F.struct("requested_at", "fetch_id")).alias("same_as"))
    cand = d.join(first, group).filter(F.col("fetch_id") != F.col("same_as")).select(
        "fetch_id", "country", "file_name", "same_as", "rows"
    )
    left = rows.join(F.broadcast(cand.select("fetch_id", "same_as")), "fetch_id")
    right = rows.withColumnRenamed("fetch_id", "same_as").join(F.broadcast(cand.select("same_as")), "same_as", "left_semi")
    mismatched = left.join(right, ["same_as", "line_no", "content"], "left_anti").select("fetch_id").distinct()
    confirmed = cand.join(mismatched, "fetch_id", "left_anti")
    return confirmed.select("fetch_id", "country", "file_name", "same_as", F.col("rows").cast("long").alias("rows"))
