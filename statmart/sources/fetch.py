"""Download published files into the landing zone's shape.

``fetch_files`` downloads every URL of a table (country, dataset, file_name, url), retrying
each URL on its own, and returns one row per attempt in the shape of the download log plus
the body of successful attempts. It is a ``mapInPandas`` over the URL table, so downloads
run in parallel across tasks; the URL table is repartitioned so no task gets more than its
share. The result should be written once (downloading is a side effect): recomputing it
would download again.

``file_lines`` turns successful bodies into numbered text lines (the population_lines shape),
and ``csv_rows`` splits data lines of a headed file into positional cells (the sector_rows
and death_rows shapes). A file is one row until it is exploded into lines, so one task holds
at most one whole file at a time; published files are bounded (one country's extract).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)


def _download(max_attempts: int, timeout_s: float, backoff_s: float):
    def run(batches):
        import datetime as dt
        import time
        import urllib.error
        import urllib.request

        import pandas as pd

        def now():
            return dt.datetime.now(dt.timezone.utc)

        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                for attempt in range(1, max_attempts + 1):
                    requested = now()
                    try:
                        with urllib.request.urlopen(row.url, timeout=timeout_s) as resp:
                            body = resp.read()
                            status = getattr(resp, "status", None) or 200
                        out.append((row.country, row.dataset, row.file_name, row.url, attempt, requested, status, now(), None, body))
                        break
                    except urllib.error.HTTPError as exc:
                        out.append((row.country, row.dataset, row.file_name, row.url, attempt, requested, exc.code, None, str(exc), None))
                    except Exception as exc:
                        out.append((row.country, row.dataset, row.file_name, row.url, attempt, requested, None, None, str(exc), None))
                    if attempt < max_attempts:
                        time.sleep(backoff_s * attempt)
            yield pd.DataFrame(out, columns=[f.name for f in FETCHED_SCHEMA.fields])

    return run


def fetch_files(
    urls: DataFrame, max_attempts: int = 3, timeout_s: float = 60.0, backoff_s: float = 2.0, tasks: int | None = None
) -> DataFrame:
    """One row per download attempt (retrying each URL up to ``max_attempts`` times)."""
    n = tasks or urls.sparkSession.sparkContext.defaultParallelism
    fetched = urls.select("country", "dataset", "file_name", "url").repartition(n).mapInPandas(
        _download(max_attempts, timeout_s, backoff_s), FETCHED_SCHEMA
    )
    return fetched.withColumn(
        "fetch_id", F.abs(F.xxhash64("url", "attempt", "requested_at"))
    )


def fetch_log_of(fetched: DataFrame) -> DataFrame:
    """The download log (fetch_log shape) of fetched attempts."""
    return fetched.select(
        "fetch_id", "country", "dataset", "file_name", "url", "attempt", "requested_at", "http_status", "landed_at", "error"
    )


def file_lines(fetched: DataFrame) -> DataFrame:
    """(line_id, fetch_id, line_no, line) of every successful body, lines numbered from 1.

    Bodies are decoded as UTF-8; a final line break does not start an empty last line.
    """
    ok = fetched.filter(F.col("http_status") == 200).select(
        "fetch_id", F.regexp_replace(F.decode("body", "UTF-8"), r"\r?\n$", "").alias("_text")
    )
    lines = ok.select("fetch_id", F.posexplode(F.split("_text", r"\r?\n", -1)).alias("_pos", "line"))
    return lines.select(
        F.abs(F.xxhash64("fetch_id", "_pos")).alias("line_id"),
        "fetch_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def csv_rows(lines: DataFrame, columns: list[str], sep: str = ";", header_lines: int = 1) -> DataFrame:
    """Data lines of headed CSV files split into positional string cells (quotes honoured).

    The first ``header_lines`` lines of each file are skipped; cells beyond a short line are
    null, and fields beyond ``columns`` are ignored.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    data = lines.filter(F.col("line_no") > header_lines)
    cells = F.from_csv(F.col("line"), schema, {"sep": sep, "mode": "PERMISSIVE"})
    return data.select(
        F.col("line_id").alias("row_id"), "fetch_id", "line_no", *[cells[c].alias(c) for c in columns]
    )
