"""Running download health per country and day, from the fetch log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.sinks.workspace import Workspace, path_exists
from statmart.sources.deliveries import is_ok
from statmart.sources.landing import read_stream

MICROS_PER_DAY = 86_400_000_000
RESULT_SCHEMA = "country string, day date, attempts bigint, failures bigint, timeouts bigint"


def utc_day(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def fetch_health(attempts: DataFrame) -> DataFrame:
    """Attempts, failures (status not 200, null included) and timeouts (null status) per country and day."""
    return attempts.groupBy("country", utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~is_ok()).alias("failures"),
        F.count_if(F.col("http_status").isNull()).alias("timeouts"),
    )


def stream_fetch_failures(spark: SparkSession, fetch_log_path: str, ws: Workspace) -> DataFrame:
    """Stream the fetch log into a running per-(country, day) health table; return the table.

    The aggregate runs in complete mode: its state (one row per country and day) lives in the
    checkpoint, and each micro-batch replaces the result table with the full aggregate, so a
    replayed batch rewrites the same rows.
    """
    out = ws.stream_output("fetch_failures")
    stream = read_stream(spark, fetch_log_path, "fetch_log")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        fetch_health(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", ws.stream_checkpoint("fetch_failures"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not path_exists(spark, out):
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(out)
