"""New folders and tables that the driver and all executors see."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from statmart.sinks.workspace import shared_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for a new folder on the session's shared storage."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


#: Removes the shuffle files of a query as soon as it ends. Else they stay until the driver collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write a DataFrame to a new shared folder and read it back, which cuts its lineage. Its shuffle files are not kept."""
    path, before = new_folder(spark, purpose), spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def shorten_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Pass texts to Python in batches of so many rows. A text is long, and every Python process of an executor holds a batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
