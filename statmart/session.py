"""Session settings that results and plans rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> None:
    """Read times as UTC, keep generated methods small enough for the JVM to compile, and bound what one task holds.

    Packed rows take many times their stored size in memory, most of all where they are grouped. So a task reads 32 MB
    of files or 8 MB of shuffled rows at most. Shuffles start with many partitions, which adaptive execution merges up to that size.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "800")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
