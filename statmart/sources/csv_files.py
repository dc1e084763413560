"""Read extract files from storage into landing rows.

``read_file_lines`` reads text files matching a path or glob and numbers their lines. A file
may be stored as one file or as a folder of ordered part files (as ``land_raw_extracts``
writes them); parts are read whole (``wholetext``), exploded into lines, and numbered
continuously across the parts of one file. One task holds one part at a time, so memory is
bounded by the part size, not the data size.

``read_landed_extracts`` reads back what ``land_raw_extracts`` wrote: comma-separated files
under ``country=<c>/file_name=<f>/`` folders, returning (country, file_name, line_no, line)
with the original ';'-separated population text or the cells of sector and deaths rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read_file_lines(spark: SparkSession, path: str, file_key: list[str] | None = None) -> DataFrame:
    """(file key columns, part, line_no, line) of text files; ``file_key`` names the columns
    that identify one logical file (default: the file path itself)."""
    parts = spark.read.text(path, wholetext=True).select(
        "*", F.col("_metadata.file_path").alias("part_path")
    )
    key = file_key or ["part_path"]
    text = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    exploded = parts.select(*key, "part_path", F.posexplode(F.split(text, r"\r?\n", -1)).alias("_pos", "line"))
    if key == ["part_path"]:
        return exploded.select(*key, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")
    counts = exploded.groupBy(*key, "part_path").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key).orderBy("part_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return exploded.join(offsets.select(*key, "part_path", "_offset"), [*key, "part_path"]).select(
        *key, (F.col("_offset") + F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def read_landed_extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines of the comma-separated raw files under ``raw_dir``, numbered per file."""
    return read_file_lines(spark, raw_dir.rstrip("/"), ["country", "file_name"])


def csv_cells(lines: DataFrame, columns: list[str], sep: str = ",") -> DataFrame:
    """Cells of CSV lines by position (quotes honoured); short lines leave trailing nulls."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    cells = F.from_csv(F.col("line"), schema, {"sep": sep, "mode": "PERMISSIVE"})
    keep = [c for c in lines.columns if c != "line"]
    return lines.select(*keep, *[cells[c].alias(c) for c in columns])
