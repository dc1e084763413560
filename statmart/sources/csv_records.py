"""Read quoted CSV files whose cells may hold line breaks, without giving a large file to one task.

A line starts a record if the quotes before it in its file are even in number. Quotes are counted per
line, summed within each block that a task reads and then over the blocks of a file, so every
block knows whether it starts inside a quoted cell. The text is shuffled once, by block: the sums of the blocks
are few and go to every task, and only records of several lines are put together by another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE = ["country", "file_name"]


def read_records(spark: SparkSession, raw_dir: str, files: Column | None = None) -> DataFrame:
    """(country, file_name, record_no, record) of the files under ``country=<c>/file_name=<f>/``.

    A file may be stored as ordered part files. Records count from 1 in each file; their text keeps
    quotes and line breaks. ``files``, a condition on ``country`` and ``file_name``, picks the files to read:
    rows are numbered as they are read, so a later filter would still read and shuffle all files.
    """
    lines = spark.read.schema("value string, country string, file_name string").text(raw_dir, lineSep="\n")
    if files is not None:
        lines = lines.filter(files)
    lines = lines.select(
        *FILE, "value", F.col("_metadata.file_name").alias("_part"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"), F.regexp_count("value", F.lit('"')).alias("_quotes"),
    )
    block = [*FILE, "_part", "_start"]
    earlier = Window.partitionBy(*block).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("_inside", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2)

    blocks = lines.groupBy(*block).agg(
        F.sum("_quotes").alias("_q"), F.count_if(F.col("_inside") == 0).alias("_even"), F.count_if(F.col("_inside") == 1).alias("_odd")
    )
    before = Window.partitionBy(*FILE).orderBy("_part", "_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_open", F.coalesce(F.sum("_q").over(before), F.lit(0)) % 2)
    begun = F.when(F.col("_open") == 0, F.col("_even")).otherwise(F.col("_odd"))
    blocks = blocks.withColumn("_begun", begun).withColumn("_records", F.coalesce(F.sum("_begun").over(before), F.lit(0)))

    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"b.{c}")) for c in block]
    known = F.broadcast(blocks.select(*block, "_open", "_records")).alias("b")
    joined = lines.alias("l").join(known, same).select("l.*", "_records", (F.col("_inside") == F.col("_open")).alias("_starts"))
    order = Window.partitionBy(*block).orderBy("_at")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = joined.withColumn("record_no", F.col("_records") + F.sum(F.col("_starts").cast("int")).over(upto))
    # The last line of a block may go on in the next one.
    numbered = numbered.withColumn("_whole", F.col("_starts") & F.coalesce(F.lead("_starts").over(order), F.lit(False)))
    parts = F.array_sort(F.collect_list(F.struct("_part", "_start", "_at", "value")))
    text = F.array_join(F.transform(parts, lambda p: p["value"]), "\n")
    several = numbered.filter(~F.col("_whole")).groupBy(*FILE, "record_no").agg(text.alias("record"))
    return numbered.filter("_whole").select(*FILE, "record_no", F.col("value").alias("record")).unionByName(several)


def record_cells(records: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``record`` by its cells in order; cells that are empty or absent are null."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    cells = F.from_csv("record", schema, {"quote": '"', "escape": '"', "multiLine": "true"})
    rows = records.withColumn("_cells", cells)
    return rows.select(*FILE, "record_no", *[F.nullif(F.col("_cells")[c], F.lit("")).alias(c) for c in columns])
