"""The landing zone: the download log and the raw rows of every downloaded file.

A landing zone is a folder of five Parquet tables:

- ``fetch_log``: one row per download attempt (country, dataset, file, status, timestamps);
- ``population_lines``: one row per text line of a downloaded yearly population file;
- ``sector_rows``: one row per data line of a downloaded employment-by-sector file;
- ``death_rows``: one row per data line of a downloaded deaths-by-cause file;
- ``territory_rows``: one row per line of each country's territory (community/province) file.

All cell values are raw text. Schemas are declared, never inferred, so a drifting file cannot
change a column's type. Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from statmart.session import configure

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
    ]
)

POPULATION_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SECTOR_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("provincias", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("periodo", T.StringType()),
        T.StructField("total", T.StringType()),
    ]
)

DEATH_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("causa", T.StringType()),
        T.StructField("sexo", T.StringType()),
        T.StructField("provincias", T.StringType()),
        T.StructField("periodo", T.StringType()),
        T.StructField("total", T.StringType()),
    ]
)

TERRITORY_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("codauto", T.StringType()),
        T.StructField("codauto_name", T.StringType()),
        T.StructField("cpro", T.StringType()),
        T.StructField("cpro_name", T.StringType()),
    ]
)

SCHEMAS = {
    "fetch_log": FETCH_LOG_SCHEMA,
    "population_lines": POPULATION_LINES_SCHEMA,
    "sector_rows": SECTOR_ROWS_SCHEMA,
    "death_rows": DEATH_ROWS_SCHEMA,
    "territory_rows": TERRITORY_ROWS_SCHEMA,
}


def table_path(landing_dir: str, name: str) -> str:
    """Path of one landing table: ``<landing_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry per-row parsing work (text lines and raw cells).
ROW_TABLES = ("population_lines", "sector_rows", "death_rows")


def read_table(spark: SparkSession, landing_dir: str, name: str, tasks: int | None = None) -> DataFrame:
    """Read one landing table with its declared schema.

    ``tasks`` deals the rows of raw row tables to that many tasks, for tables stored in fewer row
    groups than the cluster has cores; without it they are read as they are stored.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(landing_dir, name))
    return df.repartition(tasks) if tasks and name in ROW_TABLES else df


@dataclass(frozen=True)
class Landing:
    """The five landing tables as lazy DataFrames."""

    fetch_log: DataFrame
    population_lines: DataFrame
    sector_rows: DataFrame
    death_rows: DataFrame
    territory_rows: DataFrame

    def filter_requested(self, until) -> "Landing":
        """The landing zone as it stood when only attempts requested at or before ``until`` existed."""
        from pyspark.sql import functions as F

        log = self.fetch_log.filter(F.col("requested_at") <= F.lit(until))
        kept = log.select("fetch_id")
        return Landing(
            fetch_log=log,
            population_lines=self.population_lines.join(kept, "fetch_id", "left_semi"),
            sector_rows=self.sector_rows.join(kept, "fetch_id", "left_semi"),
            death_rows=self.death_rows.join(kept, "fetch_id", "left_semi"),
            territory_rows=self.territory_rows,
        )


def read_landing(spark: SparkSession, landing_dir: str, tasks: int | None = None) -> Landing:
    """Open the landing zone at ``landing_dir``; ``tasks`` as in :func:`read_table`."""
    configure(spark)
    return Landing(**{name: read_table(spark, landing_dir, name, tasks) for name in SCHEMAS})


def read_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A landing table read as a file stream: files added to its folder arrive as new input.

    A table stored as a single Parquet file is streamed from its parent folder, restricted to
    that file name, since a file stream source watches folders.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
