"""The loaded warehouse as named tables in the session catalog, with a dictionary of their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.plans.warehouse import TABLES, create_star_schema

DATABASE = "dw"


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], location: str, database: str = DATABASE) -> None:
    """Fill the named tables with the given rows, creating the database at ``location`` if absent.

    Each table's old rows are replaced. ``tables`` must not read the named tables themselves.
    """
    create_star_schema(spark, database, location)
    for t in TABLES:
        name = f"{database}.{t.name}"
        rows = tables[t.name].hint("rebalance", "COUNTRY").select(*spark.table(name).columns)
        rows.write.insertInto(name, overwrite=True)


def data_dictionary(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """One row per column of the named tables: type, limit, key membership, rows and distinct values.

    Positions are those of the declared tables; stored tables keep COUNTRY, their partition column, last.
    """
    frames = []
    for t in TABLES:
        counts = spark.table(f"{database}.{t.name}").agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_distinct(c.name).alias(c.name) for c in t.columns]
        )
        entries = [
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.lit(i).alias("position"),
                F.lit(c.type.upper()).alias("data_type"),
                F.lit(c.limit).cast("int").alias("max_length"),
                F.lit(c.name in ("COUNTRY", *t.primary_key)).alias("key_part"),
                F.col("rows"),
                F.col(c.name).alias("distinct_values"),
            )
            for i, c in enumerate(t.columns, start=1)
        ]
        frames.append(counts.select(F.lit(t.name).alias("table_name"), F.inline(F.array(*entries))))
    return reduce(DataFrame.unionByName, frames)
