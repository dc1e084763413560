"""A reporting copy of the warehouse, brought up to date by the rows that changed."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.plans.etl import run_concurrently, warehouse_schema
from statmart.plans.warehouse import TABLE_BY_NAME, TABLE_NAMES
from statmart.sinks.workspace import read_text, replace_text

INSERTED, UPDATED, DELETED, UNCHANGED = "inserted", "updated", "deleted", "unchanged"


def _pointer(spark: SparkSession, replica: str) -> str | None:
    return json.loads(read_text(spark, f"{replica}/_current.json") or '{"sync": null}')["sync"]


def read_replica(spark: SparkSession, replica: str, table: str) -> DataFrame:
    """A table of the replica as its latest finished sync left it."""
    sync = _pointer(spark, replica)
    if sync is None:
        return spark.createDataFrame([], warehouse_schema(table))
    return spark.read.schema(warehouse_schema(table)).parquet(f"{replica}/{sync}/tables/{table}")


def changed_rows(old: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """The rows of both states by key: the table's columns and ``change``.

    Rows are matched by country and primary key. Deleted rows have their old values, all others the new ones.
    """
    t = TABLE_BY_NAME[table]
    keys = ["COUNTRY", *t.primary_key]
    pack = lambda df, name: df.select(*[F.col(k).alias(f"_{name}_{k}") for k in keys], F.struct(*t.column_names).alias(name))
    both = pack(old, "old").join(pack(new, "new"), [F.col(f"_old_{k}").eqNullSafe(F.col(f"_new_{k}")) for k in keys], "full")
    change = (
        F.when(F.col("old").isNull(), INSERTED).when(F.col("new").isNull(), DELETED)
        .when(F.col("old").eqNullSafe(F.col("new")), UNCHANGED).otherwise(UPDATED)
    )
    return both.select(F.coalesce("new", "old").alias("row"), change.alias("change")).select("row.*", "change")


def sync_replica(spark: SparkSession, replica: str, warehouse: dict[str, DataFrame]) -> DataFrame:
    """Bring the replica at ``replica`` to the state of the warehouse tables; count the changes.

    What is sent are the inserted, updated and deleted rows of each table, kept under ``changes``. The
    replica applies them to its own rows. Readers see the new state once all tables have it, by one
    pointer that is switched at the end: a sync that stops leaves the replica as it was, and the next
    one sends the same changes. Returns (COUNTRY, table_name, inserted, updated, deleted, unchanged).
    """
    sync = uuid.uuid4().hex
    root = f"{replica}/{sync}"

    def bring(table: str) -> None:
        keys, columns = ["COUNTRY", *TABLE_BY_NAME[table].primary_key], TABLE_BY_NAME[table].column_names
        old = read_replica(spark, replica, table)
        compared = changed_rows(old, warehouse[table], table)
        counts = compared.groupBy("COUNTRY").agg(*[F.count_if(F.col("change") == c).alias(c) for c in (INSERTED, UPDATED, DELETED, UNCHANGED)])
        compared.filter(F.col("change") != UNCHANGED).write.parquet(f"{root}/changes/{table}")
        counts.withColumn("table_name", F.lit(table)).write.parquet(f"{root}/counts/{table}")
        changes = spark.read.schema(compared.schema).parquet(f"{root}/changes/{table}")
        touched = changes.filter(F.col("change") != INSERTED).select(*[F.col(k).alias(f"_{k}") for k in keys])
        kept = old.join(touched, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")
        arrived = changes.filter(F.col("change") != DELETED).select(*columns)
        kept.select(*columns).unionByName(arrived).write.parquet(f"{root}/tables/{table}")

    run_concurrently({name: (lambda n=name: bring(n)) for name in TABLE_NAMES})
    replace_text(spark, f"{replica}/_current.json", json.dumps({"sync": sync}))
    counts = spark.read.parquet(*[f"{root}/counts/{name}" for name in TABLE_NAMES])
    return counts.select("COUNTRY", "table_name", INSERTED, UPDATED, DELETED, UNCHANGED)
