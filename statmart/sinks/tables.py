"""Table writers.

Writes use Spark's own overwrite modes: a staging table is replaced whole; a warehouse table
is partitioned by COUNTRY and replaced one country at a time with dynamic partition
overwrite, so countries that are not written keep their rows.

Before a partitioned write the rows are rebalanced on the partition columns (the REBALANCE
hint): each task then holds few partition values and writes few files, and adaptive
execution splits a partition value that holds a large share of the rows (a country with a
third of all rows) over several tasks and merges small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_replace(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df`` (sorted within files for tighter statistics)."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").parquet(path)


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], cluster_by: Sequence[str] = ()
) -> None:
    """Replace only the partitions present in ``df``; other partitions keep their files.

    ``cluster_by`` columns order the rows inside each file, so Parquet statistics prune well.
    """
    rows = df.hint("rebalance", *partition_by)
    if cluster_by:
        rows = rows.sortWithinPartitions(*partition_by, *cluster_by)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def clear_partitions(spark, path: str, schema: str, partition_by: Sequence[str], values: list[tuple]) -> None:
    """Empty the listed partitions of the partitioned Parquet table at ``path``.

    Spark's static partition overwrite does it: the table at ``path`` is registered in the
    session catalog, and ``INSERT OVERWRITE ... PARTITION (...)`` with an empty query replaces
    each listed partition by nothing. ``values`` are few (partitions that vanished), so each
    gets its own statement.
    """
    import hashlib

    if not values:
        return
    name = "statmart_tables.t_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    spark.sql("CREATE DATABASE IF NOT EXISTS statmart_tables")
    cols = [c.strip() for c in schema.split(",")]
    data_cols = [c for c in cols if c.split()[0] not in partition_by]
    part_cols = [c for c in cols if c.split()[0] in partition_by]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(data_cols + part_cols)}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'"
    )
    nulls = ", ".join(f"CAST(NULL AS {c.split(None, 1)[1]}) AS {c.split()[0]}" for c in data_cols)
    for vals in values:
        spec = ", ".join(
            f"{p} = {_sql_literal(v)}" for p, v in zip(partition_by, vals)
        )
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nulls} WHERE FALSE")


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(v))
