"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.shared_folder import written


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """`node` and `root`, the least node of its component, for every linked node but the roots.

    `links` has the columns `a` and `b`. Each round hangs all neighbours of a node on its least
    neighbour, first the greater ones, then the lesser ones (alternating large-star and small-star
    steps), until every node hangs on its root. The number of rounds grows with the logarithm of
    the longest chain. Only sums come to the driver; each round is written to the shared folder.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()
    edges = written(edges, spark, "components")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        edges = _hang(both, both.where("root > node"), to_self=True)
        edges = _hang(edges, edges, to_self=False)
        edges = written(edges, spark, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state


def _hang(neighbours: DataFrame, moved: DataFrame, to_self: bool) -> DataFrame:
    """Hang the `moved` neighbours of each node, and the node if it is not least, on the least one around it."""
    least = neighbours.groupBy("node").agg(F.min("root").alias("least"))
    if to_self:
        least = least.withColumn("least", F.least("node", "least"))
    hung = moved.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    if not to_self:
        hung = hung.unionByName(least.select("node", F.col("least").alias("root")))
    return hung.where("node <> root").distinct()
