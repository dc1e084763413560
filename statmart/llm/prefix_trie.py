"""The trie of shared conversation beginnings, with totals for the subtree below every node."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.llm.shared_folder import new_folder, written

WORD = r"[^\x20\x09-\x0D]+"
#: Levels of the trie that are summed together.
BAND = 32


def conversation_prefixes(conversations: DataFrame, key: str = "conv_id", band: int = BAND) -> DataFrame:
    """One row for each beginning of each conversation, from no turns at all to all of them.

    `conversations` has one row per `key`, with `turns`, an array of (role, text); null roles, texts
    and arrays count as empty. The result has the key, `depth`, `node` (128 bits that equal
    beginnings share), `parent`, `above`, `words` of the last turn, and `ends`, 1 for the whole
    conversation. `above` lists the nodes on the way up to the top of the node's band of depths,
    for the top of a band those of the band above.
    """
    turns = F.coalesce("turns", F.expr("array()").cast("array<struct<role:string,text:string>>"))
    every = F.concat(F.expr("array(cast(null AS struct<role:string,text:string>))"), turns)  # no turn stands for the root
    rows = conversations.select(key, F.size(every).alias("_n"), F.posexplode(every).alias("depth", "_turn"))
    role, text = (F.coalesce(F.col("_turn")[c], F.lit("")) for c in ("role", "text"))
    hashed = lambda seed: F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", role, text)).otherwise(0)
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    rows = rows.select(key, "depth", (F.col("depth") == F.col("_n") - 1).cast("long").alias("ends"), words.alias("words"), hashed(1).alias("_a"), hashed(2).alias("_b"))
    order = Window.partitionBy(key).orderBy("depth")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("node", F.struct(F.bit_xor("_a").over(upto).alias("a"), F.bit_xor("_b").over(upto).alias("b")))
    before = F.reverse(F.collect_list("node").over(order.rowsBetween(-band, -1)))
    rows = rows.select(key, "depth", "node", "ends", "words", before.alias("_before"))
    length = F.when((F.col("depth") > 0) & (F.col("depth") % band == 0), band).otherwise(F.col("depth") % band)
    return rows.select(key, "depth", "node", F.get("_before", F.lit(0)).alias("parent"), F.slice("_before", F.lit(1), length).alias("above"), "words", "ends")


def trie_nodes(spark: SparkSession, prefixes: DataFrame, key: str = "conv_id", band: int = BAND) -> DataFrame:
    """One row for each node of the trie, from `conversation_prefixes` with the same `band`.

    Columns: `node`, `parent`, `depth`, the key of the smallest member, `parent_` and that key for
    the parent's (null for the root), and as longs `n_convs` (conversations that begin so), `n_children`,
    `n_leaves` (childless nodes in the subtree) and `saved_tokens`: the words that need not be
    read again in the subtree, (n_convs - 1) times those of the last turn of each node.

    Depths are dealt into bands of `band` levels. Every node gives its numbers to the nodes above it
    in its band only. Then the tops of each band, from the deepest up, hand their totals to the
    nodes of the band above. So a node gives rise to at most band + 1 rows, and a trie of depth d
    takes d / band rounds. No conversations give no nodes.
    """
    nodes = prefixes.groupBy("node", "depth", "parent", "above", "words").agg(
        F.min(key).alias(key), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends")
    )
    nodes = written(nodes, spark, "trie-nodes")
    leaf = (F.col("n_convs") == F.col("n_ends")).cast("long")
    saved = (F.col("n_convs") - 1) * F.col("words")
    top = F.col("depth") % band == 0
    share = lambda node, back, leaves, saved, children: F.struct(
        node.alias("node"), (F.col("depth") - back).cast("int").alias("depth"), leaves.alias("n_leaves"), saved.alias("saved_tokens"), children.alias("n_children")
    )
    none = F.lit(0).cast("long")
    own = F.array(share(F.col("node"), F.lit(0), leaf, saved, none))
    inside = F.transform("above", lambda n, i: share(n, i + 1, leaf, saved, (i == 0).cast("long")))
    child = F.filter(F.array(share(F.col("parent"), F.lit(1), none, none, F.lit(1).cast("long"))), lambda s: s["node"].isNotNull())
    shares = nodes.select(F.explode(F.concat(own, F.when(top, child).otherwise(inside))).alias("_s")).select("_s.*")
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens", "n_children")]
    totals = written(shares.groupBy("node", "depth").agg(*sums), spark, "trie-bands")

    tops = nodes.where(top).select(F.col("node").alias("_top"), F.col("depth").alias("_from"), F.posexplode("above").alias("_i", "node"))
    tops = written(tops, spark, "trie-tops")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    folder, handed = new_folder(spark, "trie-handed"), totals.limit(0)
    for depth in range(deepest // band * band, 0, -band):
        complete = totals.unionByName(handed).where(F.col("depth") == depth).groupBy(F.col("node").alias("_top")).agg(*sums[:2])
        way = tops.where(F.col("_from") == depth).withColumn("depth", (depth - 1 - F.col("_i")).cast("int"))
        given = way.join(complete, "_top").groupBy("node", "depth").agg(*sums[:2]).withColumn("n_children", none)
        given.write.parquet(f"{folder}/top={depth}")
        handed = spark.read.schema(totals.schema).parquet(f"{folder}/top={depth}")
    if deepest >= band:
        totals = totals.unionByName(spark.read.schema(totals.schema).parquet(f"{folder}/*"))
    summed = totals.groupBy("node").agg(*sums)

    parents = nodes.select(F.col("node").alias("parent"), F.col(key).alias(f"parent_{key}"))
    rows = nodes.select("node", "parent", "depth", key, "n_convs").join(summed, "node")
    return rows.join(parents, "parent", "left").select(
        "node", "parent", F.col("depth").cast("long").alias("depth"), key, f"parent_{key}", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )


def member_digests(spark: SparkSession, prefixes: DataFrame, key: str = "conv_id", ids_per_row: int = 4096) -> DataFrame:
    """For each node at which a conversation ends: `node` and the SHA-256 of those integer keys, rising, joined by commas.

    The keys are first joined over short ranges, so that a beginning shared by most conversations
    is sorted by many tasks. Then one pass over the joined ranges of a node, of which only one is in memory, feeds its digest.
    """
    part = F.floor(F.col(key) / ids_per_row).alias("part")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(key)), lambda i: i.cast("string")), ",")
    parts = prefixes.where("ends = 1").groupBy("node", part).agg(joined.alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if (a, b) != now:
                    if state:
                        out.append((*now, state.hexdigest()))
                    now, state = (a, b), hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            yield pd.DataFrame(out, columns=["a", "b", "digest"])
        if state:
            yield pd.DataFrame([(*now, state.hexdigest())], columns=["a", "b", "digest"])

    rows = parts.select("node.a", "node.b", "part", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "part")
    found = rows.select("a", "b", "ids").mapInPandas(digest, "a long, b long, digest string")
    return found.select(F.struct("a", "b").alias("node"), "digest")
