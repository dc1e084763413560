"""Mixing of sources to target weights by a low-discrepancy schedule of equal word blocks."""

from __future__ import annotations

from decimal import Decimal, getcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.llm.shared_folder import written

WORD = r"[^\x20\x09-\x0D]+"
#: Cells of the unit interval that lead a point to its source.
CELLS = 4096
#: Slots whose ranks are counted together.
SLOTS_PER_CHUNK = 1 << 16
#: Parts of a source's shuffled documents whose positions are summed apart.
PARTS = 4096

getcontext().prec = 50
_GOLDEN = (Decimal(5).sqrt() - 1) / 2


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and `size` in words. Rows with the same id and source count as one document; a null text has no words."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source").agg(F.sum("size").alias("size"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1))


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add `target`, the words to take from each source (`source_size`, `weight`).

    The sources share `share` times all words by weight. None gives over `most` times its own; what
    is above goes to the others by weight until none is above. That is one common level L with a
    target of min(weight * L, most * size): sources in the order of their limit per weight are full
    one after the other, and L is the highest level that any of them sees when its turn comes.
    """
    limit = most * F.col("source_size")
    order = Window.orderBy((limit / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    levels = sources.where("weight > 0").withColumn("_level", left / F.sum("weight").over(later))
    return levels.withColumn("target", F.least(limit, F.col("weight") * F.max("_level").over(everything))).drop("_level")


def mix(spark: SparkSession, sizes: DataFrame, targets: DataFrame, block: int = 1024, seed: int = 0) -> DataFrame:
    """The mixed order: rows of `slot`, `doc_id`, `source`, `epoch`, `start` and `words`.

    The documents of a source are shuffled by hash and cut into blocks of `block` words. Slot i of
    the schedule has the point frac(i * golden ratio), which leads through the cumulative shares to a
    source; its k-th slot takes that source's k-th block, from the first one again after the last.
    So any stretch of the schedule holds the sources close to their shares. Where the points give
    a source a slot too few, it is added at the end, and the last block is cut, so that each
    source gives its target rounded down. Positions and ranks are summed in two steps, parts
    first, so a source that holds most documents is spread over many tasks.
    """
    blocks = F.ceil(F.col("source_size") / block)
    take = F.floor("target").cast("long")
    full, rest = F.expr("take div source_size"), F.expr("take % source_size")
    sources = targets.where("source_size > 0").withColumn("take", take).withColumn("blocks", blocks)
    sources = sources.withColumn("full", full).withColumn("rest", rest)
    sources = sources.withColumn("need", F.col("full") * F.col("blocks") + F.ceil(F.col("rest") / block)).where("need > 0")
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    sources = written(sources.select("source", "blocks", "full", "rest", "need", F.sum("need").over(upto).alias("upto")), spark, "mix-sources")
    slots = sources.agg(F.coalesce(F.sum("need"), F.lit(0))).first()[0]

    # Slots to sources: equal cells of the interval, each with the few sources that reach into it.
    low, high = (F.col("upto") - F.col("need")) / float(slots or 1), F.col("upto") / float(slots or 1)
    cells = sources.select("source", "need", low.alias("low"), high.alias("high"))
    cells = cells.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    step, leap = float(_GOLDEN), float(_GOLDEN * (1 << 20) % 1)  # in two parts, to stay exact for large i
    point = F.expr(f"((id % {1 << 20}) * {step!r}D % 1 + (id div {1 << 20}) * {leap!r}D % 1) % 1")
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
    points = points.where("point >= low AND point < high").withColumn("chunk", F.expr(f"slot div {SLOTS_PER_CHUNK}"))
    points = points.select("slot", "chunk", "source", "need")
    counts = points.groupBy("source", "chunk").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    before = counts.select(F.col("source").alias("_source"), F.col("chunk").alias("_chunk"), before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("source", "chunk").orderBy("slot")) - 1
    ranked = points.withColumn("inside", inside).join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("chunk") == F.col("_chunk")))
    ranked = ranked.select("slot", "source", (F.col("before") + F.col("inside")).alias("rank")).where(F.col("rank") < F.col("need"))
    given = counts.groupBy(F.col("source").alias("_source")).agg(F.sum("n").alias("given"))
    short = sources.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("given", F.coalesce("given", F.lit(0)))
    short = short.where("given < need").select("source", F.explode(F.sequence("given", F.col("need") - 1)).alias("rank"))
    ranked = ranked.unionByName(short.select(F.lit(slots).alias("slot"), "source", "rank"))

    # Slots to blocks; the last block of a source may count in part.
    table = sources.select(F.col("source").alias("_source"), "blocks", "full", "rest")
    ranked = ranked.join(table, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ranked = ranked.withColumn("epoch", F.expr("rank div blocks")).withColumn("block", F.expr("rank % blocks"))
    stop = F.when(F.col("epoch") == F.col("full"), F.col("rest")).otherwise(F.lit((1 << 63) - 1))
    ranked = ranked.select("slot", F.col("source").alias("_source"), "epoch", F.col("block").alias("_block"), stop.alias("stop"))

    # Documents to blocks.
    spot = F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed))
    rows = sizes.where("size > 0").withColumn("spot", spot).withColumn("part", F.shiftrightunsigned("spot", 64 - PARTS.bit_length() + 1))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    parts = parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"), before.alias("before"))
    inside = F.sum("size").over(Window.partitionBy("source", "part").orderBy("spot", "doc_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rows = rows.withColumn("inside", inside).join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
    rows = rows.select("doc_id", "source", "size", (F.col("before") + F.col("inside")).alias("at"))
    pieces = rows.withColumn("block", F.explode(F.expr(f"sequence(at div {block}, (at + size - 1) div {block})")))
    joined = pieces.join(ranked, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    first = F.greatest(F.col("at"), F.col("block") * block)
    last = F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block, "stop")
    return joined.select("slot", "doc_id", "source", "epoch", (first - F.col("at")).alias("start"), (last - first).alias("words")).where("words > 0")


def mixed_amounts(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """For each document: doc_id, source, size, source_size, target, and `taken`, the words that the mix takes.

    A document's words count as often as the mix repeats them. No documents, or none with a word,
    give targets and amounts of 0.
    """
    sizes = written(document_sizes(docs), spark, "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(cycled_weights(sources, weights)), spark, "mix-targets")
    taken = mix(spark, sizes, targets).groupBy("doc_id", "source").agg(F.sum("words").alias("taken"))
    taken = taken.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "taken")
    table = targets.select(F.col("source").alias("_origin"), "source_size", "target")
    rows = sizes.join(table, F.col("source").eqNullSafe(F.col("_origin")))
    rows = rows.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return rows.select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
