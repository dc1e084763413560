"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.language import UNDETERMINED, identify_language, train_language_model
from statmart.llm.mixing import mixed_amounts
from statmart.llm.order_minhash import near_duplicates
from statmart.llm.packing import pack_documents, piece_digests
from statmart.llm.queries import END_ID, default_tokenizer
from statmart.llm.shared_folder import shorten_batches, written
from statmart.llm.toxicity import score_toxicity, train_toxicity_model


def _carried(docs: DataFrame) -> DataFrame:
    """doc_id, text and source beside the whole `row`, so that no column of the documents meets one that a stage adds."""
    return docs.select(F.struct("*").alias("row"), *[c for c in ("doc_id", "text", "source") if c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are less likely toxic than not; those with a null or empty text stay if most such examples are clean."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity_model(labels, docs)
    return score_toxicity(_carried(docs), model).where("toxic_score < 0.5").select("row.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language the model can tell: they have letters, and one language outweighs the others.

    So null and empty texts go, and all documents where none has a `lang` to learn from.
    """
    found = identify_language(_carried(docs), train_language_model(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= 0.5)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates: the one with the least doc_id, null ones last.

    Rows are told apart by a key of their own, so null and repeated ids do no harm: repeated rows
    are duplicates of each other, and different texts of one id are judged apart. Rows without
    words all stay.
    """
    # The hash of a single number is one-to-one, and spreads the keys evenly.
    rows = docs.select(F.xxhash64(F.monotonically_increasing_id()).alias("_key"), F.struct("*").alias("row"))
    keyed = written(rows, spark, "pipeline-keys")
    classes = near_duplicates(spark, keyed.select(F.col("_key").alias("doc_id"), F.col("row.text").alias("text")))
    members = keyed.select("_key", F.col("row.doc_id").alias("doc_id")).join(classes.select(F.col("doc_id").alias("_key"), "class_id"), "_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    first = members.groupBy("class_id").agg(F.min_by("_key", order).alias("_first"))
    copies = written(members.join(first, "class_id").where("_key <> _first").select("_key"), spark, "pipeline-copies")
    return without_keys(keyed, copies).select("row.*")


def without_keys(rows: DataFrame, keys: DataFrame, places: int = 1 << 23) -> DataFrame:
    """The rows whose `_key` is not among the keys, of which there are few.

    The keys are marked in a bitmap of fixed size. Rows on places without a mark stay where they are
    read; only the others are shuffled to be compared with the keys themselves.
    """
    place = F.pmod("_key", F.lit(places))
    at, bit = F.floor(place / 64), F.expr(f"shiftleft(1L, cast(pmod(_key, {places}) % 64 AS int))")
    marks = keys.groupBy(at.alias("_at")).agg(F.bit_or(bit).alias("_bits"))
    found = rows.join(F.broadcast(marks), at == F.col("_at"), "left")
    marked = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return found.where(~marked).select(*rows.columns).unionByName(found.where(marked).select(*rows.columns).join(keys, "_key", "left_anti"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come close to their target weights.

    A document appears as often as the mix takes its words, rounded to whole documents.
    """
    copies = mixed_amounts(spark, docs).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.expr("cast(round(try_divide(taken, size)) AS int)").alias("_copies")
    ).where("_copies > 0")
    joined = _carried(docs).join(copies, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 4096 tokens."""
    return piece_digests(pack_documents(docs, default_tokenizer(), END_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    shorten_batches(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), spark, f"pipeline-{name}")
    return docs
