"""Each operator applied to a whole folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.best_fit import pack_whole_documents
from statmart.llm.interpolated_lm import score_texts
from statmart.llm.language import identify_language, train_language_model
from statmart.llm.mixing import mixed_amounts
from statmart.llm.order_minhash import near_duplicates
from statmart.llm.packing import pack_documents, piece_digests
from statmart.llm.quality_rules import STATISTICS, judge_quality, train_quality_model
from statmart.llm.shared_folder import new_folder, shorten_batches, written
from statmart.llm.token_records import read_token_records, with_global_start, write_token_records
from statmart.llm.toxicity import score_toxicity, train_toxicity_model

END_ID = 2


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """A stable fold number of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never saw every fourth of them."""
    docs = _documents(spark, folder)
    model = train_language_model(docs.where(_fold(4) != 2))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a bigram model of nine tenths of them."""
    shorten_batches(spark)
    scores = score_texts(spark, _documents(spark, folder).withColumn("train", _fold(10) != 0))
    return scores.select("doc_id", (_fold(10) == 0).alias("held_out"), *[c for c in scores.columns if c != "doc_id"])


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of 4096 tokens, with a checksum of its ids."""
    pieces = piece_digests(pack_documents(_documents(spark, folder), default_tokenizer(), END_ID))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def whole_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens that cut no shorter document, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = piece_digests(pack_whole_documents(_documents(spark, folder), tokenizer, end_id=0))
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether it is good enough to keep."""
    docs = _documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    judged = judge_quality(docs, train_quality_model(labels, docs))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "quality_score")


def token_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read the files back, and give each document's place and checksum."""
    files = new_folder(spark, "token-records")
    index = written(write_token_records(_documents(spark, folder), files, default_tokenizer(), END_ID), spark, "token-index")
    records = with_global_start(read_token_records(index, files), index)
    return records.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a reader would call a document toxic, from labels of four fifths of them."""
    docs = _documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity_model(labels.where(_fold(5) != 0), docs)
    found = score_toxicity(docs, model)
    predicted = (F.col("toxic_score") >= 0.5).cast("int")
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxic_score").alias("score"), predicted.alias("predicted"), F.col("toxic_evidence").alias("evidence"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    amounts = mixed_amounts(spark, _documents(spark, folder))
    return amounts.select("doc_id", "size", "source_size", "target", "taken", "source")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(spark, _documents(spark, folder))
