"""The stages of the corpus pipeline on odd rows that the tests make up."""

import os

import numpy as np
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

CLASHING = ["toxic_score", "toxic_evidence", "lang_pred", "lang_score", "_key", "_id", "_source", "_copies", "_copy", "row", "class_id"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} int" for c in CLASHING)


def prose(seed: int) -> str:
    return ("der und ich " if seed % 2 else "the and you ") * 5 + " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 300, 40))


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(i, prose(i), "de" if i % 2 else "en", f"s{i % 2}", *range(len(CLASHING))) for i in range(60)]
    rows += [(None, None, None, None, *range(len(CLASHING))), (3, prose(3), "de", "s1", *range(len(CLASHING)))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(30)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_keep_columns_of_any_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", *CLASHING]
        rows = docs.collect()
        assert rows and all(tuple(r)[4:] == tuple(range(len(CLASHING))) for r in rows)
        docs = spark.createDataFrame(rows, SCHEMA)


def test_no_documents_give_no_sequences(spark, folder, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    empty = f"{tmp_path}/empty"
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


@pytest.mark.parametrize("places", [64, 1 << 23])
def test_rows_are_left_out_by_key_without_shuffling_the_others(spark, places):
    rows = spark.range(1000).selectExpr("id - 500 AS _key", "struct(id) AS row")
    keys = spark.createDataFrame([(-500,), (-1,), (63,), (499,), (7000,)], "_key long")
    kept = corpus_pipeline.without_keys(rows, keys, places)
    assert sorted(r._key for r in kept.collect()) == sorted(set(range(-500, 500)) - {-500, -1, 63, 499})
    unmarked = kept._jdf.queryExecution().sparkPlan().children().apply(0)
    assert "BroadcastHashJoin" in unmarked.toString() and "SortMergeJoin" not in unmarked.toString()


def test_near_duplicates_are_dropped_without_a_join_of_whole_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept._jdf.queryExecution().sparkPlan().toString().lstrip().startswith("Union")
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == list(range(60))
