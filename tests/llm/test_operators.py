"""The training-data operators on small rows that the tests make up, odd rows included."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from statmart.llm.encoder import WordEncoder
from statmart.llm.interpolated_lm import score_texts
from statmart.llm.language import identify_language, train_language_model
from statmart.llm.mixing import mixed_amounts
from statmart.llm.order_minhash import near_duplicates
from statmart.llm.packing import SumOfSquaresPacker, pack_documents
from statmart.llm.preferences import format_preferences
from statmart.llm.quality_rules import text_statistics
from statmart.llm.shared_folder import new_folder
from statmart.llm.simhash import fingerprints, within_radius
from statmart.llm.token_records import crc32c, frame, read_token_records, unframe, with_global_start, write_token_records
from statmart.llm.toxicity import BlockMaxIndex, score_toxicity, train_toxicity_model

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, 30 + 40 * i), "xx" if i % 2 else "yy", f"s{i % 3}") for i in range(12)]
    rows += [(12, None, None, None), (13, "", "xx", None), (14, "... 12 !", "xx", "s0"), (15, rows[5][1], "xx", "s1"), (16, "x" * 70_000, "yy", "s1")]
    return spark.createDataFrame(rows, SCHEMA)


def test_encoder_equals_the_tokenizer_on_whole_texts(tokenizer):
    encoder = WordEncoder(tokenizer)
    texts = ["", "  ", "a b\x1c c.", "It's 'so', she said.\n\n12,5 %", "é é ́x İstanbul", "ΑΣ ΑΣ, x\r\ny\tz", "日本語 の", "a.. b., c"]
    ids, lengths = encoder.encode(texts, 2)
    want = [e.ids + [2] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert lengths.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_packing_keeps_every_id_once_and_leaves_no_gap(docs, tokenizer):
    pieces = pack_documents(docs, tokenizer, 2, window=256).toPandas()
    ids, lengths = WordEncoder(tokenizer).encode([r.text or "" for r in docs.orderBy("doc_id").collect()], 2)
    want = dict(enumerate(np.split(ids, np.cumsum(lengths)[:-1])))
    for key, own in pieces.groupby("doc_id"):
        assert b"".join(own.sort_values("start").tokens) == want[key].astype("<u4").tobytes()
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() in {1 << i for i in range(9)}
    assert set(pieces.doc_id) == set(range(17))


def test_packer_spreads_fill_levels():
    packer = SumOfSquaresPacker(10)
    assert not list(packer.add(0, 6)) and not list(packer.add(1, 6))
    assert [p.document for p in next(packer.add(2, 4))] == [1, 2]
    assert packer.level.sum() == 1


def test_token_files_round_trip_and_detect_damage(spark, docs, tokenizer):
    folder = new_folder(spark, "records")
    index = write_token_records(docs, folder, tokenizer, 2, shards=3).cache()
    index.count()
    rows = with_global_start(read_token_records(index.orderBy(F.rand(1)), folder), index).orderBy("doc_id").collect()
    ids, lengths = WordEncoder(tokenizer).encode([r.text or "" for r in docs.orderBy("doc_id").collect()], 2)
    assert b"".join(bytes(r.tokens) for r in rows) == ids.astype("<u4").tobytes()
    assert [r.start for r in rows] == (np.cumsum(lengths) - lengths).tolist()
    assert crc32c(np.frombuffer(b"123456789", np.uint8), np.array([9]))[0] == 0xE3069283
    damaged = bytearray(frame(np.arange(8, dtype=np.uint8), np.array([8])))
    damaged[14] ^= 1
    with pytest.raises(ValueError):
        unframe(bytes(damaged), np.array([24]))


def test_near_duplicates_join_copies_and_small_edits_only(spark):
    base = prose(1, 200).split()
    edited = [*base[:100], "new", *base[101:]]
    half = [*base[:100], *prose(2, 100).split()]
    rows = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(base).upper()), (4, " ".join(half)), (5, None), (6, ""), (7, "one two"), (8, "one  two")]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7}
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_of_a_later_original_form_one_class(spark):
    original = prose(7, 100).split()
    rows = [(90, " ".join(original))]
    for i in range(16):  # each copy is 0.81 like the original, and 0.68 or less like the others
        copy = [*original]
        copy[8 + 5 * i] = copy[(48 + 5 * i) % 80 + 10] = f"new{i}"
        rows.append((i if i < 10 else 90 + i, " ".join(copy)))
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and len(found) == 17


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    a, b, c, d, e = (prose(i, 60) for i in range(20, 25))
    rows = [(None, a), (None, b), (3, b), (4, c), (4, c), (5, c), (5, d), (None, e), (None, e)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, a), (3, b), (4, c), (5, d), (None, e)])


def test_mix_gives_each_source_its_target(spark, docs):
    rows = mixed_amounts(spark, docs).toPandas()
    assert len(rows) == 17
    for _, own in rows.groupby("source", dropna=False):
        assert own.taken.sum() == math.floor(own.target.iloc[0] + 1e-9)
    assert (rows.taken <= 2 * rows["size"]).all()
    assert rows.taken.sum() >= 1.5 * rows["size"].sum() - 4


def test_language_model_counts_equal_brute_force(spark, docs):
    marked = docs.withColumn("train", F.col("doc_id") % 4 != 0)
    split = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), None] for r in docs.collect()}
    count = Counter(w for i, words in split.items() if i % 4 for w in words)
    total, distinct = sum(count.values()), len(count)
    for r in score_texts(spark, marked).collect():
        words = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in count for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words))
        assert r.score < 0


def test_fingerprints_of_equal_and_near_texts(spark):
    text = prose(3, 300)
    rows = [(1, text), (2, text), (3, text + " more"), (4, prose(4, 300)), (5, None)]
    marks = fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    found = {r.doc_id: r.fingerprint for r in marks.collect()}
    assert found[1] == found[2] and found[5] == "0" * 32
    differ = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    pairs = {(r.query, r.fingerprint): r.distance for r in within_radius(marks, marks, 8).collect()}
    every = set(found.values())
    assert pairs == {(a, b): differ(a, b) for a in every for b in every if differ(a, b) <= 8}


def test_preferences_share_the_prompt_and_mask_other_roles(spark):
    # Made-up chat turns.
    one = [("user", "Hi"), ("assistant", "Hello"), ("user", "Why?"), ("assistant", "So.")]
    rows = [(1, one, [*one[:3], ("assistant", None)]), (2, one, one), (3, None, one)]
    turns = "array<struct<role:string,text:string>>"
    found = {r.id: r for r in format_preferences(spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}")).collect()}
    assert found[1].prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nWhy?<|end|>\n"
    assert [tuple(s) for s in found[1].chosen] == [("<|assistant|>\n", False), ("So.<|end|>\n", True)]
    assert [tuple(s) for s in found[1].rejected] == [("<|assistant|>\n", False), ("<|end|>\n", True)]
    assert (found[2].n_common, found[2].chosen, found[3].n_common, len(found[3].rejected)) == (4, [], 0, 8)


def test_text_statistics():
    found = text_statistics(["a b c a b c d", "x #1\nx #1\n\n", ""]).values.tolist()
    assert found == [[7, 7, 0, 0, 6], [4, 6, 2, 1, 0], [0, 0, 0, 0, 0]]


def test_language_and_toxicity_models(spark):
    # Made-up languages and insults.
    rows = [(i, ("der und ich " if i % 2 else "the and you ") * 5 + prose(i, 20) + (" vilezap" * 3 if i % 5 == 0 else ""), "de" if i % 2 else "en") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(docs, train_language_model(docs.where("doc_id < 100"))).collect()}
    assert all(found[i].lang_pred == ("de" if i % 2 else "en") for i in range(200))
    assert found[900].lang_pred == found[901].lang_pred == "und"
    labels = docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    scores = {r.doc_id: r.toxic_score for r in score_toxicity(docs, train_toxicity_model(labels, docs)).collect()}
    assert all((scores[i] >= 0.5) == (i < 200 and i % 5 == 0) for i in scores)


def test_block_max_index_is_exact():
    rng = np.random.default_rng(0)
    vectors = []
    for _ in range(700):
        terms = np.sort(rng.choice(40, 4, replace=False))
        weight = rng.random(4)
        vectors.append((terms, weight / np.linalg.norm(weight)))
    dense = np.zeros((700, 40))
    for row, (terms, weight) in zip(dense, vectors, strict=True):
        row[terms] = weight
    index = BlockMaxIndex(vectors, 40)
    for terms, weight in vectors[:50]:
        _, cosine = index.nearest(terms, weight, 10)
        assert cosine == pytest.approx(np.sort(dense[:, terms] @ weight)[::-1][:10])
