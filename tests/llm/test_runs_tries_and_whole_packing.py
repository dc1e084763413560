"""Periodic runs, the prefix trie and packing of whole documents against plain versions, on rows that the tests make up."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from math import isqrt

import numpy as np
import pytest

from statmart.llm.best_fit import GapPacker, pack_whole_documents
from statmart.llm.encoder import ByteEncoder
from statmart.llm.periodic_runs import PRIME, detect_runs, runs_of_texts, squared_differences
from statmart.llm.prefix_trie import conversation_prefixes, member_digests, trie_nodes

TURNS = "conv_id long, turns array<struct<role:string,text:string>>"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Try every period at every place."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n - q:
            stop = start
            while stop < n - q and words[stop] == words[stop + q]:
                stop += 1
            own = words[start : stop + q]
            if len(own) >= max(6, 4 * q) and not any(own[r:] == own[:-r] for r in range(1, q)):
                found.append((start, stop + q, q))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    texts = []
    for _ in range(800):
        words = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(0, 70))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 14)
            words[at : at + period] = words[at : at + period] * rng.randint(2, 7)
        texts.append(" ".join(words))
    texts.append(" ".join((["x"] * 700 + ["y"]) * 5))
    found = runs_of_texts(texts)
    assert [[tuple(r) for r in runs.tolist()] for runs in found] == [plain_runs(t.split()) for t in texts]
    assert sum(map(len, found)) > 500


def test_squared_differences_are_exact():
    rng = np.random.default_rng(0)
    for size in (1, 2, 64, 2048):
        most = isqrt(PRIME // size)
        blocks, windows = rng.integers(1, most, (5, size), np.uint64), rng.integers(1, most, (5, 2 * size - 1 - size // 2), np.uint64)
        n = size - size // 2
        want = [[int(((b.astype(int) - w[o : o + size].astype(int)) ** 2).sum()) for o in range(n)] for b, w in zip(blocks, windows, strict=True)]
        assert squared_differences(blocks, windows, n).tolist() == want


def test_runs_of_odd_rows(spark):
    rows = [(1, None, 7), (None, "", 7), (3, "a b " * 6, 7), (3, "x\t y\nx y x y  x y end", 7), (5, "c " * 50_000, 7)]
    found = detect_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [[tuple(r) for r in row.runs] for row in found] == [[], [], [(0, 6, 1)], [(0, 8, 2)], [(0, 50_000, 1)]]
    assert [row.collapsed for row in found] == ["", "", "a b", "x y end", "c"]
    assert detect_runs(spark.createDataFrame([], "text string")).count() == 0


def test_gap_packer_opens_a_sequence_only_when_none_fits():
    packer = GapPacker(10)
    assert [packer.place(n) for n in (6, 6, 4, 10, 3, 1)] == [(0, 0), (1, 0), (1, 6), (2, 0), (0, 6), (0, 9)]
    assert packer.count.sum() == 0 and packer.next == 3


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_byte_encoder_equals_the_tokenizer(tokenizer):
    encoder, rng = ByteEncoder(tokenizer, max_chars=2000), random.Random(3)
    parts = ["a", "ab", " ", "  ", "\n", "\t", "'s", "'", "é", "12", "!", "...", "日", " ", "\x1c", "\x85", "Ġ", " the", "\r\n", "²", "́"]
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(100)]
        ids, lengths = encoder.encode(texts, 0)
        want = [e.ids + [0] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert lengths.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_whole_documents_are_packed_tightly_and_cut_only_when_too_long(spark, tokenizer):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["the", "of", "and"], k=rng.randint(1, 300)))) for i in range(300)]
    rows += [(300, None), (None, ""), (7, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = pack_whole_documents(docs, tokenizer, 0, window=128, held=5000).toPandas()
    ids, lengths = ByteEncoder(tokenizer).encode([t or "" for _, t in rows], 0)
    want = Counter(own.astype("<u4").tobytes() for own in np.split(ids, np.cumsum(lengths)[:-1]))
    keys = pieces.doc_id.astype(float).fillna(-1)
    once = pieces[keys != 7]  # two documents have this id
    got = Counter(b"".join(own.sort_values("start").tokens) for _, own in once.groupby(keys[keys != 7]))
    assert got <= want and (want - got).total() == 2
    assert pieces[keys == 7].length.sum() == sum(len(w) // 4 for w in (want - got).elements())
    for _, own in once.groupby(keys[keys != 7]):
        own = own.sort_values("piece")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and (own.length[1:] == 128).all()
        assert len(own) == -(-own.length.sum() // 128)
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 128
    assert pieces.sequence_id.nunique() <= 1.02 * pieces.length.sum() / 128 + 1
    assert pack_whole_documents(docs.limit(0), tokenizer, 0).count() == 0


@pytest.mark.parametrize("band", [1, 3, 8])
def test_trie_equals_a_walk_over_all_beginnings(spark, band):
    rng = random.Random(9)
    # Made-up chat turns.
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a", "b c", "d e f"]))
    convs = {i: [turn() for _ in range(rng.choice([0, 1, 2, 4, 7]))] for i in range(120)}
    convs |= {200 + i: [("user", "same")] * 10 for i in range(40)} | {300: [(None, None)], 301: [("", "")], 302: None}
    table = spark.createDataFrame(list(convs.items()), TURNS)
    prefixes = conversation_prefixes(table, band=band)
    digests = {tuple(r.node): r.digest for r in member_digests(spark, prefixes, ids_per_row=7).collect()}
    got = sorted(
        (r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digests.get(tuple(r.node)))
        for r in trie_nodes(spark, prefixes, band=band).collect()
    )
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in convs.items():
        turns = tuple((r or "", t or "") for r, t in turns or [])
        ends[turns].append(i)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    under = lambda node: [n for n in members if n[: len(node)] == node]
    saved = lambda n: (len(members[n]) - 1) * len(re.findall(r"\S+", n[-1][1])) if n else 0
    digest = lambda n: hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest() if n in ends else None
    children = lambda node: [n for n in members if n and n[:-1] == node]
    want = sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children(n)), sum(not children(u) for u in under(n)), sum(map(saved, under(n))), digest(n))
        for n, m in list(members.items())
    )
    assert got == want


def test_trie_of_nothing_has_no_nodes(spark):
    assert trie_nodes(spark, conversation_prefixes(spark.createDataFrame([], TURNS))).count() == 0
