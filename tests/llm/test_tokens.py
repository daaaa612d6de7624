"""Token ids, compressed token files and packing.  Texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from heatwave.llm import grammar, packing, text, tokens

TEXTS = [None, "", "a", " a b", "a  b", "one\n two", "don't 's", "x <|endoftext|> y", "é ́a", "### # #", "the cat sat " * 900]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@cache
def tokenizer(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def whole(path, text, end_id):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids + [end_id]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_whole_texts(folder, name):
    path = tokens.tokenizer_path(name, folder)
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices(["a", "B", " ", "  ", "\n", "'s", "ß", "1", "!", "<", "\u00a0", ", ", ". ", "\u0307"], k=12)) for _ in range(300)]
    ids, at = tokens.WordEncoder(path, max_words=5).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [whole(path, t, 0)[:-1] for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_beside_line_breaks_are_encoded_once(folder, name):
    path = tokens.tokenizer_path(name, folder)
    texts = ["Eins zwei.\nEins drei.\nEins été", "a\r\nb\n\n\nc\t\n\nd\n", "\nÀ\n\u0307b\n<|endoftext|>\nc", "\n\n", "x\u00a0\ny\n\ty"]
    encoder = tokens.WordEncoder(path)
    ids, at = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [whole(path, t, 0)[:-1] for t in texts]
    assert {"\nEins", " zwei.", " drei."} <= encoder.known.keys()


def test_workers_forget_what_earlier_stages_kept(monkeypatch):
    batch = pa.record_batch({"text": ["a b"]})
    made = []
    for stage in (1, 1, 2, 1):
        monkeypatch.setattr(text, "_stage", lambda stage=stage: stage)
        assert len(list(text.text_slices([batch]))) == 1
        text.kept("words", lambda: made.append(stage))
        assert list(text._KEPT) == [stage]
    assert made == [1, 2, 1]


def test_grammar_round_trip():
    rng = np.random.default_rng(2)
    ids = np.concatenate([np.tile([7, 7, 7, 2], 200), rng.integers(0, 9, 4000)]).astype(np.int32)
    ends = np.array([5, 6, 900, len(ids)])
    symbols, left, right, first = grammar.compress(ids, ends)
    back = grammar.expand(symbols, left, right, first)
    assert len(symbols) < len(ids) / 2 and (np.flatnonzero(back == first - 1) + 1 == ends).all()
    kept = back != first - 1
    assert (back[kept] == ids[kept]).all()
    lengths = grammar.expansion_lengths(left, right, first)
    assert all(len(grammar.expand(np.array([first + k]), left, right, first)) == n for k, n in enumerate(lengths))


def test_grammar_gives_each_copy_one_symbol():
    text = np.append(np.random.default_rng(5).integers(0, 40_000, 1999), 2)
    ids = np.tile(text, 300).astype(np.int32)
    symbols, left, right, first = grammar.compress(ids, np.arange(1, 301) * 2000)
    assert len(symbols) == 300 and set(grammar.expansion_lengths(left, right, first)[symbols - first]) == {2000}


def test_grammar_expands_each_rule_once(monkeypatch):
    ids = np.tile(np.arange(512, dtype=np.int32), 64)
    symbols, left, right, first = grammar.compress(ids, np.array([len(ids)]))
    moved, gathered = [], grammar.gathered
    monkeypatch.setattr(grammar, "gathered", lambda pool, starts, lengths: moved.append(int(lengths.sum())) or gathered(pool, starts, lengths))
    assert (grammar.expand(symbols, left, right, first)[:-1] == ids[:-1]).all()
    assert sum(moved) < 2 * len(ids)


def test_token_files(spark, folder, tmp_path):
    path = tokens.tokenizer_path("byte_bpe_50k.json", folder)
    docs = [(i * 7 % 31, t) for i, t in enumerate(TEXTS * 2)]
    grammar.write_token_files(spark.createDataFrame(docs, "doc_id bigint, text string"), f"{tmp_path}/t", path, 2, shard_tokens=500)
    start, want = 0, []
    for i, t in sorted(docs, key=lambda d: d[0]):
        ids = np.array(whole(path, t, 2), "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, grammar.token_digests(spark, f"{tmp_path}/t").collect())) == want
    few = {r.doc_id: r.ids for r in grammar.read_documents(spark, f"{tmp_path}/t", [docs[10][0], docs[3][0]]).collect()}
    assert few == {i: whole(path, t, 2) for i, t in (docs[10], docs[3])}


def test_packing(spark, folder):
    path = tokens.tokenizer_path("word_bpe_49k.json", folder)
    docs = [(i, t) for i, t in enumerate(TEXTS * 4)] + [(3, " a b")]
    rows = packing.packed_documents(spark.createDataFrame(docs, "doc_id bigint, text string"), path, 1, 256).collect()
    pieces = sorted((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows)
    want = []
    for i, t in docs:
        ids = np.array(whole(path, t, 1), "<u4")
        want += [(i, a, len(ids[a:a + 256]), zlib.crc32(ids[a:a + 256].tobytes()), len(ids)) for a in range(0, len(ids), 256)]
    assert pieces == sorted(want)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and sorted(filled) == list(range(len(filled)))
    assert packing.packed_documents(spark.createDataFrame([], "doc_id bigint, text string"), path, 1).count() == 0


def test_patterns_hold_every_piece():
    rng = np.random.default_rng(3)
    sizes, counts = np.unique(rng.integers(1, 65, 5000), return_counts=True)
    plan = packing.cutting_patterns(sizes, counts, 64)
    assert (sum(n * p for n, p in plan) == counts).all() and all(p @ sizes <= 64 for _, p in plan)
    assert sum(n for n, _ in plan) * 64 < 1.03 * (sizes @ counts)
