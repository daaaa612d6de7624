"""Phrase collocations against a plain count of all phrases, and the filters
they are counted in."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from heatwave.llm import quotients
from heatwave.llm.collocations import collocations

SCHEMA = "text string, lang string"


def counted_by_hand(rows, min_count=10, top=2000):
    found, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                found[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in found.items():
        often = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + 2] for p in often if len(p) == 3 for i in (0, 1) if 100 * f[p] >= 50 * f[p[i:i + 2]]}
        ranked = []
        for p in often - inside:
            score, _, l, r = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up_rows():
    """Made-up texts with frequent phrases, odd white space and punctuation."""
    rng = random.Random(5)
    words = [*"abcdefgh", "É", "ß", "İx", "a'b", " ", "𝔘"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\r\n"]) for _ in range(60)) for _ in range(120)]
    rows = [(t, rng.choice(["en", "de", None])) for t in texts]
    return rows + [("New York City " * 40, "en")] * 2 + [("", "en"), (None, "fr"), (None, None), (" \t\n", "en"), ("x" * 5000, "en")]


def test_equals_a_plain_count(spark):
    rows = made_up_rows()
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect())) == counted_by_hand(rows)


def test_top_and_order_of_ties(spark):
    rows = [(f"{a}1 {a}2.", "en") for a in "zyxw" for _ in range(10)]
    got = collocations(spark.createDataFrame(rows, SCHEMA), top=3).orderBy("rank").collect()
    assert [(r["rank"], r.phrase, r.score) for r in got] == [(1, "w1 w2", 1_000_000), (2, "x1 x2", 1_000_000), (3, "y1 y2", 1_000_000)]


def test_empty_table_and_columns_of_the_same_names(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = spark.createDataFrame([("a b", "en", 1, "x")] * 10, SCHEMA + ", f int, phrase string")
    assert [tuple(r) for r in collocations(rows).collect()] == [("en", 1, "a b", 10, 10, 10, 20, 1_000_000)]


@pytest.mark.parametrize("size", [1, 2, 3])
@pytest.mark.parametrize("bits", [0, 5])
def test_filters_lose_nothing(size, bits):
    rng = np.random.default_rng(size)
    keys = [rng.integers(0, 50, 4000, dtype=np.uint64) for _ in range(size)]
    want = Counter(zip(*(k.tolist() for k in keys)))
    mixed = quotients.permuted(keys)
    assert all((a == b).all() for a, b in zip(quotients.restored(mixed), keys))
    halves = [quotients.merged([k[part] for k in mixed], np.ones(2000, np.int64)) for part in (slice(2000), slice(2000, None))]
    keys, counts = quotients.joined([*halves, (halves[0][0], 300 * halves[0][1])])
    shards, ends = quotients.shards(keys, bits)
    got = Counter()
    for shard, a, b in zip(shards, ends[:-1], ends[1:]):
        packed = quotients.packed([k[a:b] for k in keys], counts[a:b], bits)
        back, n = quotients.unpacked(packed, int(shard), bits, size)
        got.update(dict(zip(zip(*(k.tolist() for k in quotients.restored(back))), n.tolist())))
    first = Counter(zip(*(k.tolist() for k in quotients.restored(halves[0][0]))))
    assert set(got) == set(want) and sum(got.values()) == 4000 + 300 * 2000
    assert all(got[k] == want[k] for k in want if k not in first)


def test_tuples_that_share_their_first_value_stay_apart():
    keys = [np.array([7, 7, 7, 7], np.uint64), np.array([2, 1, 2, 3], np.uint64)]
    merged, counts = quotients.merged(keys, np.array([1, 1, 5, 1]))
    assert list(zip(merged[1].tolist(), counts.tolist())) == [(1, 1), (2, 6), (3, 1)]
