"""Mixes of sources: targets by repeated sharing, and what is taken."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from heatwave.llm import mixing

SCHEMA = "doc_id long, source string, size long"


def shared_out(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Share all words by weight, again and again without the full sources."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        rest = [s for s in order if s not in full]
        unit = (sum(sizes.values()) - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        over = {s: most * sizes[s] for s in rest if unit * weight[s] > most * sizes[s]}
        if not over:
            return full | {s: unit * weight[s] for s in rest}
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 100}, {"a": 10, "b": 10_000, "c": 20, None: 5}, {"a": 0, "b": 7, "ß": 7}, {"a": 0, None: 0}, {f"s{i}": 3**i for i in range(11)},
])
def test_targets(spark, sizes):
    rows = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], SCHEMA)
    got = {r.source: r.target for r in mixing.targets(rows).collect()}
    assert got == pytest.approx(shared_out(sizes))


def mixed_rows(spark, seed=0):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), int(rng.paretovariate(1.2) * 20)) for i in range(3000)]
    rows += [(-i, "small", 40) for i in range(1, 6)] + [(None, "b", 0), (None, "b", 0)]
    return rows, [r.asDict() for r in mixing.mixed(spark.createDataFrame(rows, SCHEMA).repartition(4), seed=seed).collect()]


def test_words_come_near_the_targets(spark):
    rows, got = mixed_rows(spark)
    assert sorted((str(r["doc_id"]), r["size"]) for r in got) == sorted((str(d), n) for d, _, n in rows)
    taken = Counter()
    for r in got:
        taken[r["source"]] += r["copies"] * r["size"]
        assert 0 <= r["copies"] <= 3
    for source, target in {r["source"]: r["target"] for r in got}.items():
        assert taken[source] == pytest.approx(target, rel=0.01)
    assert {r["copies"] for r in got if r["source"] == "small"} == {3}


def test_same_seed_same_mix(spark):
    key = lambda rows: sorted((str(r["doc_id"]), r["copies"]) for r in rows)
    first, again, other = (key(mixed_rows(spark, seed)[1]) for seed in (0, 0, 1))
    assert first == again != other


def test_repeated_rows_and_other_columns(spark):
    rows = spark.createDataFrame([(1, "a", 2, "x", 9), (2, "b", 1000, "y", 8)], SCHEMA + ", text string, weight int")
    got = mixing.repeated(mixing.mixed(rows)).where("source = 'a'").orderBy("copy").collect()
    assert [(r.doc_id, r.text, r.weight, r.copy) for r in got] == [(1, "x", 9, c) for c in (1, 2, 3)]


def test_empty_table(spark):
    assert mixing.mixed(spark.createDataFrame([], SCHEMA)).collect() == []


def test_word_count(spark):
    texts = ["", None, " \t", "a", " a  b\n c\x0bd\x85e ", "x" * 9000 + " \n" * 9000 + "y", "\x00 \x1c"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count(F.col("text"))).collect()
    assert [r[0] for r in got] == [len(re.findall("[^\x20\x09-\x0d]+", t or "")) for t in texts]
