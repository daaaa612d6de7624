"""Merkle manifests against digests worked out by hand."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from heatwave.llm import manifest as M


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(row: list[str]) -> list[list[str]]:
    out = [row]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def siblings(tree: list[list[str]], i: int) -> list[str]:
    out = []
    for row in tree[:-1]:
        start = i - i % 3
        out += row[start:i] + row[i + 1:start + 3]
        i //= 3
    return out


def by_hand(rows: list[tuple]) -> dict:
    """``{(source, doc_id): (subroot, root, digest of the siblings)}``."""
    groups: dict = {}
    for source, doc_id, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])):
        groups.setdefault(source, []).append((doc_id, leaf))
    trees = {s: levels([leaf for _, leaf in g]) for s, g in groups.items()}
    top = levels([t[-1][0] for t in trees.values()])
    return {(s, doc_id): (trees[s][-1][0], top[-1][0], digest(*siblings(trees[s], i), *siblings(top, j)))
            for j, (s, g) in enumerate(groups.items()) for i, (doc_id, _) in enumerate(g)}


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 3, "b": 4}, {None: 2, "b": 28, "é": 9, "z": 1}, {"hot": 2200, None: 730, "c": 729},
])
def test_equals_trees_made_by_hand(spark, sizes):
    rows = [(s, 7 * i, digest(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "source string, doc_id long, digest string").repartition(3)
    got = M.manifest(df, "source", "doc_id").select(
        "source", "doc_id", "subroot", "root", F.sha2(M.siblings(F.col("path")), 256).alias("proof"),
        M.folded(F.col("digest"), F.col("path")).alias("folded"), M.folded(F.lit("0" * 64), F.col("path")).alias("other")).collect()
    assert {(r.source, r.doc_id): (r.subroot, r.root, r.proof) for r in got} == by_hand(rows)
    assert len(got) == len(rows)
    assert all(r.folded == r.root != r.other for r in got)


def test_nodes_cover_their_leaves(spark):
    leaves = spark.createDataFrame([("t", i, 800, str(i)) for i in range(800)], "tree string, place long, leaves long, digest string")
    nodes = M.nodes(leaves).where("level > 0").collect()
    assert [sum(n.level == k for n in nodes) for k in range(1, 9)] == [267, 89, 30, 10, 4, 2, 1, 0]
    for level in range(1, 8):
        row = sorted((n.lo, n.hi) for n in nodes if n.level == level)
        assert row[0][0] == 0 and row[-1][1] == 800 and all(a[1] == b[0] for a, b in zip(row, row[1:]))


def test_leaf_digests(spark):
    rows = spark.createDataFrame([(12, None, "é\n"), (None, "", None)], "a long, b string, c string")
    got = [r[0] for r in rows.select(M.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [digest("2:12-3:é\n"), digest("-0:-")]


def test_odd_rows(spark):
    schema = "source string, doc_id long, digest string, level int, root_name string"
    assert M.manifest(spark.createDataFrame([], schema), "source", "doc_id").collect() == []
    rows = [("a", None, digest("1"), 5, "x"), ("a", 1, digest("2"), 5, "x"), ("a", 1, digest("2"), 6, "y"), (None, None, digest("3"), 7, None)]
    got = M.manifest(spark.createDataFrame(rows, schema), "source", "doc_id").withColumn("folded", M.folded(F.col("digest"), F.col("path"))).collect()
    subroot = digest(digest("1"), digest("2"), digest("2"))
    assert {(r.subroot, r.root) for r in got if r.source} == {(subroot, digest(digest("3"), subroot))}
    assert len(got) == 4 and all(r.folded == r.root for r in got)
    assert sorted(r.level for r in got) == [5, 5, 6, 7]
