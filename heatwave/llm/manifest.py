"""Merkle manifests of datasets: one digest that stands for every row.

Rows are the leaves of a tree for each source, and the sources' roots are the
leaves of a last tree.  Every node carries the interval of leaf places that it
covers.  Containment in such intervals tells a leaf's ancestors, and what a
parent covers beside a node are the node's siblings.  With these, anybody can
work out the root from a single row and so show that the row is unchanged.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwave.llm.prefix import with_earlier
from heatwave.session import stored

ARITY = 3
# A task handles this many levels at a time: 729 leaves and what stands above them.
_LEVELS = 6
_BLOCK = ARITY**_LEVELS

_NODES = "tree string, level int, lo bigint, hi bigint, digest string, leaves bigint"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row: ``-`` for null, else the length of the value's UTF-8
    text, a colon and the text, so that no two rows read alike."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text)), 256)


def _digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climbed(nodes: pa.Table) -> pa.Table:
    """The nodes above a block of nodes of one level, up to six levels or to
    the root of the tree."""
    tree, leaves, level = (nodes.column(c)[0].as_py() for c in ("tree", "leaves", "level"))
    row = sorted(zip(*(nodes.column(c).to_pylist() for c in ("lo", "hi", "digest"))))
    above = []
    for up in range(level + 1, level + 1 + _LEVELS):
        if ARITY ** (up - 1) >= leaves:
            break
        row = [(run[0][0], run[-1][1], _digest([n[2] for n in run])) for run in batched(row, ARITY)]
        above += [(tree, up, *node, leaves) for node in row]
    return pa.Table.from_pylist([dict(zip(("tree", "level", "lo", "hi", "digest", "leaves"), n)) for n in above], pa.schema([
        ("tree", pa.string()), ("level", pa.int32()), ("lo", pa.int64()), ("hi", pa.int64()), ("digest", pa.string()), ("leaves", pa.int64())]))


def nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree``, ``place`` from 0,
    ``leaves`` of the tree, ``digest``): ``level`` (0 for leaves), the places
    ``lo`` to ``hi`` that a node covers, the last left out, and its digest."""
    found = row = leaves.select("tree", F.lit(0).alias("level"), F.col("place").alias("lo"), (F.col("place") + 1).alias("hi"),
                                "digest", "leaves")
    widest, level = leaves.agg(F.max("leaves")).first()[0] or 0, 0
    while ARITY**level < widest:
        block = F.floor(F.col("lo") / F.lit(ARITY ** (level + _LEVELS)))
        above = stored(row.groupBy("tree", block.alias("block")).applyInArrow(_climbed, _NODES), "manifest")
        found, level = found.union(above), level + _LEVELS
        row = above.where(F.col("level") == level)
    return found


def _with_paths(leaves: pa.Table, inner: pa.Table) -> pa.Table:
    """The paths from a block's leaves to the root, from the nodes that stand
    within the block and beside its ancestors."""
    rows = defaultdict(list)
    for level, *node in zip(*(inner.column(c).to_pylist() for c in ("level", "lo", "hi", "digest"))):
        rows[level].append(node)
    paths: dict[tuple[int, int], list[str]] = {}
    for level in sorted(rows, reverse=True):
        width = ARITY ** (level + 1)
        for parent, run in groupby(sorted(rows[level]), lambda node: node[0] // width):
            run, above = list(run), paths.get((level + 1, parent * width), [])
            for lo, hi, _ in run:
                left, right = "".join(d for _, end, d in run if end <= lo), "".join(d for start, _, d in run if start >= hi)
                paths[level, lo] = [f"{left}*{right}", *above]
    places = leaves.column("place").to_pylist()
    return leaves.append_column("path", pa.array([paths.get((0, p), []) for p in places], pa.list_(pa.string())))


def with_paths(leaves: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """``leaves`` with ``path``: for each level up to the root of the tree, the
    digests of a node's siblings in their order, with ``*`` in its own place.

    Leaves meet the nodes of their block of 729 places.  Higher up, a block
    meets the nodes that its ancestors' parents contain, level by level.
    """
    parent = F.floor(F.col("lo") / F.pow(F.lit(ARITY), F.col("level") + 1)).cast("bigint")
    below_root = tree_nodes.where(F.col("hi") - F.col("lo") < F.col("leaves")).withColumn("parent", parent)
    columns = [F.col(c).alias(c) for c in ("tree", "block", "level", "lo", "hi", "digest")]
    block = F.floor(F.col("lo") / _BLOCK).alias("block")
    within = below_root.where(F.col("level") < _LEVELS).withColumn("block", block).select(*columns)
    tops = below_root.where(F.col("level") == _LEVELS).select("tree", block, F.col("lo").alias("first"), "leaves")
    height = F.ceil(F.log(F.col("leaves").cast("double")) / F.log(F.lit(float(ARITY)))).cast("int")
    around = tops.withColumn("level", F.explode(F.sequence(F.lit(_LEVELS), height))).withColumn(
        "parent", F.floor(F.col("first") / F.pow(F.lit(ARITY), F.col("level") + 1)).cast("bigint"))
    around = around.drop("leaves").join(below_root, ["tree", "level", "parent"]).select(*columns)
    placed = leaves.withColumn("block", F.floor(F.col("place") / _BLOCK))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema.fields) + ", path array<string>"
    return placed.groupBy("tree", "block").cogroup(within.union(around).groupBy("tree", "block")).applyInArrow(
        _with_paths, schema).drop("block")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256))


def siblings(path: Column) -> Column:
    """The digests of a path end to end."""
    return F.replace(F.array_join(path, ""), F.lit("*"), F.lit(""))


def manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Each row with ``subroot``, ``root`` and ``path``, the siblings from its
    leaf to ``root``.

    ``rows`` has a ``digest`` (see ``leaf_digest``).  Rows of a ``group`` (null is
    one too) form a tree, in ``order``, null first; rows that are equal in it are
    ordered by their digests.  Three neighbours at a time make a node, until one
    is left.  The groups' roots, null first, then by their bytes, make the last
    tree.  Of other columns any may be there, but for ``tree``, ``place``,
    ``leaves``, ``block`` and names that begin with ``_``.  An empty table gives
    no rows.
    """
    trees = stored(rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), group), F.lit(""))), "leaves")
    leaves = _placed(trees, "tree", [order, "digest"])
    leaf_nodes = nodes(leaves)
    subroots = leaf_nodes.where((F.col("lo") == 0) & (F.col("hi") == F.col("leaves"))).select(
        F.col("tree").alias("of"), F.col("digest"), F.lit("").alias("tree"))
    tops = _placed(subroots, "tree", ["of"])
    top_nodes = nodes(tops)
    root = top_nodes.where((F.col("lo") == 0) & (F.col("hi") == F.col("leaves"))).select(F.col("digest").alias("root"))
    above = with_paths(tops, top_nodes).crossJoin(F.broadcast(root)).select(
        F.col("of").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("_above"), "root")
    return with_paths(leaves, leaf_nodes).join(above, "tree").withColumn("path", F.concat("path", "_above")).select(
        *rows.columns, "subroot", "root", "path")


def _placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in the tree and the number of its leaves."""
    return stored(with_earlier(rows, tree, order, place=F.lit(1)).withColumnRenamed("place_total", "leaves"), "places")
