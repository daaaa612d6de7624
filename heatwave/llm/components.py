"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.session import checkpointed


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, beside each of its edges."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return edges.join(least, "a")


def _both(edges: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """An edge (``a``, ``b``) for each pair of columns in ``ends``, from one pass over the rows."""
    return edges.select(F.inline(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ends))))


def components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node
    of ``edges`` (``a``, ``b``) but those that are the smallest themselves.

    Large-star and small-star rounds hang nodes under ever smaller ones until
    nothing changes; each round shuffles edges only, and a node with very many
    neighbours is pre-aggregated.  Raises an error if edges still change after
    ``max_rounds``.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for _ in range(max_rounds):
        larger = _nearest(_both(edges, ("a", "b"), ("b", "a"))).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(_both(_nearest(larger), ("b", "m"), ("a", "m")).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
    raise RuntimeError(f"components are not complete after {max_rounds} rounds; allow more")
