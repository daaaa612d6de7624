"""Mixing sources by weight: how often each document goes into a corpus.

Every source gets a share of the words by its weight, up to a limit on how
often its documents may repeat.  Systematic sampling then turns the expected
copies of a document into whole ones: the expected copies of a source's
documents are laid end to end, moved by one random offset, and a document is
taken once for each whole number that its stretch crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwave.llm.prefix import with_earlier
from heatwave.session import stored

# Expected copies are counted in whole parts, so that sums are exact, and
# stretched by whole steps of a 64th.
_PARTS, _UNIT = 1 << 20, 64
_BITS = 26
_TRIES = 96


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form
    feed and carriage return; 0 for null."""
    marks = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), " \t\n\v\f\r", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for every source of the rows.

    Sources in the order of their code points, null last, have the ``weights``
    in turn.  They share the sum of all sizes by weight.  A target stops at
    ``most`` times the source's size, and the others share the rest by weight.

    Sources are filled in the order in which they reach their limit.  The level
    at which the words run out is the highest that is left for each unit of
    weight after the sources before it took all they may.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_all", F.lit(0))
    ranked = with_earlier(sources, "_all", [F.isnull("source"), "source"], place=F.lit(1))
    weight = F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights))
    ranked = ranked.withColumns({"weight": weight, "limit": F.col("source_size") * most})
    filled = with_earlier(ranked.withColumn("_level", F.col("limit") / F.col("weight")), "_all", ["_level", "place"],
                          full=F.col("limit"), heavy=F.col("weight"), size=F.col("source_size"))
    left = (F.col("size_total") - F.col("full")) / (F.col("heavy_total") - F.col("heavy"))
    level = filled.agg(F.max(left).alias("level"))
    return filled.crossJoin(F.broadcast(level)).select(
        "source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def sampled(rows: DataFrame, group: str, order: list[str | Column], expected: Column, size: str, most: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``copies``, the times that each is taken by systematic
    sampling within its group; none is taken more than ``most`` times.

    In a small group a few large rows can move the total by their size.  So the
    line of expected copies is also tried up to a tenth longer or shorter, with
    other random offsets, and each group keeps the try whose ``size`` comes
    nearest to what is expected.  A group's expected copies may add up to 100
    thousand million.
    """
    laid = with_earlier(rows.withColumn("_parts", F.floor(expected * _PARTS)), group, order, _start=F.col("_parts"))

    def copies(stretch: Column, offset: Column) -> Column:
        ends = [F.shiftright(place * stretch + offset, _BITS) for place in (F.col("_start") + F.col("_parts"), F.col("_start"))]
        return ends[0] - ends[1]

    tries = [(F.lit(_UNIT + k % 13 - 6), F.pmod(F.xxhash64(F.lit(seed), F.lit(k)), F.lit(1 << _BITS))) for k in range(_TRIES)]
    goal = F.sum(F.col(size) * F.col("_parts") / _PARTS)
    totals = laid.groupBy(group).agg(F.max("_parts").alias("most"), goal.alias("goal"),
                                     F.array(*(F.sum(F.col(size) * copies(*t)) for t in tries)).alias("taken"))
    offered = F.array(*(F.struct(stretch.alias("stretch"), offset.alias("offset")) for stretch, offset in tries))
    missed = F.transform(F.arrays_zip("taken", offered.alias("try")), lambda x: F.struct(
        (F.col("most") * x["try"]["stretch"] > most << _BITS).alias("over"), F.abs(x["taken"] - F.col("goal")).alias("by"), x["try"].alias("try")))
    chosen = totals.select(group, F.array_min(missed)["try"].alias("_try"))
    return laid.join(chosen, group).withColumn("copies", copies(F.col("_try.stretch"), F.col("_try.offset"))).select(*rows.columns, "copies")


def mixed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with ``source_size``, ``target`` and ``copies``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (see ``word_count``) and any
    other columns, but none that the result adds or that begins with ``_``.
    Rows without words are taken like others and add nothing.  A source without
    words has the target 0 and no copies.  Rows with equal source, size and
    ``doc_id`` stand next to each other and may swap their copies; everything else
    is the same on every run with the same ``seed``.  An empty table gives no
    rows.
    """
    docs = stored(docs, "sizes")
    aims = targets(docs, weights, most).withColumnRenamed("source", "_source")
    rated = docs.join(aims, docs["source"].eqNullSafe(F.col("_source"))).withColumn(
        "_group", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return sampled(rated, "_group", [F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size"], rate, "size", most, seed).drop("_source", "_group")


def repeated(mix: DataFrame) -> DataFrame:
    """The mix itself: each row as often as ``copies`` says, with its number
    in ``copy``."""
    return mix.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
