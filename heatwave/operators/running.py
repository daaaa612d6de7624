"""Running aggregates over arrival order: one output row per input row.

Each function takes the canonical reading columns (``seq``, ``id``,
``epoch_s``, ``temperature``) and splits hot keys into ordered chunks (see
``ordered``) so a sensor with a large share of the readings is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwave.operators.ordered import (
    CHUNK,
    DEFAULT_MAX_CHUNKS,
    DEFAULT_ROWS_PER_CHUNK,
    carry,
    split_hot_keys,
)


def with_temperature(readings: DataFrame) -> DataFrame:
    """Readings whose temperature is known (NaN is a value and stays)."""
    return readings.filter(F.col("temperature").isNotNull())


def running_count_by_key(
    readings: DataFrame,
    key: str = "id",
    order: str = "seq",
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> DataFrame:
    """Number each key's rows 1, 2, 3 in ``order``: (seq, id, running_count)."""
    ch = split_hot_keys(readings, [key], order, rows_per_chunk, max_chunks)
    df = carry(ch, {"_before": (F.count(F.lit(1)), "sum")})
    n = F.coalesce(F.col("_before"), F.lit(0)) + F.row_number().over(ch.window())
    return df.select(order, key, n.cast("bigint").alias("running_count"))


def running_count_global(
    readings: DataFrame,
    order: str = "seq",
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> DataFrame:
    """Number all rows 1, 2, 3 in ``order`` across every key.

    The rows are cut into ranges of ``order``; each range is numbered in its
    own task and offset by the row count of all earlier ranges.
    """
    ch = split_hot_keys(readings, [], order, rows_per_chunk, max_chunks)
    df = carry(ch, {"_before": (F.count(F.lit(1)), "sum")})
    n = F.coalesce(F.col("_before"), F.lit(0)) + F.row_number().over(ch.window())
    return df.select(order, n.cast("bigint").alias("running_count"))


def running_max_by(
    readings: DataFrame,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> DataFrame:
    """After every reading, the whole reading with the highest temperature
    of its sensor so far.

    Only a strictly higher reading replaces the held one, so the earliest of
    equal highs stays; NaN counts as higher than every number (Spark's
    ordering of doubles).  Ordering ``(temperature, -seq)`` makes the maximum
    unique, so a struct maximum is exactly that rule.
    """
    r = with_temperature(readings)
    best = F.struct(
        F.col("temperature").alias("t"), (-F.col("seq")).alias("ns"),
        F.col("seq").alias("s"), F.col("epoch_s").alias("e"),
    )
    ch = split_hot_keys(r.withColumn("_best", best), ["id"], "seq", rows_per_chunk, max_chunks)
    df = carry(ch, {"_held": (F.max("_best"), "max")})
    held = F.greatest(F.col("_held"), F.max("_best").over(ch.running()))
    return df.select(
        "seq", "id",
        held.getField("s").alias("max_seq"),
        held.getField("e").alias("max_epoch_s"),
        held.getField("t").alias("max_temperature"),
    )


def running_reduce_max(
    readings: DataFrame,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> DataFrame:
    """Per sensor, the highest temperature so far stamped with the arriving
    reading's own time: (seq, id, epoch_s, max_temperature).  Once NaN is
    seen it stays the maximum."""
    r = with_temperature(readings)
    ch = split_hot_keys(r, ["id"], "seq", rows_per_chunk, max_chunks)
    df = carry(ch, {"_held": (F.max("temperature"), "max")})
    held = F.greatest(F.col("_held"), F.max("temperature").over(ch.running()))
    return df.select("seq", "id", "epoch_s", held.alias("max_temperature"))


def latest_per_key(readings: DataFrame) -> DataFrame:
    """The last-arrived reading of each sensor: (id, seq, epoch_s,
    temperature).  Arrival decides, not event time.

    Grouped maxima by ``seq``: partial aggregation keeps one row per sensor
    and task before the shuffle, so hot sensors cost nothing extra.
    """
    r = with_temperature(readings)
    # seq is unique, so max_by has no ties; its buffers are primitive, which
    # keeps the aggregation hash-based.
    return r.groupBy("id").agg(
        F.max("seq").alias("seq"),
        F.max_by("epoch_s", "seq").alias("epoch_s"),
        F.max_by("temperature", "seq").alias("temperature"),
    )


def last_readings(
    readings: DataFrame,
    n: int,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> DataFrame:
    """Each sensor's last ``n`` readings, with their ``_rank`` from the last.

    Each chunk of a sensor keeps its own last ``n`` rows; only those few rows
    per chunk are gathered per sensor, never the whole sensor.
    """
    ch = split_hot_keys(readings, ["id"], "seq", rows_per_chunk, max_chunks)
    tail = ch.spread(ch.df).withColumn("_rd", F.row_number().over(ch.window(F.col("seq").desc()))).filter(F.col("_rd") <= n)
    w = Window.partitionBy("id").orderBy(F.col("seq").desc())
    return tail.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).select(*readings.columns, "_rank")


def keyed_profile(
    readings: DataFrame,
    last_n: int = 10,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> DataFrame:
    """Per sensor: reading count, the last ``last_n`` temperatures oldest
    first, and the highest temperature (NaN highest).

    Counts and maxima are partial aggregates.
    """
    r = with_temperature(readings)
    totals = r.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("max_temperature")
    )
    lasts = last_readings(r, last_n, rows_per_chunk, max_chunks).groupBy("id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("seq", "temperature"))), lambda s: s.getField("temperature")
        ).alias("last_temps")
    )
    return totals.join(lasts, "id").select("id", "readings", "last_temps", "max_temperature")


__all__ = [
    "CHUNK",
    "keyed_profile",
    "last_readings",
    "latest_per_key",
    "running_count_by_key",
    "running_count_global",
    "running_max_by",
    "running_reduce_max",
    "with_temperature",
]
