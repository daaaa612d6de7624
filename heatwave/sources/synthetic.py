"""Stand-in sensor traffic for trials without real temperatures."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwave.operators.ordered import DEFAULT_MAX_CHUNKS, DEFAULT_ROWS_PER_CHUNK, carry, split_hot_keys

START_MEAN, START_DEVIATION = 60.0, 20.0
# Steps are kept as whole billionths, so that their sums do not depend on order.
_UNIT = 1_000_000_000


def normal(seed: int, *address: str | Column) -> Column:
    """A standard normal number that belongs to ``address``: the same seed and
    address give the same number wherever and whenever it is worked out."""

    def uniform(k: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(k), *address), 11)
        return (bits + 0.5) / float(1 << 53)

    return F.sqrt(-2 * F.log(uniform(0))) * F.cos(2 * math.pi * uniform(1))


def random_walk(readings: DataFrame, seed: int = 0, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                max_chunks: int = DEFAULT_MAX_CHUNKS) -> DataFrame:
    """(seq, id, epoch_s, temperature) for the sensors and times of ``readings``:
    each sensor starts near 60 degrees and takes a normal step at every reading."""
    chunked = split_hot_keys(readings.select("seq", "id", "epoch_s"), ["id"], "seq", rows_per_chunk, max_chunks)
    step = F.round(normal(seed, "id", "seq") * _UNIT).cast("bigint")
    rows = carry(chunked, {"_before": (F.sum(step), "sum")})
    walked = F.coalesce(F.col("_before"), F.lit(0)) + F.sum(step).over(chunked.running())
    start = START_MEAN + START_DEVIATION * normal(seed, "id")
    return rows.select("seq", "id", "epoch_s", (start + walked / _UNIT).alias("temperature"))
