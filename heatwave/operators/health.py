"""Which sensors are faulty, late or dead."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.operators import alerts, windows
from heatwave.operators.ordered import carry, split_hot_keys

COUNTS = ["readings", "without_value", "jump_alerts", "rising_alerts", "too_late"]


def _silences(readings: DataFrame) -> DataFrame:
    """Readings, missing values, the longest time between two readings and the
    last arrival of each sensor."""
    chunked = split_hot_keys(readings.select("seq", "id", "temperature", "arrival_s"), ["id"], "seq")
    rows = carry(chunked, {"_last": (F.max_by("arrival_s", "seq"), "max")})
    before = F.coalesce(F.lag("arrival_s").over(chunked.window()), F.col("_last"))
    missing = F.col("temperature").isNull() | F.isnan("temperature")
    return rows.withColumn("_silence", F.col("arrival_s") - before).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(missing).alias("without_value"),
        F.coalesce(F.max("_silence"), F.lit(0)).alias("longest_silence_s"), F.max("arrival_s").alias("last_arrival_s"))


def report(readings: DataFrame, known: DataFrame) -> DataFrame:
    """One row for each ``id`` in ``readings`` or ``known``.  All parts are counted per
    sensor before they are joined, so the join is as small as the list of sensors."""
    events = {"jump_alerts": alerts.jump_alert(readings), "rising_alerts": alerts.rising_alert(readings), "too_late": windows.late_side_output(readings)}
    parts = [_silences(readings), *(rows.groupBy("id").agg(F.count(F.lit(1)).alias(name)) for name, rows in events.items())]
    joined = reduce(lambda a, b: a.join(b, "id", "full_outer"), parts, known.select("id").distinct())
    return joined.select("id", *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS), "longest_silence_s", "last_arrival_s")
