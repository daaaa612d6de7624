"""Readings on a common grid of event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carried_forward(readings: DataFrame, step_s: int = 60, max_age_s: int = 600) -> DataFrame:
    """(id, mark_s, temperature, age_s): each sensor's newest temperature at every
    multiple of ``step_s``, unless it is ``max_age_s`` old or older.

    Readings without a number are left out.  Only a sensor's newest reading of a
    step can stand at a mark, so the others go before readings are carried on.
    """
    known = readings.filter(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    first_mark = F.col("epoch_s") + F.pmod(-F.col("epoch_s"), F.lit(step_s))
    newest = F.max(F.struct("epoch_s", "seq", "temperature")).alias("_newest")
    steps = known.groupBy("id", first_mark.alias("_first")).agg(newest)
    last_mark = F.col("_newest.epoch_s") + max_age_s - 1
    marks = F.when(F.col("_first") <= last_mark, F.sequence("_first", last_mark, F.lit(step_s).cast("bigint")))
    carried = steps.select("id", F.explode(marks).alias("mark_s"), "_newest").groupBy("id", "mark_s").agg(F.max("_newest").alias("_newest"))
    return carried.select("id", "mark_s", F.col("_newest.temperature").alias("temperature"), (F.col("mark_s") - F.col("_newest.epoch_s")).alias("age_s"))
