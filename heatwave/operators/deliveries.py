"""At-least-once delivery: readings that may have arrived more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def possible_redeliveries(readings: DataFrame) -> DataFrame:
    """Every reading with ``repeats_seq``, the last earlier one of the same
    sensor with equal ``epoch_s`` and ``temperature``, or null.

    Such a pair is a redelivery or two readings that happen to agree; a sensor
    that sends several readings a second makes the latter common, so no row is
    folded away.  NaN equals NaN and null equals null.
    """
    same = Window.partitionBy("id", "epoch_s", "temperature").orderBy("seq")
    return readings.select("seq", "id", "epoch_s", "temperature", "arrival_s", F.lag("seq").over(same).alias("repeats_seq"))
