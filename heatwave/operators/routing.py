"""Routing readings into labelled outputs and merging streams.

Split streams become a label column plus one filter per selected label;
side outputs become a tag column and a dict of filtered frames.  All of it
is projection and filtering, evaluated in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwave.operators.common import strictly_greater

HIGH_THRESHOLD = 30.0


def is_high(temperature: Column | str = "temperature", threshold: float = HIGH_THRESHOLD) -> Column:
    """True above ``threshold``; exactly the threshold and NaN are not high."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return strictly_greater(t, F.lit(threshold))


def split_high_low(
    readings: DataFrame,
    selected: Sequence[str] = ("high", "low"),
    threshold: float = HIGH_THRESHOLD,
    labels: tuple[str, str] = ("high", "low"),
) -> DataFrame:
    """Label each reading ``high`` or ``low`` and keep the selected labels:
    (seq, id, epoch_s, temperature, label)."""
    high, low = labels
    label = F.when(is_high("temperature", threshold), F.lit(high)).otherwise(F.lit(low))
    out = readings.filter(F.col("temperature").isNotNull()).select(
        "seq", "id", "epoch_s", "temperature", label.alias("label")
    )
    return out.filter(F.col("label").isin(list(selected)))


def side_outputs(
    readings: DataFrame,
    threshold: float = HIGH_THRESHOLD,
    main: str = "main",
    side: str = "lowTemp",
) -> DataFrame:
    """Tag each reading with the output it goes to: ``main`` above the
    threshold, else the side output: (seq, id, temperature, output)."""
    tag = F.when(is_high("temperature", threshold), F.lit(main)).otherwise(F.lit(side))
    return readings.filter(F.col("temperature").isNotNull()).select(
        "seq", "id", "temperature", tag.alias("output")
    )


def outputs_by_tag(tagged: DataFrame, tags: Iterable[str], column: str = "output") -> dict[str, DataFrame]:
    """One frame per tag, each a filter of ``tagged`` -- deliver them to
    separate sinks (persist ``tagged`` first if it is expensive)."""
    return {t: tagged.filter(F.col(column) == t).drop(column) for t in tags}


def connect_warnings(
    readings: DataFrame,
    threshold: float = HIGH_THRESHOLD,
    high_message: str = "high temp warning",
    low_message: str = "low temp warning",
) -> DataFrame:
    """Two differently shaped sides merged into one stream: high readings
    give (id, temperature, message), low ones (id, message) with a null
    temperature.  Rows are never matched with each other."""
    high = is_high("temperature", threshold)
    return readings.filter(F.col("temperature").isNotNull()).select(
        "seq", "id", F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, F.lit(high_message)).otherwise(F.lit(low_message)).alias("message"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)
