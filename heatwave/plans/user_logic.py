"""Jobs that run functions written by the user; each takes the function as a
parameter and has one as an example."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwave.operators import udfs
from heatwave.sources.tables import sensor_readings, text_lines


def _measured(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a number as temperature."""
    return sensor_readings(spark, root).filter(F.col("temperature").isNotNull() & ~F.isnan("temperature"))


def smoothed(so_far: float, temperature: float) -> float:
    """Exponential smoothing: a fifth of each new temperature."""
    return 0.8 * so_far + 0.2 * temperature


def user_fold_smoothed_temperature(spark: SparkSession, root: str, fold: Callable[[float, float], float] = smoothed) -> DataFrame:
    """A running fold over each sensor's temperatures, in order of arrival."""
    return udfs.ordered_fold(_measured(spark, root), ["id"], "seq", "temperature", fold, "smoothed double")


def _joined(a: tuple, b: tuple) -> tuple:
    """Count, mean and sum of squared distances from the mean of two sets.
    Distances are taken from means, so large values with a small spread lose
    nothing."""
    n = a[0] + b[0]
    if not n:
        return a
    apart = b[1] - a[1]
    return n, a[1] + apart * b[0] / n, a[2] + b[2] + apart * apart * a[0] * b[0] / n


def _spread_of(rows: pd.DataFrame) -> tuple:
    t = rows["temperature"].to_numpy()
    mean = float(t.mean())
    return len(t), mean, float(np.square(t - mean).sum())


SPREAD = udfs.Aggregate(
    create=lambda: (0, 0.0, 0.0),
    add=lambda acc, rows: _joined(acc, _spread_of(rows)),
    merge=_joined,
    result=lambda acc: (acc[0], acc[1], math.sqrt(acc[2] / acc[0])),
)


def user_aggregate_temperature_spread(spark: SparkSession, root: str, aggregate: udfs.Aggregate = SPREAD) -> DataFrame:
    """An aggregate of each sensor's temperatures: count, mean and deviation."""
    readings = _measured(spark, root).select("id", "temperature")
    return udfs.aggregate_with(readings, ["id"], aggregate, "readings bigint, mean double, deviation double")


def median(key: tuple, start_s: int, end_s: int, rows: dict[str, np.ndarray]) -> float:
    """The middle temperature, or the mean of the two middle ones."""
    t = sorted(rows["temperature"].tolist())
    return (t[(len(t) - 1) // 2] + t[len(t) // 2]) / 2


def user_window_median_temperature(spark: SparkSession, root: str, fn: Callable = median, size_s: int = 15) -> DataFrame:
    """A function of all temperatures of a sensor in a window of arrival time."""
    readings = _measured(spark, root).select("id", "arrival_s", "temperature")
    found = udfs.window_values(readings, ["id"], "arrival_s", size_s, fn, "median double")
    return found.select("id", (F.col("window_end_s") * 1000).alias("window_end_ms"), "median")


def composed(word: str) -> str:
    """Unicode normalization form C."""
    return unicodedata.normalize("NFC", word)


def neighbours(words: list[str]) -> Iterator[tuple[str, str]]:
    """Each word with the one after it."""
    return zip(words, words[1:])


def user_table_word_pairs(spark: SparkSession, root: str, value: Callable[[str], str] = composed,
                          rows: Callable[[list[str]], Iterator[tuple[str, str]]] = neighbours) -> DataFrame:
    """How often two words stand next to each other in note lines: ``value``
    gives one value for a word, ``rows`` any number of pairs for a line."""
    return udfs.pair_counts(text_lines(spark, root), "value", "[^ \t\u00a0]+", value, rows)
