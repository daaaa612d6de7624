"""Per-line transformations of landed text lines: length, fields, prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.functions.text import split_dropping_trailing, starts_with, utf16_length

LINE_KEY = ("path", "line_no")


def line_lengths(lines: DataFrame, value: str = "value") -> DataFrame:
    """(path, line_no, length): UTF-16 code units, as a JVM text job counts."""
    return lines.select(*LINE_KEY, utf16_length(value).alias("length"))


def line_fields(lines: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """(path, line_no, pos, field): one row per field after splitting at
    ``sep`` and dropping empty fields at the end; fields are not trimmed."""
    return lines.select(
        *LINE_KEY, F.posexplode(split_dropping_trailing(value, sep)).alias("pos", "field")
    ).withColumn("pos", F.col("pos").cast("int"))


def prefix_filter_lines(lines: DataFrame, prefix: str = "sensor_1", value: str = "value") -> DataFrame:
    """(path, line_no, value) of lines starting with exactly ``prefix``."""
    return lines.filter(starts_with(value, prefix)).select(*LINE_KEY, value)
