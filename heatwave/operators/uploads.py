"""Files that were uploaded more than once over an unreliable link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RETRY = ".retry.csv"


def is_retry(path: Column) -> Column:
    return path.endswith(RETRY)


def first_name(path: Column) -> Column:
    """The name a file was first sent under: ``x.retry.retry.csv`` is a later
    upload of ``x.csv``."""
    return F.regexp_replace(path, r"(\.retry)+\.csv\z", ".csv")


def uploads_made(path: Column) -> Column:
    """How many times ``.retry`` stands directly before the final ``.csv``."""
    return ((F.length(path) - F.length(first_name(path))) / len(".retry")).cast("int")


def _contents(lines: DataFrame) -> DataFrame:
    """One row per file: its landing time, number of lines, and a fingerprint of
    its line numbers and values.

    The fingerprint is a pair of sums of 64-bit hashes, so tasks add up their
    part of a file and no file has to be put together.
    """
    sums = [F.sum(F.xxhash64(F.lit(seed), "line_no", "value").cast("decimal(20,0)")) for seed in (1, 2)]
    return lines.groupBy("path").agg(F.min("landed").alias("landed"), F.count(F.lit(1)).alias("lines"), F.array(*sums).alias("content"))


def retry_copies(lines: DataFrame) -> DataFrame:
    """(path, original_path, lines) for each file uploaded again.

    ``lines`` are distinct landed lines.  The original is the ordinary file with
    the same line numbers and values: that of the same first name if it has them,
    else the one landed first, then that with the smallest path; null if there is
    none.  Equal files are found through one fingerprint, so any number of them
    meet in one row, and the chosen pair is compared line by line.
    """
    files = _contents(lines)
    retries = files.filter(is_retry(F.col("path"))).select("path", "lines", "content", first_name(F.col("path")).alias("named"))
    ordinary = files.filter(~is_retry(F.col("path")))
    earliest = ordinary.groupBy("lines", "content").agg(F.min(F.struct("landed", "path"))["path"].alias("earliest"))
    same_name = ordinary.select(F.col("path").alias("named"), "lines", "content", F.lit(True).alias("same"))
    pairs = retries.join(earliest, ["lines", "content"], "left").join(same_name, ["named", "lines", "content"], "left").select(
        "path", "lines", F.when(F.col("same"), F.col("named")).otherwise(F.col("earliest")).alias("original_path"))
    original = lines.select(F.col("path").alias("original_path"), "line_no", F.col("value").alias("_original"))
    equal = lines.join(pairs, "path").join(original, ["original_path", "line_no"]).filter(F.col("value") == F.col("_original"))
    confirmed = equal.groupBy("path").agg(F.count(F.lit(1)).alias("_equal"))
    return pairs.join(confirmed, "path", "left").select(
        "path", F.when(F.col("_equal") == F.col("lines"), F.col("original_path")).alias("original_path"), "lines")


def latest_uploads(lines: DataFrame) -> DataFrame:
    """The lines of each file's latest upload, with ``file``, its first name.

    Which upload counts is found from one row per path, so the lines are only
    joined with the list of paths that count.
    """
    paths = lines.select("path").distinct().select("path", first_name(F.col("path")).alias("file"))
    latest = paths.groupBy("file").agg(F.max_by("path", uploads_made(F.col("path"))).alias("path"))
    return lines.join(latest, "path")
