"""Running results per key over a stream, made by the batch operators.

Each micro-batch goes through the same operators as a whole table, so the rows of
a key are spread over many tasks however large its share is.  What later rows need
from earlier micro-batches is carried in a table with a few rows for each key: its
count, its highest or last readings, or its profile.  The table is written anew
with every micro-batch, below the checkpoint; versions before the last may be
deleted.

Micro-batches are taken to follow each other in ``seq`` order.  Rows and carried
table are written below the micro-batch's number, so one that is replayed
replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatwave.operators import running, words
from heatwave.operators.alerts import jump_alert
from heatwave.operators.windows import count_window_avg
from heatwave.streaming.jobs import batch_writer, last_written, newest_version, write_batch

#: From a micro-batch and the carried table (None at first) to the result's rows
#: and the next carried table.
Step = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]

READING = ["seq", "id", "epoch_s", "temperature", "arrival_s"]


def _counted(rows: DataFrame, counts: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Running counts moved on by those of earlier micro-batches."""
    if before is None:
        return rows, counts
    key = counts.columns[0]
    earlier = before.select(F.col(key).alias("_key"), F.col("count").alias("_earlier"))
    moved = rows.join(earlier, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn(
        "running_count", F.col("running_count") + F.coalesce("_earlier", F.lit(0)))
    return moved.select(rows.columns), before.union(counts).groupBy(key).agg(F.sum("count").alias("count"))


def count_readings(batch: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    return _counted(running.running_count_by_key(batch), batch.groupBy("id").count(), before)


def count_words(batch: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    return _counted(words.running_word_count(batch), words.word_count(batch), before)


def continued(operator: Callable[[DataFrame], DataFrame], kept: Callable[[DataFrame], DataFrame]) -> Step:
    """Run ``operator`` over a micro-batch and the earlier readings that it needs,
    which ``kept`` picks."""

    def step(batch: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        readings = running.with_temperature(batch).select(*READING)
        if before is None:
            return operator(readings), kept(readings)
        readings = readings.unionByName(before)
        rows = operator(readings)
        return rows.join(before.select("seq"), "seq", "left_anti").select(rows.columns), kept(readings)

    return step


def _last(readings: DataFrame) -> DataFrame:
    """Each sensor's last reading."""
    return readings.groupBy("id").agg(F.max_by(F.struct(*READING), "seq").alias("_row")).select("_row.*")


def _highest(readings: DataFrame) -> DataFrame:
    """Each sensor's hottest reading, of equal ones the first."""
    order = F.struct("temperature", -F.col("seq"))
    return readings.groupBy("id").agg(F.max_by(F.struct(*READING), order).alias("_row")).select("_row.*")


def _for_windows(size: int, slide: int) -> Callable[[DataFrame], DataFrame]:
    """Each sensor's last readings: enough to fill a window, and as many more as keep
    the count in step with ``slide``."""

    def kept(readings: DataFrame) -> DataFrame:
        counts = readings.groupBy("id").agg(F.count("*").alias("_n"))
        tail = running.last_readings(readings, size + slide - 2).join(counts, "id")
        return tail.filter(F.col("_rank") < size + F.pmod(F.col("_n") - (size - 1), F.lit(slide))).select(*READING)

    return kept


def profiles(batch: DataFrame, before: DataFrame | None, last_n: int = 10) -> tuple[DataFrame, DataFrame]:
    """The profiles that a micro-batch changes, and those of all sensors."""
    now = running.keyed_profile(batch, last_n)
    if before is None:
        return now, now
    old = before.select(*(F.col(c).alias(f"_{c}") for c in before.columns))
    temps = F.concat(F.coalesce("_last_temps", F.array().cast("array<double>")), "last_temps")
    changed = now.join(old, F.col("id").eqNullSafe(F.col("_id")), "left").select(
        "id", (F.col("readings") + F.coalesce("_readings", F.lit(0))).alias("readings"),
        F.slice(temps, F.greatest(F.size(temps) - last_n, F.lit(0)) + 1, last_n).alias("last_temps"),
        F.greatest("max_temperature", "_max_temperature").alias("max_temperature"))
    ids = now.select(F.col("id").alias("_id"))
    return changed, changed.union(before.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_anti"))


def jumps(threshold: float = 10.0) -> Step:
    """Readings at least ``threshold`` from the sensor's previous one."""
    return continued(lambda r: jump_alert(r, threshold=threshold), _last)


def window_averages(size: int = 10, slide: int = 2) -> Step:
    """The mean of a sensor's last ``size`` readings on every ``slide``-th one."""
    return continued(lambda r: count_window_avg(r, size, slide), _for_windows(size, slide))


highest_readings = continued(running.running_max_by, _highest)
highest_temperatures = continued(running.running_reduce_max, _highest)


def running_job(stream: DataFrame, step: Step, output: str, checkpoint: str) -> StreamingQuery:
    """Write the rows that ``step`` makes of each micro-batch below ``output``;
    ``rows_so_far`` and ``last_rows`` read them."""
    spark = stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        rows, carried = step(batch, newest_version(spark, f"{checkpoint}/carried", batch_id))
        write_batch(rows, output, batch_id)
        carried.write.mode("overwrite").parquet(f"{checkpoint}/carried/version={batch_id}")

    return batch_writer(run, stream, f"{checkpoint}/progress")


def rows_so_far(spark: SparkSession, output: str) -> DataFrame:
    """All rows that a job has written."""
    return spark.read.parquet(output).drop("batch")


def last_rows(spark: SparkSession, output: str, key: str = "id") -> DataFrame:
    """The last row that a job has written for each key."""
    return last_written(spark.read.parquet(output), key)
