"""From a live topic to window reports, exact however the records come in.

A record arrives at the largest timestamp of its partition so far.  Which
readings are late depends on the order of arrival across partitions, but a
micro-batch may hold much of one partition and little of another.  Readings are
therefore decided only once every partition has got past their arrival; until
then they wait below the state folder.  ``window_minima`` and ``late_readings`` count
waiting readings too, as if nothing earlier were still to come.

A partition that sends nothing keeps readings waiting.  Each micro-batch writes
below its own number, so a replayed one replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatwave.functions.text import utf8_text
from heatwave.operators.ordered import carry, split_hot_keys
from heatwave.operators.parse import reading_fields
from heatwave.session import folder_exists
from heatwave.streaming.jobs import batch_writer, newest_version, write_batch

WINDOW_S, DELAY_S, LATENESS_S = 5, 2, 60
ORDER = ["arrival", "partition", "offset"]


def with_arrival(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Records with their ``arrival``; ``marks`` has how far each partition had come."""
    chunked = split_hot_keys(records, ["partition"], "offset")
    rows = carry(chunked, {"_before": (F.max("timestamp"), "max")}).join(
        F.broadcast(marks.select("partition", F.col("arrival").alias("_mark"))), "partition", "left")
    return rows.withColumn("arrival", F.greatest("_before", "_mark", F.max("timestamp").over(chunked.running())))


def _decided(readings: DataFrame, newest_epoch_s: int | None) -> DataFrame:
    """Readings with ``window_end_s`` and ``late``: whether the watermark, two
    seconds behind the newest event that arrived earlier, had passed the window
    by a minute.  Seconds of arrival are worked on side by side, each starting
    from the newest event before it."""
    second = F.unix_seconds("arrival").alias("_second")
    earlier = Window.orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = readings.groupBy(second).agg(F.max("epoch_s").alias("_newest")).select(
        "_second", F.max("_newest").over(earlier).alias("_earlier"))
    within = Window.partitionBy("_second").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.lit(newest_epoch_s).cast("bigint"), "_earlier", F.max("epoch_s").over(within))
    end = F.col("epoch_s") - F.pmod("epoch_s", F.lit(WINDOW_S)) + WINDOW_S
    return readings.withColumn("_second", second).join(seconds, "_second").withColumns({
        "window_end_s": end, "late": F.coalesce(newest - DELAY_S >= end + LATENESS_S, F.lit(False))}).drop("_second", "_earlier")


def _coldest(readings: DataFrame) -> DataFrame:
    first = F.min(F.struct("temperature", *ORDER, "epoch_s")).alias("_coldest")
    return readings.groupBy("id", "window_end_s").agg(first).select("id", "window_end_s", "_coldest.*")


def topic_windows_job(records: DataFrame, topic: str, partitions: list[int], output: str, checkpoint: str) -> StreamingQuery:
    """Keep each sensor's coldest reading per five-second window of event time.

    ``partitions`` are the topic's.  Below ``output``, ``windows`` gets the minima,
    ``late`` the readings that came too late for their window, and ``unparsed`` the
    records that are no readings.
    """
    spark = records.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        before, waiting = _state(spark, output, batch_id)
        arrived = with_arrival(batch.filter(F.col("topic") == topic), before).withColumn("value", utf8_text("value"))
        arrived = arrived.withColumns(reading_fields("value"))
        write_batch(arrived.select("topic", *ORDER, "value", "id", "epoch_s", "temperature", "_ok"), f"{output}/arrived", batch_id)
        arrived = spark.read.parquet(f"{output}/arrived/batch={batch_id}")
        write_batch(arrived.filter(~F.col("_ok")).select("topic", "partition", "offset", "value"), f"{output}/unparsed", batch_id)

        readings = waiting.unionByName(arrived.filter("_ok").select(waiting.columns))
        marks = {r.partition: r.arrival for r in before.select("partition", "arrival").union(arrived.select("partition", "arrival"))
                 .groupBy("partition").agg(F.max("arrival").alias("arrival")).collect()}
        passed = min(marks.values()) if set(partitions) <= set(marks) else None
        is_past = F.col("arrival") < F.lit(passed) if passed else F.lit(False)
        newest = before.agg(F.max("newest_epoch_s")).first()[0]
        decided = _decided(readings.filter(is_past), newest)
        write_batch(_coldest(decided.filter(~F.col("late"))), f"{output}/windows", batch_id)
        write_batch(decided.filter("late").select("id", "window_end_s", *ORDER, "epoch_s", "temperature"), f"{output}/late", batch_id)

        readings.filter(~is_past).write.mode("overwrite").parquet(f"{output}/waiting/version={batch_id}")
        past = readings.filter(is_past).agg(F.max("epoch_s")).first()[0]
        newest = max((x for x in (newest, past) if x is not None), default=None)
        spark.createDataFrame([(p, a, newest, batch_id) for p, a in marks.items()], MARKS).write.mode("overwrite").parquet(
            f"{output}/marks/version={batch_id}")

    return batch_writer(run, records, checkpoint)


MARKS = "partition int, arrival timestamp, newest_epoch_s bigint, written bigint"
WAITING = "arrival timestamp, partition int, offset bigint, id string, epoch_s bigint, temperature double"


def _state(spark: SparkSession, output: str, below: int) -> tuple[DataFrame, DataFrame]:
    """How far each partition had come before micro-batch ``below``, and the
    readings that were waiting then."""
    marks = newest_version(spark, f"{output}/marks", below)
    if marks is None:
        return spark.createDataFrame([], MARKS), spark.createDataFrame([], WAITING)
    return marks, spark.read.schema(WAITING).parquet(f"{output}/waiting/version={marks.first().written}")


def _with_waiting(spark: SparkSession, output: str, name: str, late: Column) -> DataFrame:
    marks, waiting = _state(spark, output, 2**62)
    newest = marks.agg(F.max("newest_epoch_s")).first()[0]
    rows = _decided(waiting, newest).filter(late).select("id", "window_end_s", *ORDER, "epoch_s", "temperature")
    if folder_exists(spark, f"{output}/{name}"):
        rows = spark.read.parquet(f"{output}/{name}").select(rows.columns).union(rows)
    return rows


def window_minima(spark: SparkSession, output: str) -> DataFrame:
    """The coldest reading of every sensor and window so far."""
    return _coldest(_with_waiting(spark, output, "windows", ~F.col("late"))).select(
        "id", "window_end_s", "partition", "offset", "epoch_s", "temperature")


def late_readings(spark: SparkSession, output: str) -> DataFrame:
    """The readings that came too late for their window so far."""
    return _with_waiting(spark, output, "late", F.col("late"))
