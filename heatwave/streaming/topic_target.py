"""From a keyed topic to a table of latest temperatures, with deletions.

A record's key names the sensor.  A reading sets the sensor's row, and a null value
removes it.  Records are ordered by arrival (the largest timestamp of their
partition so far), partition and offset, so the table does not depend on which
partition is read first.

Each micro-batch writes its last change of every sensor below its own number; a
replayed one replaces what it wrote.  ``target_table`` applies them to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatwave.functions.text import utf8_text
from heatwave.operators.parse import reading_fields
from heatwave.session import folder_exists
from heatwave.streaming.jobs import batch_writer, newest_version, write_batch
from heatwave.streaming.topic_windows import ORDER, with_arrival

MARKS = "partition int, arrival timestamp"


def _last_changes(changes: DataFrame) -> DataFrame:
    last = F.max_by(F.struct(*ORDER, "removed", "temp"), F.struct(*ORDER)).alias("_last")
    return changes.groupBy("id").agg(last).select("id", "_last.*")


def topic_changes_job(records: DataFrame, topic: str, output: str, checkpoint: str) -> StreamingQuery:
    """Write the sensors that each micro-batch of a keyed topic sets or removes to
    ``changes`` below ``output``, and the topic, partition and offset of records
    without a key or with a value that is no reading to ``unusable``."""
    spark = records.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        marks = newest_version(spark, f"{output}/marks", batch_id)
        if marks is None:
            marks = spark.createDataFrame([], MARKS)
        rows = with_arrival(batch.filter(F.col("topic") == topic), marks)
        reading = reading_fields(utf8_text("value"))
        removed = F.col("value").isNull()
        write_batch(rows.select(
            "topic", *ORDER, utf8_text("key").alias("id"), removed.alias("removed"), reading["temperature"].alias("temp"),
            (F.col("key").isNotNull() & (removed | F.coalesce(reading["_ok"], F.lit(False)))).alias("usable"),
        ), f"{output}/arrived", batch_id)
        rows = spark.read.parquet(f"{output}/arrived/batch={batch_id}")
        write_batch(rows.filter(~F.col("usable")).select("topic", "partition", "offset"), f"{output}/unusable", batch_id)
        write_batch(_last_changes(rows.filter("usable")), f"{output}/changes", batch_id)
        marks.union(rows.select("partition", "arrival")).groupBy("partition").agg(F.max("arrival").alias("arrival")) \
            .write.mode("overwrite").parquet(f"{output}/marks/version={batch_id}")

    return batch_writer(run, records, checkpoint)


def target_table(spark: SparkSession, output: str, initial: DataFrame) -> DataFrame:
    """(id, temp): ``initial`` after all changes so far."""
    initial = initial.select("id", "temp")
    if not folder_exists(spark, f"{output}/changes"):
        return initial
    last = _last_changes(spark.read.parquet(f"{output}/changes"))
    return initial.join(last, "id", "left_anti").union(last.filter(~F.col("removed")).select("id", "temp"))
