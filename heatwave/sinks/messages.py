"""Message payloads for topics and the writers that publish them.

Payloads are built with column expressions; publishing uses Spark's Kafka
sink, which batches and compresses per task.  Records with equal keys are
written from one task in ``seq`` order, so the topic keeps their order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.functions.records import labelled, reading_csv, reading_text

TEXT_TOPIC = "sinkTest"


def labelled_lines(readings: DataFrame, label: str = "result") -> DataFrame:
    """(seq, line): ``label> SensorReading{...}``, the line a labelled print
    sink shows for each reading."""
    return readings.select("seq", labelled(label, reading_text()).alias("line"))


def print_stream(readings: DataFrame, label: str = "result", checkpoint: str | None = None):
    """Print each reading of a stream as its labelled line on the console,
    the debugging sink for live runs."""
    w = labelled_lines(readings, label).select("line").writeStream.format("console").option("truncate", "false")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.start()


def text_messages(readings: DataFrame) -> DataFrame:
    """(seq, value): each reading's text form, to publish without a key."""
    return readings.select("seq", reading_text().alias("value"))


def keyed_records(readings: DataFrame) -> DataFrame:
    """(seq, key, value) as UTF-8 bytes: key the sensor id, value the
    reading line ``id,epoch_s,temperature``.  Readings without a temperature
    are skipped."""
    r = readings.filter(F.col("temperature").isNotNull())
    return r.select(
        "seq",
        F.encode(F.col("id"), "UTF-8").alias("key"),
        F.encode(reading_csv(), "UTF-8").alias("value"),
    )


def _in_key_order(messages: DataFrame, key: str | None, order: str | None) -> DataFrame:
    if key is None or order is None:
        return messages
    return messages.repartition(key).sortWithinPartitions(key, order)


def send(messages: DataFrame, topic: str, producer_factory: Callable[[], Any], key: str | None = None, order: str | None = "seq") -> None:
    """Send ``messages`` with a client library instead of Spark's Kafka sink.

    Each task makes one producer, which needs ``send(topic, value=..., key=...)`` and
    ``flush()``.  Texts go out as UTF-8; keys and order are as in ``publish``.  A task
    that is tried again sends its messages again.
    """

    def write(rows: Iterable) -> None:
        producer = producer_factory()
        for row in rows:
            value = row["value"]
            producer.send(topic, value=value.encode() if isinstance(value, str) else bytes(value), key=None if key is None else bytes(row[key]))
        producer.flush()

    _in_key_order(messages, key, order).foreachPartition(write)


def publish(
    messages: DataFrame,
    topic: str,
    bootstrap_servers: str,
    key: str | None = None,
    order: str | None = "seq",
    producer_options: dict[str, str] | None = None,
) -> None:
    """Write ``messages`` (a ``value`` column, optionally a key column) to a
    topic.  With a key, rows are grouped by key and sorted by ``order``
    within each task, so a key's records reach its partition in order."""
    out = _in_key_order(messages, key, order)
    cols = [F.col("value")]
    if key is not None:
        cols.append(F.col(key).alias("key"))
    w = (
        out.select(*cols).write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.compression.type", "lz4")
        .option("kafka.linger.ms", "500")
        .option("kafka.batch.size", "262144")
    )
    for k, v in (producer_options or {}).items():
        w = w.option(k, v)
    w.save()


def publish_stream(messages: DataFrame, topic: str, bootstrap_servers: str, checkpoint: str):
    """Streaming form of ``publish`` for unkeyed text messages."""
    return (
        messages.select("value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
