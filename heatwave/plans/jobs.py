"""Whole jobs that read, transform and deliver: parse landed files into a
topic or a database, publish alerts, and ingest topics as streams.

Each job takes its inputs, destinations and checkpoint locations as
parameters.  Publishing uses ``sinks.messages.publish`` (Spark's Kafka
sink); the relational target uses ``sinks.stores.jdbc_upsert``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatwave.functions.records import reading_text
from heatwave.operators.parse import distinct_lines, require_all_parsed
from heatwave.plans.lines import last_arrived_temps, parse_landed
from heatwave.sinks import messages, stores
from heatwave.sources import kafka

TEXT_TOPIC = "sinkTest"
ALERT_TOPIC = "sensor_alerts"


def landed_files_to_topic(
    lines: DataFrame,
    bootstrap_servers: str,
    quarantine_path: str,
    topic: str = TEXT_TOPIC,
    strict: bool = False,
) -> DataFrame:
    """Parse landed lines, quarantine the malformed ones and publish each
    accepted reading's text form as an unkeyed message.  Returns the
    published messages (path, line_no, value)."""
    accepted, malformed = parse_landed(distinct_lines(lines))
    if strict:
        require_all_parsed(malformed, "landed lines")
    malformed.write.mode("overwrite").parquet(quarantine_path)
    out = accepted.select("path", "line_no", reading_text().alias("value"))
    messages.publish(out, topic, bootstrap_servers, key=None)
    return out


def landed_files_to_database(
    spark: SparkSession,
    lines: DataFrame,
    url: str,
    table: str,
    quarantine_path: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Parse landed lines, quarantine the malformed ones and upsert each
    sensor's last-arrived temperature into ``table``.  Re-running on the same
    files leaves the table unchanged.  Returns the upserted (id, temp)."""
    accepted, malformed = parse_landed(distinct_lines(lines))
    malformed.write.mode("overwrite").parquet(quarantine_path)
    latest = last_arrived_temps(accepted)
    stores.jdbc_upsert(spark, latest, url, table, properties=properties)
    return latest


def alert_messages(feed: DataFrame) -> DataFrame:
    """(key, value) bytes for each alert of a feed (kind, id, alert_s, seq):
    key the sensor id, value a compact JSON object of the alert."""
    return feed.select(
        F.encode(F.col("id"), "UTF-8").alias("key"),
        # Every message carries all four fields; a rise has "seq": null.
        F.encode(F.to_json(F.struct("kind", "id", "alert_s", "seq"), {"ignoreNullFields": "false"}), "UTF-8")
        .alias("value"),
        "alert_s",
    )


def publish_alerts(feed: DataFrame, bootstrap_servers: str, topic: str = ALERT_TOPIC) -> None:
    """One keyed message per alert; a sensor's alerts keep their time order."""
    messages.publish(alert_messages(feed), topic, bootstrap_servers, key="key", order="alert_s")


def topic_readings_job(
    records: DataFrame, readings_out: str, quarantine_out: str, checkpoint: str
) -> StreamingQuery:
    """Parse reading lines from a stream of topic records into a readings
    table and a quarantine of unparsable records.  The checkpoint stores the
    consumed offsets, so a restart resumes after them; each micro-batch
    writes under its batch id, so a replayed batch replaces its own rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        b = kafka.parsed_readings(batch).persist()
        try:
            b.filter("_ok").select("topic", "partition", "offset", "id", "epoch_s", "temperature") \
                .write.mode("overwrite").parquet(f"{readings_out}/batch={batch_id}")
            b.filter(~F.col("_ok")).select("topic", "partition", "offset", "value") \
                .write.mode("overwrite").parquet(f"{quarantine_out}/batch={batch_id}")
        finally:
            b.unpersist()

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def topic_scan_job(records: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Every record of a topic stream with key and value as text, appended
    to ``output``; the checkpoint keeps the consumed offsets per partition."""
    return (
        kafka.records_as_text(records).writeStream.format("parquet")
        .option("path", output).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
