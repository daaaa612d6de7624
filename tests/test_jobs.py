"""Whole jobs and the steps they must take: strict parsing, quarantines,
replays into a database, alert payloads, topic streams that resume, side
outputs and per-task set-up and tear-down."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from heatwave.operators import routing
from heatwave.operators.parse import MalformedLineError, distinct_lines
from heatwave.plans import jobs, lines
from heatwave.plans.readings import sensor_alert_feed
from heatwave.sinks import messages, stores
from heatwave.sources import kafka
from heatwave.sources.tables import reading_lines, sensor_readings, sensor_temp, topic_records
from heatwave.streaming.jobs import parquet_stream, run_until_caught_up
from tests.oracle import rows_of_spark

RECORDS_SCHEMA = ("topic string, partition int, offset bigint, key binary, value binary, "
                  "timestamp timestamp, timestamp_type int")


def test_write_parsed_and_strict_mode(spark, sf001, tmp_path):
    src = reading_lines(spark, sf001)
    lines.write_parsed(distinct_lines(src), f"{tmp_path}/ok", f"{tmp_path}/bad")
    assert spark.read.parquet(f"{tmp_path}/ok").count() == lines.parse_reading_lines(spark, sf001).count()
    assert spark.read.parquet(f"{tmp_path}/bad").count() == lines.malformed_reading_lines(spark, sf001).count()
    with pytest.raises(MalformedLineError):
        lines.write_parsed(distinct_lines(src), f"{tmp_path}/ok2", f"{tmp_path}/bad2", strict=True)
    assert not os.path.exists(f"{tmp_path}/ok2")
    clean = lines.landed_lines(spark, sf001).filter(F.col("value").rlike(r"^sensor_[0-9]+,[0-9]{10},[0-9]+\.[0-9]$"))
    lines.write_parsed(clean, f"{tmp_path}/ok3", f"{tmp_path}/bad3", strict=True)
    assert spark.read.parquet(f"{tmp_path}/ok3").count() == clean.count()


def test_landed_files_to_topic(spark, sf001, tmp_path, monkeypatch):
    sent = {}

    def fake_publish(df, topic, bootstrap, key=None, **_):
        sent["topic"], sent["key"], sent["rows"] = topic, key, df.count()

    monkeypatch.setattr(messages, "publish", fake_publish)
    out = jobs.landed_files_to_topic(reading_lines(spark, sf001), "broker:9092", f"{tmp_path}/q")
    assert sent == {"topic": "sinkTest", "key": None, "rows": out.count()}
    assert rows_of_spark(out) == rows_of_spark(lines.landed_files_to_topic_text(spark, sf001))
    assert spark.read.parquet(f"{tmp_path}/q").count() == lines.malformed_reading_lines(spark, sf001).count()


def test_landed_files_to_database_replays(spark, sf001, tmp_path):
    # Derby has no NaN or infinite DOUBLE, so only lines with finite numbers are sent
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    initial = sensor_temp(spark, sf001)
    initial.write.option("createTableColumnTypes", "id VARCHAR(256), temp DOUBLE").jdbc(url, "sensor_temp")
    finite = reading_lines(spark, sf001).filter(F.col("value").rlike(r"^[^,]*,[0-9]+,-?[0-9]+\.[0-9]+$"))
    accepted, _ = lines.parse_landed(distinct_lines(finite))
    expected = rows_of_spark(stores.upserted_target(initial, lines.last_arrived_temps(accepted)))
    for _ in range(2):
        jobs.landed_files_to_database(spark, finite, url, "sensor_temp", f"{tmp_path}/q")
        got = spark.read.jdbc(url, "sensor_temp")
        assert rows_of_spark(got.toDF("id", "temp")) == expected


def test_alert_messages(spark, sf001):
    feed = sensor_alert_feed(spark, sf001)
    msgs = jobs.alert_messages(feed).collect()
    assert len(msgs) == feed.count()
    for m in msgs:
        body = json.loads(bytes(m.value))
        assert list(body) == ["kind", "id", "alert_s", "seq"]
        assert bytes(m.key).decode() == body["id"]
        assert (body["seq"] is None) == (body["kind"] == "rise")


def _land_records(spark, src, folder, parts=3):
    ordered = src.withColumn("_t", F.unix_micros("timestamp"))
    lo, hi = ordered.agg(F.min("_t"), F.max("_t")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        ordered.filter((F.col("_t") >= lo + i * step) & (F.col("_t") < lo + (i + 1) * step)).drop("_t") \
            .write.parquet(f"{folder}/part-{i}")
        yield i


def test_topic_streams_resume(spark, sf001, tmp_path):
    src = topic_records(spark, sf001)
    w = str(tmp_path)
    for _ in _land_records(spark, src, f"{w}/in"):
        for start in (
            lambda s: jobs.topic_readings_job(s, f"{w}/readings", f"{w}/bad", f"{w}/c1"),
            lambda s: jobs.topic_scan_job(s, f"{w}/scan", f"{w}/c2"),
        ):
            run_until_caught_up(start(parquet_stream(spark, f"{w}/in/*", RECORDS_SCHEMA)))
    got = spark.read.parquet(f"{w}/readings").drop("batch")
    assert rows_of_spark(got) == rows_of_spark(kafka.text_readings(src))
    bad = spark.read.parquet(f"{w}/bad").drop("batch")
    assert rows_of_spark(bad) == rows_of_spark(kafka.unparsable_records(src))
    scan = spark.read.parquet(f"{w}/scan")
    assert rows_of_spark(scan) == rows_of_spark(kafka.records_as_text(src))
    assert rows_of_spark(kafka.next_offsets(scan)) == rows_of_spark(kafka.next_offsets(src))


def test_side_outputs_delivered_separately(spark, sf001):
    tagged = routing.side_outputs(sensor_readings(spark, sf001))
    outs = routing.outputs_by_tag(tagged, ["main", "lowTemp"])
    assert outs["main"].count() + outs["lowTemp"].count() == tagged.count()
    assert outs["main"].filter("temperature <= 30").count() == 0
