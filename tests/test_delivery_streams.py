"""Streams that deliver to stores and reports: the result does not depend on
how the input is cut, on its order, or on repeated increments."""

from __future__ import annotations

import glob
import os
from datetime import datetime
from functools import partial

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from heatwave.functions.numbers import double_text
from heatwave.plans import lines as line_plans
from heatwave.plans import reference_sql
from heatwave.sinks.stores import write_hash
from heatwave.sources.kafka import text_readings
from heatwave.sources.landed import LINES_SCHEMA, read_landed
from heatwave.sources.tables import reading_lines, sensor_readings, topic_records
from heatwave.streaming import jobs
from heatwave.streaming.topic_target import target_table, topic_changes_job
from heatwave.streaming.topic_windows import late_readings, topic_windows_job, window_minima
from heatwave.streaming.user_logic import SilenceAlert, user_keyed_job
from tests.clients import FileHash, received
from tests.oracle import assert_same, connect
from tests.test_streaming import land


def forget_last_commit(checkpoint: str) -> None:
    """Leave the checkpoint as if the run had failed after its last increment
    was written, so that the next run repeats it."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    os.remove(os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc"))


@pytest.mark.parametrize("newest_first", [False, True])
def test_files_to_hash(spark, sf001, tmp_path, newest_first):
    work, store = str(tmp_path / "work"), str(tmp_path / "store")
    os.mkdir(store)
    write = lambda fields: write_hash(fields, partial(FileHash, store))
    at = F.unix_micros("landed") * (-1 if newest_first else 1)
    for _ in land(reading_lines(spark, sf001).withColumn("_at", at), f"{work}/in", "_at", 3):
        jobs.run_files_to_hash(jobs.parquet_stream(spark, f"{work}/in/*", LINES_SCHEMA), f"{work}/out", f"{work}/chk", write)
    latest = line_plans.last_arrived_temps(line_plans.parse_reading_lines(spark, sf001))
    want = {r.id: r.t for r in latest.select("id", double_text("temp").alias("t")).collect()}
    assert {r.field: r.value for r in jobs.hash_contents(spark, f"{work}/out").collect()} == want
    assert FileHash(store).contents("sensor_temp") == want

    requests = len(received(store))
    forget_last_commit(f"{work}/chk/delivered")
    jobs.run_files_to_hash(jobs.parquet_stream(spark, f"{work}/in/*", LINES_SCHEMA), f"{work}/out", f"{work}/chk", write)
    assert len(received(store)) > requests and FileHash(store).contents("sensor_temp") == want
    malformed = {(r.path, r.line_no, r.value) for r in line_plans.malformed_reading_lines(spark, sf001).collect()}
    assert {(r.path, r.line_no, r.value) for r in spark.read.parquet(f"{work}/out/malformed").collect()} == malformed


def test_files_to_search_index(spark, sf001, tmp_path):
    work = str(tmp_path)
    for _ in land(reading_lines(spark, sf001).withColumn("_at", F.unix_micros("landed")), f"{work}/in", "_at", 2):
        jobs.run_files_to_index(jobs.parquet_stream(spark, f"{work}/in/*", LINES_SCHEMA), f"{work}/out", f"{work}/chk")
    forget_last_commit(f"{work}/chk/delivered")
    jobs.run_files_to_index(jobs.parquet_stream(spark, f"{work}/in/*", LINES_SCHEMA), f"{work}/out", f"{work}/chk")
    parsed = line_plans.parse_reading_lines(spark, sf001)
    want = sorted(map(tuple, parsed.select("path", "line_no", "id", double_text("temperature"), F.col("epoch_s").cast("string")).collect()))
    got = jobs.index_contents(spark, f"{work}/out").collect()
    assert sorted((r.path, r.line_no, r.id, r.temperature, r.time) for r in got) == want
    assert len({r.doc_id for r in got}) == len(want)


def coldest_by_hand(topic):
    """Windows and late readings, record by record in order of arrival."""
    parsed = {(r.partition, r.offset): r for r in text_readings(topic, ("sensor",)).collect()}
    arrived, clock = [], {}
    for r in topic.orderBy("offset").collect():
        clock[r.partition] = max(clock.get(r.partition, r.timestamp), r.timestamp)
        arrived.append((clock[r.partition], r.partition, r.offset))
    newest, best, late = None, {}, set()
    for place in sorted(arrived):
        r = parsed.get(place[1:])
        if r is None:
            continue
        end = r.epoch_s // 5 * 5 + 5
        if newest is not None and newest - 2 >= end + 60:
            late.add((r.partition, r.offset))
        else:
            rank = (r.temperature != r.temperature, r.temperature)
            if (r.id, end) not in best or rank < best[r.id, end][0]:
                best[r.id, end] = (rank, r.partition, r.offset)
        newest = r.epoch_s if newest is None else max(newest, r.epoch_s)
    return {k: v[1:] for k, v in best.items()}, late


@pytest.mark.parametrize("cut", ["together", "one partition after another"])
def test_topic_windows(spark, sf001, tmp_path, cut):
    work = str(tmp_path)
    # Every seventeenth reading of the afternoon is set back by more than a day, so that it comes too late.
    back = F.encode(F.regexp_replace(F.col("value").cast("string"), ",15477", ",15475"), "UTF-8")
    topic = topic_records(spark, sf001).filter("topic = 'sensor'").withColumns(
        {"_turn": F.col("partition"), "value": F.when(F.col("offset") % 17 == 0, back).otherwise(F.col("value"))})
    best, late = coldest_by_hand(topic)
    partitions = sorted(r.partition for r in topic.select("partition").distinct().collect())
    if cut == "together":
        low = topic.groupBy("partition").agg(F.percentile_approx("offset", 0.4).alias("_middle"))
        topic = topic.join(low, "partition").withColumn("_turn", (F.col("offset") > F.col("_middle")).cast("int")).drop("_middle")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in topic_records(spark, sf001).schema)
    for turn in sorted(r[0] for r in topic.select("_turn").distinct().collect()):
        topic.filter(F.col("_turn") == turn).write.parquet(f"{work}/in/{turn}")
        jobs.run_until_caught_up(topic_windows_job(
            jobs.parquet_stream(spark, f"{work}/in/*", schema), "sensor", partitions, f"{work}/out", f"{work}/chk"))
    assert {(r.id, r.window_end_s): (r.partition, r.offset) for r in window_minima(spark, f"{work}/out").collect()} == best
    assert {(r.partition, r.offset) for r in late_readings(spark, f"{work}/out").collect()} == late
    assert len(late) > 0
    unparsed = spark.read.parquet(f"{work}/out/unparsed").count()
    assert unparsed + text_readings(topic, ("sensor",)).count() == topic.count()


@pytest.mark.parametrize("turns", [[[0, 1]], [[0], [1]], [[1], [0]]])
def test_keyed_topic_to_target(spark, tmp_path, turns):
    """Whichever partition is read first, the last arrival of a sensor decides."""
    at = lambda second: datetime(2024, 5, 1, 12, 0, second)
    records = [
        (0, 0, b"a", b"x,1,10.5", at(1)), (0, 1, b"b", None, at(9)),
        # Stamped before its predecessor, it still arrives at second 9, after the other partition's "a".
        (0, 2, b"a", b"x,1,NaN", at(2)),
        (0, 3, None, b"x,1,1.0", at(9)), (0, 4, b"c", b"no reading", at(9)), (0, 5, b"d", None, at(9)),
        (1, 0, b"a", b"x,1,20.5", at(5)), (1, 1, b"b", b"x,1,30.5", at(8)), (1, 2, b"d", b"x,1,40.5", at(10)),
        (1, 3, b"e", None, at(10)), (1, 4, b"A", b"x,1,50.5", at(10)),
    ]
    schema = "partition int, offset bigint, key binary, value binary, timestamp timestamp"
    topic = spark.createDataFrame(records, schema).withColumn("topic", F.lit("keyed"))
    initial = spark.createDataFrame([("b", 1.0), ("c", None), ("e", 2.0), ("f", 3.0)], "id string, temp double")
    work = str(tmp_path)

    def run() -> dict[str, str]:
        stream = jobs.parquet_stream(spark, f"{work}/in/*", schema + ", topic string")
        jobs.run_until_caught_up(topic_changes_job(stream, "keyed", f"{work}/out", f"{work}/chk"))
        return {r.id: str(r.temp) for r in target_table(spark, f"{work}/out", initial).collect()}

    for k, partitions in enumerate(turns):
        topic.filter(F.col("partition").isin(partitions)).write.parquet(f"{work}/in/{k}")
        got = run()
    want = {"a": "nan", "c": "None", "d": "40.5", "f": "3.0", "A": "50.5"}
    assert got == want
    forget_last_commit(f"{work}/chk")
    assert run() == want
    unusable = spark.read.parquet(f"{work}/out/unusable").collect()
    assert sorted((r.topic, r.partition, r.offset) for r in unusable) == [("keyed", 0, 3), ("keyed", 0, 4)]


@pytest.mark.parametrize("cuts", [1, 4])
def test_silence_alerts(spark, sf001, tmp_path, cuts):
    work = str(tmp_path)
    for _ in land(sensor_readings(spark, sf001), f"{work}/in", "seq", cuts):
        jobs.run_until_caught_up(user_keyed_job(
            jobs.readings_stream(spark, f"{work}/in/*"), SilenceAlert(), SilenceAlert.SCHEMA, f"{work}/out", f"{work}/chk"))
    assert_same(spark.read.parquet(f"{work}/out"), connect(sf001), reference_sql.sql_for("stream_silence_alert"))


class Totals(StatefulProcessor):
    """A user's own logic: the number of rows of each key so far."""

    def init(self, handle):
        self.n = handle.getValueState("n", "n bigint")

    def handleInputRows(self, key, rows, timerValues):
        n = (self.n.get()[0] if self.n.exists() else 0) + sum(len(r) for r in rows)
        self.n.update((n,))
        yield pd.DataFrame({"id": key[0], "n": [n]})


def test_other_user_logic(spark, sf001, tmp_path):
    work, source = str(tmp_path), sensor_readings(spark, sf001)
    for _ in land(source, f"{work}/in", "seq", 2):
        jobs.run_until_caught_up(user_keyed_job(
            jobs.readings_stream(spark, f"{work}/in/*"), Totals(), "id string, n bigint", f"{work}/out", f"{work}/chk"))
    got = spark.read.parquet(f"{work}/out").groupBy("id").agg(F.max("n")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, source.groupBy("id").count().collect()))


def test_stream_keeps_files_older_than_a_week(spark, tmp_path):
    for name, age_days in (("new.csv", 0), ("old.csv", 14)):
        path = tmp_path / "in" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(f"{name}\n")
        os.utime(path, (1_700_000_000 - age_days * 86_400,) * 2)
    for _ in range(2):
        stream = read_landed(spark, str(tmp_path / "in"), streaming=True, max_files_per_trigger=1)
        jobs.run_until_caught_up(jobs.to_parquet(stream, str(tmp_path / "out"), str(tmp_path / "chk")))
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["new.csv", "old.csv"]
