"""Topic state, producer retries, repeated uploads, hourly summaries and
stand-in traffic, against plain Python over the odd tables."""

from __future__ import annotations

import math
import os
import re
import statistics
from collections import defaultdict

import pytest

from heatwave.plans import lines, readings
from heatwave.sources import kafka, synthetic
from heatwave.sources.tables import sensor_readings, topic_records, upload_lines

RECORD = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_keyed_topic_snapshot(spark, folder):
    want = {}
    for r in topic_records(spark, folder).orderBy("offset").collect():
        if r.topic == "sensor_keyed" and r.key is not None:
            want[r.partition, bytes(r.key)] = (r.offset, r.value, r.timestamp)
    got = lines.keyed_topic_snapshot(spark, folder).collect()
    assert {(r.partition, bytes(r.key)): (r.offset, r.value, r.timestamp) for r in got} == {k: v for k, v in want.items() if v[1] is not None}


def test_snapshot_deletes_and_brings_back(spark):
    rows = [("t", 0, o, k, v) for o, k, v in [
        (1, b"a", b"1"), (2, b"a", None), (3, b"b", b"1"), (4, b"b", None), (5, b"b", b""), (6, None, b"x")]]
    df = spark.createDataFrame(rows, RECORD.rsplit(",", 1)[0]).selectExpr("*", "timestamp'2019-01-17' - make_interval(0,0,0,0,0,0,offset) AS timestamp")
    assert [(bytes(r.key), r.offset, bytes(r.value)) for r in kafka.snapshot(df, "t").collect()] == [(b"b", 5, b"")]


def folded_retries(records):
    out = []
    for r in sorted(records, key=lambda r: (r.topic, r.partition, r.offset)):
        if out and out[-1][:2] == [r.topic, r.partition] and out[-1][3:5] == [r.key, r.value]:
            out[-1][6:] = [out[-1][6] + 1, r.offset]
        else:
            out.append([r.topic, r.partition, r.offset, r.key, r.value, r.timestamp, 1, r.offset])
    return out


@pytest.mark.parametrize("rows_per_chunk", [3, 2_000_000])
def test_producer_retries(spark, folder, rows_per_chunk):
    records = topic_records(spark, folder)
    got = sorted(map(list, kafka.without_retries(records, rows_per_chunk).collect()), key=lambda r: r[:3])
    want = folded_retries(records.collect())
    assert got == want and sum(r[6] for r in want) == records.count()


def test_long_runs_of_retries_cross_chunks(spark):
    values = [None, None, b"", b"", b"", *[b"x"] * 20, b"y", b"x", b"x"]
    rows = [("t", 0, 10 * i, None, v, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, RECORD)
    assert sorted(map(list, kafka.without_retries(df, 4).collect()), key=lambda r: r[2]) == folded_retries(df.collect())


def test_published_readings_come_back(spark, folder):
    source = sensor_readings(spark, folder)
    text = readings.kafka_text_sink(spark, folder)
    sent = text.selectExpr("'sensor_out' AS topic", "0 AS partition", "seq AS offset", "encode(value, 'UTF-8') AS value")
    back, others = kafka.published_readings(sent)
    key = lambda rows: sorted((r[0], r[1], r[2], str(r[3])) for r in rows)
    assert key(back.drop("partition").collect()) == key(source.select("seq", "id", "epoch_s", "temperature").collect())
    assert others.isEmpty()


def test_other_published_values_are_set_aside(spark, folder):
    got = lines.published_text_to_readings(spark, folder).collect()
    form = re.compile(r"SensorReading\{id='(.*)', timeStamp=([+-]?[0-9]+), temperature=([-0-9.eE+]+|NaN|null)\}", re.S)
    records = topic_records(spark, folder).filter("topic = 'sensor_out' AND value IS NOT NULL").collect()
    want = {(r.partition, r.offset, m[1], int(m[2])) for r in records if (m := form.fullmatch(r.value.decode(errors="replace")))}
    assert {(r.partition, r.offset, r.id, r.epoch_s) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("value,reading", [
    ("SensorReading{id='a', timeStamp=1, temperature=2}', timeStamp=+3, temperature=null}", ("a', timeStamp=1, temperature=2}", 3, None)),
    ("SensorReading{id='', timeStamp=-1, temperature=1e3}", ("", -1, 1000.0)),
    ("SensorReading{id='a', timeStamp=1, temperature=2} ", None),
    ("SensorReading{id='a', timeStamp=1.5, temperature=2}", None),
    ("SensorReading{id='a', timeStamp=1, temperature=}", None),
])
def test_text_forms(spark, value, reading):
    df = spark.createDataFrame([("sensor_out", 0, 1, value.encode())], "topic string, partition int, offset long, value binary")
    got, others = kafka.published_readings(df)
    assert [tuple(r)[2:] for r in got.collect()] == ([reading] if reading else [])
    assert others.count() == (reading is None)


def files_of(rows) -> dict:
    files = defaultdict(dict)
    for r in rows:
        files[r.path][r.line_no] = r
    return files


def first_name(path: str) -> str:
    while path.endswith(".retry.csv"):
        path = path.removesuffix(".retry.csv") + ".csv"
    return path


def originals(rows) -> dict:
    files = files_of(rows)
    content = {p: frozenset((n, r.value) for n, r in f.items()) for p, f in files.items()}
    out = {}
    for path in files:
        if path.endswith(".retry.csv"):
            same = [p for p in files if not p.endswith(".retry.csv") and content[p] == content[path]]
            best = min(same, key=lambda p: (p != first_name(path), next(iter(files[p].values())).landed, p), default=None)
            out[path] = (best, len(files[path]))
    return out


def test_retry_copies(spark, folder):
    got = lines.landed_retry_copies(spark, folder).collect()
    want = originals(upload_lines(spark, folder).collect())
    assert {r.path: (r.original_path, r.lines) for r in got} == want and len(got) == len(want)
    assert {o is None for o, _ in want.values()} == {True, False}


def test_uploaded_files_are_taken_once(spark, folder):
    rows = upload_lines(spark, folder)
    latest = {}
    for path in sorted({r.path for r in rows.collect()}, key=len):
        latest[first_name(path)] = path
    parsed = lines.split_parsed(rows.distinct())[0].collect()
    want = {(f, r.line_no, r.path, r.id, r.epoch_s, str(r.temperature)) for r in parsed if latest[f := first_name(r.path)] == r.path}
    got = lines.uploaded_files_to_readings(spark, folder).collect()
    assert {(*r[:5], str(r.temperature)) for r in got} == want and len(got) == len(want)


def test_hourly_summary(spark, folder):
    hours = defaultdict(list)
    for r in lines.parse_reading_lines(spark, folder).collect():
        hours[r.id, r.epoch_s // 3600 * 3600].append(r.temperature)
    got = {(r.id, r.hour_start_s): r for r in lines.landed_files_to_hourly_summary(spark, folder).collect()}
    assert set(got) == set(hours)
    order = lambda t: (math.isnan(t), t)
    for key, temps in hours.items():
        r = got[key]
        want = [len(temps), min(temps, key=order), max(temps, key=order), sum(temps) / len(temps)]
        assert list(r[2:]) == pytest.approx(want, nan_ok=True)


def test_random_walk(spark, folder):
    got = readings.random_walk_readings(spark, folder, seed=4).orderBy("seq").collect()
    source = sensor_readings(spark, folder)
    assert [r[:3] for r in got] == [tuple(r) for r in source.select("seq", "id", "epoch_s").orderBy("seq").collect()]
    cut = synthetic.random_walk(source.repartition(7), seed=4, rows_per_chunk=500).orderBy("seq").collect()
    assert cut == got != readings.random_walk_readings(spark, folder, seed=5).orderBy("seq").collect()
    first, last, steps = {}, {}, []
    for r in got:
        if r.id in last:
            steps.append(r.temperature - last[r.id])
        first.setdefault(r.id, r.temperature)
        last[r.id] = r.temperature
    n, m = len(first), len(steps)
    assert abs(statistics.fmean(first.values()) - 60) < 100 / math.sqrt(n)
    assert abs(statistics.pstdev(first.values()) - 20.02) < 75 / math.sqrt(n)
    assert abs(statistics.fmean(steps)) < 5 / math.sqrt(m) and abs(statistics.pstdev(steps) - 1) < 4 / math.sqrt(m)
