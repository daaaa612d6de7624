"""Queries without reference SQL against row-by-row Python statements of
their rules, on the odd tables (nulls, copies, malformed lines)."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pytest

from heatwave.plans import lines, readings
from tests import javaforms as J


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _table(folder, name, cols="*"):
    return duckdb.sql(f"SELECT {cols} FROM '{folder}/{name}.parquet'").fetchall()


def _same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def _distinct_lines(folder):
    seen = {}
    for path, line_no, value, landed in _table(folder, "reading_lines", "path, line_no, value, epoch_us(landed)"):
        seen[(path, line_no)] = (value, landed)
    return seen


def test_parse_and_quarantine_partition_the_lines(spark, odd):
    expected_ok, expected_bad = {}, set()
    for key, (value, _) in _distinct_lines(odd).items():
        parsed = J.parse_reading(value)
        if parsed is None:
            expected_bad.add(key)
        else:
            expected_ok[key] = parsed
    got = {(r.path, r.line_no): (r.id, r.epoch_s, r.temperature)
           for r in lines.parse_reading_lines(spark, odd).collect()}
    bad = {(r.path, r.line_no) for r in lines.malformed_reading_lines(spark, odd).collect()}
    assert bad == expected_bad
    assert got.keys() == expected_ok.keys()
    for k, (i, e, t) in expected_ok.items():
        gi, ge, gt = got[k]
        assert (gi, ge) == (i, e) and _same_float(gt, t), k


def test_quarantine_keeps_raw_text(spark, odd):
    raw = _distinct_lines(odd)
    for r in lines.malformed_reading_lines(spark, odd).limit(200).collect():
        assert r.value == raw[(r.path, r.line_no)][0]


def test_topic_text_forms(spark, odd):
    recs = {(t, p, o): (k, v) for t, p, o, k, v in _table(odd, "topic_records", 'topic, "partition", "offset", key, value')}

    def dec(b):
        return None if b is None else bytes(b).decode("utf-8", "replace")

    got = {(r.topic, r.partition, r.offset): (r.key_text, r.value_text)
           for r in lines.kafka_records_scan(spark, odd).collect()}
    assert got == {k: (dec(a), dec(b)) for k, (a, b) in recs.items()}
    vals = {(r.partition, r.offset): r.value for r in lines.kafka_text_values(spark, odd).collect()}
    assert vals == {(p, o): dec(v) for (t, p, o), (_, v) in recs.items() if t == "sensor"}
    readings_ = {(r.topic, r.partition, r.offset): (r.id, r.epoch_s, r.temperature)
                 for r in lines.kafka_text_readings(spark, odd).collect()}
    exp = {}
    for (t, p, o), (_, v) in recs.items():
        if t in ("sensor", "sensor_keyed") and v is not None:
            parsed = J.parse_reading(dec(v))
            if parsed is not None:
                exp[(t, p, o)] = parsed
    assert readings_.keys() == exp.keys()
    for k, e in exp.items():
        assert readings_[k][:2] == e[:2] and _same_float(readings_[k][2], e[2])


def test_union_of_reading_sources_counts(spark, odd):
    u = lines.union_reading_sources(spark, odd)
    counts = {r.origin: r["count"] for r in u.groupBy("origin").count().collect()}
    assert counts["file"] == lines.parse_reading_lines(spark, odd).count()
    topics = lines.kafka_text_readings(spark, odd).groupBy("topic").count().collect()
    for r in topics:
        assert counts[r.topic] == r["count"]
    assert u.select("origin", "locator").distinct().count() == u.count()


def test_reading_text_forms(spark, odd):
    rows = {s: (i, e, t) for s, i, e, t in _table(odd, "sensor_readings", "seq, id, epoch_s, temperature")}
    printed = {r.seq: r.line for r in readings.print_labelled(spark, odd).collect()}
    assert printed.keys() == rows.keys()
    for s, (i, e, t) in rows.items():
        assert printed[s] == "result> " + J.reading_text(i, e, t)
    sink = {r.seq: r.value for r in readings.kafka_text_sink(spark, odd).collect()}
    assert all(sink[s] == J.reading_text(*rows[s]) for s in rows)
    recs = {r.seq: (bytes(r.key), bytes(r.value)) for r in readings.kafka_record_publish(spark, odd).collect()}
    assert recs.keys() == {s for s, v in rows.items() if v[2] is not None}
    for s, (k, v) in recs.items():
        i, e, t = rows[s]
        assert k == i.encode() and v == f"{i},{e},{J.double_text(t)}".encode()


def test_latest_value_stores(spark, odd):
    latest = {}
    for s, i, t in sorted(_table(odd, "sensor_readings", "seq, id, temperature")):
        if t is not None:
            latest[i] = t
    h = {r.field: (r.hash, r.value) for r in readings.redis_latest_hash(spark, odd).collect()}
    assert h == {i: ("sensor_temp", J.double_text(t)) for i, t in latest.items()}
    docs = readings.search_index_documents(spark, odd).collect()
    assert len({d.doc_id for d in docs}) == len(docs)
    for d in docs[:500]:
        src = json.loads(d.source)
        assert list(src) == ["id", "temperature", "time"] and d["index"] == "sensor"
        assert all(isinstance(v, str) for v in src.values())
        assert " " not in d.source.replace(src["id"], "")


def test_landed_files_to_latest_upsert(spark, odd):
    last = {}
    lines_ = _distinct_lines(odd)
    for (path, line_no), (value, landed) in sorted(lines_.items(), key=lambda kv: (kv[1][1], kv[0][0], kv[0][1])):
        p = J.parse_reading(value)
        if p is not None:
            last[p[0]] = p[2]
    target = dict(_table(odd, "sensor_temp", "id, temp"))
    target.update(last)
    got = {r.id: r.temp for r in lines.landed_files_to_latest_upsert(spark, odd).collect()}
    assert got.keys() == target.keys()
    assert all(_same_float(got[k], target[k]) for k in target)
    texts = {(r.path, r.line_no): r.value for r in lines.landed_files_to_topic_text(spark, odd).collect()}
    for (path, line_no), (value, _) in lines_.items():
        p = J.parse_reading(value)
        if p is None:
            assert (path, line_no) not in texts
        else:
            assert texts[(path, line_no)] == J.reading_text(*p)


@pytest.mark.parametrize("name,n", [("shuffle_partitions", 4), ("key_partitions", 4), ("global_partition", 1)])
def test_partitioning_invariants(spark, odd, name, n):
    df = getattr(readings, name)(spark, odd)
    rows = df.collect()
    assert len(rows) == len({r.seq for r in rows}) == len(_table(odd, "sensor_readings", "seq"))
    assert all(0 <= r.task_index < n for r in rows)
    if name == "key_partitions":
        by_id = {}
        for r in rows:
            by_id.setdefault(r.id, set()).add(r.task_index)
        assert all(len(v) == 1 for v in by_id.values())


def _bytes_sent(df):
    """Bytes that the one exchange of ``df`` wrote when it was collected."""
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.plan() if "QueryStage" in node.nodeName() else node.children().head()
    return node.metrics().get("shuffleBytesWritten").get().value()


@pytest.mark.parametrize("name", ["shuffle_partitions", "key_partitions"])
def test_readings_travel_packed(spark, sf01, name):
    df = getattr(readings, name)(spark, sf01)
    rows = df.select("seq", "id", "temperature", "task_index")
    got = rows.collect()
    assert {r.task_index for r in got} == {0, 1, 2, 3}
    assert _bytes_sent(rows) < 10 * len(got)


def test_id_length_with_task(spark, odd):
    rows = readings.id_length_with_task(spark, odd).collect()
    src = dict(_table(odd, "sensor_readings", "seq, id"))
    assert len(rows) == len(src)
    assert all(r.id_length == J.utf16_len(src[r.seq]) for r in rows)
    n = spark.read.parquet(f"{odd}/sensor_readings.parquet").rdd.getNumPartitions()
    assert all(0 <= r.task_index < n for r in rows)
