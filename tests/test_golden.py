"""Small hand-built inputs with known results: the seven sample readings,
a lateness walk-through, rising-alert cases and edge cases."""

from __future__ import annotations

import math

import pytest

from heatwave.functions.records import reading_text
from heatwave.operators import alerts, routing, running, windows, words

BASE = 1547718200
SEVEN = [
    (1, "sensor_6", 1, 15.4), (2, "sensor_7", 2, 6.7), (3, "sensor_10", 5, 38.1), (4, "sensor_6", 9, 40.0),
    (5, "sensor_6", 13, 38.1), (6, "sensor_7", 15, 12.0), (7, "sensor_7", 19, 12.1),
]
SCHEMA = "seq long, id string, epoch_s long, temperature double, arrival_s long"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def seven(spark):
    return frame(spark, [(s, i, BASE + t, v, BASE + t) for s, i, t, v in SEVEN])


def by_seq(df, *cols):
    return {r.seq: tuple(r[c] for c in cols) for r in df.collect()}


def test_running_max_by_and_reduce_differ_on_row_five(seven):
    mb = by_seq(running.running_max_by(seven), "max_epoch_s", "max_temperature")
    rd = by_seq(running.running_reduce_max(seven), "epoch_s", "max_temperature")
    assert mb[5] == (BASE + 9, 40.0)
    assert rd[5] == (BASE + 13, 40.0)
    assert mb[7] == (BASE + 19, 12.1)


def test_running_count_by_key(seven):
    assert by_seq(running.running_count_by_key(seven), "running_count") == {
        1: (1,), 2: (1,), 3: (1,), 4: (2,), 5: (3,), 6: (2,), 7: (3,)}


def test_latest_per_key(seven):
    got = {r.id: r.temperature for r in running.latest_per_key(seven).collect()}
    assert got == {"sensor_6": 38.1, "sensor_7": 12.1, "sensor_10": 38.1}


def test_processing_windows(seven):
    got = {(r.id, r.window_end_ms) for r in windows.processing_window_end_count(seven).collect()}
    # window ends relative to BASE: the first 15 s window ends at BASE + 10
    assert (("sensor_6", (BASE + 10) * 1000) in got) and (("sensor_7", (BASE + 25) * 1000) in got)
    counts = {(r.id, r.window_start_s): r.row_count for r in windows.processing_window_count(seven).collect()}
    assert counts[("sensor_6", BASE - 5)] == 2 and counts[("sensor_7", BASE + 10)] == 2


def test_count_window_avg(seven, spark):
    got = by_seq(windows.count_window_avg(seven), "avg_temp")
    assert got == {4: (27.7,), 6: (9.35,)}
    ones = frame(spark, [(i, "k", i, float(i), i) for i in range(1, 14)])
    vals = [r.avg_temp for r in windows.count_window_avg(ones).orderBy("seq").collect()]
    assert vals == [1.5, 2.5, 3.5, 4.5, 5.5, 7.5]


def test_event_windows(seven):
    got = {(r.id, r.window_end_s - BASE): r.temperature for r in windows.event_window_min_by(seven).collect()}
    assert got == {("sensor_6", 5): 15.4, ("sensor_6", 10): 40.0, ("sensor_6", 15): 38.1,
                   ("sensor_7", 5): 6.7, ("sensor_7", 20): 12.0, ("sensor_10", 10): 38.1}


def test_jump_alert(seven, spark):
    got = [(r.id, r.prev_temp, r.temperature) for r in alerts.jump_alert(seven).collect()]
    assert got == [("sensor_6", 15.4, 40.0)]
    edge = frame(spark, [(1, "a", 1, 5.0, 1), (2, "a", 2, 15.0, 2), (3, "b", 1, 6.4, 1), (4, "b", 2, 16.4, 2),
                         (5, "c", 1, 1.0, 1), (6, "c", 2, float("nan"), 2), (7, "c", 3, 50.0, 3)])
    assert [r.seq for r in alerts.jump_alert(edge).collect()] == [2]


def test_keyed_timers(seven):
    got = {(r.id, r.fire_s - BASE, r.readings) for r in alerts.keyed_timer_followups(seven).collect()}
    # the last reading arrives at BASE + 19, so its follow-up at + 20 never fires
    assert got == {("sensor_6", 2, 1), ("sensor_7", 3, 1), ("sensor_10", 6, 1), ("sensor_6", 10, 1),
                   ("sensor_6", 14, 1), ("sensor_7", 16, 1)}


def test_reading_text(seven):
    first = seven.filter("seq = 1").select(reading_text().alias("t")).first().t
    assert first == "SensorReading{id='sensor_6', timeStamp=1547718201, temperature=15.4}"


def test_routing(seven, spark):
    labels = by_seq(routing.split_high_low(seven), "label")
    assert [labels[i][0] for i in range(1, 8)] == ["low", "low", "high", "high", "high", "low", "low"]
    edge = frame(spark, [(1, "a", 1, 30.0, 1), (2, "a", 2, float("nan"), 2), (3, "a", 3, None, 3)])
    assert {r.seq: r.output for r in routing.side_outputs(edge).collect()} == {1: "lowTemp", 2: "lowTemp"}
    high_only = routing.split_high_low(seven, selected=("high",))
    assert sorted(r.seq for r in high_only.collect()) == [3, 4, 5]
    warn = {r.seq: (r.temperature, r.message) for r in routing.connect_warnings(seven).collect()}
    assert warn[3] == (38.1, "high temp warning") and warn[1] == (None, "low temp warning")


LATENESS = [  # seq, id, epoch_s, temperature -> expected class
    (1, "a", 100, 9.0, "on_time"), (2, "a", 103, 8.0, "on_time"), (3, "b", 107, 1.0, "on_time"),
    (4, "a", 101, 7.0, "late"), (5, "a", 102, 7.5, "late"), (6, "b", 166, 2.0, "on_time"),
    (7, "a", 104, 6.0, "late"), (8, "b", 167, 3.0, "on_time"), (9, "a", 100, 5.0, "too_late"),
]


def test_lateness_walkthrough(spark):
    df = frame(spark, [(s, i, e, t, e) for s, i, e, t, _ in LATENESS])
    kinds = by_seq(windows.reading_lateness_class(df), "kind")
    assert {s: k[0] for s, k in kinds.items()} == {s: k for s, *_, k in LATENESS}
    firings = {(r.id, r.window_end_s, r.kind, r.trigger_seq): r.temperature
               for r in windows.allowed_lateness_firings(df).collect()}
    assert firings == {
        ("a", 105, "on_time", 2): 8.0, ("a", 105, "late", 4): 7.0, ("a", 105, "late", 5): 7.0,
        ("a", 105, "late", 7): 6.0, ("b", 110, "on_time", 3): 1.0, ("b", 170, "on_time", 8): 2.0,
    }
    late = [r.seq for r in windows.late_side_output(df).collect()]
    assert late == [9]
    final = {(r.id, r.window_end_s): r.temperature for r in windows.final_window_min(df).collect()}
    assert final[("a", 105)] == 6.0


RISING = {  # id -> [(arrival_s, temperature)], expected alert times
    "up": ([(0, 1), (5, 2), (12, 3), (30, 4)], [10]),
    "flat": ([(0, 5), (4, 5)], [10]),
    "drop": ([(0, 5), (9, 4)], []),
    "neg": ([(0, -3)], []),
    "one": ([(0, 7)], [10]),
    "re": ([(0, 5), (3, 4), (6, 6)], [16]),
    "tie": ([(0, 5), (10, 4)], [10]),
    "tail": ([(25, 1)], []),
}


def _rising_input(spark):
    rows = []
    for key, (points, _) in RISING.items():
        for at, t in points:
            rows.append((at, key, float(t)))
    rows.sort()
    return frame(spark, [(i + 1, key, at, t, at) for i, (at, key, t) in enumerate(rows)])


def test_rising_alert_cases(spark):
    got = {}
    for r in alerts.rising_alert(_rising_input(spark)).collect():
        got.setdefault(r.id, []).append(r.fire_s)
    assert {k: sorted(v) for k, v in got.items()} == {k: v for k, (_, v) in RISING.items() if v}


def test_rising_alert_strict_needs_a_real_rise(spark):
    got = {(r.id, r.fire_s) for r in alerts.rising_alert(_rising_input(spark), strict=True).collect()}
    assert got == {("up", 15), ("re", 16)}


def test_word_counts(spark):
    # made-up note lines with double spaces, tabs and trailing spaces
    lines = spark.createDataFrame(
        [(1, "hello world  hello"), (2, ""), (3, "   "), (4, "Hello\thello "), (5, " hello")],
        "line_id long, value string",
    )
    counts = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert counts == {"hello": 3, "world": 1, "": 3, "Hello\thello": 1}
    run = [(r.line_id, r.pos, r.running_count) for r in words.running_word_count(lines).filter("word = 'hello'")
           .orderBy("line_id", "pos").collect()]
    assert run == [(1, 0, 1), (1, 3, 2), (5, 1, 3)]


def test_keyed_profile_keeps_last_ten(spark):
    df = frame(spark, [(i, "k", i, float(i), i) for i in range(1, 16)] + [(99, "k", 99, float("nan"), 99)])
    row = running.keyed_profile(df).first()
    assert row.readings == 16 and math.isnan(row.max_temperature)
    assert row.last_temps[:9] == [float(i) for i in range(7, 16)] and math.isnan(row.last_temps[9])


def test_union_keeps_duplicates(seven):
    from heatwave.operators.routing import union_all

    both = union_all([seven, seven.filter("id = 'sensor_6'"), seven.select(*reversed(seven.columns))])
    assert both.count() == 7 + 3 + 7
    assert both.columns == seven.columns
