"""Property tests: the chunked Spark operators agree with row-by-row models
on random sequences, with chunks of a few rows so that chunk boundaries
fall everywhere."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from heatwave.operators import alerts, running, windows
from tests import models

SCHEMA = "seq long, id string, epoch_s long, temperature double, arrival_s long"
TEMPS = st.one_of(
    st.sampled_from([1.0, 5.0, 5.0, 15.0, 16.4, 6.4, -3.0, 0.0, 30.0, float("nan")]),
    st.floats(min_value=-40, max_value=60, allow_nan=False).map(lambda x: round(x, 1)),
    st.none(),
)
ROW = st.tuples(st.sampled_from(["a", "b", "c"]), TEMPS, st.integers(0, 6), st.integers(0, 80))


def build(raw):
    rows, at = [], 1000
    for i, (key, t, step, delay) in enumerate(raw):
        at += step
        rows.append((i + 1, key, at - delay if delay < 70 else at + 3, t, at))
    return rows


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SMALL = {"rows_per_chunk": 2}


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40), st.booleans())
def test_rising_alert_matches_model(spark, raw, strict):
    rows = build(raw)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.id, r.fire_s) for r in alerts.rising_alert(df, strict=strict, **SMALL).collect())
    assert got == models.rising(rows, strict=strict)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_jump_and_count_window_match_model(spark, raw):
    rows = build(raw)
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.seq for r in alerts.jump_alert(df, **SMALL).collect()) == models.jumps(rows)
    got = {r.seq: r.avg_temp for r in windows.count_window_avg(df, **SMALL).collect()}
    exp = models.count_windows(rows)
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert (math.isnan(v) and math.isnan(got[k])) or v == got[k]


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_running_max_by_matches_model(spark, raw):
    rows = build(raw)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.seq: (r.max_temperature, r.max_seq, r.max_epoch_s) for r in running.running_max_by(df, **SMALL).collect()}
    exp = models.running_max_by(rows)
    assert got.keys() == exp.keys()
    for k, (t, s, e) in exp.items():
        gt, gs, ge = got[k]
        assert (gs, ge) == (s, e) and ((math.isnan(t) and math.isnan(gt)) or t == gt)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_lateness_and_firings_match_model(spark, raw):
    rows = build(raw)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.seq: (r.window_end_s, r.wm_s, r.kind) for r in windows.reading_lateness_class(df, **SMALL).collect()}
    assert got == models.lateness(rows)
    fired = {(r.id, r.window_end_s, r.kind, r.trigger_seq, r.seq)
             for r in windows.allowed_lateness_firings(df, **SMALL).collect()}
    assert fired == models.firings(rows)


class FakeState:
    """In-memory stand-in for a key's group state (made up for the test)."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class TimedState(FakeState):
    """Stand-in group state with event-time timeouts (made up for the test)."""

    def __init__(self):
        super().__init__()
        self.timeout = None
        self.timed_out = False
        self.watermark = 0

    @property
    def hasTimedOut(self):
        return self.timed_out

    def setTimeoutTimestamp(self, ms):
        self.timeout = ms

    def getCurrentWatermarkMs(self):
        return self.watermark

    def remove(self):
        self.value = None


def _run_timed(processor, rows, cuts):
    """Feed rows to a timer processor in micro-batches, the way a stream with
    a zero-delay watermark on arrival time does: data first, then timeouts
    whose time the watermark has passed, with one last pass at the end."""
    import pandas as pd

    cols = ["seq", "id", "epoch_s", "temperature", "arrival_s"]
    states, out, i, wm = {}, [], 0, None
    batches = []
    for size in cuts * 50:
        if i >= len(rows):
            break
        batches.append(rows[i:i + size])
        i += size
    for batch in batches + [[]]:
        keys = sorted({r[1] for r in batch})
        if wm is not None:
            for key, st in states.items():
                if key not in keys and st.timeout is not None and st.timeout < wm:
                    st.timed_out, st.timeout, st.watermark = True, None, wm
                    out.extend(f for o in processor((key,), iter([]), st) for f in o.itertuples(index=False))
                    st.timed_out = False
        for key in keys:
            st = states.setdefault(key, TimedState())
            st.timeout, st.watermark = None, wm or 0
            part = pd.DataFrame([r for r in batch if r[1] == key], columns=cols).sample(frac=1, random_state=2)
            out.extend(f for o in processor((key,), iter([part]), st) for f in o.itertuples(index=False))
        if batch:
            top = max(r[4] for r in batch) * 1000
            wm = top if wm is None else max(wm, top)
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40), st.lists(st.integers(1, 6), min_size=1, max_size=8), st.booleans())
def test_rising_processor_matches_model(raw, cuts, strict):
    from heatwave.streaming import processors

    rows = [r for r in build(raw) if r[3] is not None]
    if not rows:
        return
    got = sorted((f.id, f.fire_s) for f in _run_timed(processors.rising_alert(strict=strict), rows, cuts))
    end = max(r[4] for r in build(raw))
    exp = [x for x in models.rising(rows, strict=strict) if x[1] <= end]
    assert got == exp
