"""Functions written by users, against the same rules row by row in Python."""

from __future__ import annotations

import math
import os
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from heatwave.operators import udfs
from heatwave.plans import user_logic
from heatwave.sources.tables import sensor_readings, text_lines


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def measured(spark, odd):
    rows = sensor_readings(spark, odd).orderBy("seq").collect()
    return [r for r in rows if r.temperature is not None and not math.isnan(r.temperature)]


def test_smoothed_temperature(spark, odd, measured):
    want, last = {}, {}
    for r in measured:
        last[r.id] = 0.8 * last[r.id] + 0.2 * r.temperature if r.id in last else r.temperature
        want[r.seq] = (r.id, last[r.id])
    got = user_logic.user_fold_smoothed_temperature(spark, odd).collect()
    assert {r.seq: (r.id, r.smoothed) for r in got} == want and len(got) == len(want)


def test_fold_over_many_batches_and_keys(spark):
    """The order matters to this fold, and a key fills several batches."""
    rows = [(i, "hot" if i % 3 else None, i % 7) for i in range(5000)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        df = spark.createDataFrame(rows, "n long, k string, v long").repartition(5)
        got = udfs.ordered_fold(df, ["k"], "n", "v", lambda a, v: (3 * a - v) % 1009, "f long").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    last, want = {}, []
    for n, k, v in rows:
        last[k] = (3 * last[k] - v) % 1009 if k in last else v
        want.append((n, k, last[k]))
    assert sorted(map(tuple, got)) == want


def test_temperature_spread(spark, odd, measured):
    by_id = defaultdict(list)
    for r in measured:
        by_id[r.id].append(r.temperature)
    got = {r.id: (r.readings, r.mean, r.deviation) for r in user_logic.user_aggregate_temperature_spread(spark, odd).collect()}
    assert set(got) == set(by_id)
    for key, values in by_id.items():
        assert got[key] == pytest.approx((len(values), statistics.fmean(values), statistics.pstdev(values)), abs=1e-9)


def test_spread_of_large_values(spark):
    rows = [("a", 1e9 + i % 2 / 10) for i in range(1000)] + [("one", 5.0)]
    df = spark.createDataFrame(rows, "id string, temperature double").repartition(7)
    got = {r.id: r for r in udfs.aggregate_with(df, ["id"], user_logic.SPREAD, "readings long, mean double, deviation double").collect()}
    assert got["a"].deviation == pytest.approx(0.05, rel=1e-6) and got["one"].deviation == 0


def test_window_median(spark, odd, measured):
    windows = defaultdict(list)
    for r in measured:
        windows[r.id, (r.arrival_s // 15 * 15 + 15) * 1000].append(r.temperature)
    assert {len(v) % 2 for v in windows.values()} == {0, 1}
    got = user_logic.user_window_median_temperature(spark, odd).collect()
    assert {(r.id, r.window_end_ms): r.median for r in got} == pytest.approx({k: statistics.median(v) for k, v in windows.items()})


def test_word_pairs(spark, odd):
    want = Counter()
    for r in text_lines(spark, odd).collect():
        words = [unicodedata.normalize("NFC", w) for w in re.findall("[^ \t\u00a0]+", r.value or "")]
        want.update(zip(words, words[1:]))
    got = user_logic.user_table_word_pairs(spark, odd).collect()
    assert {(r["first"], r["second"]): r["count"] for r in got} == want and len(got) == len(want)


def test_word_pairs_with_other_functions(spark, odd):
    got = user_logic.user_table_word_pairs(spark, odd, str.upper, lambda words: [(w, "") for w in words[:1]]).collect()
    want = Counter(w[0].upper() for r in text_lines(spark, odd).collect() if (w := re.findall("[^ \t\u00a0]+", r.value or "")))
    assert {r["first"]: r["count"] for r in got} == want
