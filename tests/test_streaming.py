"""Streaming jobs equal their batch counterparts however the input is cut
into increments, with a stop and restart from the checkpoint between
increments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from heatwave.operators import alerts, running, windows, words
from heatwave.plans import lines as line_plans
from heatwave.sinks.stores import latest_temps, upserted_target
from heatwave.sources.tables import reading_lines, sensor_readings, sensor_temp, text_lines
from heatwave.streaming import jobs
from heatwave.streaming import running as stream_running
from tests.oracle import rows_of_spark


def land(df, folder, order, cuts):
    """Write consecutive ``order`` ranges of ``df`` as separate folders,
    yielding after each one lands."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    bounds = [lo + (hi - lo + 1) * c // cuts for c in range(cuts)] + [hi + 1]
    for i in range(cuts):
        df.filter((F.col(order) >= bounds[i]) & (F.col(order) < bounds[i + 1])).write.parquet(f"{folder}/part-{i:04d}")
        yield i


RUNNING = {
    "count": (stream_running.count_readings, lambda r: running.running_count_by_key(r.select("seq", "id"))),
    "max_by": (stream_running.highest_readings, running.running_max_by),
    "reduce_max": (stream_running.highest_temperatures, running.running_reduce_max),
    "count_window_avg": (stream_running.window_averages(), windows.count_window_avg),
    "count_window_of_4": (stream_running.window_averages(4, 3), lambda r: windows.count_window_avg(r, 4, 3)),
    "jumps": (stream_running.jumps(), alerts.jump_alert),
}


@pytest.mark.parametrize("kind", sorted(RUNNING))
@pytest.mark.parametrize("cuts", [1, 3])
def test_running_job_equals_batch(spark, sf001, tmp_path, kind, cuts):
    src = sensor_readings(spark, sf001)
    work = str(tmp_path)
    step, whole = RUNNING[kind]
    for _ in land(src, f"{work}/in", "seq", cuts):
        jobs.run_until_caught_up(stream_running.running_job(
            jobs.readings_stream(spark, f"{work}/in/*"), step, f"{work}/out", f"{work}/chk"))
    got = stream_running.rows_so_far(spark, f"{work}/out")
    assert rows_of_spark(got) == rows_of_spark(whole(src).select(*got.columns))


@pytest.mark.parametrize("cuts", [1, 4])
def test_profiles_equal_batch(spark, sf001, tmp_path, cuts):
    src = sensor_readings(spark, sf001)
    work = str(tmp_path)
    for _ in land(src, f"{work}/in", "seq", cuts):
        jobs.run_until_caught_up(stream_running.running_job(
            jobs.readings_stream(spark, f"{work}/in/*"), stream_running.profiles, f"{work}/out", f"{work}/chk"))
    got = stream_running.last_rows(spark, f"{work}/out")
    assert rows_of_spark(got) == rows_of_spark(running.keyed_profile(src).select(*got.columns))


def test_replayed_micro_batch_changes_nothing(spark, tmp_path):
    schema = "seq bigint, id string, epoch_s bigint, temperature double, arrival_s bigint"
    work = str(tmp_path)
    parts = [[(0, "a", 0, 1.0, 0), (1, "a", 1, float("nan"), 1)], [(2, "b", 2, None, 2), (3, "a", 3, 5.0, 3)]]
    for k, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).write.parquet(f"{work}/in/part-{k}")
        jobs.run_until_caught_up(stream_running.running_job(
            jobs.readings_stream(spark, f"{work}/in/*"), stream_running.count_readings, f"{work}/out", f"{work}/chk"))
    (tmp_path / "chk" / "progress" / "commits" / "1").unlink()
    (tmp_path / "chk" / "progress" / "commits" / ".1.crc").unlink(missing_ok=True)
    jobs.run_until_caught_up(stream_running.running_job(
        jobs.readings_stream(spark, f"{work}/in/*"), stream_running.count_readings, f"{work}/out", f"{work}/chk"))
    got = stream_running.rows_so_far(spark, f"{work}/out").orderBy("seq").collect()
    assert [tuple(r) for r in got] == [(0, "a", 1), (1, "a", 2), (2, "b", 1), (3, "a", 3)]


TIMED = {"rising_alert": alerts.rising_alert, "followups": alerts.keyed_timer_followups}


@pytest.mark.parametrize("kind", sorted(TIMED))
@pytest.mark.parametrize("cuts", [1, 3])
def test_timer_job_equals_batch(spark, sf001, tmp_path, kind, cuts):
    src = sensor_readings(spark, sf001)
    work = str(tmp_path)
    for _ in land(src, f"{work}/in", "seq", cuts):
        q = jobs.timer_job(jobs.readings_stream(spark, f"{work}/in/*"), kind, f"{work}/out", f"{work}/chk")
        jobs.run_until_caught_up(q)
    got = spark.read.parquet(f"{work}/out")
    assert rows_of_spark(got) == rows_of_spark(TIMED[kind](src).select(*got.columns))


def test_running_word_counts(spark, sf001, tmp_path):
    src = text_lines(spark, sf001)
    work = str(tmp_path)
    for _ in land(src, f"{work}/in", "line_id", 3):
        stream = jobs.parquet_stream(spark, f"{work}/in/*", jobs.TEXT_LINES_SCHEMA)
        jobs.run_until_caught_up(stream_running.running_job(stream, stream_running.count_words, f"{work}/out", f"{work}/chk"))
    got = stream_running.rows_so_far(spark, f"{work}/out")
    assert rows_of_spark(got) == rows_of_spark(words.running_word_count(src).select(*got.columns))


def test_window_total_sql_and_upsert_jobs(spark, sf001, tmp_path):
    src = sensor_readings(spark, sf001)
    initial = sensor_temp(spark, sf001)
    w = str(tmp_path)
    sql = "SELECT seq, id, temperature FROM readings_live WHERE id = 'sensor_6'"
    for _ in land(src, f"{w}/in", "seq", 3):
        jobs.run_until_caught_up(jobs.window_count_job(jobs.readings_stream(spark, f"{w}/in/*"), f"{w}/win", f"{w}/c1"))
        jobs.run_until_caught_up(jobs.total_count_job(jobs.readings_stream(spark, f"{w}/in/*"), f"{w}/tot", f"{w}/c2"))
        jobs.run_until_caught_up(jobs.select_where_sql_job(
            spark, jobs.readings_stream(spark, f"{w}/in/*"), sql, "readings_live", f"{w}/sql", f"{w}/c3"))
        jobs.run_until_caught_up(jobs.latest_upsert_job(
            jobs.readings_stream(spark, f"{w}/in/*"), f"{w}/target", f"{w}/c4"))
    assert rows_of_spark(jobs.latest_window_counts(spark, f"{w}/win")) == rows_of_spark(
        windows.processing_window_count(src))
    assert jobs.latest_total(spark, f"{w}/tot").first().readings == src.count()
    assert rows_of_spark(spark.read.parquet(f"{w}/sql")) == rows_of_spark(
        src.filter("id = 'sensor_6'").select("seq", "id", "temperature"))
    assert rows_of_spark(jobs.current_target(spark, f"{w}/target", initial)) == rows_of_spark(
        upserted_target(initial, latest_temps(src)))


def test_event_window_job(spark, sf001, tmp_path):
    src = sensor_readings(spark, sf001)
    w = str(tmp_path)
    for _ in land(src, f"{w}/in", "seq", 3):
        jobs.run_event_windows(jobs.readings_stream(spark, f"{w}/in/*"), f"{w}/out", f"{w}/late",
                               f"{w}/state", f"{w}/chk")
    assert rows_of_spark(jobs.final_windows(spark, f"{w}/out")) == rows_of_spark(windows.final_window_min(src))
    late = spark.read.parquet(f"{w}/late").drop("batch")
    assert rows_of_spark(late) == rows_of_spark(windows.late_side_output(src).select(*late.columns))


def test_ingest_job_takes_each_line_once(spark, sf001, tmp_path):
    src = reading_lines(spark, sf001).withColumn("_at", F.unix_micros("landed"))
    w = str(tmp_path)
    schema = "path string, line_no bigint, value string, landed timestamp"
    for _ in land(src, f"{w}/landing", "_at", 3):
        stream = jobs.parquet_stream(spark, f"{w}/landing/*", schema)
        jobs.run_until_caught_up(jobs.ingest_lines_job(stream, f"{w}/readings", f"{w}/bad", f"{w}/chk"))
    got = spark.read.parquet(f"{w}/readings").drop("batch", "day")
    exp = line_plans.parse_reading_lines(spark, sf001)
    assert rows_of_spark(got) == rows_of_spark(exp.select(*got.columns))
    bad = spark.read.parquet(f"{w}/bad").drop("batch", "day")
    assert bad.count() == line_plans.malformed_reading_lines(spark, sf001).count()


def test_restart_without_new_input_adds_nothing(spark, sf001, tmp_path):
    src = sensor_readings(spark, sf001)
    w = str(tmp_path)
    for _ in land(src, f"{w}/in", "seq", 2):
        pass
    for _ in range(2):
        q = stream_running.running_job(
            jobs.readings_stream(spark, f"{w}/in/*"), stream_running.count_readings, f"{w}/out", f"{w}/chk")
        jobs.run_until_caught_up(q)
    assert spark.read.parquet(f"{w}/out").count() == src.count()


def test_fan_out_job_reads_once_and_writes_each_branch(spark, sf001, tmp_path):
    from heatwave.operators import lines as line_ops
    from heatwave.sources.landed import LINES_SCHEMA

    src = reading_lines(spark, sf001).dropDuplicates(["path", "line_no"]).withColumn("_at", F.unix_micros("landed"))
    w = str(tmp_path)
    branches = {
        "lengths": line_ops.line_lengths,
        "fields": line_ops.line_fields,
        "prefix": line_ops.prefix_filter_lines,
    }
    for _ in land(src, f"{w}/in", "_at", 2):
        stream = jobs.parquet_stream(spark, f"{w}/in/*", LINES_SCHEMA)
        jobs.run_until_caught_up(jobs.fan_out_job(stream, branches, f"{w}/out", f"{w}/chk"))
    lines_ = src.drop("_at")
    for name, fn in branches.items():
        got = spark.read.parquet(f"{w}/out/{name}").drop("batch")
        assert rows_of_spark(got) == rows_of_spark(fn(lines_))


def test_live_rising_alert_fires_on_the_wall_clock(spark, tmp_path):
    import time

    w = str(tmp_path)
    # made-up live readings: a rise on sensor "a", then nothing more arrives
    spark.createDataFrame([(1, "a", 1, 1.0), (2, "a", 2, 2.0)], "seq long, id string, epoch_s long, temperature double") \
        .write.parquet(f"{w}/in/part-0")
    stream = jobs.stamp_arrival(
        jobs.parquet_stream(spark, f"{w}/in/*", "seq long, id string, epoch_s long, temperature double"))
    started = int(time.time())
    q = jobs.timer_job(stream, "rising_alert", f"{w}/out", f"{w}/chk", live=True,
                             trigger_interval="500 milliseconds", interval_s=2)
    try:
        rows = []
        for _ in range(60):
            time.sleep(0.5)
            try:
                rows = spark.read.parquet(f"{w}/out").collect()
            except Exception:  # the first commit may not have happened yet
                rows = []
            if rows:
                break
    finally:
        q.stop()
    assert [r.id for r in rows] == ["a"]
    assert started + 1 <= rows[0].fire_s <= int(time.time())


@pytest.mark.parametrize("kind", ["rising_alert", "followups"])
def test_timers_keep_readings_of_a_second_cut_in_two(spark, tmp_path, kind):
    """A restart in the middle of an arrival second loses none of its readings."""
    w = str(tmp_path)
    rows = [(s * 3 + k, f"sensor_{k}", s, 20.0 + (s if k else -s) % 7, s) for s in range(100, 130) for k in range(3)]
    src = spark.createDataFrame(rows, jobs.READINGS_SCHEMA)
    for part, (low, high) in enumerate([(0, 332), (332, 361), (361, 10_000)]):
        src.filter((F.col("seq") >= low) & (F.col("seq") < high)).write.parquet(f"{w}/in/part-{part}")
        jobs.run_until_caught_up(
            jobs.timer_job(jobs.readings_stream(spark, f"{w}/in/*"), kind, f"{w}/out", f"{w}/chk"))
    got = spark.read.parquet(f"{w}/out")
    assert rows_of_spark(got) == rows_of_spark(TIMED[kind](src).select(*got.columns))


def test_ingest_keeps_late_files_and_takes_listed_copies_once(spark, tmp_path):
    w = str(tmp_path)
    schema = "path string, line_no bigint, value string, landed timestamp"

    def land_file(part, path, landed):
        rows = [(path, n, f"sensor_{n},1547683{n:03d},2{n}.5" if n else "no reading") for n in range(3)]
        spark.createDataFrame(rows, "path string, line_no bigint, value string").withColumn(
            "landed", F.lit(landed).cast("timestamp")).write.parquet(f"{w}/in/{part}")
        stream = jobs.parquet_stream(spark, f"{w}/in/*", schema)
        jobs.run_until_caught_up(jobs.ingest_lines_job(stream, f"{w}/readings", f"{w}/bad", f"{w}/chk"))

    land_file("1", "a.csv", "2019-01-17 12:00:00")
    land_file("2", "late.csv", "2019-01-16 08:00:00")
    land_file("3", "a.csv", "2019-01-17 12:00:00")
    for folder, lines_each in (("readings", 2), ("bad", 1)):
        taken = spark.read.parquet(f"{w}/{folder}").groupBy("path").count().collect()
        assert {tuple(r) for r in taken} == {("a.csv", lines_each), ("late.csv", lines_each)}


def test_database_upsert_job_replays(spark, tmp_path):
    w = str(tmp_path)
    url = f"jdbc:derby:{w}/db;create=true"
    spark.createDataFrame([("sensor_1", 1.0), ("old", 5.0)], "id string, temp double").write.option(
        "createTableColumnTypes", "id VARCHAR(300), temp DOUBLE").jdbc(url, "sensor_temp")
    readings = [(1, "sensor_1", 10, 20.0, 10), (2, "sensor_2", 10, 21.0, 10), (3, "sensor_1", 11, 22.0, 11)]
    for n, row in enumerate(readings):
        spark.createDataFrame([row], jobs.READINGS_SCHEMA).write.parquet(f"{w}/in/{n}")
        for checkpoint in ("chk", "chk") if n < 2 else ("chk", "again"):
            stream = jobs.readings_stream(spark, f"{w}/in/*")
            jobs.run_until_caught_up(jobs.database_upsert_job(stream, url, "sensor_temp", f"{w}/{checkpoint}"))
    stored = {tuple(r) for r in spark.read.jdbc(url, "sensor_temp").collect()}
    assert stored == {("sensor_1", 22.0), ("sensor_2", 21.0), ("old", 5.0)}
