"""Plan checks: built-in batch jobs stay in the JVM, filters reach the
scan, and ordered passes over all rows are partitioned."""

from __future__ import annotations

import inspect
import re

import pytest

from heatwave.plans import lines, readings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs that write files while they are planned.
WRITES = {"line_basics_fan_out", "landed_files_to_hourly_summary", "uploaded_files_to_readings",
          "published_text_to_readings", "sensor_health_report"}
# Jobs that call functions of the user's in every task.
HOOKS = {"id_length_with_task"}


def _jobs():
    for module in (readings, lines):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and name not in WRITES | HOOKS:
                yield name, fn


JOBS = sorted(_jobs())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", JOBS, ids=[n for n, _ in JOBS])
def test_batch_jobs_run_in_the_jvm(spark, sf001, name, fn):
    plan = _plan(fn(spark, sf001))
    found = [n for n in PYTHON_NODES if n in plan]
    assert not found, found


def test_selection_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(readings.sensor_select_where(spark, sf001))
    assert re.search(r"PushedFilters: \[.*EqualTo\(id,sensor_6\)", plan)
    assert "ReadSchema: struct<seq:bigint,id:string,temperature:double>" in plan


def test_partial_aggregation_before_shuffle(spark, sf001):
    plan = _plan(lines.word_count(spark, sf001))
    assert "partial_count" in plan


def test_ordered_pass_over_all_rows_is_partitioned(spark, sf01):
    plan = _plan(readings.watermark_per_row(spark, sf01))
    windows = [line for line in plan.splitlines() if "Window [" in line and "epoch_s" in line]
    assert windows and all("_chunk" in w for w in windows)
