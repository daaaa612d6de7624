"""Reference SQL (DuckDB dialect) stating what queries return, used to test
them.  Each file in ``sql/`` is named for the query it states; the tables
are views named as in the table folder.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Queries whose result equals another query's.
SAME_AS = {
    "sql_select_where": "sensor_select_where",
    "sql_append_stream": "sensor_select_where",
    "stream_running_count_by_key": "running_count_by_key",
    "stream_running_max_by": "running_max_by",
    "stream_running_reduce_max": "running_reduce_max",
    "stream_count_window_avg": "count_window_avg",
    "stream_jump_alert": "jump_alert",
    "stream_rising_alert": "rising_alert",
    "stream_keyed_timer_followups": "keyed_timer_followups",
    "stream_processing_window_count": "processing_window_count",
    "stream_word_count": "running_word_count",
    "stream_latest_upsert": "jdbc_latest_upsert",
    "stream_keyed_profile": "keyed_profile",
}

# Queries written over the lateness classes.
OVER_LATENESS = ("event_window_min_by", "stream_event_window_min", "late_side_output", "allowed_lateness_firings")


# Queries written over the results of others.
WITHIN = {"sensor_alert_feed": ["rising_alert"], "sensor_health_report": ["jump_alert", "rising_alert", "late_side_output"]}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def sql_for(name: str) -> str:
    name = SAME_AS.get(name, name)
    text = _read(name)
    if name in OVER_LATENESS:
        text = _read("lateness_classes") + "\n" + text
    for part in WITHIN.get(name, ()):
        text = text.replace("{" + part + "}", sql_for(part))
    return text


def all_sql() -> dict[str, str]:
    names = {p.stem for p in SQL_DIR.glob("*.sql")} - {"lateness_classes"}
    names |= set(SAME_AS)
    return {n: sql_for(n) for n in sorted(names)}
