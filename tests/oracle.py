"""Compare Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["sensor_readings", "reading_lines", "text_lines", "topic_records", "sensor_temp"]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    return v


def rows_of_spark(df) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    return sorted((tuple(_norm(dict(zip(names, r))[c]) for c in cols) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    mine = rows_of_spark(df)
    exp = rows_of_sql(con, sql, df.columns)
    if mine != exp:
        only_mine = sorted(set(mine) - set(exp), key=repr)[:5]
        only_sql = sorted(set(exp) - set(mine), key=repr)[:5]
        raise AssertionError(f"{len(mine)} vs {len(exp)} rows; only spark {only_mine}; only sql {only_sql}")
