"""User-function hooks: Spark's scalar and table UDFs, and the keyed
patterns in ``operators.udfs`` checked against built-in equivalents."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from heatwave.functions.text import utf16_length
from heatwave.operators import running, udfs, windows, words
from heatwave.sources.tables import sensor_readings, text_lines
from tests.oracle import rows_of_spark


def test_scalar_pandas_udf_matches_builtin(spark, sf001):
    @F.pandas_udf("int")
    def java_length(s: pd.Series) -> pd.Series:
        return s.map(lambda v: len(v.encode("utf-16-le")) // 2)

    r = sensor_readings(spark, sf001)
    mine = r.select("seq", java_length("id").alias("n"))
    assert rows_of_spark(mine) == rows_of_spark(r.select("seq", utf16_length("id").alias("n")))


def test_table_udf_matches_builtin_tokens(spark, sf001):
    @udtf(returnType="pos int, word string")
    class Tokens:
        def eval(self, value: str):
            parts = value.split(" ") if value != "" else [""]
            while value != "" and parts and parts[-1] == "":
                parts.pop()
            for i, w in enumerate(parts):
                yield i, w

    lines = text_lines(spark, sf001)
    lines.createOrReplaceTempView("notes")
    spark.udtf.register("tokens", Tokens)
    mine = spark.sql("SELECT n.line_id, t.pos, t.word FROM notes n, LATERAL tokens(n.value) t")
    exp = words.tokens(lines).withColumn("pos", F.col("pos").cast("int"))
    assert rows_of_spark(mine) == rows_of_spark(exp)


MEAN = udfs.Aggregate(
    create=lambda: (0.0, 0),
    add=lambda acc, rows: (acc[0] + float(rows["temperature"].sum()), acc[1] + len(rows)),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    result=lambda acc: (acc[0] / acc[1], acc[1]),
)


def test_aggregate_with_partials(spark, sf001):
    r = sensor_readings(spark, sf001).filter("temperature IS NOT NULL AND NOT isnan(temperature)")
    got = {x.id: (x.mean, x.n) for x in udfs.aggregate_with(r.repartition(7), ["id"], MEAN, "mean double, n long").collect()}
    exp = {x.id: (x.m, x.n) for x in r.groupBy("id").agg(F.avg("temperature").alias("m"), F.count("*").alias("n")).collect()}
    assert got.keys() == exp.keys()
    assert all(abs(got[k][0] - exp[k][0]) < 1e-9 and got[k][1] == exp[k][1] for k in exp)


def _max_nan(a, b):
    return float("nan") if math.isnan(a) or math.isnan(b) else max(a, b)


def test_running_fold_matches_running_reduce(spark, sf001):
    r = sensor_readings(spark, sf001).filter("temperature IS NOT NULL")
    got = udfs.running_fold(
        r, ["id"], "seq",
        reduce=lambda a, b: (b[0], b[1], _max_nan(a[2], b[2])),
        to_value=lambda row: (row["id"], row["epoch_s"], row["temperature"]),
        to_row=lambda v: v,
        out_schema="id string, epoch_s long, max_temperature double",
        rows_per_chunk=100,
    )
    exp = running.running_reduce_max(r)
    assert rows_of_spark(got.select(*exp.columns)) == rows_of_spark(exp)


def test_window_apply_counts(spark, sf001):
    r = sensor_readings(spark, sf001)

    def count(key, start, end, rows):
        return pd.DataFrame({"id": [key[0]], "window_end_ms": [end * 1000], "row_count": [len(rows)]})

    got = udfs.window_apply(r, ["id"], "arrival_s", 15, count, "id string, window_end_ms long, row_count long")
    assert rows_of_spark(got) == rows_of_spark(windows.processing_window_end_count(r))
