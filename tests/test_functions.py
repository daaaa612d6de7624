"""Scalar functions against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from heatwave.functions import double_text, parse_double, parse_long, split_dropping_trailing, utf16_length
from heatwave.operators.parse import reading_fields
from tests import javaforms as J

SPECIAL = [40.0, 15.4, -0.0, 0.0, 1e7, 9999999.0, 1e-3, 9.99e-4, 2e23, 8.41e21, 6.19e21, 0.1 + 0.2,
           5e-324, 1.7976931348623157e308, -123.456, 1e-5, 123456789.0, float("nan"), float("inf"),
           float("-inf"), 0.30000000000000004, 100.0, 1234567.0, 0.001234]


def _doubles(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double")


def test_double_text_special_values(spark):
    got = [r[0] for r in _doubles(spark, SPECIAL).select(double_text("x")).collect()]
    assert got == [J.double_text(v) for v in SPECIAL]


def test_double_text_random_values(spark):
    rnd = random.Random(7)
    values = []
    for _ in range(3000):
        k = rnd.random()
        if k < 0.3:
            values.append(round(rnd.uniform(-60, 90), 1))
        elif k < 0.6:
            values.append(rnd.uniform(-1e30, 1e30) * 10 ** rnd.randint(-300, 0))
        else:
            values.append(float(f"{rnd.randint(1, 999)}e{rnd.randint(-30, 30)}"))
    got = [r[0] for r in _doubles(spark, values).select(double_text("x")).collect()]
    expected = [J.double_text(v) for v in values]
    bad = [(v, g, e) for v, g, e in zip(values, got, expected) if g != e]
    assert not bad, bad[:5]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True), min_size=1, max_size=30))
def test_double_text_property(spark, values):
    got = [r[0] for r in _doubles(spark, values).select(double_text("x")).collect()]
    assert got == [J.double_text(v) for v in values]


def test_double_text_null(spark):
    assert spark.createDataFrame([(None,)], "x double").select(double_text("x")).first()[0] is None


def test_split_dropping_trailing(spark):
    cases = ["a,,b,,", ",a", ",,", "", "a", "a,b\r", ",", "a,,", " , "]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = [r[0] for r in df.select(split_dropping_trailing("v", ",")).collect()]
    assert got == [J.java_split(c, ",") for c in cases]


def test_utf16_length(spark):
    # made-up strings mixing scripts, emoji and a byte-order mark
    cases = ["", "abc", "a\U0001F600b", "﻿sensor_1", "ｓｅｎｓｏｒ", "\r"]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    assert [r[0] for r in df.select(utf16_length("v")).collect()] == [J.utf16_len(c) for c in cases]


LONGS = ["1547683200", "+15", "-15", " 15", "15 ", "1.5", "", "99999999999999999999", "9223372036854775807",
         "-9223372036854775808", "9223372036854775808", "１５", "0x10", "1e3"]


def test_parse_long(spark):
    df = spark.createDataFrame([(c,) for c in LONGS], "v string")
    got = [r[0] for r in df.select(parse_long("v")).collect()]
    exp = []
    for c in LONGS:
        ok = J.LONG_RE.match(c) and -(2**63) <= int(c) < 2**63
        exp.append(int(c) if ok else None)
    assert got == exp


DOUBLES = ["1.5", " 1.5 ", "\t2\r", "1.5d", "1.5F", "0x1.8p1", "-0X.8P-1", "NaN", "-NaN", "+Infinity",
           "-Infinity", "inf", "nan", "infinity", "1e400", "1e-400", ".5", "5.", "+.5e-3", "1.5e", "e5",
           "", "   ", "1_0", "0x1p", "1,5", "1.5x", "１.5", "2.17e1", "+21.7"]


def test_parse_double(spark):
    df = spark.createDataFrame([(c,) for c in DOUBLES], "v string")
    got = [r[0] for r in df.select(parse_double("v")).collect()]
    exp = [J.parse_double(c) for c in DOUBLES]
    for c, g, e in zip(DOUBLES, got, exp):
        if e is None or g is None:
            assert g is None and e is None, c
        elif math.isnan(e):
            assert math.isnan(g), c
        else:
            assert g == e, c


LINES = ["sensor_1,1547718199,35.8", "a,1,2.0,extra", ",1,2.0", "a,1", "a,1.5,2", "a, 1,2", "a,1,x", "",
         "id,epoch_s,temperature", "a,1,,", "a,1,2.0,,", "a;1;2.0", "﻿sensor_2,5,1", "s,5, 7.5 \r",
         "s,+5,-1e2f", "s,5,NaN", ",,", "s,99999999999999999999,1", "SENSOR_1,1,1", "s,1547683200000,0x1p3"]


def test_reading_fields_match_rule(spark):
    df = spark.createDataFrame([(c,) for c in LINES], "value string")
    got = df.select(*[c.alias(n) for n, c in reading_fields("value").items()]).collect()
    for line, row in zip(LINES, got):
        exp = J.parse_reading(line)
        if exp is None:
            assert not row["_ok"], line
        else:
            assert row["_ok"], line
            assert (row["id"], row["epoch_s"]) == exp[:2], line
            assert row["temperature"] == exp[2] or (math.isnan(exp[2]) and math.isnan(row["temperature"]))


def test_parse_plan_stays_in_jvm(spark):
    df = spark.createDataFrame([("a,1,2",)], "value string").select(*reading_fields("value").values())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
