"""Literal rows, text files and the socket plan."""

from __future__ import annotations

import os

from heatwave.operators.running import running_max_by
from heatwave.sources import streams
from heatwave.sources.landed import read_landed


def test_from_rows_numbers_in_order(spark):
    df = streams.from_rows(spark, [("sensor_1", 1547718199, 35.8), ("sensor_6", 1547718201, 15.4)])
    assert [(r.seq, r.id) for r in df.orderBy("seq").collect()] == [(1, "sensor_1"), (2, "sensor_6")]
    assert running_max_by(df).count() == 2


def test_text_files_keep_line_numbers(spark, tmp_path):
    # made-up reading files: CR line ends, a byte-order mark, an empty line
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_bytes(b"sensor_1,1,2.5\r\nbad line\r\n\r\nsensor_2,2,3.5\r\n")
    (folder / "b.csv").write_bytes("﻿sensor_3,3,4.5\nsensor_4,4,5.5".encode())
    lines = read_landed(spark, str(folder), layout="text")
    got = sorted((os.path.basename(r.path), r.line_no, r.value) for r in lines.collect())
    assert got == [
        ("a.csv", 1, "sensor_1,1,2.5\r"), ("a.csv", 2, "bad line\r"), ("a.csv", 3, "\r"),
        ("a.csv", 4, "sensor_2,2,3.5\r"), ("b.csv", 1, "﻿sensor_3,3,4.5"), ("b.csv", 2, "sensor_4,4,5.5"),
    ]
    parsed = {r.id: r.temperature for r in streams.readings_from_text(spark, str(folder)).collect()}
    assert parsed == {"sensor_1": 2.5, "sensor_2": 3.5, "﻿sensor_3": 4.5, "sensor_4": 5.5}


def test_text_stream_reads_landed_files(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text("sensor_1,1,2.5\n")
    stream = read_landed(spark, str(folder), layout="text", streaming=True)
    assert stream.isStreaming
    q = stream.writeStream.format("memory").queryName("landed_text").trigger(availableNow=True).start()
    q.awaitTermination(120)
    q.stop()
    assert [r.value for r in spark.sql("SELECT value FROM landed_text").collect()] == ["sensor_1,1,2.5"]


def test_socket_source_plan_builds(spark):
    df = streams.socket_lines(spark, "localhost", 9999)
    assert df.isStreaming and df.columns == ["value", "arrival"]
