"""Readers for the sensor tables kept as Parquet in one folder.

Each reader selects its columns by name, so Spark prunes the scan to them
and pushes later filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SENSOR_READINGS = "sensor_readings"
READING_LINES = "reading_lines"
TEXT_LINES = "text_lines"
TOPIC_RECORDS = "topic_records"
SENSOR_TEMP = "sensor_temp"
UPLOAD_LINES = "upload_lines"

COLUMNS = {
    SENSOR_READINGS: ["seq", "id", "epoch_s", "temperature", "arrival_s"],
    READING_LINES: ["path", "line_no", "value", "landed"],
    TEXT_LINES: ["line_id", "path", "line_no", "value"],
    TOPIC_RECORDS: ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type"],
    SENSOR_TEMP: ["id", "temp"],
    UPLOAD_LINES: ["path", "line_no", "value", "landed"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``, columns in their usual order."""
    return spark.read.parquet(table_path(root, name)).select(*COLUMNS[name])


def sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SENSOR_READINGS)


def reading_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, READING_LINES)


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TEXT_LINES)


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TOPIC_RECORDS)


def sensor_temp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SENSOR_TEMP)


def upload_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, UPLOAD_LINES)
