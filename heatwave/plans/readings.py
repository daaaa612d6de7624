"""Jobs over the typed readings table (``sensor_readings``).

Every function takes the session and the folder holding the tables and
returns the result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwave.operators import alerts, deliveries, grid, health, partitioning, routing, running, windows
from heatwave.session import new_work_dir
from heatwave.sinks import messages, stores
from heatwave.sources import synthetic
from heatwave.sources.tables import sensor_readings, sensor_temp

SELECTED_SENSOR = "sensor_6"
READINGS_VIEW = "readings"


# -- projections, selections and SQL -------------------------------------------

def project_id_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Each reading reduced to its sensor id and temperature."""
    return sensor_readings(spark, root).select("seq", "id", "temperature")


def sensor_select_where(spark: SparkSession, root: str, sensor: str = SELECTED_SENSOR) -> DataFrame:
    """id and temperature of one sensor's readings (exact id match).  The
    equality filter reaches the Parquet scan."""
    return sensor_readings(spark, root).select("seq", "id", "temperature").where(F.col("id") == sensor)


SELECT_WHERE_SQL = "SELECT seq, id, temperature FROM {view} WHERE id = :sensor"


def sql_select_where(spark: SparkSession, root: str, sensor: str = SELECTED_SENSOR) -> DataFrame:
    """The same selection as SQL text over a named view of the readings."""
    sensor_readings(spark, root).createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(SELECT_WHERE_SQL.format(view=READINGS_VIEW), args={"sensor": sensor})


def possible_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every reading, with the earlier one that it may repeat."""
    return deliveries.possible_redeliveries(sensor_readings(spark, root))


def random_walk_readings(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Random-walk temperatures for all sensors and reading times."""
    return synthetic.random_walk(sensor_readings(spark, root), seed)


# -- routing and partitioning ------------------------------------------------------

def split_high_low(spark: SparkSession, root: str, selected=("high", "low")) -> DataFrame:
    return routing.split_high_low(sensor_readings(spark, root), selected)


def side_output_low(spark: SparkSession, root: str) -> DataFrame:
    return routing.side_outputs(sensor_readings(spark, root))


def connect_co_map_warnings(spark: SparkSession, root: str) -> DataFrame:
    return routing.connect_warnings(sensor_readings(spark, root))


def shuffle_partitions(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    return partitioning.shuffle_partitions(sensor_readings(spark, root), n)


def key_partitions(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    return partitioning.key_partitions(sensor_readings(spark, root), n)


def global_partition(spark: SparkSession, root: str) -> DataFrame:
    return partitioning.global_partition(sensor_readings(spark, root))


def id_length_with_task(spark: SparkSession, root: str) -> DataFrame:
    """The length of each reading's id beside its task, which logs its begin and end."""
    return partitioning.id_length_with_task(sensor_readings(spark, root), partitioning.log_begin, partitioning.log_end)


# -- running aggregates ------------------------------------------------------------

def running_max_by(spark: SparkSession, root: str) -> DataFrame:
    return running.running_max_by(sensor_readings(spark, root))


def running_reduce_max(spark: SparkSession, root: str) -> DataFrame:
    return running.running_reduce_max(sensor_readings(spark, root))


def running_count_by_key(spark: SparkSession, root: str) -> DataFrame:
    return running.running_count_by_key(sensor_readings(spark, root).select("seq", "id"))


def running_count_global(spark: SparkSession, root: str) -> DataFrame:
    return running.running_count_global(sensor_readings(spark, root).select("seq"))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    return running.latest_per_key(sensor_readings(spark, root))


def keyed_profile(spark: SparkSession, root: str) -> DataFrame:
    return running.keyed_profile(sensor_readings(spark, root))


# -- windows and lateness ------------------------------------------------------------

def count_window_avg(spark: SparkSession, root: str) -> DataFrame:
    return windows.count_window_avg(sensor_readings(spark, root))


def processing_window_count(spark: SparkSession, root: str) -> DataFrame:
    return windows.processing_window_count(sensor_readings(spark, root))


def processing_window_end_count(spark: SparkSession, root: str) -> DataFrame:
    return windows.processing_window_end_count(sensor_readings(spark, root))


def watermark_per_row(spark: SparkSession, root: str) -> DataFrame:
    return windows.watermark_per_row(sensor_readings(spark, root))


def ascending_watermark(spark: SparkSession, root: str) -> DataFrame:
    return windows.ascending_watermark(sensor_readings(spark, root))


def reading_lateness_class(spark: SparkSession, root: str) -> DataFrame:
    return windows.reading_lateness_class(sensor_readings(spark, root))


def event_window_min_by(spark: SparkSession, root: str) -> DataFrame:
    return windows.event_window_min_by(sensor_readings(spark, root))


def allowed_lateness_firings(spark: SparkSession, root: str) -> DataFrame:
    return windows.allowed_lateness_firings(sensor_readings(spark, root))


def late_side_output(spark: SparkSession, root: str) -> DataFrame:
    return windows.late_side_output(sensor_readings(spark, root))


def minute_grid_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor's temperature at each full minute, at most ten minutes old."""
    return grid.carried_forward(sensor_readings(spark, root))


# -- alerts and timers -----------------------------------------------------------------

def jump_alert(spark: SparkSession, root: str) -> DataFrame:
    return alerts.jump_alert(sensor_readings(spark, root))


def rising_alert(spark: SparkSession, root: str) -> DataFrame:
    return alerts.rising_alert(sensor_readings(spark, root))


def rising_alert_strict(spark: SparkSession, root: str) -> DataFrame:
    return alerts.rising_alert(sensor_readings(spark, root), strict=True)


def keyed_timer_followups(spark: SparkSession, root: str) -> DataFrame:
    return alerts.keyed_timer_followups(sensor_readings(spark, root))


def sensor_alert_feed(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_feed(sensor_readings(spark, root))


def sensor_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Write one line per known sensor: readings, missing values, alerts, late
    readings and silences; returns the written report."""
    path = f"{new_work_dir(spark, 'health')}/report"
    health.report(sensor_readings(spark, root), sensor_temp(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


# -- sinks -------------------------------------------------------------------------------

def print_labelled(spark: SparkSession, root: str, label: str = "result") -> DataFrame:
    return messages.labelled_lines(sensor_readings(spark, root), label)


def kafka_text_sink(spark: SparkSession, root: str, producer_factory: Callable[[], Any] | None = None) -> DataFrame:
    """Every reading's text form, sent without a key if there is a producer."""
    out = messages.text_messages(sensor_readings(spark, root))
    if producer_factory:
        messages.send(out, messages.TEXT_TOPIC, producer_factory)
    return out


def kafka_record_publish(spark: SparkSession, root: str, producer_factory: Callable[[], Any] | None = None,
                         topic: str = "sensor") -> DataFrame:
    """Readings as records keyed by sensor, sent if there is a producer."""
    out = messages.keyed_records(sensor_readings(spark, root))
    if producer_factory:
        messages.send(out, topic, producer_factory, key="key")
    return out


def redis_latest_hash(spark: SparkSession, root: str) -> DataFrame:
    return stores.latest_hash_fields(sensor_readings(spark, root))


def search_index_documents(spark: SparkSession, root: str) -> DataFrame:
    return stores.search_documents(sensor_readings(spark, root))


def jdbc_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    latest = stores.latest_temps(sensor_readings(spark, root))
    return stores.upserted_target(sensor_temp(spark, root), latest)
