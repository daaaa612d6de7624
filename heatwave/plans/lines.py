"""Jobs over landed reading lines and note lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from heatwave.functions.records import reading_text
from heatwave.operators import lines as line_ops
from heatwave.operators import uploads, words
from heatwave.operators.parse import distinct_lines, require_all_parsed, split_parsed
from heatwave.session import new_work_dir, stored
from heatwave.sinks import stores
from heatwave.sources import kafka
from heatwave.sources.tables import reading_lines, sensor_temp, text_lines, topic_records, upload_lines

PARSED_COLUMNS = ["path", "line_no", "landed", "id", "epoch_s", "temperature"]
QUARANTINE_COLUMNS = ["path", "line_no", "landed", "value"]


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines with files listed twice taken once."""
    return distinct_lines(reading_lines(spark, root))


def parse_landed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted readings, quarantined lines) of deduplicated landed lines."""
    accepted, malformed = split_parsed(lines)
    return accepted.select(*PARSED_COLUMNS), malformed.select(*QUARANTINE_COLUMNS)


def write_parsed(
    lines: DataFrame, readings_path: str, quarantine_path: str, strict: bool = False, mode: str = "overwrite"
) -> None:
    """Parse landed lines, writing accepted readings and the quarantine as
    Parquet tables.  ``strict`` fails the job on the first malformed line
    instead, before anything is written."""
    accepted, malformed = parse_landed(lines)
    if strict:
        require_all_parsed(malformed, "landed lines")
    accepted.write.mode(mode).parquet(readings_path)
    malformed.write.mode(mode).parquet(quarantine_path)


def parse_reading_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse_landed(landed_lines(spark, root))[0]


def malformed_reading_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse_landed(landed_lines(spark, root))[1]


def line_lengths(spark: SparkSession, root: str) -> DataFrame:
    return line_ops.line_lengths(landed_lines(spark, root))


def line_fields(spark: SparkSession, root: str) -> DataFrame:
    return line_ops.line_fields(landed_lines(spark, root))


def prefix_filter_lines(spark: SparkSession, root: str, prefix: str = "sensor_1") -> DataFrame:
    return line_ops.prefix_filter_lines(landed_lines(spark, root), prefix)


def fan_out_lines(lines: DataFrame, out_dir: str, prefix: str = "sensor_1") -> dict[str, int]:
    """Write the three per-line branches from one copy of the distinct lines and
    return how many rows each got, counted while they are written."""
    shared = stored(lines, "lines")
    branches = {
        "lengths": line_ops.line_lengths(shared),
        "fields": line_ops.line_fields(shared),
        "prefix": line_ops.prefix_filter_lines(shared, prefix),
    }
    rows = {}
    for name, branch in branches.items():
        written = Observation()
        branch.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        rows[name] = written.get["rows"]
    return rows


def line_basics_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Write lengths, fields and prefix-filtered lines below the checkpoint
    root and report the rows written to each branch."""
    rows = fan_out_lines(landed_lines(spark, root), new_work_dir(spark, "line-branches"))
    return spark.createDataFrame(list(rows.items()), "branch string, rows bigint")


def landed_files_to_topic_text(spark: SparkSession, root: str) -> DataFrame:
    """(path, line_no, value): the text message of each accepted landed line,
    ready to publish without a key to the text topic."""
    accepted, _ = parse_landed(landed_lines(spark, root))
    return accepted.select("path", "line_no", reading_text().alias("value"))


def last_arrived_temps(accepted: DataFrame) -> DataFrame:
    """(id, temp) of each sensor's last-arriving accepted line, arrival being
    (landed, path, line_no)."""
    last = F.max(F.struct("landed", "path", "line_no", "temperature")).alias("_l")
    return accepted.groupBy("id").agg(last).select("id", F.col("_l.temperature").alias("temp"))


def landed_files_to_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The target table after upserting each sensor's last-arrived parsed
    temperature from the landed files."""
    accepted, _ = parse_landed(landed_lines(spark, root))
    return stores.upserted_target(sensor_temp(spark, root), last_arrived_temps(accepted))


HOUR_S = 3600


def hourly_summary(accepted: DataFrame) -> DataFrame:
    """Readings, lowest, highest and mean temperature of each sensor and hour of
    event time."""
    hour = F.col("epoch_s") - F.pmod(F.col("epoch_s"), F.lit(HOUR_S))
    return accepted.groupBy("id", hour.alias("hour_start_s")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("avg_temperature"))


def landed_files_to_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Parse the landed files and write the hourly summary of every sensor
    beside the malformed lines; returns the written summary."""
    accepted, malformed = parse_landed(landed_lines(spark, root))
    work = new_work_dir(spark, "hourly-summary")
    malformed.write.parquet(f"{work}/malformed")
    hourly_summary(accepted).write.parquet(f"{work}/summary")
    return spark.read.parquet(f"{work}/summary")


def landed_retry_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each file uploaded again, with the ordinary file that has its content."""
    return uploads.retry_copies(distinct_lines(upload_lines(spark, root)))


def uploaded_files_to_readings(spark: SparkSession, root: str) -> DataFrame:
    """Parse every uploaded file once, in its latest upload, into a table of
    readings and one of malformed lines; returns the written readings."""
    accepted, malformed = split_parsed(uploads.latest_uploads(distinct_lines(upload_lines(spark, root))))
    work = new_work_dir(spark, "uploads")
    malformed.write.parquet(f"{work}/malformed")
    accepted.select("file", "line_no", "path", "id", "epoch_s", "temperature").write.parquet(f"{work}/readings")
    return spark.read.parquet(f"{work}/readings")


# -- topics ------------------------------------------------------------------------

def kafka_text_values(spark: SparkSession, root: str) -> DataFrame:
    return kafka.text_values(topic_records(spark, root), "sensor")


def kafka_text_readings(spark: SparkSession, root: str) -> DataFrame:
    return kafka.text_readings(topic_records(spark, root))


def kafka_records_scan(spark: SparkSession, root: str) -> DataFrame:
    return kafka.records_as_text(topic_records(spark, root))


# 2019-01-17 12:00:00 UTC in epoch seconds.
SEEK_EPOCH_S = 1547726400


def kafka_records_since_timestamp(spark: SparkSession, root: str, epoch_s: int = SEEK_EPOCH_S) -> DataFrame:
    return kafka.since_timestamp(topic_records(spark, root), F.timestamp_seconds(F.lit(epoch_s)))


def consumer_next_offsets(spark: SparkSession, root: str) -> DataFrame:
    return kafka.next_offsets(topic_records(spark, root))


def keyed_topic_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current value of every key of the keyed topic."""
    return kafka.snapshot(topic_records(spark, root), "sensor_keyed")


def topic_producer_retries(spark: SparkSession, root: str) -> DataFrame:
    """All topics' records, with retries folded into the record they repeat."""
    return kafka.without_retries(topic_records(spark, root))


def published_text_to_readings(spark: SparkSession, root: str) -> DataFrame:
    """Read published readings back into a table, beside one of other values;
    returns the written readings."""
    accepted, others = kafka.published_readings(topic_records(spark, root))
    work = new_work_dir(spark, "published")
    others.write.parquet(f"{work}/others")
    accepted.write.parquet(f"{work}/readings")
    return spark.read.parquet(f"{work}/readings")


def union_reading_sources(spark: SparkSession, root: str) -> DataFrame:
    """Readings from landed files and both reading topics in one frame, with
    their origin and position; duplicates kept."""
    files, _ = parse_landed(landed_lines(spark, root))
    files = files.select(
        F.lit("file").alias("origin"),
        F.concat_ws(":", "path", F.col("line_no").cast("string")).alias("locator"),
        "id", "epoch_s", "temperature",
    )
    topics = kafka.text_readings(topic_records(spark, root)).select(
        F.col("topic").alias("origin"),
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("locator"),
        "id", "epoch_s", "temperature",
    )
    return files.unionByName(topics)


# -- note lines --------------------------------------------------------------------

def word_count(spark: SparkSession, root: str) -> DataFrame:
    return words.word_count(text_lines(spark, root))


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    return words.running_word_count(text_lines(spark, root))

