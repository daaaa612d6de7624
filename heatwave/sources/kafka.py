"""Message-topic records: reading them and decoding their payloads.

Records have the columns Spark's Kafka source produces (topic, partition,
offset, key, value, timestamp, timestamp type).  ``kafka_source`` reads a
live cluster; the functions below work on any frame of that shape, live or
a table of consumed records, batch or streaming.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwave.functions.numbers import parse_double, parse_long
from heatwave.functions.text import utf8_text
from heatwave.operators.ordered import DEFAULT_MAX_CHUNKS, DEFAULT_ROWS_PER_CHUNK, carry, split_hot_keys
from heatwave.operators.parse import reading_fields

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type"]


def kafka_source(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | None = None,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    starting_timestamp: int | None = None,
    min_partitions: int | None = None,
    assign: dict[str, list[int]] | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Records of ``topics`` (comma-separated), or of the partitions in
    ``assign`` ({topic: [partition, ...]}), from a Kafka cluster.

    Streaming queries keep consumed offsets in their checkpoint, so a
    restart resumes after the last committed batch; ``starting_offsets`` only
    applies to a query's first run (it may also be a JSON map of offsets per
    partition).  ``starting_timestamp`` (epoch ms) seeks every partition to
    its first record at or after that time.
    """
    reader = spark.readStream if streaming else spark.read
    r = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if assign:
        r = r.option("assign", json.dumps(assign))
    else:
        r = r.option("subscribe", topics)
    if starting_timestamp is not None:
        r = r.option("startingTimestamp", str(starting_timestamp))
    else:
        r = r.option("startingOffsets", starting_offsets)
    if min_partitions:
        r = r.option("minPartitions", str(min_partitions))
    for k, v in (extra_options or {}).items():
        r = r.option(k, v)
    return r.load().withColumnRenamed("timestampType", "timestamp_type").select(*RECORD_COLUMNS)


def text_values(records: DataFrame, topic: str = "sensor") -> DataFrame:
    """(partition, offset, value) of one topic, values decoded as UTF-8 with
    invalid bytes replaced; producer retries stay separate records."""
    return records.filter(F.col("topic") == topic).select("partition", "offset", utf8_text("value").alias("value"))


def records_as_text(records: DataFrame) -> DataFrame:
    """Every record with key and value as text beside its position and time."""
    return records.select(
        "topic", "partition", "offset",
        utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"),
        "timestamp", "timestamp_type",
    )


def parsed_readings(records: DataFrame, topics: tuple[str, ...] = ("sensor", "sensor_keyed")) -> DataFrame:
    """Records of ``topics`` with their value parsed as a reading line:
    topic, partition, offset, id, epoch_s, temperature and ``_ok``."""
    r = records.filter(F.col("topic").isin(list(topics))).select(
        "topic", "partition", "offset", utf8_text("value").alias("value")
    )
    return r.withColumns(reading_fields("value"))


def text_readings(records: DataFrame, topics: tuple[str, ...] = ("sensor", "sensor_keyed")) -> DataFrame:
    """(topic, partition, offset, id, epoch_s, temperature) of records whose
    value parses; null and malformed values give no row."""
    return parsed_readings(records, topics).filter("_ok").select(
        "topic", "partition", "offset", "id", "epoch_s", "temperature"
    )


def unparsable_records(records: DataFrame, topics: tuple[str, ...] = ("sensor", "sensor_keyed")) -> DataFrame:
    """The quarantine: (topic, partition, offset, value) of records whose
    value does not parse as a reading line (null values included)."""
    return parsed_readings(records, topics).filter(~F.col("_ok")).select("topic", "partition", "offset", "value")


def next_offsets(records: DataFrame) -> DataFrame:
    """(topic, partition, first_offset, next_offset, records): where a
    restarted consumer resumes, per partition that holds records."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def since_timestamp(records: DataFrame, ts) -> DataFrame:
    """(topic, partition, offset, timestamp) from the first record of each
    partition stamped at or after ``ts`` onward, as a consumer seeking by time
    reads: later records follow even if their create time steps back.

    The start offsets form one row per topic partition, so adaptive execution
    can send them to every task.
    """
    start = (
        records.filter(F.col("timestamp") >= ts)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_start"))
    )
    joined = records.select("topic", "partition", "offset", "timestamp").join(start, ["topic", "partition"])
    return joined.filter(F.col("offset") >= F.col("_start")).drop("_start")


def snapshot(records: DataFrame, topic: str) -> DataFrame:
    """(partition, key, offset, value, timestamp): the state that a keyed topic
    describes, which log compaction leaves behind.

    The last record of a key in its partition stands; a null value deletes the
    key until it is written again.  Records without a key are left out.  Offsets
    order one partition only, so a key in several partitions has several rows.
    """
    keyed = records.filter((F.col("topic") == topic) & F.col("key").isNotNull())
    last = F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("_last")
    return keyed.groupBy("partition", "key").agg(last).select("partition", "key", "_last.*").filter(F.col("value").isNotNull())


def without_retries(records: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, max_chunks: int = DEFAULT_MAX_CHUNKS) -> DataFrame:
    """Records with the producer's retries folded into the record they repeat:
    ``deliveries`` counts both, ``last_offset`` is the last retry's.

    A retry has the key and value of the record directly before it in its
    partition.  A large partition is cut into ranges of offsets, and each range
    is told the last record and the last first delivery before it.
    """
    place = ["topic", "partition"]
    chunked = split_hot_keys(records.select(*place, "offset", "key", "value", "timestamp"), place, "offset", rows_per_chunk, max_chunks)
    content = F.struct("key", "value")
    rows = carry(chunked, {"_last": (F.max_by(F.struct("offset", content.alias("content")), "offset"), "max")})
    before = F.coalesce(F.lag(content).over(chunked.window()), F.col("_last.content"))
    first = before.isNull() | ~content.eqNullSafe(before)
    rows = rows.withColumn("_first", F.when(first, F.col("offset"))).drop("_last")
    rows = carry(replace(chunked, df=rows), {"_open": (F.max("_first"), "max")})
    record = F.coalesce(F.max("_first").over(chunked.running()), F.col("_open"))
    own = F.max(F.when(F.col("_first").isNotNull(), F.struct("key", "value", "timestamp")))
    return rows.withColumn("_record", record).groupBy(*place, "_record").agg(
        own.alias("_own"), F.count(F.lit(1)).alias("deliveries"), F.max("offset").alias("last_offset"),
    ).select(*place, F.col("_record").alias("offset"), "_own.*", "deliveries", "last_offset")


# A reading's text form.  The id may hold anything, so it ends at the last place
# where the next field can begin.
_TEXT_FORM = r"(?s)\ASensorReading\{id='(.*)', timeStamp=(.*?), temperature=(.*)\}\z"


def published_readings(records: DataFrame, topic: str = "sensor_out") -> tuple[DataFrame, DataFrame]:
    """(readings, others): values in the text form read back into typed
    readings, and the records with any other value."""
    text = records.filter(F.col("topic") == topic).select("topic", "partition", "offset", utf8_text("value").alias("value"))
    field = [F.regexp_extract("value", _TEXT_FORM, k) for k in (1, 2, 3)]
    known = field[2] != "null"
    parsed = text.withColumns({"id": field[0], "epoch_s": parse_long(field[1]), "temperature": F.when(known, parse_double(field[2]))})
    ok = F.coalesce(F.col("value").rlike(_TEXT_FORM) & F.col("epoch_s").isNotNull() & (~known | F.col("temperature").isNotNull()), F.lit(False))
    return (parsed.filter(ok).select("partition", "offset", "id", "epoch_s", "temperature"),
            parsed.filter(~ok).select("topic", "partition", "offset", "value"))
