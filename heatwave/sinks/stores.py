"""Latest-value stores: a key-value hash, a search index and a relational
table.

Each sink writes the state that "last arrival wins" leaves behind, so
replaying the same input leaves the store unchanged.  Rows are computed by
Spark; writing happens per task (``foreachPartition``) through a client made
by a factory the caller passes, one client per task, with pipelined or bulk
requests.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwave.functions.numbers import double_text
from heatwave.operators.running import latest_per_key, with_temperature

HASH_NAME = "sensor_temp"
SEARCH_INDEX = "sensor"


# -- key-value hash -----------------------------------------------------------

def latest_hash_fields(readings: DataFrame, hash_name: str = HASH_NAME) -> DataFrame:
    """(hash, field, value): per sensor its latest temperature as text."""
    return hash_fields(latest_per_key(readings), hash_name)


def hash_fields(latest: DataFrame, hash_name: str = HASH_NAME) -> DataFrame:
    """(hash, field, value) of rows with an ``id`` and its ``temperature``."""
    return latest.select(F.lit(hash_name).alias("hash"), F.col("id").alias("field"),
                         double_text("temperature").alias("value"))


def write_hash(fields: DataFrame, client_factory: Callable[[], Any], batch: int = 1000) -> None:
    """``HSET hash field value`` for every row, pipelined in batches.  The
    client needs ``pipeline()`` returning an object with ``hset`` and
    ``execute`` (the redis-py interface)."""

    def write(rows: Iterable) -> None:
        client = client_factory()
        pipe = client.pipeline()
        n = 0
        for row in rows:
            pipe.hset(row["hash"], row["field"], row["value"])
            n += 1
            if n % batch == 0:
                pipe.execute()
        pipe.execute()

    fields.foreachPartition(write)


# -- search index ---------------------------------------------------------------

def search_documents(readings: DataFrame, index: str = SEARCH_INDEX) -> DataFrame:
    """(seq, doc_id, index, source): one document per reading with its fields
    as strings.  The document id is derived from ``seq``, so a replay
    overwrites the same documents instead of adding copies."""
    r = with_temperature(readings)
    source = F.to_json(F.struct(
        F.col("id").alias("id"),
        double_text("temperature").alias("temperature"),
        F.col("epoch_s").cast("string").alias("time"),
    ))
    return r.select(
        "seq",
        F.concat(F.lit("reading-"), F.col("seq").cast("string")).alias("doc_id"),
        F.lit(index).alias("index"),
        source.alias("source"),
    )


def line_documents(readings: DataFrame, index: str = SEARCH_INDEX) -> DataFrame:
    """(path, line_no, index, doc_id, id, temperature, time): one document per
    parsed line of a landed file, its fields as strings."""
    return readings.select(
        "path", "line_no", F.lit(index).alias("index"), F.concat_ws("#", "path", F.col("line_no").cast("string")).alias("doc_id"),
        "id", double_text("temperature").alias("temperature"), F.col("epoch_s").cast("string").alias("time"))


def bulk_actions(doc_id: str, index: str, source: str) -> list[str]:
    """The two NDJSON lines of one ``index`` action in a bulk request."""
    import json

    return [json.dumps({"index": {"_index": index, "_id": doc_id}}, separators=(",", ":")), source]


def write_documents(docs: DataFrame, send_bulk: Callable[[str], Any], batch: int = 500) -> None:
    """Index documents in bulk requests of ``batch`` actions; ``send_bulk``
    receives the NDJSON body."""

    def write(rows: Iterable) -> None:
        lines: list[str] = []
        for row in rows:
            lines.extend(bulk_actions(row["doc_id"], row["index"], row["source"]))
            if len(lines) >= 2 * batch:
                send_bulk("\n".join(lines) + "\n")
                lines = []
        if lines:
            send_bulk("\n".join(lines) + "\n")

    docs.foreachPartition(write)


# -- relational upsert ------------------------------------------------------------

def upserted_target(target: DataFrame, latest: DataFrame) -> DataFrame:
    """The target table after an upsert of ``latest`` (id, temp): ids with a
    new value are updated or inserted, the rest keep their row.  Both sides
    hold one row per id, so this is one shuffle join."""
    t = target.select("id", F.col("temp").alias("_old"))
    n = latest.select("id", F.col("temp").alias("_new"), F.lit(True).alias("_has"))
    merged = t.join(n, "id", "full_outer")
    return merged.select("id", F.when(F.col("_has"), F.col("_new")).otherwise(F.col("_old")).alias("temp"))


def latest_temps(readings: DataFrame) -> DataFrame:
    """(id, temp) of each sensor's last-arrived reading."""
    return latest_per_key(readings).select("id", F.col("temperature").alias("temp"))


def upsert_statements(url: str, table: str, staging: str, key: str = "id", value: str = "temp") -> tuple[str, str]:
    """The statements that create an empty ``staging`` table with the column
    types of ``table``, and that upsert its rows into ``table``.

    MySQL and MariaDB update through ``table``'s unique key; others use a
    ``MERGE``.  Column names are quoted as Spark's JDBC writer creates them.
    Standard SQL compares ``VARCHAR`` values as if padded with spaces, so the
    ``MERGE`` also asks for equal lengths: ids that differ by a trailing space
    stay different rows.
    """
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        k, v = f"`{key}`", f"`{value}`"
        return (f"CREATE TABLE {staging} AS SELECT {k}, {v} FROM {table} WHERE 1 = 0",
                f"INSERT INTO {table} ({k}, {v}) SELECT {k}, {v} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {v} = VALUES({v})")
    k, v = f'"{key}"', f'"{value}"'
    return (f"CREATE TABLE {staging} AS SELECT {k}, {v} FROM {table} WITH NO DATA",
            f"MERGE INTO {table} t USING {staging} s ON t.{k} = s.{k} AND LENGTH(t.{k}) = LENGTH(s.{k}) "
            f"WHEN MATCHED THEN UPDATE SET {v} = s.{v} "
            f"WHEN NOT MATCHED THEN INSERT ({k}, {v}) VALUES (s.{k}, s.{v})")


def jdbc_upsert(spark: SparkSession, latest: DataFrame, url: str, table: str,
                properties: dict[str, str] | None = None) -> None:
    """Upsert (id, temp) rows into ``table`` over JDBC.

    The rows are written in parallel to a staging table of this run's own,
    then one statement applies them in the database, so the target changes in
    a single transaction and a replay leaves it unchanged.  Databases whose
    DOUBLE has no NaN or infinities (Derby, MySQL) reject such values.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    create, upsert = upsert_statements(url, table, staging)
    props = dict(properties or {})
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, _java_props(jvm, props))
    try:
        statement = conn.createStatement()
        statement.executeUpdate(create)
        try:
            latest.select("id", "temp").write.mode("append").option("batchsize", "1000").jdbc(
                url, staging, properties=props)
            conn.setAutoCommit(False)
            statement.executeUpdate(upsert)
            conn.commit()
        finally:
            conn.setAutoCommit(True)
            statement.executeUpdate(f"DROP TABLE {staging}")
            statement.close()
    finally:
        conn.close()


def _java_props(jvm, props: dict[str, str]):
    p = jvm.java.util.Properties()
    for k, v in props.items():
        p.setProperty(k, v)
    return p
