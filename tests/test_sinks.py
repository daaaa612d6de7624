"""Store writers: an embedded Derby database for the JDBC upsert, and
in-memory stand-ins for the hash store and the search index (made up for
the test; no service is contacted)."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from functools import partial

from pyspark.sql import functions as F

from heatwave.plans import readings
from heatwave.sinks import stores
from heatwave.sources.tables import sensor_readings, sensor_temp
from tests.clients import FileHash, FileProducer, received


def test_jdbc_upsert_updates_inserts_and_replays(spark, sf001, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    initial = sensor_temp(spark, sf001)
    initial.write.option("createTableColumnTypes", "id VARCHAR(256), temp DOUBLE").jdbc(url, "sensor_temp")
    latest = stores.latest_temps(sensor_readings(spark, sf001))
    expected = {r.id: r.temp for r in stores.upserted_target(initial, latest).collect()}
    for _ in range(2):  # the second run replays the same input
        stores.jdbc_upsert(spark, latest, url, "sensor_temp")
        got = {r.ID if "ID" in r else r.id: r for r in spark.read.jdbc(url, "sensor_temp").collect()}
        got = {r[0]: r[1] for r in got.values()}
        assert got == expected


def test_hash_writer(spark, sf001, tmp_path):
    fields = stores.latest_hash_fields(sensor_readings(spark, sf001))
    want = {r.field: r.value for r in fields.collect()}
    for _ in range(2):  # the second run replays the same input
        stores.write_hash(fields, partial(FileHash, str(tmp_path)), batch=7)
        assert FileHash(str(tmp_path)).contents("sensor_temp") == want


def test_text_messages_are_sent_without_a_key(spark, sf001, tmp_path):
    want = [r.value for r in readings.kafka_text_sink(spark, sf001, partial(FileProducer, str(tmp_path))).collect()]
    got = [m for batch in received(str(tmp_path)) for m in batch]
    assert {(m["topic"], m["key"]) for m in got} == {("sinkTest", None)}
    assert sorted(m["value"] for m in got) == sorted(want)


def test_keyed_records_keep_their_order(spark, sf001, tmp_path):
    sent = readings.kafka_record_publish(spark, sf001, partial(FileProducer, str(tmp_path))).orderBy("seq").collect()
    want, got = defaultdict(list), defaultdict(list)
    for r in sent:
        want[r.key.decode()].append(r.value.decode())
    for batch in received(str(tmp_path)):
        for m in batch:
            got[m["key"]].append(m["value"])
    assert got == want


def test_bulk_documents(spark, sf001, tmp_path):
    docs = stores.search_documents(sensor_readings(spark, sf001))
    out = str(tmp_path)

    def send(body: str) -> None:
        import uuid

        with open(os.path.join(out, f"bulk-{uuid.uuid4().hex}.ndjson"), "w") as f:
            f.write(body)

    stores.write_documents(docs, send, batch=100)
    actions, sources = [], []
    for name in os.listdir(out):
        lines = open(os.path.join(out, name)).read().splitlines()
        actions += [json.loads(x) for x in lines[0::2]]
        sources += lines[1::2]
    assert len(actions) == docs.count()
    ids = [a["index"]["_id"] for a in actions]
    assert len(set(ids)) == len(ids)
    assert {a["index"]["_index"] for a in actions} == {"sensor"}
    again = {r.doc_id for r in stores.search_documents(sensor_readings(spark, sf001)).collect()}
    assert again == set(ids)


def test_upsert_statements():
    _, merge = stores.upsert_statements("jdbc:derby:db", "sensor_temp", "staging")
    assert merge.startswith('MERGE INTO sensor_temp t USING staging s ON t."id" = s."id"')
    _, mysql = stores.upsert_statements("jdbc:mysql://db/test", "sensor_temp", "staging")
    assert mysql == ("INSERT INTO sensor_temp (`id`, `temp`) SELECT `id`, `temp` FROM staging "
                     "ON DUPLICATE KEY UPDATE `temp` = VALUES(`temp`)")


def test_ids_longer_than_usual_are_upserted(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    long_id = "sensor_" + "9" * 400
    spark.createDataFrame([("sensor_1", 1.0)], "id string, temp double").write.option(
        "createTableColumnTypes", "id VARCHAR(1000), temp DOUBLE").jdbc(url, "sensor_temp")
    stores.jdbc_upsert(spark, spark.createDataFrame([(long_id, 2.0)], "id string, temp double"), url, "sensor_temp")
    assert {tuple(r) for r in spark.read.jdbc(url, "sensor_temp").collect()} == {("sensor_1", 1.0), (long_id, 2.0)}


def test_keyed_records_keep_key_order(spark, sf001):
    from heatwave.sinks.messages import keyed_records

    recs = keyed_records(sensor_readings(spark, sf001))
    ordered = recs.repartition("key").sortWithinPartitions("key", "seq")
    parts = ordered.withColumn("p", F.spark_partition_id()).groupBy("key").agg(F.countDistinct("p").alias("n"))
    assert parts.filter("n > 1").count() == 0
