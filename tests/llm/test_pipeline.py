"""The pipeline's stages on rows without an id and with ids that repeat.  All
texts here are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "the of and house water winter when there thing other people morning".split()


def test_rows_are_rejected_whatever_their_id(spark, tmp_path):
    rng = random.Random(4)

    def text(*extra):
        return " ".join([*(rng.choice(WORDS) + str(rng.randrange(50)) * (k % 3 == 0) for k in range(60)), *extra])

    item = " ".join(f"question{k}" for k in range(20))
    copy = text()
    rows = [(i, text(*["snarkwuzz"] * (i % 4 == 0))) for i in range(200)]
    kept = [(i, t) for i, t in rows if i % 4]
    rows += [(None, text("snarkwuzz")), (None, None), (None, text(item)), (7, text("snarkwuzz")), (7, text(item))]
    rows += [(500, copy), (500, copy), (None, copy), (499, copy + " end"), (None, copy)]
    unnamed, again = (None, text()), (7, text())
    rows += [unnamed, again]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'en' as lang"),
        "labels": spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200) if i != 7], "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id bigint, text string")}
    for name, table in tables.items():
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    found = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert found == sorted([*kept, (499, copy + " end"), unnamed, again], key=str)


def test_without_known_languages_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None, 1), (2, None, None, 2)], "doc_id bigint, text string, lang string, row_key bigint")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_unknown_languages(spark, docs, "").collect()) == [1, 2]
    assert corpus_pipeline.drop_unknown_languages(spark, docs.limit(0), "").count() == 0
