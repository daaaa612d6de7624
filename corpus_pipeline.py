"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last returns the packed pieces.  Between
stages the documents are written as Parquet and read again.  The first stage
adds a key for each row, by which all stages tell rows apart: ``doc_id`` may be
null or occur more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwave.llm import contamination, jobs, language, neardup, packing, toxicity
from heatwave.llm.tokens import tokenizer_path
from heatwave.session import checkpointed, new_work_dir

KEY = "row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, made of the number of a row's file and its place there,
    so that it is the same each time the files are read."""
    files = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "_number bigint, _file string")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    key = F.shiftleft("_number", 40).bitwiseOR(F.col("_row"))
    return placed.join(F.broadcast(numbers), "_file").select(*docs.columns, key.alias(KEY))


def by_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the rows' keys as their ``doc_id``."""
    return docs.withColumn("doc_id", F.col(KEY))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose key is a ``doc_id`` in ``rejected``."""
    keys = rejected.select(F.col("doc_id").alias(KEY)).distinct()
    return docs.join(keys, KEY, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    index = toxicity.fit(docs, jobs.training_labels(jobs.table(spark, sf_dir, "labels")))
    docs = with_row_keys(docs)
    return without(docs, toxicity.scored(by_key(docs), index).where("score >= 0.5"))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in no language that the others teach: null texts,
    texts without a letter, and texts that fit several languages alike.  If no
    document names its language, none can be judged and all stay."""
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    return without(docs, jobs.identify_languages(by_key(docs)).where("ambiguous"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies: that with the smallest id, and
    of several such rows the first."""
    groups = neardup.near_duplicates(by_key(docs)).select(F.col("doc_id").alias(KEY), "component_id")
    members = checkpointed(groups.join(docs.select(KEY, "doc_id"), KEY))
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", KEY)
    kept = members.groupBy("component_id").agg(F.min(order)[KEY].alias("kept"), F.count("*").alias("n")).where("n > 1")
    return without(docs, members.join(kept, "component_id").where(F.col(KEY) != F.col("kept")).select(F.col(KEY).alias("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold at least half of a benchmark item."""
    return without(docs, contamination.contaminated(by_key(docs), jobs.table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of 2,048 tokens."""
    return packing.packed_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
