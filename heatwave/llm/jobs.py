"""Corpus jobs: each applies one operator to a folder of Parquet tables.

Every function takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwave.llm import (
    collocations, contamination, grammar, html, language, manifest, mixing, neardup, packing, quality, topk, toxicity,
    urlrules,
)
from heatwave.llm.tokens import tokenizer_path
from heatwave.session import new_work_dir
from heatwave.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as grammar-compressed token-id files, read them
    back, and return each document's place, length and checksum."""
    path = new_work_dir(spark, "token-files")
    grammar.write_token_files(table(spark, root, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return grammar.token_digests(spark, path)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.packed_documents(table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest integer inner products for every hundredth vector."""
    vectors = topk.quantized(table(spark, root, "embeddings"), "vec_id", "embedding", scale=1024)
    found = topk.top_k(vectors, vectors.where("id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The longest URL rule for every page, and its verdict."""
    pages = table(spark, root, "pages").select(
        F.col("page_id").alias("id"), urlrules.url_host(F.col("url")).alias("host"),
        urlrules.url_path(F.col("url")).alias("path"))
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlrules.judged_urls(pages, rules).withColumnRenamed("id", "page_id")


def fold(parts: int) -> Column:
    """The part of ``parts`` that a document's id falls into."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def identify_languages(docs: DataFrame) -> DataFrame:
    """Language of each document, learned from documents outside fold 1 of 3."""
    return language.identified(docs, language.fit(docs.where(fold(3) != 1)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    found = identify_languages(table(spark, root, "documents"))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels outside fold 0 of 5."""
    return labels.where(fold(5) != 0)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of each document, learned from the training labels."""
    return toxicity.scored(docs, toxicity.fit(docs, training_labels(labels)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, with the examples that say so."""
    found = score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies among all documents, by four-word shingles."""
    found = neardup.near_duplicates(table(spark, root, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with how much of each."""
    return contamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, root, "pages").select("page_id", "url", "html", urlrules.url_host(F.col("url")).alias("host"))
    return html.extracted(pages)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with its source as the site and its language
    as the section; learned from labels outside fold 0 of 5."""
    docs = table(spark, root, "documents")
    model = quality.fit(docs, table(spark, root, "labels").where(fold(5) != 0))
    return quality.graded(docs.select("doc_id", "text", F.col("source").alias("site"), F.col("lang").alias("section")), model)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of every language."""
    return collocations.collocations(table(spark, root, "documents"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, tried on altered copies: every second one,
    by its id, loses its line feeds, which shows if it had any."""
    values = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    altered = values | {"text": F.when(fold(2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))}
    leaves = table(spark, root, "documents").select(
        "doc_id", "source", manifest.leaf_digest(*values.values()).alias("digest"),
        manifest.leaf_digest(*altered.values()).alias("altered"))
    found = manifest.manifest(leaves, "source", "doc_id").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        manifest.folded(F.col("altered"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix of the sources."""
    docs = table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mixed(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
