"""Document quality by hierarchical empirical Bayes.

A logistic classifier over the shape of a text gives each document's own
evidence.  Sites, and sections within sites, get rates from the documents they
hold; those with few documents are shrunk towards the level above, by as much
as the levels really differ.  A document's score joins both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwave.llm.text import map_text, text_bytes, word_hashes
from heatwave.session import checkpointed

_KIND = np.zeros(256, np.int64)
_KIND[65:91], _KIND[97:123], _KIND[128:], _KIND[48:58] = 1, 2, 2, 3
for _b in b"!\"#$%&()*+/:;<=>?@[\\]^_`{|}~":
    _KIND[_b] = 4
SHAPES = ["words", "word_length", "distinct", "repeated", "upper", "digits", "symbols"]


def text_shapes(texts: pa.Array) -> np.ndarray:
    """A row for each text: log of its words, bytes a word, share of distinct
    words, of words that repeat the one before, and of bytes that are upper-case
    letters, digits and symbols.  A text without words gives zeros."""
    data, offsets = text_bytes(texts)
    words, at = word_hashes(texts)
    size, n = np.maximum(np.diff(offsets), 1), np.diff(at)
    kinds = np.bincount(np.repeat(np.arange(len(n)), np.diff(offsets)) * 5 + _KIND[data], minlength=5 * len(n)).reshape(-1, 5)
    owner = np.repeat(np.arange(len(n)), n)
    same = np.bincount(owner[1:], (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]), minlength=len(n)) if len(words) else 0 * n
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(at[:-1], at[1:])], float)
    rows = np.stack([np.log1p(n), np.minimum(size / np.maximum(n, 1), 50), distinct / np.maximum(n, 1) ** 0.9,
                     same / np.maximum(n, 1), kinds[:, 1] / size, kinds[:, 3] / size, kinds[:, 4] / size], axis=1)
    return np.where(n[:, None] > 0, rows, 0.0)


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, rounds: int = 30) -> np.ndarray:
    """Logistic weights from at most ``max_examples`` labelled documents, picked
    by a hash of their id: mean and scale of each shape, its weight, and the
    constant.  ``labels`` holds ``doc_id`` and ``quality``."""
    picked = (labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))

    def shapes(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([part.column("quality"), *text_shapes(part.column("text")).T.copy()], ["quality", *SHAPES])

    rows = map_text(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text"), shapes,
                    "quality int, " + ", ".join(f"{s} double" for s in SHAPES)).toPandas().to_numpy(float)
    if not len(rows):
        return np.concatenate([np.zeros(len(SHAPES)), np.ones(len(SHAPES)), np.zeros(len(SHAPES) + 1)])
    y, x = rows[:, 0], rows[:, 1:]
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.concatenate([(x - mean) / scale, np.ones((len(x), 1))], axis=1)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 1e-2 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights)), slope)
    return np.concatenate([mean, scale, weights])


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents a group's prior is worth: the fewer, the more groups
    differ beyond chance.  By the method of moments."""
    rate, spread = F.col("sum") / F.col("n"), prior * (1 - prior)
    apart, chance, within = groups.agg(
        F.avg((rate - prior) ** 2), F.avg((F.col("squares") / F.col("n") - rate ** 2) / F.col("n")), F.avg(spread)).first()
    return float(np.clip(within / max(apart - chance, 1e-6) - 1, 1, 1e6)) if apart is not None else 1.0


def graded(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Grade each row of ``docs`` (``doc_id``, ``text``, ``site``, ``section``).

    Returns ``doc_id``, ``text_score`` (the text alone), ``section_rate`` (the
    share of good documents expected in its section), ``score`` and ``good``
    (score at least a half).  Null sites and sections are groups of their own.
    Null and empty texts are graded by their zero shape.
    """
    mean, scale, weights = np.split(model, [len(SHAPES), 2 * len(SHAPES)])

    def judge(part: pa.RecordBatch) -> pa.RecordBatch:
        odds = (text_shapes(part.column("text")) - mean) / scale @ weights[:-1] + weights[-1]
        return pa.record_batch([part.column("doc_id"), part.column("site"), part.column("section"),
                                pa.array(1 / (1 + np.exp(-np.clip(odds, -10, 10))))],
                               ["doc_id", "site", "section", "text_score"])

    known = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(c) for c in ("site", "section")]
    rows = checkpointed(map_text(docs.select(F.col("doc_id").cast("bigint"), "text", *known), judge,
                                 "doc_id bigint, site string, section string, text_score double"))
    p = F.col("text_score")
    sections = rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(p).alias("sum"), F.sum(p * p).alias("squares"))
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "sum", "squares")])
    total = sites.agg(F.sum("sum") / F.sum("n")).first()[0]
    base = F.lit(float(total if total is not None else 0.5))
    worth = _strength(sites, base)
    sites = sites.select("site", ((F.col("sum") + worth * base) / (F.col("n") + worth)).alias("site_rate"))
    sections = sections.join(sites, "site")
    worth = _strength(sections, F.col("site_rate"))
    sections = sections.select("site", "section", ((F.col("sum") + worth * F.col("site_rate")) / (F.col("n") + worth)).alias("section_rate"))
    odds = _logit(p) + _logit(F.col("section_rate")) - _logit(base)
    return (rows.join(sections, ["site", "section"])
            .select("doc_id", "text_score", "section_rate", (1 / (1 + F.exp(-odds))).alias("score"))
            .withColumn("good", F.col("score") >= 0.5))
