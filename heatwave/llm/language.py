"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  For every bit a naive Bayes classifier
over letter trigrams tells the languages with a 1 from those with a 0.  A
text gets the language whose codeword costs the least logistic loss, summed
over the bits with weights for how well each bit separates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwave.llm.text import map_text, text_bytes, text_slices

BUCKETS = 1 << 14
UNKNOWN = "und"
#: Every byte that is neither an ASCII letter nor part of a longer character
#: becomes a space.
LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every three neighbouring bytes of lower-case texts, and
    ``n + 1`` offsets.  Runs without a letter, and those that reach into the
    next text, go to bucket 0, which carries no weight."""
    data, offsets = text_bytes(texts)
    b = LETTERS[data].astype(np.uint32)
    code = np.full(len(b), 0x202020, np.uint32)
    if len(b) > 2:
        code[:-2] = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        for back in (1, 2):
            last = offsets[1:] - back
            code[last[(last >= 0) & (np.diff(offsets) >= back)]] = 0x202020
    bucket = ((code * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int32)
    bucket[code == 0x202020] = 0
    return bucket, offsets


def codewords(n: int) -> np.ndarray:
    """An ``n`` by bits table of 0 and 1: all ways to split up to five
    languages in two; for more, the best of some seeded random tables."""
    if n < 2:
        return np.zeros((n, 0), np.int8)
    if n <= 5:
        splits = np.arange(1, 1 << (n - 1))
        return ((splits[None, :] >> np.arange(n)[:, None]) & 1).astype(np.int8)
    bits = 10 * int(np.ceil(np.log2(n)))
    best, distance = None, -1
    for seed in range(50):
        order = np.random.default_rng(seed).permuted(np.tile(np.arange(n), (bits, 1)), axis=1).T
        table = (order < n // 2).astype(np.int8)
        apart = (table[:, None] != table[None]).sum(axis=2)[~np.eye(n, dtype=bool)].min()
        if apart > distance:
            best, distance = table, apart
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # bits x buckets: log odds of a 1
    trust: np.ndarray    # weight of each bit's loss

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest language and its share of the belief."""
        bucket, offsets = trigrams(texts)
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        used = np.concatenate([[0], np.cumsum(bucket > 0)])
        size = np.sqrt(np.maximum(used[offsets[1:]] - used[offsets[:-1]], 1))
        loss = np.zeros((len(texts), len(self.languages)))
        for bit, weight in enumerate(self.weights):
            total = np.concatenate([[0.0], np.cumsum(weight[bucket], dtype=np.float64)])
            odds = (total[offsets[1:]] - total[offsets[:-1]]) / size
            sign = np.where(self.codes[:, bit] == 1, 1.0, -1.0)
            loss += self.trust[bit] * np.logaddexp(0, -odds[:, None] * sign[None, :])
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        belief /= belief.sum(axis=1, keepdims=True)
        return belief.argmax(axis=1), belief.max(axis=1)


def fit(texts: DataFrame) -> LanguageModel:
    """Learn from all rows of ``texts`` (``text``, ``lang``) whose language is
    not null.  Only the trigram counts of each language reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            bucket, offsets = trigrams(part.column("text"))
            coded = part.column("lang").dictionary_encode()
            owner = np.repeat(coded.indices.to_numpy(), np.diff(offsets))
            for k, lang in enumerate(coded.dictionary.to_pylist()):
                seen = np.bincount(bucket[owner == k], minlength=BUCKETS)
                counts[lang] = counts.get(lang, 0) + seen
        for lang, seen in counts.items():
            at = np.flatnonzero(seen)
            yield pa.record_batch({"lang": [lang] * len(at), "bucket": at.astype(np.int32), "n": seen[at]})

    rows = (texts.where("lang is not null").select(F.lower("text").alias("text"), "lang")
            .mapInArrow(count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["lang"]) if len(rows) else [], rows["bucket"].astype(int)] = rows["n"]
    counts[:, 0] = 0
    share = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights, trust = np.zeros((codes.shape[1], BUCKETS), np.float32), np.zeros(codes.shape[1])
    for bit in range(codes.shape[1]):
        one, zero = (share[codes[:, bit] == v].mean(axis=0) for v in (1, 0))
        weights[bit] = np.log(one / zero)
        weights[bit, 0] = 0
        trust[bit] = ((one - zero) * np.log(one / zero)).sum()
    return LanguageModel(languages, codes, weights, trust / max(trust.sum() / max(len(trust), 1), 1e-9))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identified(docs: DataFrame, model: LanguageModel, certain: float = 0.6) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` for each row of
    ``docs`` (``doc_id``, ``text``).

    A text that is null or has no letter, and any text when the model knows no
    language, gets ``und`` and score 0.  ``ambiguous`` marks scores below
    ``certain``.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(part: pa.RecordBatch) -> pa.RecordBatch:
        known = part.column("letters").to_numpy(zero_copy_only=False)
        best, score = model.predict(part.column("text"))
        score = np.where(known, score, 0.0)
        return pa.record_batch({
            "doc_id": part.column("doc_id"), "lang_pred": pa.array(names[np.where(known, best, -1)], pa.string()),
            "score": score, "ambiguous": score < certain})

    rows = docs.select("doc_id", F.lower("text").alias("text"), has_letter(F.col("text")).alias("letters"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_text(rows, predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
