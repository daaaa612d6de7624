"""Toxicity by the nearest labelled examples.

Texts become TF-IDF vectors over words and letter five-grams that tell toxic
examples from others.  The examples are kept in an inverted index whose postings are
grouped in blocks; each block's highest weights bound what its examples can
score, so a search skips blocks that cannot hold a nearest neighbour and is
still exact.  Neighbours vote by their cosine and serve as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.llm.language import LETTERS
from heatwave.llm.text import ALPHANUMERIC, map_text, text_bytes, text_slices, word_hashes
from heatwave.llm.tokens import gathered
from heatwave.session import checkpointed

BUCKETS = 1 << 22
GRAM = 5


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each five-gram of lower-case texts, and the row it is in."""
    data, offsets = text_bytes(texts)
    b = np.concatenate([LETTERS[data], np.full(GRAM, 32, np.uint8)]).astype(np.uint64)
    code = np.zeros(len(data), np.uint64)
    for k in range(GRAM):
        code = code << np.uint64(8) | b[k:k + len(data)]
    last = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    whole = last >= GRAM
    bucket = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)
    return bucket[whole], np.repeat(np.arange(len(texts)), np.diff(offsets))[whole]


def term_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word and each five-gram of lower-case texts, the row it
    is in, and the bucket before it in that row, 0 for the first.  Words tell
    where every part of a word is common; five-grams cover inflected words and
    scripts without spaces."""
    hashes, offsets = word_hashes(texts, ALPHANUMERIC)
    words = (hashes >> np.uint64(42)).astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(offsets))
    parts = [(bucket, row, np.where(np.diff(row, prepend=-1) == 0, np.roll(bucket, 1), 0))
             for bucket, row in (words, gram_buckets(texts))]
    bucket, row, before = (np.concatenate(x) for x in zip(*parts))
    return bucket, row, before


def telling(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int, chance: float) -> np.ndarray:
    """Which terms are over ten times as common among toxic examples, and so
    seldom by chance that ``chance`` such terms are expected among all."""
    share, expected = toxic / (toxic + clean), n_toxic / max(n_toxic + n_clean, 1)
    rest = np.where(clean > 0, (1 - share) / max(1 - expected, 1e-9), 1)
    evidence = toxic * np.log(share / expected) + clean * np.log(rest)
    common = (toxic + 0.5) / (n_toxic + 1) > 10 * (clean + 0.5) / (n_clean + 1)
    return common & (evidence > np.log(max(len(toxic), 1) / chance))


class ExampleIndex:
    """Labelled examples under the terms of a chosen vocabulary."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, block: int = 64):
        self.terms, self.idf, self.block = terms, idf, block
        self.term_of = np.full(BUCKETS, -1, np.int16)
        self.term_of[terms] = np.arange(len(terms))

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, terms and weights of unit length, by row."""
        bucket, row, _ = term_buckets(texts)
        term = self.term_of[bucket]
        key, count = np.unique(row[term >= 0] * len(self.terms) + term[term >= 0], return_counts=True)
        row, term = np.divmod(key, max(len(self.terms), 1))
        weight = (1 + np.log(count)) * self.idf[term]
        norm = np.sqrt(np.bincount(row, weight ** 2, minlength=len(texts)))
        return row, term, weight / norm[row]

    def fill(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray,
             ids: np.ndarray, toxic: np.ndarray, importance: np.ndarray, empty_score: float) -> None:
        """Take the examples.  They are ordered by label and strongest term,
        which puts like examples into the same block."""
        strongest = np.zeros(len(ids), np.int64)
        by_weight = np.argsort(weight, kind="stable")
        strongest[row[by_weight]] = term[by_weight]
        place = np.empty(len(ids), np.int64)
        place[np.lexsort((ids, strongest, toxic))] = np.arange(len(ids))
        order = np.argsort(place)
        self.ids, self.toxic, self.importance = ids[order], toxic[order], importance[order]
        blocks = -(-len(ids) // self.block)
        cell = term * blocks + place[row] // self.block
        postings = np.argsort(cell, kind="stable")
        self.example, self.weight = place[row][postings], weight[postings]
        self.begin = np.searchsorted(cell[postings], np.arange(len(self.terms) * blocks + 1))
        self.highest = np.zeros((len(self.terms), blocks))
        np.maximum.at(self.highest.reshape(-1), cell, weight)
        self.empty_score = empty_score

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosine above 0, ties to smaller
        ids.  The most promising blocks come first; of the others, only those
        that can reach the k-th cosine found there are opened."""
        bound = weight @ self.highest[term] + 1e-9
        order = np.argsort(-bound, kind="stable")
        opening = 1 + k // self.block * 2
        cosine = self._cosines(term, weight, order[:opening])
        least = np.partition(cosine, -k)[-k] if len(cosine) > k else 0.0
        others = order[opening:]
        cosine += self._cosines(term, weight, others[bound[others] >= max(least, 1e-6)])
        least = np.partition(cosine, -k)[-k] if len(cosine) > k else 0.0
        reach = np.flatnonzero((cosine >= least) & (cosine > 0))
        best = reach[np.lexsort((self.ids[reach], -cosine[reach]))[:k]]
        return best, cosine[best]

    def _cosines(self, term: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosines of the examples in ``blocks``; 0 for all others."""
        cell = (term[:, None] * self.highest.shape[1] + blocks[None, :]).ravel()
        begin, size = self.begin[cell], self.begin[cell + 1] - self.begin[cell]
        products = gathered(self.weight, begin, size) * np.repeat(np.repeat(weight, len(blocks)), size)
        return np.bincount(gathered(self.example, begin, size), products, minlength=len(self.ids))

    def score(self, texts: pa.Array, k: int, prior: float) -> tuple[np.ndarray, list[list[int]]]:
        """Calibrated scores and the ids of the neighbours behind them."""
        score, evidence = np.full(len(texts), self.empty_score), [[] for _ in range(len(texts))]
        if len(self.ids) and len(self.terms):
            row, term, weight = self.vectors(texts)
            begins = np.flatnonzero(np.diff(row, prepend=-1))
            for begin, end in zip(begins, [*begins[1:], len(row)]):
                best, cosine = self.nearest(term[begin:end], weight[begin:end], k)
                vote = cosine * self.importance[best]
                score[row[begin]] = ((vote * self.toxic[best]).sum() + prior * self.empty_score) / (vote.sum() + prior)
                evidence[row[begin]] = self.ids[best].tolist()
        return score, evidence


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Texts of at most ``per_label`` documents for each label, picked by a
    hash of the id.  ``labels`` holds ``doc_id`` and ``toxic``."""
    order = F.xxhash64("doc_id")
    picked = [labels.where(F.col("toxic") == v).select("doc_id", "toxic").orderBy(order, "doc_id").limit(per_label)
              for v in (0, 1)]
    return docs.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(picked[0].union(picked[1])), "doc_id")


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 3000, max_terms: int = 2048,
        chance: float = 0.05) -> ExampleIndex:
    """Build the index of examples.

    At most ``per_label`` examples of each label are kept; they also choose the
    vocabulary.  A term is taken when its surplus among toxic examples is no
    accident, however few of them are in its language.  Copies of a text repeat
    a term after the same word, so a term counts once for each term before it.
    Document frequencies are counted over all of ``docs``.
    Without examples of both labels the index is empty and every text scores
    the share of toxic labels.
    """
    total = {r[0]: r[1] for r in labels.where("toxic is not null").groupBy("toxic").count().collect()}
    share = total.get(1, 0) / max(sum(total.values()), 1)
    sample = checkpointed(labelled_sample(docs, labels, per_label).repartition(4, "doc_id"))

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, before = np.zeros((2, BUCKETS), np.int32), np.zeros(BUCKETS, np.int64)
        for part in text_slices(batches):
            bucket, row, previous = term_buckets(part.column("text"))
            toxic = part.column("toxic").to_numpy() == 1
            place, bit = np.divmod(np.unique((bucket * 64 + previous % 64)[toxic[row]]), 64)
            np.bitwise_or.at(before, place, np.int64(1) << bit)
            row, bucket = np.divmod(np.unique(row * BUCKETS + bucket), BUCKETS)
            for v in (0, 1):
                np.add.at(seen[v], bucket[toxic[row] == v], 1)
        at = np.flatnonzero(seen[1])
        yield pa.record_batch({"bucket": at, "clean": seen[0][at].astype(np.int64), "toxic": seen[1][at].astype(np.int64),
                               "before": before[at]})

    n = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    found = (sample.mapInArrow(presence, "bucket bigint, clean bigint, toxic bigint, before bigint")
             .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                                    F.bit_count(F.bit_or("before")).alias("before"))
             .where("toxic >= 3").orderBy("bucket").toPandas())
    bucket, without, within, bits = (found[c].to_numpy(np.int64) for c in ("bucket", "clean", "toxic", "before"))
    # Of 64 bits, each set by one in 64 preceding terms, the unset ones tell how many terms there were.
    apart = np.where(bits < 64, np.minimum(within, -64 * np.log1p(-np.minimum(bits, 63) / 64)), within)
    surplus = (within + 0.5) / (toxic + 1) - (without + 0.5) / (clean + 1)
    order = np.argsort(-surplus / np.sqrt(within + without + 1), kind="stable")
    terms = bucket[order[telling(without, apart, clean, toxic, chance)[order]][:max_terms]]
    index = ExampleIndex(terms, np.ones(len(terms)))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(terms), np.int64), 0
        for part in text_slices(batches):
            seen += np.bincount(index.vectors(part.column("text"))[1], minlength=len(terms))
            rows += part.num_rows
        yield pa.record_batch({"term": np.arange(-1, len(terms)), "n": np.array([rows, *seen])})

    if len(terms):
        found = (docs.select(F.lower("text").alias("text")).mapInArrow(frequencies, "term bigint, n bigint")
                 .groupBy("term").agg(F.sum("n")).collect())
        counts = np.zeros(len(terms) + 1)
        for term, count in found:
            counts[term] = count
        index.idf = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1

    def examples(part: pa.RecordBatch) -> pa.RecordBatch:
        row, term, weight = index.vectors(part.column("text"))
        cuts = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
        return pa.record_batch({
            "doc_id": part.column("doc_id"), "toxic": part.column("toxic"),
            "terms": pa.ListArray.from_arrays(cuts, term), "weights": pa.ListArray.from_arrays(cuts, weight)})

    rows = map_text(sample, examples, "doc_id bigint, toxic int, terms array<bigint>, weights array<double>").toPandas()
    label = rows["toxic"].to_numpy(np.int64)
    weight_of = np.array([(1 - share) / max(clean, 1), share / max(toxic, 1)]) * max(len(rows), 1)
    sizes = rows["terms"].map(len).to_numpy(np.int64)
    silent = weight_of[label] * (sizes == 0)
    empty_score = float((silent * label).sum() / silent.sum()) if silent.sum() else share
    index.fill(np.repeat(np.arange(len(rows)), sizes),
               np.concatenate([np.zeros(0, np.int64), *rows["terms"]]).astype(np.int64),
               np.concatenate([np.zeros(0), *rows["weights"]]),
               rows["doc_id"].to_numpy(np.int64), label, weight_of[label], empty_score)
    return index


def scored(docs: DataFrame, index: ExampleIndex, neighbours: int = 15, prior: float = 0.05) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``evidence``, the ids of the nearest
    examples, for each row of ``docs`` (``doc_id``, ``text``).

    A text that shares no term with any example, a null or empty one included,
    gets the toxic share of the examples without terms.
    """

    def judge(part: pa.RecordBatch) -> pa.RecordBatch:
        score, evidence = index.score(part.column("text"), neighbours, prior)
        return pa.record_batch({"doc_id": part.column("doc_id"), "score": score,
                                "evidence": pa.array(evidence, pa.list_(pa.int64()))})

    return map_text(docs.select(F.col("doc_id").cast("bigint"), F.lower("text").alias("text")), judge,
                    "doc_id bigint, score double, evidence array<bigint>")
