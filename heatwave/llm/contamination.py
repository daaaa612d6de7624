"""Benchmark items inside training documents, exact or edited.

Every run of five words that a document shares with an item is a seed, as any
of an item's runs may be the one that edits left whole.  Around the seeds,
Smith-Waterman alignment of words scores how much of the item the
document holds, with words changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.llm.marks import bitmap, marked
from heatwave.llm.text import ALPHANUMERIC, gram_hashes, map_text, word_hashes
from heatwave.session import checkpointed

GRAM = 5
MATCH, MISMATCH, GAP = 2, -1, -1


def item_words(items: DataFrame) -> DataFrame:
    """``item_id``, its ``words`` as hashes and its ``grams``; items without words
    are left out."""

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes, at = word_hashes(part.column("text"), ALPHANUMERIC)
        words = [hashes[a:b] for a, b in zip(at, at[1:])]
        as_lists = [pa.array([w.astype(np.int64) for w in x], pa.list_(pa.int64()))
                    for x in (words, [gram_hashes(w, GRAM) for w in words])]
        return pa.record_batch([part.column("item_id"), *as_lists], ["item_id", "words", "grams"])

    rows = items.where("item_id is not null").select(F.col("item_id").cast("bigint"), F.lower("text").alias("text"))
    return map_text(rows, run, "item_id bigint, words array<bigint>, grams array<bigint>").where("size(words) > 0")


def shared_passages(docs: DataFrame, bits: np.ndarray, reach: int) -> DataFrame:
    """The parts of documents around runs of words that items may hold, with
    ``reach`` words on either side: ``doc_id``, ``start``, ``words`` and the
    places and hashes of those runs."""

    def run(part: pa.RecordBatch) -> pa.RecordBatch | None:
        hashes, at = word_hashes(part.column("text"), ALPHANUMERIC)
        rows: list[tuple] = []
        for doc_id, a, b in zip(part.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
            grams = gram_hashes(hashes[a:b], GRAM)
            places = np.flatnonzero(marked(bits, grams))
            if not len(places):
                continue
            for hits in np.split(places, np.flatnonzero(np.diff(places) > 2 * reach) + 1):
                start = max(0, int(hits[0]) - reach)
                rows.append((doc_id, start, hashes[a + start:min(b, a + int(hits[-1]) + GRAM + reach)].astype(np.int64),
                             hits, grams[hits].astype(np.int64)))
        if not rows:
            return None
        ids, starts, *lists = zip(*rows)
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                                *[pa.array(x, pa.list_(pa.int64())) for x in lists]],
                               ["doc_id", "start", "words", "places", "grams"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.lower("text").alias("text"))
    return map_text(rows, run, "doc_id bigint, start bigint, words array<bigint>, places array<bigint>, grams array<bigint>")


def alignments(texts: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each text with its item, and the place in
    the text where it ends.  All pairs advance together, item word by word."""
    width, height = max(map(len, texts)), max(map(len, items))
    text, item = np.zeros((len(texts), width), np.int64), np.ones((len(items), height), np.int64)
    outside = np.ones((len(texts), width), bool)
    for k, (t, i) in enumerate(zip(texts, items)):
        text[k, :len(t)], item[k, :len(i)] = t, i
        outside[k, :len(t)] = False
    size = np.array([len(i) for i in items])
    slope = -GAP * np.arange(width)
    scores, best, end = np.zeros((len(texts), width)), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for row in range(height):
        same = (text == item[:, row:row + 1]) & ~outside & (row < size)[:, None]
        above = np.concatenate([np.zeros((len(texts), 1)), scores[:, :-1]], axis=1)
        now = np.maximum(np.maximum(above + np.where(same, MATCH, MISMATCH), scores + GAP), 0)
        scores = np.maximum.accumulate(now + slope, axis=1) - slope
        at = scores.argmax(axis=1)
        top = scores[np.arange(len(texts)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
    return best, end


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds at least in part.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id``, ``score`` (1 for a full copy, at least
    ``least``) and ``last_word``, where the copy ends in the document.  Words
    are runs of letters and digits in any case.  A copy must hold five words of
    the item in a row.  Null and empty texts match nothing; an item under five words is found only in a text of just these
    words; repeated rows are reported once.
    """
    words = checkpointed(item_words(items))
    reach = words.agg(F.max(F.size("words"))).first()[0] or 0
    reach += reach // 4 + 1
    bits = bitmap(words.select(F.explode("grams")))
    passages = checkpointed(shared_passages(docs, bits, reach))
    seeds = words.select("item_id", F.explode("grams").alias("gram")).distinct()
    pairs = (passages.select("doc_id", "start", F.explode("grams").alias("gram")).distinct()
             .join(seeds, "gram").select("doc_id", "start", "item_id").distinct())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(np.asarray(batch.column("words").offsets)) * 1.0
            order = np.argsort(lengths, kind="stable")
            for group in np.array_split(order, -(-len(order) // 64)):
                part = batch.take(pa.array(group))
                texts, others = ([np.asarray(x.values) for x in part.column(c)] for c in ("words", "item_words"))
                best, end = alignments(texts, others)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "item_id": part.column("item_id"),
                    "score": best / (MATCH * np.array([len(o) for o in others])),
                    "last_word": part.column("start").to_numpy() + end})

    aligned = (pairs.join(passages.select("doc_id", "start", "words").distinct(), ["doc_id", "start"])
               .join(words.select("item_id", F.col("words").alias("item_words")), "item_id")
               .select("doc_id", "start", "words", "item_id", "item_words")
               .mapInArrow(align, "doc_id bigint, item_id bigint, score double, last_word bigint"))
    return (aligned.where(F.col("score") >= least).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("score", "last_word")).alias("best")).select("doc_id", "item_id", "best.*"))
