"""Packing documents into fixed-length token sequences by column generation.

A linear program over the histogram of piece lengths chooses patterns (which
lengths share a sequence) and how often to use each.  A knapsack dynamic
program prices new patterns.  Rounded pattern counts are then filled with
ranked pieces.  The program's size depends on the number of length classes
alone, so it takes the same time for any corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwave.llm.text import map_text
from heatwave.llm.tokens import encoded
from heatwave.session import checkpointed

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Cut each document's token ids into pieces of ``size`` and a rest.

    ``docs`` needs ``doc_id`` and ``text``.  A null or empty text gives one
    piece that holds the end id; repeated rows give repeated pieces.
    """

    def pieces(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoded(part.column("text"), tokenizer, end_id)
        tokens = np.diff(offsets)
        count = -(-tokens // size)
        row = np.repeat(np.arange(len(tokens)), count)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * size
        length = np.minimum(size, tokens[row] - start)
        data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
        begin = 4 * (offsets[row] + start)
        crc = [zlib.crc32(data[b:b + 4 * n]) for b, n in zip(begin.tolist(), length.tolist())]
        return pa.record_batch({
            "doc_id": part.column("doc_id").take(pa.array(row)), "start": start, "length": length,
            "ids_crc32": pa.array(crc, pa.int64()), "doc_tokens": tokens[row]})

    return map_text(docs.select(F.col("doc_id").cast("bigint"), "text"), pieces, PIECES)


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of ``sizes`` within ``capacity`` with the highest total
    value: an unbounded knapsack."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fits = sizes[:np.searchsorted(sizes, room, side="right")]
        totals = best[room - fits] + values[:len(fits)]
        k = int(np.argmax(totals))
        best[room] = best[room - 1]
        if totals[k] > best[room]:
            best[room], taken[room] = totals[k], k
    pattern = np.zeros(len(sizes))
    room = capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= int(sizes[taken[room]])
    return float(best[capacity]), pattern


def cutting_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int,
                     max_patterns: int = 3000, gap: float = 1e-3) -> list[tuple[int, np.ndarray]]:
    """Patterns over ascending ``sizes`` and the whole number of times to use
    each, which together hold ``counts`` exactly.

    Revised simplex with generated columns; it ends within ``gap`` of the
    linear program's optimum or after ``max_patterns`` columns, always with a
    usable plan.  What rounding down leaves over is placed first-fit, longest first.
    """
    if not len(sizes):
        return []
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    amounts = inverse @ counts
    for _ in range(max_patterns):
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(prices, sizes, capacity)
        if value <= 1 + gap:
            break
        change = inverse @ pattern
        limits = np.divide(amounts, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        out = int(np.argmin(limits))
        amounts = np.maximum(amounts - limits[out] * change, 0)
        amounts[out] = limits[out]
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    plan, left = [], counts.astype(np.int64)
    for k in np.argsort(-amounts):
        pattern = basis[:, k].astype(np.int64)
        used = pattern > 0
        times = min(int(amounts[k] + 1e-6), int((left[used] // pattern[used]).min()))
        if times > 0:
            plan.append((times, pattern))
            left = left - times * pattern
    while left.any():
        room, pattern = capacity, np.zeros(len(sizes), np.int64)
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= int(pattern[k] * sizes[k])
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((times, pattern))
        left = left - times * pattern
    return plan


def _slots(plan: list[tuple[int, np.ndarray]], sizes: np.ndarray) -> np.ndarray:
    """Rows (class, first rank, first sequence, place in the sequence), sorted:
    where the ranked pieces of each class go."""
    rows, ranks, sequence = [], np.zeros(len(sizes), np.int64), 0
    for times, pattern in plan:
        place = 0
        for k in np.flatnonzero(pattern):
            for _ in range(int(pattern[k])):
                rows.append((int(sizes[k]), int(ranks[k]), sequence, place))
                ranks[k] += times
                place += 1
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, size: int = 2048, step: int = 8, chunks: int = 256) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it.

    Lengths are grouped into classes ``step`` tokens wide.  Pieces are ranked
    within a class in ``chunks`` parts by hash, so that a class holding most
    pieces is not ranked in one task.  ``pieces`` is read more than once; pass
    a table or a checkpointed frame.  No pieces give no rows.
    """
    if size % step:
        raise ValueError("step must divide size")
    classed = pieces.withColumn("_class", F.ceil(F.col("length") / step).cast("int")).withColumn(
        "_chunk", F.pmod(F.xxhash64("doc_id", "start"), F.lit(chunks)).cast("int"))
    counts = classed.groupBy("_class", "_chunk").count()
    histogram = {r[0]: r[1] for r in counts.groupBy("_class").agg(F.sum("count")).collect()}
    sizes = np.array(sorted(histogram), np.int64)
    plan = cutting_patterns(sizes, np.array([histogram[s] for s in sizes], np.int64), size // step)
    slots = _slots(plan, sizes)
    keys = (slots[:, 0] << 48) + slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            key = (b.column("_class").to_numpy().astype(np.int64) << 48) + b.column("_rank").to_numpy()
            at = np.searchsorted(keys, key, side="right") - 1
            sequence = slots[at, 2] + key - keys[at]
            yield pa.record_batch([*b.columns[:5], pa.array(sequence), pa.array(slots[at, 3])],
                                  [*b.schema.names[:5], "sequence_id", "_place"])

    before = Window.partitionBy("_class").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_class", "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("_class", "_chunk").orderBy("doc_id", "start", "length", "ids_crc32")
    ranked = (classed.withColumn("_row", F.row_number().over(within))
              .join(firsts, ["_class", "_chunk"])
              .select(*pieces.columns[:5], "_class", (F.col("_first") + F.col("_row") - 1).alias("_rank")))
    placed = ranked.mapInArrow(place, PIECES + ", sequence_id bigint, _place bigint")
    earlier = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("_place")


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Encode, cut and pack ``docs`` (``doc_id``, ``text``); one row for each
    piece.  The text is encoded once: its pieces are checkpointed."""
    return pack(checkpointed(token_pieces(docs, tokenizer, end_id, size)), size)
