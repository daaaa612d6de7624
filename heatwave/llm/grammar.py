"""Token-id files compressed with a grammar of repeated pairs (Re-Pair).

Each shard replaces its frequent id pairs by new symbols, over and over, and
stores the rules with the length that each expands to.  Lengths let a reader
find a document's symbols without expanding the others.  Rules never reach
across the end of a document.  Shards are rows of a Parquet table, so Spark's
commit protocol covers lost executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwave.llm.text import text_slices
from heatwave.llm.tokens import encoded, gathered

SHARD = ("part int, token_start bigint, n_tokens bigint, doc_ids array<bigint>, symbols binary, "
         "doc_symbols binary, left binary, right binary, lengths binary, first_rule int, end_id int")
SHARD_TOKENS = 2_000_000


def _replaceable(at: np.ndarray) -> np.ndarray:
    """Which of the pairs at the ascending places ``at`` to replace: of
    overlapping ones in a row, every other one from the left."""
    begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    run = np.repeat(at[begins], np.diff(begins, append=len(at)))
    return (at - run) % 2 == 0


def compress(ids: np.ndarray, ends: np.ndarray, least: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Symbols, the two sides of each rule, and the first rule's symbol.

    The last id of each document, before the offsets ``ends``, becomes a stop
    symbol of its own, one below the first rule.  Each round counts all
    neighbouring pairs and replaces the frequent ones.  The bound starts at a
    two-thousandth of the input's length and falls to a quarter with each round, down to
    ``least``; rounds end when no pair occurs so often.  Once the bound stays the
    same, only pairs with a symbol of the last round can have become frequent.
    """
    symbols = ids.astype(np.int32)
    first = int(symbols.max(initial=0)) + 2
    symbols[ends - 1] = first - 1
    closed = np.arange(first) == first - 1
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    bound, newest = len(symbols) >> 9, None
    while len(symbols) > 1:
        bound = max(least, bound >> 2)
        a, b = symbols[:-1], symbols[1:]
        if newest is None:
            bits = min(20, (8 * len(symbols) // bound).bit_length())
            bucket = (a.view(np.uint32) * np.uint32(0x9E3779B1) + b.view(np.uint32) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)
            often = (np.bincount(bucket, minlength=1 << bits) >= bound)[bucket]
        else:
            recent = symbols >= newest
            often = recent[:-1] | recent[1:]
        places = np.flatnonzero(often)
        places = places[~closed[a[places]]]
        pairs = (a[places].astype(np.int64) << 32) | b[places]
        distinct, inverse, count = np.unique(pairs, return_inverse=True, return_counts=True)
        kept = count >= bound
        if not kept.any():
            if bound == least:
                break
            continue
        newest = len(closed) if bound == least else None
        rule = np.cumsum(kept) - 1 + len(closed)
        chosen = kept[inverse]
        at, new = places[chosen], rule[inverse[chosen]]
        free = _replaceable(at)
        left.append(distinct[kept] >> 32)
        right.append(distinct[kept] & 0xFFFFFFFF)
        closed = np.concatenate([closed, closed[right[-1]]])
        symbols[at[free]] = new[free]
        symbols = np.delete(symbols, at[free] + 1)
    return symbols, np.concatenate(left), np.concatenate(right), first


def _ready(left: np.ndarray, right: np.ndarray, first: int) -> Iterator[slice]:
    """Runs of rules, in order, whose sides are all known once the runs before are."""
    begin, later = 0, np.maximum(left, right) - first
    while begin < len(left):
        waiting = later[begin:] >= begin
        end = begin + int(np.argmax(waiting)) if waiting.any() else len(left)
        yield slice(begin, end)
        begin = end


def expansion_lengths(left: np.ndarray, right: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(first + len(left), np.int64)
    for run in _ready(left, right, first):
        lengths[first:][run] = lengths[left[run]] + lengths[right[run]]
    return lengths[first:]


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, first: int) -> np.ndarray:
    """The ids and stop symbols that ``symbols`` stand for.  Each rule is
    expanded once, from the rules before it."""
    lengths = np.concatenate([np.ones(first, np.int64), expansion_lengths(left, right, first)])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    pool = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)
    for run in _ready(left, right, first):
        sides = np.stack([left[run], right[run]], axis=1).reshape(-1)
        pool[starts[first:][run][0]:ends[first:][run][-1]] = gathered(pool, starts[sides], lengths[sides])
    return gathered(pool, starts[symbols], lengths[symbols])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to ``path`` as
    compressed shards in ascending ``doc_id`` order.

    Null texts count as empty and hold the end id alone.  Rows without a
    ``doc_id`` come first; repeated ids stay side by side.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held, parts = TaskContext.get().partitionId(), 0, 0, []
        for piece in text_slices(batches):
            ids, offsets = encoded(piece.column("text"), tokenizer, end_id)
            parts.append((ids, np.diff(offsets), piece.column("doc_id")))
            held += len(ids)
            if held >= shard_tokens:
                yield shard(part, start, *zip(*parts))
                start, held, parts = start + held, 0, []
        if parts:
            yield shard(part, start, *zip(*parts))

    def shard(part: int, start: int, ids: tuple, sizes: tuple, doc_ids: tuple) -> pa.RecordBatch:
        tokens = np.concatenate(ids)
        symbols, left, right, first = compress(tokens, np.cumsum(np.concatenate(sizes)))
        closed = np.arange(first + len(left)) == first - 1
        for k, side in enumerate(right.tolist()):
            closed[first + k] = closed[side]
        stops = np.flatnonzero(closed[symbols]) + 1
        columns = [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([len(tokens)], pa.int64()),
                   pa.array([pa.concat_arrays(doc_ids).to_pylist()], pa.list_(pa.int64()))]
        columns += [pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (
            symbols, stops, left, right, expansion_lengths(left, right, first))]
        columns += [pa.array([first], pa.int32()), pa.array([end_id], pa.int32())]
        return pa.record_batch(columns, [c.split()[0] for c in SHARD.split(", ")])

    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(shards, SHARD).write.parquet(path)


def _documents(shard: dict, wanted: set | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a shard: its id, its first token in the shard and its
    token ids.  With ``wanted``, only those documents are expanded."""
    symbols, stops, left, right, rule_lengths = (
        np.frombuffer(shard[k], np.int32).astype(np.int64) for k in ("symbols", "doc_symbols", "left", "right", "lengths"))
    first, end_id = shard["first_rule"], shard["end_id"]
    if wanted is None:
        ids = expand(symbols, left, right, first)
        ends = np.flatnonzero(ids == first - 1) + 1
        ids[ends - 1] = end_id
        begins = [0, *ends.tolist()]
        for doc_id, begin, end in zip(shard["doc_ids"], begins, begins[1:]):
            yield doc_id, begin, ids[begin:end]
        return
    lengths = np.concatenate([np.ones(first, np.int64), rule_lengths])
    tokens = np.concatenate([[0], np.cumsum(lengths[symbols])])
    begins = [0, *stops.tolist()]
    for doc_id, begin, end in zip(shard["doc_ids"], begins, begins[1:]):
        if doc_id in wanted:
            ids = expand(symbols[begin:end], left, right, first)
            ids[-1] = end_id
            yield doc_id, int(tokens[begin]), ids


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The token ids of a few documents: ``doc_id``, ``ids``.  Of each shard
    only the wanted documents' symbols are expanded."""
    wanted = set(doc_ids)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = list(_documents(batch.slice(row, 1).to_pylist()[0], wanted))
                yield pa.record_batch({"doc_id": pa.array([d for d, _, _ in found], pa.int64()),
                                       "ids": pa.array([i for _, _, i in found], pa.list_(pa.int32()))})

    shards = spark.read.schema(SHARD).parquet(path).where(F.arrays_overlap("doc_ids", F.lit(doc_ids)))
    return shards.mapInArrow(pick, "doc_id bigint, ids array<int>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read files back and return for each document its place in the whole
    corpus, its number of ids and their checksum."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pylist()[0]
                found = [(d, shard["token_start"] + s, len(i), zlib.crc32(i.astype("<u4").tobytes()))
                         for d, s, i in _documents(shard)]
                doc_id, start, n, crc = zip(*found)
                yield pa.record_batch({
                    "part": pa.array([shard["part"]] * len(found), pa.int32()),
                    "doc_id": pa.array(doc_id, pa.int64()), "start": pa.array(start, pa.int64()),
                    "n_tokens": pa.array(n, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())})

    shards = spark.read.schema(SHARD).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    rows = shards.mapInArrow(digests, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
