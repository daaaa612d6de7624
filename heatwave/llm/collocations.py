"""Phrases whose words stand together far more often than their parts do.

Words get 64-bit ids; a first count of all words proves that no two share one.
Runs of words are counted exactly as tuples of ids in counting quotient
filters: every task counts its own texts, and the filters of a shard are merged
across tasks.  A phrase occurs at most as often as any of its parts, so longer
runs are only counted where both shorter ones inside them may be frequent; a
bitmap of fixed size tells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwave.llm import quotients
from heatwave.llm.marks import BITS, bitmap, marked
from heatwave.llm.text import LOWER, mixed, text_bytes, text_slices
from heatwave.llm.tokens import gathered
from heatwave.session import stored

UNKNOWN = "und"

_STOPS = np.zeros(256, bool)
_STOPS[list(b".,;:!?\n\v\f\r")] = True
_WORD = ~_STOPS
_WORD[list(b" \t")] = False

_BLOCK = 100_000
_MOST_HELD = 1_000_000
_WORDS_A_SHARD = 1 << 18
#: The largest bitmap has 16 MB.
MOST_BITS = 27


def _word_hashes(data: np.ndarray, starts: np.ndarray, seed: int) -> np.ndarray:
    """A hash of each word's letters, computed in blocks of bounded size."""
    base = np.uint64(0xD6E8FEB86659FD93 + 2 * seed)
    ends = np.append(starts[1:], len(data))
    out = np.zeros(len(starts), np.uint64)
    powers = np.ones(1, np.uint64)
    for i in range(0, len(starts), _BLOCK):
        first, last = starts[i:i + _BLOCK], ends[i:i + _BLOCK]
        longest = int((last - first).max())
        if longest > len(powers):
            powers = np.cumprod(np.full(longest, base))
        part = data[first[0]:last[-1]]
        place = np.arange(len(part)) - np.repeat(first - first[0], last - first)
        letters = np.where(_WORD[part], LOWER[part].astype(np.uint64) + np.uint64(1), np.uint64(0))
        out[i:i + _BLOCK] = np.add.reduceat(letters * powers[place], first - first[0])
    return out


def words(batch: pa.RecordBatch, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch of ``text`` and ``lang``: their ids, which depend on
    the language, the pieces they stand in, their rows, and the texts' bytes
    with the places where the words begin."""
    data, offsets = text_bytes(batch.column("text"))
    inside = _WORD[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[rows] = inside[rows]
    starts = np.flatnonzero(opens)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    stops = _STOPS[data]
    stops[rows] = True
    coded = pc.fill_null(batch.column("lang"), UNKNOWN).dictionary_encode()
    salt = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                     for x in coded.dictionary.to_pylist()] + [0], np.uint64)
    ids = mixed(_word_hashes(data, starts, seed) ^ salt[np.asarray(coded.indices)[row]])
    return ids, np.cumsum(stops)[starts], row, data, starts


def _word_rows(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        ids, _, row, data, starts = words(batch, seed)
        if not len(ids):
            continue
        order = np.argsort(ids)
        new = np.flatnonzero(np.append(True, np.diff(ids[order]) != 0))
        ids, first, n = ids[order[new]], order[new], np.diff(new, append=len(order))
        ends = np.append(np.flatnonzero(~_WORD[data]), len(data))
        texts_end = text_bytes(batch.column("text"))[1][row[first] + 1]
        begin = starts[first]
        length = np.minimum(ends[np.searchsorted(ends, begin)], texts_end) - begin
        letters = LOWER[gathered(data, begin, length)]
        spelled = pa.LargeStringArray.from_buffers(
            len(ids), pa.py_buffer(np.append(0, np.cumsum(length)).astype(np.int64)), pa.py_buffer(letters))
        lang = pc.fill_null(batch.column("lang"), UNKNOWN).take(pa.array(row[first]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids.view(np.int64)), lang, spelled.cast(pa.string()), pa.array(n.astype(np.int64))],
            ["id0", "lang", "phrase", "f"])


def _counted_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """Every word of every language with its id and count, and the seed of the
    ids.  Should two words share an id, all get others."""
    for seed in count():
        rows = docs.mapInArrow(partial(_word_rows, seed=seed), "id0 bigint, lang string, phrase string, f bigint")
        found = stored(rows.groupBy("id0", "lang", "phrase").agg(F.sum("f").alias("f")), "words")
        if found.groupBy("id0").count().where("count > 1").isEmpty():
            return found, seed


def _filters(batches: Iterator[pa.RecordBatch], seed: int, n: int, frequent: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Filters of the runs of ``n`` words, a row for each shard, written
    whenever a million different runs have come together."""

    def runs(batch: pa.RecordBatch) -> tuple[quotients.Keys, np.ndarray]:
        ids, piece, *_ = words(batch, seed)
        m = max(len(ids) - n + 1, 0)
        part = marked(frequent, quotients.permuted([ids[k:m + 1 + k] for k in range(n - 1)])[0]) if m else np.zeros(1, bool)
        at = np.flatnonzero(part[:-1] & part[1:] & (piece[:m] == piece[n - 1:]))
        return quotients.merged(quotients.permuted([ids[at + k] for k in range(n)]), np.ones(len(at), np.int64))

    def rows(keys: quotients.Keys, counts: np.ndarray) -> pa.RecordBatch:
        shard, ends = quotients.shards(keys, bits)
        parts = [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]
        filters = [quotients.packed([k[p] for k in keys], counts[p], bits) for p in parts]
        return pa.RecordBatch.from_arrays([pa.array(shard), pa.array(filters, pa.binary())], ["shard", "filter"])

    held: list[tuple[quotients.Keys, np.ndarray]] = []
    for batch in text_slices(batches):
        held.append(runs(batch))
        if sum(len(c) for _, c in held) > 2 * _MOST_HELD:
            held = [quotients.joined(held)]
            if len(held[0][1]) > _MOST_HELD:
                yield rows(*held.pop())
    if held:
        yield rows(*quotients.joined(held))


def _frequent_runs(docs: DataFrame, seed: int, n: int, frequent: np.ndarray, bits: int, min_count: int) -> DataFrame:
    """The runs of ``n`` words that occur at least ``min_count`` times."""

    def merge(key: tuple, filters: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        keys, counts = quotients.joined([quotients.unpacked(f.as_py(), shard, bits, n) for f in filters.column("filter")])
        often = counts >= min_count
        keys = [k[often] for k in keys]
        columns = [*quotients.restored(keys), keys[0]]
        return pa.table([pa.array(c.view(np.int64)) for c in columns] + [pa.array(counts[often])], [*_ids(n), "mark", "f"])

    filters = docs.mapInArrow(partial(_filters, seed=seed, n=n, frequent=frequent, bits=bits), "shard bigint, filter binary")
    return filters.groupBy("shard").applyInArrow(merge, ", ".join(f"{c} bigint" for c in [*_ids(n), "mark", "f"]))


def _ids(last: int, first: int = 0) -> list[str]:
    return [f"id{k}" for k in range(first, last)]


def _scored(runs: DataFrame, shorter: dict[int, DataFrame], n: int) -> DataFrame:
    """Runs of ``n`` words with their text, language and weakest cut: of the
    ways to cut a run in two, that with the lowest score, then the shortest
    first part."""
    cuts = []
    for k in range(1, n):
        left = shorter[k].select(*_ids(k), F.col("f").alias(f"l{k}"), F.col("phrase").alias(f"first{k}"))
        right = shorter[n - k].select(*(F.col(f"id{i}").alias(f"id{i + k}") for i in range(n - k)), F.col("f").alias(f"r{k}"),
                                      F.col("phrase").alias(f"rest{k}"), F.col("lang").alias(f"lang{k}"))
        runs = runs.join(left, _ids(k)).join(right, _ids(n, k))
        wide = {c: F.col(c).cast("decimal(20,0)") for c in ("f", f"l{k}", f"r{k}")}
        runs = runs.withColumn(f"s{k}", _quotient(F.lit(1_000_000).cast("decimal(7,0)") * wide["f"] * wide["f"],
                                                  wide[f"l{k}"] * wide[f"r{k}"]))
        cuts.append(F.struct(F.col(f"s{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    return runs.withColumn("cut", F.array_min(F.array(*cuts))).select(
        *_ids(n), "mark", F.col("lang1").alias("lang"), F.concat_ws(" ", "first1", "rest1").alias("phrase"), "f", "cut.l", "cut.r", "cut.score")


def _quotient(a: Column, b: Column) -> Column:
    """The whole part of ``a / b``, exactly."""
    return F.call_function("div", a, b)


def _without_parts(runs: DataFrame, longer: dict[int, DataFrame], n: int, share: int) -> DataFrame:
    """Leave out runs that stand inside one longer run at least ``share`` of 100 times."""
    around = [frame.select(*(F.col(f"id{i + k}").alias(f"id{i}") for i in range(n)), F.col("f").alias("around"))
              for m, frame in longer.items() for k in range(m - n + 1)]
    if not around:
        return runs
    most = reduce(DataFrame.union, around).groupBy(*_ids(n)).agg(F.max("around").alias("around"))
    return runs.join(most, _ids(n), "left").where(F.coalesce(F.col("around"), F.lit(0)) * 100 < F.col("f") * share)


def _best(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language.  Parts of a language are
    ranked first, then their best ones together, so that no task has to sort
    a whole language."""
    part = F.xxhash64("phrase")
    order = [F.col("score").desc(), F.col("f").desc(), F.col("phrase")]
    for parts in (4096, 64, 1):
        within = Window.partitionBy("lang", F.pmod(part, F.lit(parts))).orderBy(*order)
        phrases = phrases.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= top)
    return phrases


def collocations(docs: DataFrame, min_count: int = 10, max_words: int = 3, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words of every language.

    ``docs`` has ``text`` and ``lang``; other columns are not read.  Words end
    at spaces and tabs, and phrases do not reach across ``.,;:!?`` or line
    breaks; A-Z count as a-z.  A phrase that occurs ``a`` times, and whose two
    parts occur ``l`` and ``r`` times, scores ``1000000 * a * a / (l * r)``
    rounded down, at its weakest cut.  Phrases found fewer than ``min_count``
    times are left out, as are those that stand inside one longer such phrase
    in at least ``share`` of 100 places.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score``; equal scores are ordered by falling ``a``,
    then by phrase.  Documents without a language count as ``und``; null and
    empty texts have no words; repeated rows count again; an empty table gives
    no rows.
    """
    docs = docs.select("text", "lang")
    every, seed = _counted_words(docs)
    sizes = every.groupBy("lang").agg(F.sum("f").alias("n"))
    bits = max(int(every.agg(F.sum("f")).first()[0] or 0) // _WORDS_A_SHARD, 1).bit_length() - 1
    runs = {1: every.where(F.col("f") >= min_count).withColumn("mark", F.col("id0"))}
    for n in range(2, max_words + 1):
        places = min(max((16 * runs[n - 1].count()).bit_length(), BITS), MOST_BITS)
        frequent = bitmap(runs[n - 1].select("mark"), places)
        runs[n] = stored(_scored(_frequent_runs(docs, seed, n, frequent, bits, min_count), runs, n), "runs")
    kept = [_without_parts(runs[n], {m: runs[m] for m in range(n + 1, max_words + 1)}, n, share)
            .select("lang", "phrase", "f", "l", "r", "score") for n in range(2, max_words + 1)]
    return _best(reduce(DataFrame.union, kept), top).join(sizes, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")
