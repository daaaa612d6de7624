"""Running user-written Python logic over keyed readings at scale.

Scalar functions and row generators are Spark's own ``pandas_udf`` and
``udtf``; this module covers the keyed patterns, where a naive grouping
would put a hot key into one task:

* ``aggregate_with``: a mergeable aggregate (create, add, merge, result).
  Each task folds its rows into one accumulator per key (``mapInPandas``),
  and only those partial accumulators -- at most one per key and task -- are
  merged per key (``applyInPandas``).
* ``running_fold``: a running reduce in arrival order with a user
  ``reduce(a, b)``, emitting the reduced value after every row.  The reduce
  must be associative (order is kept, commutativity is not needed), so a
  hot key is folded chunk by chunk and each chunk starts from the fold of
  the key's earlier chunks.
* ``ordered_fold``: a fold in arrival order that need not be associative.  A
  key's rows pass one after another through one task, which holds only the
  value so far.
* ``window_apply``: a function of all rows of one key and time window
  (the window's rows must fit in one task); ``window_values`` is the faster form
  for many small windows and a single result.

Accumulators and reduced values cross between steps pickled, so they may be
any picklable Python value.  Double results keep NaN (see ``pandas_bridge``).
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from heatwave.operators.pandas_bridge import add_flags, flagged_schema, restore_nan
from heatwave.operators.ordered import (
    CHUNK,
    DEFAULT_MAX_CHUNKS,
    DEFAULT_ROWS_PER_CHUNK,
    HOT,
    split_hot_keys,
)


@dataclass(frozen=True)
class Aggregate:
    """A mergeable aggregate: ``create() -> acc``, ``add(acc, rows) -> acc``
    for a pandas batch of one key's rows, ``merge(a, b) -> acc`` and
    ``result(acc) -> tuple`` of the output values."""

    create: Callable[[], Any]
    add: Callable[[Any, pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]


def aggregate_with(df: DataFrame, keys: list[str], agg: Aggregate, result_schema: str) -> DataFrame:
    """``keys`` plus the columns of ``result_schema``, one row per key."""
    key_fields = [df.schema[k] for k in keys]
    partial_schema = StructType(key_fields + [StructField("_acc", BinaryType())])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for pdf in batches:
            for key, rows in pdf.groupby(keys, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                accs[key] = agg.add(accs.get(key, agg.create()), rows)
        if accs:
            out = pd.DataFrame([list(k) for k in accs], columns=keys)
            out["_acc"] = [pickle.dumps(a) for a in accs.values()]
            yield out

    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
    out_ddl, doubles = flagged_schema(df.sparkSession, f"{key_ddl}, {result_schema}")
    names = [f.name for f in key_fields] + [f.name for f in _fields(df, result_schema)]

    def final(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        acc = agg.create()
        for blob in pdf["_acc"]:
            acc = agg.merge(acc, pickle.loads(blob))
        return add_flags(pd.DataFrame([list(key) + list(agg.result(acc))], columns=names), doubles)

    out = df.mapInPandas(partials, partial_schema).groupBy(*keys).applyInPandas(final, out_ddl)
    return restore_nan(out, doubles)


def _fields(df: DataFrame, ddl: str):
    return df.sparkSession.createDataFrame([], ddl).schema.fields


def running_fold(
    df: DataFrame,
    keys: list[str],
    order: str,
    reduce: Callable[[Any, Any], Any],
    to_value: Callable[[dict], Any],
    to_row: Callable[[Any], tuple],
    out_schema: str,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> DataFrame:
    """For each row in ``order`` per key, ``reduce`` over the key's rows so
    far: ``to_value(row)`` lifts a row, ``to_row(value)`` gives the output
    columns (``out_schema``), emitted beside the row's ``order`` value.

    ``reduce`` must be associative.  Three passes: fold each chunk, fold the
    chunk results per key in order (a few rows per key), and run the fold
    inside each chunk from the carried value.
    """
    ch = split_hot_keys(df, keys, order, rows_per_chunk, max_chunks)
    cols = df.columns
    key_fields = [df.schema[k] for k in keys]
    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)

    def fold_rows(pdf: pd.DataFrame, start=None):
        acc = start
        for rec in pdf.sort_values(order, kind="stable")[cols].to_dict("records"):
            v = to_value(rec)
            acc = v if acc is None else reduce(acc, v)
            yield rec, acc

    def chunk_total(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for _, acc in fold_rows(pdf):
            pass
        return pd.DataFrame([list(key) + [pickle.dumps(acc)]])

    # Only hot keys have earlier chunks to carry from.
    totals = ch.df.filter(F.col(HOT)).drop(HOT).groupBy(*keys, CHUNK).applyInPandas(
        chunk_total, f"{key_ddl}, {CHUNK} bigint, _total binary"
    )

    def prefix(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        rows, acc = [], None
        for chunk, blob in pdf.sort_values(CHUNK)[[CHUNK, "_total"]].itertuples(index=False):
            rows.append(list(key) + [chunk, None if acc is None else pickle.dumps(acc)])
            v = pickle.loads(blob)
            acc = v if acc is None else reduce(acc, v)
        return pd.DataFrame(rows)

    carried = totals.groupBy(*keys).applyInPandas(prefix, f"{key_ddl}, {CHUNK} bigint, _carry binary")

    order_ddl = f"{order} {df.schema[order].dataType.simpleString()}"
    out_ddl, doubles = flagged_schema(df.sparkSession, f"{order_ddl}, {out_schema}")
    names = [order] + [f.name for f in _fields(df, out_schema)]

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        blob = pdf["_carry"].iloc[0]
        start = None if blob is None or (isinstance(blob, float) and pd.isna(blob)) else pickle.loads(blob)
        out = [[rec[order], *to_row(acc)] for rec, acc in fold_rows(pdf.drop(columns=["_carry"]), start)]
        return add_flags(pd.DataFrame(out, columns=names), doubles)

    # One row per chunk of each hot key; split_hot_keys bounds the chunks.
    joined = ch.spread(ch.df).join(F.broadcast(carried), keys + [CHUNK], "left")
    out = joined.select(*cols, CHUNK, "_carry").groupBy(*keys, CHUNK).applyInPandas(run, out_ddl)
    return restore_nan(out, doubles)


def window_apply(
    df: DataFrame,
    keys: list[str],
    clock: str,
    size_s: int,
    fn: Callable[[tuple, int, int, pd.DataFrame], pd.DataFrame],
    out_schema: str,
) -> DataFrame:
    """Call ``fn(key, window_start_s, window_end_s, rows)`` once per key and
    tumbling window of ``clock`` (epoch seconds) with all the window's rows.

    A whole-window function needs the window's rows in one task, so the rows
    of one key in ``size_s`` seconds must fit in a task's memory; a hot key
    with a long window can exceed that.  When the result is mergeable (counts,
    sums, extremes), ``aggregate_with`` over (key, window) has no such limit.
    """
    start = F.col(clock) - F.pmod(F.col(clock), F.lit(size_s))
    with_window = df.withColumn("_window_start", start)

    out_ddl, doubles = flagged_schema(df.sparkSession, out_schema)

    def call(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        *k, ws = key
        return add_flags(fn(tuple(k), int(ws), int(ws) + size_s, pdf.drop(columns=["_window_start"])), doubles)

    out = with_window.groupBy(*keys, "_window_start").applyInPandas(call, out_ddl)
    return restore_nan(out, doubles)


def ordered_fold(df: DataFrame, keys: list[str], order: str, value: str, fold: Callable[[Any, Any], Any], result: str) -> DataFrame:
    """For each row, ``fold`` over the ``value`` of its key's rows so far, in
    ``order``: (``order``, ``keys``, ``result``).

    ``fold(so_far, value)`` gives the next value; a key's first value stands as it
    is.  ``result`` is a name and a type.  Spark sorts the rows, on disk where they
    are many, and hands them over in batches, so a key may have any number of
    rows.  A fold that is associative runs in parallel with ``running_fold``.
    """
    names = [order, *keys, result.split()[0]]
    schema = StructType([df.schema[c] for c in names[:-1]] + _fields(df, result))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, last = None, None
        for batch in batches:
            out: list[Any] = []
            rows = zip(zip(*(batch.column(k).to_pylist() for k in keys)), batch.column(value).to_pylist())
            for k, run_of_key in groupby(rows, key=lambda row: row[0]):
                values = (v for _, v in run_of_key)
                folded = list(accumulate(values, fold, initial=last))[1:] if k == key else list(accumulate(values, fold))
                out += folded
                key, last = k, folded[-1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:-1]), pa.array(out)], names)

    sorted_rows = df.select(order, *keys, value).repartition(*keys).sortWithinPartitions(*keys, order)
    return sorted_rows.mapInArrow(run, schema)


def window_values(df: DataFrame, keys: list[str], clock: str, size_s: int,
                  fn: Callable[[tuple, int, int, dict[str, np.ndarray]], Any], result: str) -> DataFrame:
    """(``keys``, window_start_s, window_end_s, ``result``): ``fn(key, start, end, rows)``
    once for each key and tumbling window of ``clock`` (epoch seconds).

    ``rows`` holds an array for each other column, in no particular order; null
    numbers arrive as NaN.  ``result`` is a name and a type.  The rows of one key in
    ``size_s`` seconds must fit in a task's memory.
    """
    start = (F.col(clock) - F.pmod(F.col(clock), F.lit(size_s))).alias("window_start_s")
    columns = [c for c in df.columns if c not in keys]
    windows = df.groupBy(*keys, start).agg(F.collect_list(F.struct(*columns)).alias("rows"))
    out = StructType([df.schema[k] for k in keys] + _fields(df, f"window_start_s bigint, window_end_s bigint, {result}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("rows")
            at, flat = np.asarray(lists.offsets), lists.values
            rows = {c: flat.field(c).to_numpy(zero_copy_only=False) for c in columns}
            key = zip(*(batch.column(k).to_pylist() for k in keys))
            starts = batch.column("window_start_s").to_pylist()
            values = [fn(k, s, s + size_s, {c: v[a:b] for c, v in rows.items()}) for k, s, a, b in zip(key, starts, at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys), pa.array(starts), pa.array([s + size_s for s in starts]), pa.array(values)], out.names)

    return windows.mapInArrow(run, out)


def pair_counts(lines: DataFrame, text: str, word: str, value: Callable[[str], str],
                rows: Callable[[list[str]], Iterator[tuple[str, str]]]) -> DataFrame:
    """(first, second, count) of the pairs that ``rows`` gives for the words of
    each line, after ``value`` has replaced each word.

    ``word`` is the pattern of a word.  ``value`` must depend on the word alone; a
    task calls it once for the words of a batch that are equal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(word)
        for batch in batches:
            replaced: dict[str, str] = {}
            counted: Counter = Counter()
            for line in batch.column(0).to_pylist():
                words = pattern.findall(line or "")
                replaced |= {w: value(w) for w in words if w not in replaced}
                counted.update(rows([replaced[w] for w in words]))
            first, second = zip(*counted) if counted else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(first, pa.string()), pa.array(second, pa.string()),
                                              pa.array(counted.values(), pa.int64())], ["first", "second", "count"])

    pairs = lines.select(text).mapInArrow(run, "first string, second string, count bigint")
    return pairs.groupBy("first", "second").agg(F.sum("count").alias("count"))
