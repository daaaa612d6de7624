"""Order-dependent computations that stay parallel when one key is hot.

A running value per key ("the n-th reading of this sensor", "the highest
temperature so far") is naturally a window ordered by arrival and
partitioned by key.  That puts every row of a key into one task, and a key
that carries a third of all rows would then hold a third of the data in one
task.  Here a hot key is cut into chunks of consecutive arrival order:

1. ``split_hot_keys`` counts rows per key (a partial aggregation).  Keys with
   more rows than a chunk holds are hot; only they are cut, into ranges of
   the order column of about ``rows_per_chunk`` rows each.  The hot-key
   table has at most ``max_chunks`` rows by construction, so broadcasting it
   is safe at any scale.
2. ``carry`` aggregates each chunk of a hot key (again partial), takes the
   exclusive prefix over the key's chunks (a window over the small chunk
   table) and joins the result back by broadcast.  The carried value is
   what the rows of all earlier chunks contribute -- a count, a maximum, the
   last row.
3. Callers then compute the window per ``(key, _chunk)`` and combine it with
   the carried value.  The only shuffle of the full data is the one for
   that window, and it is balanced.  ``Chunked.spread`` deals it to as many
   tasks as the number of rows asks for, so a task's memory stays the same
   however large the input is.

Cold keys land in chunk 0 with no carry, so for data without hot keys the
plan is just the plain window.

Chunks are equal ranges of the order column.  Arrival order grows steadily
with time, so equal ranges hold similar numbers of rows; a key whose rows
bunch into a short stretch of arrival order gives uneven chunks, and a
smaller ``rows_per_chunk`` evens them out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
HOT = "_hot"

# Rows per chunk of a hot key.  Chunks are window partitions, so this is
# the most rows one task holds for one key.  A task sorts its rows once or
# twice and keeps them for each window, at up to 300 bytes a row.
DEFAULT_ROWS_PER_CHUNK = 250_000
# Rows that a task gets on average, once the input is large.
ROWS_PER_TASK = 250_000
# Upper bound on the number of chunks (and so on the broadcast tables).
DEFAULT_MAX_CHUNKS = 100_000


@dataclass(frozen=True)
class Chunked:
    """A frame with a ``_chunk`` column; ``keys`` and ``order`` describe it."""

    df: DataFrame
    keys: tuple[str, ...]
    order: str
    has_hot: bool
    rows: int = 0

    def spread(self, df: DataFrame) -> DataFrame:
        """``df`` with the rows of each key and chunk together, in tasks of
        about ``ROWS_PER_TASK`` rows.  Input that gives each core no more than
        that is left to adaptive execution."""
        tasks = math.ceil(self.rows / ROWS_PER_TASK)
        if tasks <= df.sparkSession.sparkContext.defaultParallelism:
            return df
        return df.repartition(tasks, *self.keys, CHUNK)

    def window(self, *order_cols: str | Column) -> Window:
        """Window per key and chunk, ordered by ``order_cols`` (default: the
        order column)."""
        cols = order_cols or (self.order,)
        return Window.partitionBy(*self.keys, CHUNK).orderBy(*cols)

    def running(self, *order_cols: str | Column) -> Window:
        return self.window(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def before(self, *order_cols: str | Column) -> Window:
        """Rows of the same key and chunk strictly earlier than this one."""
        return self.window(*order_cols).rowsBetween(Window.unboundedPreceding, -1)


# Session settings that override the defaults above.
ROWS_PER_CHUNK_CONF = "heatwave.ordered.rowsPerChunk"
MAX_CHUNKS_CONF = "heatwave.ordered.maxChunks"


def _setting(df: DataFrame, key: str, given: int, default: int) -> int:
    """An explicit argument wins; otherwise the session setting, if any."""
    if given != default:
        return given
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> Chunked:
    """Add ``_chunk``: 0 for keys with few rows, else the index of the range
    of ``order`` the row falls in.  Chunk numbers grow with ``order``.

    ``heatwave.ordered.rowsPerChunk`` and ``heatwave.ordered.maxChunks`` on
    the session replace the defaults.  Runs one small aggregation job to find
    the row counts.  Without keys the
    whole input is one ordered sequence; it is cut into at least one chunk
    per core once it holds ``MIN_ROWS_TO_SPREAD`` rows.
    """
    keys = tuple(keys)
    rows_per_chunk = _setting(df, ROWS_PER_CHUNK_CONF, rows_per_chunk, DEFAULT_ROWS_PER_CHUNK)
    max_chunks = _setting(df, MAX_CHUNKS_CONF, max_chunks, DEFAULT_MAX_CHUNKS)
    if keys:
        # One row per key; evaluated once here for the totals and again,
        # lazily, inside the job that uses the hot-key table.
        stats = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"), F.max(order).alias("_hi")
        )
        total, biggest = stats.agg(F.sum("_n"), F.max("_n")).first()
    else:
        stats = None
        total, lo, hi = df.agg(F.count(F.lit(1)), F.min(order), F.max(order)).first()
        biggest = total
    total = total or 0
    target = max(int(rows_per_chunk), math.ceil(total / max_chunks))
    if not keys and total and _parallel_chunks(df, total) > 1:
        biggest = max(biggest, target + 1)
    if not biggest or biggest <= target:
        return Chunked(df.withColumns({CHUNK: F.lit(0).cast("bigint"), HOT: F.lit(False)}),
                       keys, order, False, total)

    if not keys:
        nb = max(math.ceil(total / target), _parallel_chunks(df, total))
        width = (hi - lo + 1) / nb
        chunk = F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("bigint")
        return Chunked(df.withColumns({CHUNK: chunk, HOT: F.lit(True)}), keys, order, True, total)

    # At most total / target <= max_chunks keys can exceed target rows.
    hot = stats.filter(F.col("_n") > target).select(
        *keys, "_lo", "_hi", F.ceil(F.col("_n") / F.lit(target)).alias("_nb")
    )
    width = (F.col("_hi") - F.col("_lo") + 1) / F.col("_nb")
    out = (
        df.join(F.broadcast(hot), list(keys), "left")
        .withColumn(CHUNK, F.coalesce(F.floor((F.col(order) - F.col("_lo")) / width), F.lit(0)).cast("bigint"))
        .withColumn(HOT, F.col("_nb").isNotNull())
        .drop("_lo", "_hi", "_nb")
    )
    return Chunked(out, keys, order, True, total)


# Below this many rows an ordered pass over the whole input runs in one task.
MIN_ROWS_TO_SPREAD = 50_000


def _parallel_chunks(df: DataFrame, total: int) -> int:
    """Chunks for an ordered pass over all rows (no key): at least one per
    core once the input is large enough to be worth spreading."""
    if total < MIN_ROWS_TO_SPREAD:
        return 1
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}


def carry(
    chunked: Chunked,
    aggs: dict[str, tuple[Column, str]],
    backward: bool = False,
) -> DataFrame:
    """Join to every row what the other chunks of its key contribute.

    ``aggs`` maps an output name to ``(aggregate, combine)``: the aggregate
    is evaluated per chunk and ``combine`` ("sum", "max" or "min") folds the
    chunk values of all earlier chunks (later ones if ``backward``).  Rows of
    cold keys and of a key's first chunk get null.
    """
    df = chunked.df
    if not chunked.has_hot:
        return chunked.spread(df).withColumns({name: F.lit(None).cast(_agg_type(df, agg)) for name, (agg, _) in aggs.items()})
    keys = list(chunked.keys)
    per_chunk = df.filter(F.col(HOT)).groupBy(*keys, CHUNK).agg(
        *[agg.alias(name) for name, (agg, _) in aggs.items()]
    )
    order = F.col(CHUNK).desc() if backward else F.col(CHUNK).asc()
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(
        *keys, CHUNK, *[_COMBINE[how](name).over(w).alias(name) for name, (_, how) in aggs.items()]
    )
    # The chunk table has at most one row per chunk of a hot key, which
    # split_hot_keys bounds, so it is broadcast.
    return chunked.spread(df).join(F.broadcast(carried), keys + [CHUNK], "left")


def _agg_type(df: DataFrame, agg: Column) -> str:
    return df.select(agg).schema[0].dataType.simpleString()
