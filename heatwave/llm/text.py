"""Text batches as byte arrays: slicing, word hashes and n-gram hashes.

All functions work on whole Arrow string arrays at once, so a task spends
its time in numpy instead of in a loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

SLICE_BYTES = 2_000_000

_WHITE = bytes([0x20, *range(0x09, 0x0E)])


def _byte_flags(members: Iterable[int]) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(members)] = True
    return flags


#: Bytes of words that any white space ends.
NOT_WHITE = ~_byte_flags(_WHITE)
#: Bytes of words made of ASCII letters and digits and of any other script.
ALPHANUMERIC = _byte_flags([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.uint64(0xD6E8FEB86659FD93)
_GRAM = np.uint64(0xA0761D6478BD642F)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: What a worker keeps between the tasks of a stage, by stage and name.
_KEPT: dict[int | None, dict[str, Any]] = {}


def _stage() -> int | None:
    task = TaskContext.get()
    return task.stageId() if task else None


def kept(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returns; made once for all of a stage's tasks in a worker."""
    things = _KEPT.setdefault(_stage(), {})
    if name not in things:
        things[name] = make()
    return things[name]


def release_memory() -> None:
    """Give back what earlier stages kept in this worker and what Arrow holds unused."""
    for stage in _KEPT.keys() - {_stage()}:
        del _KEPT[stage]
    pa.default_memory_pool().release_unused()


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that hold about ``max_bytes`` of text, so
    that a task's working memory does not depend on the batch size.  A longer
    text forms a slice of its own.  Workers are kept between tasks, so unused
    memory is given back before and after."""
    release_memory()
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def map_text(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
             schema: str, column: str = "text") -> DataFrame:
    """Apply ``function`` to bounded slices of ``df``'s rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column):
            out = function(part)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and ``n + 1`` offsets; null counts
    as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of every text, and ``n + 1`` offsets.

    A word is a longest run of ``word_bytes`` within one text; A-Z count as
    a-z.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(starts, append=len(data))
    position = np.arange(starts[0], len(data), dtype=np.int64) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(position.max()) + 1, _POSITION))
    letters = np.where(inside, LOWER[data].astype(np.uint64) + np.uint64(1), np.uint64(0))[starts[0]:]
    return mixed(np.add.reduceat(letters * powers[position], starts - starts[0])), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, by its first word; the last ``n - 1``
    places are cut off.  A shorter input gives one hash of all its words."""
    if not len(words):
        return words
    n = min(n, len(words))
    h = np.full(len(words) - n + 1, np.uint64(n))
    for k in range(n):
        h = h * _GRAM + words[k:len(words) - n + 1 + k]
    return mixed(h * _ODD)
