"""Counting quotient filters: exact counts of packed integer tuples.

A tuple of 64-bit integers is mixed by a permutation that can be undone, so
its values spread evenly whatever the input.  The top bits name a shard, the
next ones, the quotient, a slot.  A filter keeps its tuples in that order: it
stores how many belong to each slot and the rest of each tuple in full, so
that nothing is lost and no two tuples are confused.  Filters of different
tasks are merged by sorting them together.
"""

from __future__ import annotations

import numpy as np

from heatwave.llm.text import mixed

Keys = list[np.ndarray]

_STEP = 0x9E3779B97F4A7C15
_ROUNDS = 2


def _steps(n: int) -> list[tuple[int, int, np.uint64]]:
    """The place that each step changes, the place it reads, and its constant."""
    return [(i, (i + 1) % n, np.uint64(_STEP * (r * n + i + 1) % 2**64)) for r in range(_ROUNDS) for i in range(n)]


def permuted(keys: Keys) -> Keys:
    """Mix tuples, given as one array for each place; ``restored`` undoes it.
    Tuples of a single value are returned as they are."""
    keys = list(keys)
    for i, j, c in _steps(len(keys)) if len(keys) > 1 else []:
        keys[i] = keys[i] + mixed(keys[j] ^ c)
    return keys


def restored(keys: Keys) -> Keys:
    keys = list(keys)
    for i, j, c in reversed(_steps(len(keys))) if len(keys) > 1 else []:
        keys[i] = keys[i] - mixed(keys[j] ^ c)
    return keys


def merged(keys: Keys, counts: np.ndarray) -> tuple[Keys, np.ndarray]:
    """Tuples in ascending order, each once, with their counts added up."""
    if not len(counts):
        return keys, counts
    # Mixed tuples differ in their first value almost always; only otherwise are all values sorted.
    order = np.argsort(keys[0])
    new = np.ones(len(order), bool)
    new[1:] = np.diff(keys[0][order]) != 0
    if any((k[order][1:] != k[order][:-1])[~new[1:]].any() for k in keys[1:]):
        order = np.lexsort(keys[::-1])
        new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    keys = [k[order] for k in keys]
    first = np.flatnonzero(new)
    return [k[first] for k in keys], np.add.reduceat(counts[order], first)


def joined(parts: list[tuple[Keys, np.ndarray]]) -> tuple[Keys, np.ndarray]:
    """The tuples of several filters in one."""
    return merged([np.concatenate(k) for k in zip(*(keys for keys, _ in parts))], np.concatenate([c for _, c in parts]))


def shards(keys: Keys, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that sorted tuples belong to, and where each one begins;
    the last place is the end."""
    shard = (keys[0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys[0]), np.int64)
    first = np.flatnonzero(np.diff(shard, prepend=-1))
    return shard[first], np.append(first, len(shard))


def packed(keys: Keys, counts: np.ndarray, bits: int) -> bytes:
    """The filter of sorted tuples of one shard; ``bits`` name the shard."""
    slot_bits = min(max(len(counts).bit_length() - 3, 0), 64 - bits)  # four to eight tuples a slot
    rest = 64 - bits - slot_bits
    slots = ((keys[0] >> np.uint64(rest)) & np.uint64((1 << slot_bits) - 1)).astype(np.int64) if rest < 64 else 0 * counts
    runs = np.bincount(slots, minlength=1 << slot_bits).astype(np.uint32)
    low = keys[0].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (rest + 7) // 8]
    large = counts >= 255
    return b"".join([np.array([len(counts), slot_bits], "<i8").tobytes(), runs.tobytes(), low.tobytes(),
                     *(k.tobytes() for k in keys[1:]), np.where(large, 255, counts).astype(np.uint8).tobytes(),
                     counts[large].tobytes()])


def unpacked(filter_: bytes, shard: int, bits: int, size: int) -> tuple[Keys, np.ndarray]:
    """The tuples of ``size`` places in a filter, and their counts."""
    n, slot_bits = (int(x) for x in np.frombuffer(filter_, "<i8", 2))
    rest, at = 64 - bits - slot_bits, 16

    def take(kind, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(filter_, kind, count, at)
        at += part.nbytes
        return part

    runs, width = take(np.uint32, 1 << slot_bits), (rest + 7) // 8
    low = np.zeros((n, 8), np.uint8)
    low[:, :width] = take(np.uint8, n * width).reshape(n, width)
    first = low.view("<u8").ravel() & np.uint64((1 << rest) - 1)
    if rest < 64:
        first = first | np.repeat(np.arange(1 << slot_bits, dtype=np.uint64), runs) << np.uint64(rest)
    if bits:
        first = first | np.uint64(shard) << np.uint64(64 - bits)
    others = [take(np.uint64, n) for _ in range(size - 1)]
    counts = take(np.uint8, n).astype(np.int64)
    large = np.flatnonzero(counts == 255)
    counts[large] = take(np.int64, len(large))
    return [first, *others], counts
