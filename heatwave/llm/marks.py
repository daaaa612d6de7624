"""Sets of hashes as bitmaps of fixed size, small enough for every task.

A bitmap says which rows cannot be in a set, so that only the others are
shuffled to an exact join.  More hashes make it let more rows through; it
never loses one, and its size stays the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 23


def bitmap(hashes: DataFrame, bits: int = BITS) -> np.ndarray:
    """Mark two of ``2 ** bits`` places for each value of the only column, an
    even 64-bit hash."""
    h, mask = F.col(hashes.columns[0]), (1 << bits) - 1
    place = F.explode(F.array(h.bitwiseAND(mask), F.shiftrightunsigned(h, 32).bitwiseAND(mask)))
    words = (hashes.where(h.isNotNull()).select(place.alias("p"))
             .groupBy(F.shiftright("p", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(p & 31 as int))")).alias("bits")).toPandas())
    out = np.zeros(1 << (bits - 5), np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``hashes`` may be in the set."""
    hashes, mask = hashes.view(np.uint64), np.uint64(32 * len(bits) - 1)
    found = np.ones(len(hashes), bool)
    for place in (hashes & mask, (hashes >> np.uint64(32)) & mask):
        found &= (bits[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1
    return found
