"""Users' own keyed logic on streams, with its own state and timers.

The logic is a Spark ``StatefulProcessor``: ``init`` asks for state, ``handleInputRows``
gets the rows of a key and ``handleExpiredTimer`` a timer that is due.  State and
timers lie in the checkpoint.  ``user_keyed_job`` makes the arrival clock the
event time, so a replay fires timers as the live stream did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from heatwave.streaming.jobs import to_parquet, with_arrival_clock


def due_ms(due_s: int) -> int:
    """The time to register a timer for, so that it is due once the arrival
    clock has reached ``due_s``."""
    return due_s * 1000 - 1


def user_keyed_job(stream: DataFrame, processor: StatefulProcessor, output_schema: str, output: str, checkpoint: str,
                   keys: tuple[str, ...] = ("id",)) -> StreamingQuery:
    """Run ``processor`` over the rows of each key and write what it returns
    to ``output``.

    ``stream`` has ``arrival_s``, the clock; the processor also sees ``arrival_ts``.  A
    micro-batch hands over a key's rows in batches, in no particular order.
    """
    found = with_arrival_clock(stream).groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output_schema, outputMode="Append", timeMode="EventTime")
    return to_parquet(found, output, checkpoint, type(processor).__name__)


class SilenceAlert(StatefulProcessor):
    """Alert when a key has sent nothing for ``after_s`` seconds: the due time
    and the ``seq`` of its last row.  A row that arrives at the due time comes after
    the alert.  A key that stays silent alerts once."""

    SCHEMA = "id string, fire_s bigint, last_seq bigint"

    def __init__(self, after_s: int = 60):
        self.after_s = after_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "seq bigint, arrival_s bigint")

    def _alerts(self, key: tuple, seqs, arrivals) -> pd.DataFrame:
        return pd.DataFrame({"id": key[0], "fire_s": np.asarray(arrivals, np.int64) + self.after_s, "last_seq": np.asarray(seqs, np.int64)})

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = np.concatenate([r[["seq", "arrival_s"]].to_numpy(np.int64) for r in rows])
        if self.last.exists():
            before = self.last.get()
            new = np.concatenate([[before], new])
            self.handle.deleteTimer(due_ms(before[1] + self.after_s))
        new = new[np.argsort(new[:, 0])]
        silent = np.flatnonzero(np.diff(new[:, 1]) >= self.after_s)
        self.last.update((int(new[-1, 0]), int(new[-1, 1])))
        self.handle.registerTimer(due_ms(int(new[-1, 1]) + self.after_s))
        if len(silent):
            yield self._alerts(key, new[silent, 0], new[silent, 1])

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        seq, arrival_s = self.last.get()
        self.last.clear()
        yield self._alerts(key, [seq], [arrival_s])
