"""Per-key state machines for streaming alerts and timers.

Each processor is a function for ``groupBy(key).applyInPandasWithState``:
it receives the key's rows of one micro-batch (possibly in several pandas
chunks), sorts them by ``seq`` and continues from the state the checkpoint
holds.  One output row per firing is emitted in append mode, so the streaming results equal the batch ones however the input is
cut into micro-batches.

Timers use the arrival clock as event time: the stream carries a watermark
on ``arrival_ts`` with no delay, and a timer due at ``d`` seconds is set as
a timeout at ``d * 1000 - 1`` ms, so it fires once the largest arrival seen
reaches ``d``.  A processor also checks its due timer before each of its
own rows, so a timer fires before a later reading of its key is handled.

Rows of one key within one micro-batch are gathered in memory to be sorted;
the micro-batch size (``maxFilesPerTrigger`` or ``maxOffsetsPerTrigger``)
bounds that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

from heatwave.operators.common import MIN_POSITIVE_DOUBLE


def _gather(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [c for c in chunks if len(c)]
    if not frames:
        return pd.DataFrame()
    df = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
    return df.sort_values(order, kind="stable").reset_index(drop=True)


# -- rising alert ------------------------------------------------------------------------

RISING_OUT = "id string, fire_s long"
RISING_STATE = "has_prev boolean, prev double, due long, fired boolean"


def _set_timer(state: GroupState, due_s: int, live: bool) -> None:
    """Arm the key's timeout for ``due_s``: on the arrival clock (event
    time) in replays, on the wall clock for live streams."""
    if live:
        state.setTimeoutDuration(max(1, due_s * 1000 - state.getCurrentProcessingTimeMs()))
    else:
        state.setTimeoutTimestamp(due_s * 1000 - 1)


def _clock_s(state: GroupState, live: bool) -> int:
    """The clock a timeout call sees, in epoch seconds."""
    ms = state.getCurrentProcessingTimeMs() if live else state.getCurrentWatermarkMs()
    return ms // 1000


def rising_alert(interval_s: int = 10, strict: bool = False, live: bool = False):
    """Processor for the rising-temperature alert.  Timers follow the arrival
    clock as event time, or the wall clock when ``live`` (see the module
    notes)."""

    def process(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            has_prev, prev, due, fired = state.get
        else:
            has_prev, prev, due, fired = False, None, None, False
        fires: list[int] = []
        if state.hasTimedOut:
            if due is not None and not fired and due <= _clock_s(state, live):
                fires.append(int(due))
                fired = True
        else:
            df = _gather(chunks, ["seq"])
            for t, at in zip(df["temperature"].astype(float).tolist(), df["arrival_s"].astype("int64").tolist()):
                if due is not None and not fired and due <= at:
                    fires.append(int(due))
                    fired = True
                if has_prev:
                    p = prev
                else:
                    p = None if strict else MIN_POSITIVE_DOUBLE
                if p is not None and not (np.isnan(t) or np.isnan(p)):
                    if t > p and due is None:
                        due, fired = at + interval_s, False
                    elif t < p:
                        due, fired = None, False
                has_prev, prev = True, t
        state.update((has_prev, prev, due, fired))
        if due is not None and not fired:
            _set_timer(state, int(due), live)
        if fires:
            yield pd.DataFrame({"id": key[0], "fire_s": fires})

    return process


# -- follow-up timers ------------------------------------------------------------------------

FOLLOWUP_OUT = "id string, fire_s long, readings long"
FOLLOWUP_STATE = "dues array<long>, counts array<long>"


def followups(delay_s: int = 1, live: bool = False):
    """Processor for per-key follow-up timers: each reading schedules one at
    ``arrival_s + delay_s``; equal due times merge and fire once.  Timers
    follow the arrival clock, or the wall clock when ``live``."""

    def process(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending: dict[int, int] = {}
        if state.exists:
            pending = dict(zip(state.get[0], state.get[1]))
        out: list[tuple[int, int]] = []
        if state.hasTimedOut:
            clock = _clock_s(state, live)
            for d in sorted(pending):
                if d <= clock:
                    out.append((d, pending.pop(d)))
        else:
            df = _gather(chunks, ["seq"])
            for at in df["arrival_s"].astype("int64").tolist():
                for d in sorted(pending):
                    if d <= at:
                        out.append((d, pending.pop(d)))
                pending[at + delay_s] = pending.get(at + delay_s, 0) + 1
        if pending:
            dues = sorted(pending)
            state.update((dues, [pending[d] for d in dues]))
            _set_timer(state, dues[0], live)
        else:
            state.remove()
        if out:
            yield pd.DataFrame({"id": key[0], "fire_s": [d for d, _ in out], "readings": [c for _, c in out]})

    return process
