"""Alerts and timers over each sensor's readings in arrival order.

* Jump alert: consecutive readings of a sensor differ by at least a
  threshold, in either direction.
* Rising alert: a rise in temperature not followed by a drop within an
  interval of processing time.  Per sensor, the previous value starts at the
  smallest positive double (so a positive first reading is a rise, unless
  ``strict``); a reading above the previous value is a rise, below it a
  drop, equal values and NaN comparisons neither.  A rise with no timer held
  sets one due ``interval`` later; a drop forgets it; firing keeps it, so
  each run without a drop alerts at most once.  A timer fires unless a drop
  arrives strictly before its due time, and never after the input's last
  arrival.
* Follow-up timers: each reading schedules an event one second later; equal
  (sensor, due time) pairs fire once.

As a pure function of the sequence, a reading sets a timer exactly when it
is a rise and no rise has happened since the last drop; the timer fires
when the first drop after it arrives no earlier than the due time.  Both
are running maxima (last rise, last drop) and a reversed running minimum
(next drop), computed per chunk of a hot sensor plus carried values.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.operators.common import MIN_POSITIVE_DOUBLE, strictly_greater, strictly_less
from heatwave.operators.ordered import DEFAULT_MAX_CHUNKS, DEFAULT_ROWS_PER_CHUNK, Chunked, carry, split_hot_keys
from heatwave.operators.running import with_temperature

JUMP_THRESHOLD = 10.0
RISE_INTERVAL_S = 10
FOLLOWUP_DELAY_S = 1


def _with_previous(readings: DataFrame, rows_per_chunk: int, max_chunks: int) -> tuple[Chunked, DataFrame]:
    """Readings with known temperature plus ``_prev``: the temperature of the
    sensor's previous reading (null for its first)."""
    r = with_temperature(readings)
    ch = split_hot_keys(r, ["id"], "seq", rows_per_chunk, max_chunks)
    # Maxima of plain columns aggregate by hash; that of a struct would sort
    # all readings of hot sensors in the tasks that read them.
    last = F.struct(F.max("seq").alias("seq"), F.max_by("temperature", "seq").alias("temperature"))
    df = carry(ch, {"_last": (last, "max")})
    prev = F.coalesce(F.lag("temperature").over(ch.window()), F.col("_last.temperature"))
    return ch, df.withColumn("_prev", prev).drop("_last")


def jump_alerts(
    readings: DataFrame,
    threshold: float = JUMP_THRESHOLD,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> DataFrame:
    """(seq, id, prev_temp, temperature, arrival_s) for each reading whose
    temperature differs from the sensor's previous one by at least
    ``threshold``, in double arithmetic.  NaN never alerts."""
    _, df = _with_previous(readings, rows_per_chunk, max_chunks)
    return _jumps_from(df, threshold)


def _jump_hit(threshold: float):
    diff = F.abs(F.col("temperature") - F.col("_prev"))
    return F.col("_prev").isNotNull() & ~F.isnan(diff) & (diff >= threshold)


def _jumps_from(df: DataFrame, threshold: float) -> DataFrame:
    return df.filter(_jump_hit(threshold)).select(
        "seq", "id", F.col("_prev").alias("prev_temp"), "temperature", "arrival_s"
    )


def jump_alert(readings: DataFrame, **params) -> DataFrame:
    return jump_alerts(readings, **params).drop("arrival_s")


def rising_alert(
    readings: DataFrame,
    interval_s: int = RISE_INTERVAL_S,
    strict: bool = False,
    clock: str = "arrival_s",
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> DataFrame:
    """(id, fire_s) for each rising alert; ``strict`` makes a sensor's first
    reading neither a rise nor a drop."""
    ch, df = _with_previous(readings, rows_per_chunk, max_chunks)
    flagged = _rises_from(readings, ch, df, interval_s, strict, clock)
    return flagged.filter(F.col("_fires")).select("id", F.col("_fire_s").alias("fire_s"))


def _rises_from(
    readings: DataFrame, ch: Chunked, df: DataFrame, interval_s: int, strict: bool, clock: str
) -> DataFrame:
    end_of_input = readings.agg(F.max(clock)).scalar()
    t = F.col("temperature")
    prev = F.col("_prev") if strict else F.coalesce(F.col("_prev"), F.lit(MIN_POSITIVE_DOUBLE))
    df = df.withColumns({
        "_rise": F.coalesce(strictly_greater(t, prev), F.lit(False)),
        "_drop": F.coalesce(strictly_less(t, prev), F.lit(False)),
    })
    rise_seq = F.when(F.col("_rise"), F.col("seq"))
    drop_seq = F.when(F.col("_drop"), F.col("seq"))
    drop_at = F.when(F.col("_drop"), F.col(clock))
    staged = replace(ch, df=df)
    df = carry(staged, {
        "_c_rise": (F.max(rise_seq), "max"),
        "_c_drop": (F.max(drop_seq), "max"),
    })
    staged = replace(ch, df=df)
    df = carry(staged, {"_c_next_drop": (F.min(drop_at), "min")}, backward=True)
    df = df.withColumns({
        "_last_rise": F.greatest(F.col("_c_rise"), F.max(rise_seq).over(ch.before())),
        "_last_drop": F.greatest(F.col("_c_drop"), F.max(drop_seq).over(ch.before())),
        "_next_drop": F.least(F.col("_c_next_drop"), F.min(drop_at).over(ch.before(F.col("seq").desc()))),
    })
    last_rise, last_drop, next_drop = F.col("_last_rise"), F.col("_last_drop"), F.col("_next_drop")
    sets_timer = F.col("_rise") & (last_rise.isNull() | (last_drop > last_rise))
    fire = F.col(clock) + interval_s
    fires = sets_timer & (fire <= end_of_input) & (next_drop.isNull() | (next_drop >= fire))
    return df.withColumns({"_fires": fires, "_fire_s": fire})


def keyed_timer_followups(
    readings: DataFrame, delay_s: int = FOLLOWUP_DELAY_S, clock: str = "arrival_s"
) -> DataFrame:
    """(id, fire_s, readings): one follow-up per distinct sensor and due time
    ``clock + delay_s`` that is due by the end of the input, with the number
    of readings that set it.  A grouped count, partially aggregated."""
    end_of_input = readings.agg(F.max(clock)).scalar()
    return (
        readings.groupBy("id", (F.col(clock) + delay_s).alias("fire_s"))
        .agg(F.count(F.lit(1)).alias("readings"))
        .filter(F.col("fire_s") <= end_of_input)
    )


def alert_feed(
    readings: DataFrame,
    threshold: float = JUMP_THRESHOLD,
    interval_s: int = RISE_INTERVAL_S,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> DataFrame:
    """Jump and rising alerts in one feed: (kind, id, alert_s, seq).  A jump
    is stamped with its reading's arrival and seq, a rise with its firing
    time and a null seq.

    One pass: each reading, paired with its sensor's previous one, yields
    zero, one or two alerts, which are exploded into rows.
    """
    ch, df = _with_previous(readings, rows_per_chunk, max_chunks)
    flagged = _rises_from(readings, ch, df, interval_s, False, "arrival_s")
    alert = "struct<kind:string,alert_s:bigint,seq:bigint>"
    both = F.array_compact(F.array(
        F.when(_jump_hit(threshold), F.struct(
            F.lit("jump").alias("kind"), F.col("arrival_s").alias("alert_s"), F.col("seq").alias("seq")
        )).cast(alert),
        F.when(F.col("_fires"), F.struct(
            F.lit("rise").alias("kind"), F.col("_fire_s").alias("alert_s"), F.lit(None).cast("bigint").alias("seq")
        )).cast(alert),
    ))
    return flagged.select("id", F.explode(both).alias("_a")).select(
        F.col("_a.kind").alias("kind"), "id", F.col("_a.alert_s").alias("alert_s"), F.col("_a.seq").alias("seq")
    )
