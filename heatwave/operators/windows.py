"""Time windows, count windows, watermarks and late data.

Time windows are ``[start, start + size)`` aligned to the epoch and emit
nothing when empty.  Event-time results follow a watermark that trails the
largest event time seen over *all* sensors, refreshed after every reading:
for a reading, ``wm`` is the largest ``epoch_s`` among strictly earlier
readings minus the allowed disorder.  Against its window end a reading is

* ``on_time`` if it is the first reading or ``wm < end``;
* ``late`` if ``end <= wm < end + lateness`` -- it joins the window and fires
  it again;
* ``too_late`` otherwise -- it goes to the late output only.

The watermark is a running maximum over the whole input in arrival order.
It is computed in ranges of ``seq``, each in its own task, plus the maximum
carried from all earlier ranges, so no task holds the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwave.operators.ordered import (
    CHUNK,
    DEFAULT_MAX_CHUNKS,
    DEFAULT_ROWS_PER_CHUNK,
    HOT,
    carry,
    split_hot_keys,
)
from heatwave.operators.running import with_temperature
from heatwave.session import checkpointed

WINDOW_S = 5
DISORDER_S = 2
LATENESS_S = 60
PROCESSING_WINDOW_S = 15


# -- processing-time windows -------------------------------------------------

def _window_start(seconds: str, size_s: int):
    c = F.col(seconds)
    return c - F.pmod(c, F.lit(size_s))


def processing_window_count(
    readings: DataFrame, size_s: int = PROCESSING_WINDOW_S, clock: str = "arrival_s"
) -> DataFrame:
    """Readings per sensor and tumbling window of the processing clock:
    (id, window_start_s, window_end_s, row_count).  A grouped count with
    partial aggregation; a hot sensor is spread over its many windows."""
    start = _window_start(clock, size_s)
    return (
        readings.groupBy("id", start.alias("window_start_s"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("id", "window_start_s", (F.col("window_start_s") + size_s).alias("window_end_s"), "row_count")
    )


def processing_window_end_count(
    readings: DataFrame, size_s: int = PROCESSING_WINDOW_S, clock: str = "arrival_s"
) -> DataFrame:
    """(id, window_end_ms, row_count): the whole-window view, reporting the
    window end in milliseconds."""
    counted = processing_window_count(readings, size_s, clock)
    return counted.select("id", (F.col("window_end_s") * 1000).alias("window_end_ms"), "row_count")


# -- count windows -------------------------------------------------------------

def count_window_avg(
    readings: DataFrame,
    size: int = 10,
    slide: int = 2,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> DataFrame:
    """Sliding count window per sensor: on every ``slide``-th reading, the
    mean temperature of its last ``size`` readings (fewer at the start):
    (seq, id, avg_temp).  NaN in the window gives NaN.

    With hot sensors split into chunks, only the first ``size - 1`` rows of
    each later chunk see rows of the previous chunk.  Those edge rows are
    recomputed from a small table holding the first and last ``size - 1``
    rows of every chunk, which contains every row such a window reaches.
    """
    r = with_temperature(readings)
    ch = split_hot_keys(r, ["id"], "seq", rows_per_chunk, max_chunks)
    df = carry(ch, {"_before": (F.count(F.lit(1)), "sum")})
    w = ch.window()
    df = df.withColumns({
        "_rn": F.row_number().over(w),
        "_avg": F.avg("temperature").over(w.rowsBetween(-(size - 1), 0)),
    })
    df = df.withColumn("_n", F.coalesce(F.col("_before"), F.lit(0)) + F.col("_rn"))
    if ch.has_hot:
        df = df.withColumn("_rd", F.row_number().over(ch.window(F.col("seq").desc())))
        edge = df.filter(F.col(HOT) & ((F.col("_rn") < size) | (F.col("_rd") < size))).select(
            "id", "seq", "temperature", CHUNK, "_rn"
        )
        ew = Window.partitionBy("id").orderBy("seq").rowsBetween(-(size - 1), 0)
        # At most 2 * (size - 1) rows per chunk, and chunks are bounded.
        fixed = (
            edge.withColumn("_fix", F.avg("temperature").over(ew))
            .filter((F.col(CHUNK) > 0) & (F.col("_rn") < size))
            .select("seq", "_fix")
        )
        df = df.join(F.broadcast(fixed), "seq", "left").withColumn("_avg", F.coalesce("_fix", "_avg"))
    return df.filter(F.col("_n") % slide == 0).select("seq", "id", F.col("_avg").alias("avg_temp"))


# -- watermarks and lateness -----------------------------------------------------

def max_event_before(
    readings: DataFrame,
    event: str = "epoch_s",
    order: str = "seq",
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
    initial_max: int | None = None,
) -> DataFrame:
    """Add ``_max_before``: the largest ``event`` among rows with a smaller
    ``order`` over the whole input (null for the first row).
    ``initial_max`` is the largest event of input seen before this frame,
    as a stream carries it from earlier micro-batches."""
    ch = split_hot_keys(readings, [], order, rows_per_chunk, max_chunks)
    df = carry(ch, {"_carried": (F.max(event), "max")})
    local = F.max(event).over(ch.before())
    start = F.lit(initial_max).cast("bigint")
    return df.withColumn("_max_before", F.greatest(start, F.col("_carried"), local)).drop("_carried", CHUNK, HOT)


def watermark_per_row(readings: DataFrame, disorder_ms: int = DISORDER_S * 1000, **chunking) -> DataFrame:
    """(seq, event_ms, watermark_ms): the bounded-disorder watermark in force
    when each reading arrives -- the largest earlier event time minus the
    disorder, null for the first reading."""
    df = max_event_before(readings.select("seq", "epoch_s"), **chunking)
    return df.select(
        "seq",
        (F.col("epoch_s") * 1000).alias("event_ms"),
        (F.col("_max_before") * 1000 - disorder_ms).alias("watermark_ms"),
    )


def ascending_watermark(readings: DataFrame, **chunking) -> DataFrame:
    """(seq, event_ms, watermark_ms, out_of_order) for input assumed to be in
    time order: the watermark is one millisecond behind the largest earlier
    event time, and a reading below that maximum is flagged."""
    df = max_event_before(readings.select("seq", "epoch_s"), **chunking)
    prev_ms = F.col("_max_before") * 1000
    event_ms = F.col("epoch_s") * 1000
    return df.select(
        "seq",
        event_ms.alias("event_ms"),
        (prev_ms - 1).alias("watermark_ms"),
        F.coalesce(event_ms < prev_ms, F.lit(False)).alias("out_of_order"),
    )


def classify_lateness(
    readings: DataFrame,
    window_s: int = WINDOW_S,
    disorder_s: int = DISORDER_S,
    lateness_s: int = LATENESS_S,
    initial_max: int | None = None,
    **chunking,
) -> DataFrame:
    """Readings with known temperature plus window_end_s, wm_s and kind
    (``on_time``, ``late`` or ``too_late``)."""
    r = with_temperature(readings)
    df = max_event_before(r, initial_max=initial_max, **chunking)
    end = _window_start("epoch_s", window_s) + window_s
    wm = F.col("_max_before") - disorder_s
    kind = (
        F.when(wm.isNull() | (wm < F.col("window_end_s")), F.lit("on_time"))
        .when(wm < F.col("window_end_s") + lateness_s, F.lit("late"))
        .otherwise(F.lit("too_late"))
    )
    return (
        df.withColumn("window_end_s", end)
        .withColumn("wm_s", wm)
        .withColumn("kind", kind)
        .drop("_max_before")
    )


def reading_lateness_class(readings: DataFrame, **params) -> DataFrame:
    """(seq, id, window_end_s, wm_s, kind) for every reading with a temperature."""
    return classify_lateness(readings, **params).select("seq", "id", "window_end_s", "wm_s", "kind")


def _coldest():
    """Lowest temperature, lowest seq among equals; NaN above every number."""
    return F.min(F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"), F.col("epoch_s").alias("e")))


def _chosen_columns(c: str):
    return [
        F.col(f"{c}.s").alias("seq"),
        F.col(f"{c}.e").alias("epoch_s"),
        F.col(f"{c}.t").alias("temperature"),
    ]


def window_min_by(classified: DataFrame, kinds: tuple[str, ...] = ("on_time",)) -> DataFrame:
    """The coldest whole reading per sensor and window among readings of the
    given kinds: (id, window_end_s, seq, epoch_s, temperature)."""
    return (
        classified.filter(F.col("kind").isin(list(kinds)))
        .groupBy("id", "window_end_s")
        .agg(_coldest().alias("_c"))
        .select("id", "window_end_s", *_chosen_columns("_c"))
    )


def event_window_min_by(readings: DataFrame, **params) -> DataFrame:
    """The regular firing of each 5-second window: its coldest on-time reading."""
    return window_min_by(classify_lateness(readings, **params), ("on_time",))


def final_window_min(readings: DataFrame, **params) -> DataFrame:
    """The value each window holds at the end, late updates included and
    too-late readings excluded."""
    return window_min_by(classify_lateness(readings, **params), ("on_time", "late"))


def allowed_lateness_firings(
    readings: DataFrame,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
    **params,
) -> DataFrame:
    """Every firing of the coldest-reading windows: (id, window_end_s, kind,
    trigger_seq, seq, epoch_s, temperature).

    The regular firing (``on_time``) is chosen over the window's on-time
    readings.  Each late reading fires the window again, chosen over the
    on-time readings and the late readings up to it.  The watermark never
    decreases, so all on-time readings of a window precede its late ones:
    a late firing is the on-time result combined with a running minimum over
    the window's late readings.

    Needs ``spark.checkpoint.dir``.
    """
    # The classification feeds three consumers; it is written once to the
    # checkpoint folder instead of being recomputed (a full shuffle) each time.
    c = checkpointed(classify_lateness(readings, rows_per_chunk=rows_per_chunk, max_chunks=max_chunks, **params))
    on_time = (
        c.filter(F.col("kind") == "on_time")
        .groupBy("id", "window_end_s")
        .agg(_coldest().alias("_c"), F.max("seq").alias("trigger_seq"))
    )
    late = c.filter(F.col("kind") == "late").select(
        "id", "window_end_s", "seq",
        F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"), F.col("epoch_s").alias("e")).alias("_me"),
    )
    ch = split_hot_keys(late, ["id", "window_end_s"], "seq", rows_per_chunk, max_chunks)
    late = carry(ch, {"_held": (F.min("_me"), "min")})
    late = late.withColumn("_run", F.least(F.col("_held"), F.min("_me").over(ch.running())))
    late = late.join(on_time.select("id", "window_end_s", F.col("_c").alias("_on")), ["id", "window_end_s"], "left")
    late_rows = late.select(
        "id", "window_end_s", F.lit("late").alias("kind"), F.col("seq").alias("trigger_seq"),
        F.least("_on", "_run").alias("_c"),
    )
    on_rows = on_time.select("id", "window_end_s", F.lit("on_time").alias("kind"), "trigger_seq", "_c")
    return on_rows.unionByName(late_rows).select(
        "id", "window_end_s", "kind", "trigger_seq", *_chosen_columns("_c")
    )


def late_side_output(readings: DataFrame, **params) -> DataFrame:
    """Readings whose window's lateness had expired when they arrived:
    (seq, id, epoch_s, temperature, window_end_s)."""
    c = classify_lateness(readings, **params)
    return c.filter(F.col("kind") == "too_late").select("seq", "id", "epoch_s", "temperature", "window_end_s")
