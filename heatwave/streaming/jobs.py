"""Streaming jobs: sources, stateful queries and exactly-once outputs.

Every job takes its input folder, output folder and checkpoint location as
parameters.  Runs use ``availableNow``: a run processes what has landed and
stops, and the next run resumes from the checkpoint, so a job can be
stopped and restarted at any point without losing or repeating rows.

Outputs are exactly-once: the Parquet file sink commits each micro-batch in
its own log, and ``foreachBatch`` writers overwrite the folder of their
batch id, so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from heatwave.operators import windows
from heatwave.operators.parse import split_parsed
from heatwave.session import folder_exists
from heatwave.sinks.stores import hash_fields, jdbc_upsert, line_documents, upserted_target
from heatwave.sources.landed import MAX_FILE_AGE
from heatwave.sources.tables import COLUMNS
from heatwave.streaming import processors as P

READINGS_SCHEMA = "seq bigint, id string, epoch_s bigint, temperature double, arrival_s bigint"
TEXT_LINES_SCHEMA = "line_id bigint, path string, line_no bigint, value string"


def parquet_stream(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files landing in ``folder``, oldest first."""
    r = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def readings_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, folder, READINGS_SCHEMA, max_files_per_trigger).select(*COLUMNS["sensor_readings"])


def run_until_caught_up(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` run to finish, however long it takes; with
    ``timeout_s``, stop it and raise when it overruns."""
    try:
        finished = query.awaitTermination(timeout_s)
        if timeout_s is not None and not finished:
            raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def to_parquet(df: DataFrame, output: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    w = (
        df.writeStream.format("parquet").outputMode("append")
        .option("path", output).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        w = w.queryName(name)
    return w.start()


def with_arrival_clock(stream: DataFrame) -> DataFrame:
    """Arrival seconds as an event-time column whose watermark is the largest
    arrival seen, so timers follow it.

    Spark drops rows at or below the watermark, and many readings share an
    arrival second.  They are stamped one millisecond into their second, so
    those that come after a restart still lie above it.
    """
    stamped = F.timestamp_millis(F.col("arrival_s") * 1000 + 1)
    return stream.withColumn("arrival_ts", stamped).withWatermark("arrival_ts", "1 millisecond")


# -- stateful per-key jobs --------------------------------------------------------------

# kind -> (processor factory, output schema, state schema)
TIMED = {
    "rising_alert": (P.rising_alert, P.RISING_OUT, P.RISING_STATE),
    "followups": (P.followups, P.FOLLOWUP_OUT, P.FOLLOWUP_STATE),
}


def stamp_arrival(stream: DataFrame) -> DataFrame:
    """Set ``arrival_s`` to the time each micro-batch starts, the processing
    clock of a live stream."""
    return stream.withColumn("arrival_s", F.unix_seconds(F.current_timestamp()))


def timer_job(
    stream: DataFrame,
    kind: str,
    output: str,
    checkpoint: str,
    live: bool = False,
    trigger_interval: str = "10 seconds",
    **params,
) -> StreamingQuery:
    """Start one of the per-sensor jobs with timers in ``TIMED`` over a readings
    stream, writing its rows to ``output``; ``params`` go to the processor
    (intervals).

    By default the job replays: ``arrival_s`` is the clock, timers are
    event-time timeouts, and the run stops once caught up.  With ``live``
    timers follow the wall clock and the query keeps running with a
    ``trigger_interval``, so timers fire even while a key is quiet.
    """
    factory, out_schema, state_schema = TIMED[kind]
    s = stream.filter(F.col("temperature").isNotNull()) if kind == "rising_alert" else stream
    cols = ["seq", "id", "epoch_s", "temperature", "arrival_s"]
    if live:
        timeout = GroupStateTimeout.ProcessingTimeTimeout
    else:
        s = with_arrival_clock(s)
        cols.append("arrival_ts")
        timeout = GroupStateTimeout.EventTimeTimeout
    out = s.select(*cols).groupBy("id").applyInPandasWithState(
        factory(live=live, **params), out_schema, state_schema, "append", timeout)
    if not live:
        return to_parquet(out, output, checkpoint, kind)
    return (
        out.writeStream.format("parquet").outputMode("append")
        .option("path", output).option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger_interval)
        .queryName(kind)
        .start()
    )


def select_where_sql_job(spark: SparkSession, stream: DataFrame, sql: str, view: str, output: str,
                         checkpoint: str, args: dict | None = None) -> StreamingQuery:
    """Register the stream as ``view``, run ``sql`` over it and append the
    result: a filter and projection, so every row is final when emitted.
    ``args`` are the values of the text's named parameters."""
    stream.createOrReplaceTempView(view)
    return to_parquet(spark.sql(sql, args=args), output, checkpoint, "select_where")


# -- foreachBatch jobs ------------------------------------------------------------------------

def batch_writer(fn: Callable[[DataFrame, int], None], stream: DataFrame, checkpoint: str,
                  mode: str = "append") -> StreamingQuery:
    return (
        stream.writeStream.outputMode(mode).foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def write_batch(df: DataFrame, folder: str, batch_id: int, *partition_by: str) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{folder}/batch={batch_id}")


def window_count_job(stream: DataFrame, output: str, checkpoint: str, size_s: int = 15) -> StreamingQuery:
    """Count readings per sensor and processing-time window, emitting each
    window's new count whenever it changes (update mode).  Each micro-batch's
    updates go to their own folder; ``latest_window_counts`` reads the last
    value per window."""
    s = with_arrival_clock(stream)
    counts = s.groupBy("id", F.window("arrival_ts", f"{size_s} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(
        "id",
        F.unix_seconds(F.col("w.start")).alias("window_start_s"),
        F.unix_seconds(F.col("w.end")).alias("window_end_s"),
        "row_count",
    )
    return batch_writer(lambda df, b: write_batch(df, output, b), counts, checkpoint, "update")


def latest_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """The final count of every window from the update log."""
    log = spark.read.parquet(output)
    last = F.max(F.struct("batch", "row_count")).alias("_l")
    return log.groupBy("id", "window_start_s", "window_end_s").agg(last).select(
        "id", "window_start_s", "window_end_s", F.col("_l.row_count").alias("row_count")
    )


def total_count_job(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """A running total of all rows; the count lives in the checkpointed state
    and each micro-batch writes the total so far."""
    total = stream.groupBy().agg(F.count(F.lit(1)).alias("readings"))
    return batch_writer(lambda df, b: write_batch(df, output, b), total, checkpoint, "complete")


def latest_total(spark: SparkSession, output: str) -> DataFrame:
    log = spark.read.parquet(output)
    return log.agg(F.max_by("readings", "batch").alias("readings"))


def _latest(rows: DataFrame, value: str, order: list[str]) -> DataFrame:
    """Each id's last ``value`` in ``order``, kept in the checkpoint beside its
    place: in update mode, a micro-batch gives the ids it touched, and a row that
    comes after later ones changes nothing."""
    return rows.groupBy("id").agg(F.max(F.struct(*order, value)).alias("_last")).select("id", F.col(f"_last.{value}").alias(value))


def _latest_temps(stream: DataFrame) -> DataFrame:
    return _latest(stream.filter(F.col("temperature").isNotNull()).withColumnRenamed("temperature", "temp"), "temp", ["seq"])


def last_written(log: DataFrame, key: str) -> DataFrame:
    """The rows that the last micro-batch wrote for each key."""
    columns = [c for c in log.columns if c != "batch"]
    return log.groupBy(key).agg(F.max_by(F.struct(*columns), "batch").alias("_row")).select("_row.*")


def latest_upsert_job(stream: DataFrame, changes_dir: str, checkpoint: str) -> StreamingQuery:
    """Write the sensors whose latest temperature a micro-batch may change;
    ``current_target`` applies them to the target table."""
    return batch_writer(lambda df, b: write_batch(df, changes_dir, b), _latest_temps(stream), checkpoint, "update")


def current_target(spark: SparkSession, changes_dir: str, initial_target: DataFrame) -> DataFrame:
    """The target after all micro-batches so far: one row per id."""
    if not folder_exists(spark, changes_dir):
        return initial_target.select("id", "temp")
    return upserted_target(initial_target, last_written(spark.read.parquet(changes_dir), "id"))


def database_upsert_job(stream: DataFrame, url: str, table: str, checkpoint: str,
                        properties: dict[str, str] | None = None) -> StreamingQuery:
    """Upsert each sensor's latest temperature into a relational table after
    every micro-batch.  A replayed batch sets the same values again."""
    return batch_writer(lambda df, _: jdbc_upsert(df.sparkSession, df, url, table, properties),
                        _latest_temps(stream), checkpoint, "update")


def _deliver(rows: DataFrame, write: Callable[[DataFrame], None] | None, log: str, checkpoint: str, mode: str) -> StreamingQuery:
    """Give each micro-batch's rows to ``write`` and keep them below ``log``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log, batch_id)
        if write:
            write(batch.sparkSession.read.schema(batch.schema).parquet(f"{log}/batch={batch_id}"))

    return batch_writer(run, rows, checkpoint, mode)


def _files_job(lines: DataFrame, rows: DataFrame, write: Callable[[DataFrame], None] | None, output: str, checkpoint: str, mode: str) -> None:
    """Deliver ``rows`` made from landed lines, and set malformed lines aside."""
    run_until_caught_up(_deliver(rows, write, f"{output}/delivered", f"{checkpoint}/delivered", mode))
    malformed = split_parsed(lines)[1]
    run_until_caught_up(to_parquet(malformed, f"{output}/malformed", f"{checkpoint}/malformed"))


def run_files_to_hash(lines: DataFrame, output: str, checkpoint: str, write: Callable[[DataFrame], None] | None = None) -> None:
    """One run from newly landed lines to the hash of latest temperatures.

    ``write`` gets the (hash, field, value) rows that a micro-batch may change, for
    example ``lambda fields: write_hash(fields, client_factory)``.  Arrival is
    (landed, path, line_no), so a file taken up late does not overwrite newer
    values, and a replayed micro-batch writes the same values again.
    """
    latest = _latest(split_parsed(lines)[0], "temperature", ["landed", "path", "line_no"])
    _files_job(lines, hash_fields(latest), write, output, checkpoint, "update")


def hash_contents(spark: SparkSession, output: str) -> DataFrame:
    """The (hash, field, value) rows that the hash holds after all runs."""
    return last_written(spark.read.parquet(f"{output}/delivered"), "field")


def run_files_to_index(lines: DataFrame, output: str, checkpoint: str, write: Callable[[DataFrame], None] | None = None) -> None:
    """One run from newly landed lines to a search index.  A document's id is
    its file and line, so a line that comes again overwrites it."""
    _files_job(lines, line_documents(split_parsed(lines)[0]), write, output, checkpoint, "append")


def index_contents(spark: SparkSession, output: str) -> DataFrame:
    """The documents that the index holds after all runs."""
    return last_written(spark.read.parquet(f"{output}/delivered"), "doc_id")


def newest_version(spark: SparkSession, folder: str, below: int) -> DataFrame | None:
    """Rows of the newest ``version=<n>`` folder below ``below``, or None.

    Versions are written by micro-batch ``n``; every version below the
    running batch's id was committed before that batch started.
    """
    if not folder_exists(spark, folder):
        return None
    versions = spark.read.parquet(folder)
    newest = versions.filter(F.col("version") < below).agg(F.max("version")).first()[0]
    if newest is None:
        return None
    return versions.filter(F.col("version") == newest).drop("version")


ACCEPTED_SCHEMA = "seq bigint, id string, epoch_s bigint, temperature double, window_end_s bigint"
# Spark's watermark on window ends must never pass a window that can still
# accept a late reading: accepted windows end after (largest event - 62 s)
# and window ends run at most 5 s ahead of events, so 70 s is enough.
WINDOW_STATE_DELAY = "70 seconds"


def lateness_job(stream: DataFrame, state_dir: str, late_output: str, checkpoint: str) -> StreamingQuery:
    """Classify each micro-batch of readings against the largest event time
    of all earlier batches (kept per batch id below ``state_dir``): accepted
    readings (on time or late) go to ``state_dir/accepted``, too-late ones
    to ``late_output``.  Every output is written under the batch id, so a
    replayed batch replaces its own rows."""
    spark = stream.sparkSession
    marks = f"{state_dir}/watermark"

    def classify(batch: DataFrame, batch_id: int) -> None:
        prev = newest_version(spark, marks, below=batch_id)
        carried = None if prev is None else prev.first()["max_epoch_s"]
        b = batch.persist()
        try:
            c = windows.classify_lateness(b, initial_max=carried).persist()
            cols = ["seq", "id", "epoch_s", "temperature", "window_end_s"]
            write_batch(c.filter(F.col("kind") == "too_late").select(*cols), late_output, batch_id)
            write_batch(c.filter(F.col("kind") != "too_late").select(*cols), f"{state_dir}/accepted", batch_id)
            top = b.filter(F.col("temperature").isNotNull()).agg(F.max("epoch_s").alias("m")).first()["m"]
            newest = top if carried is None else (carried if top is None else max(carried, top))
            spark.createDataFrame([(newest,)], "max_epoch_s bigint").write.mode("overwrite").parquet(
                f"{marks}/version={batch_id}"
            )
            c.unpersist()
        finally:
            b.unpersist()

    return batch_writer(classify, stream, checkpoint)


def window_minimum_job(spark: SparkSession, state_dir: str, output: str, checkpoint: str) -> StreamingQuery:
    """Keep the coldest accepted reading per sensor and window in Spark's
    state store, emitting each window whenever its minimum changes (update
    mode); the watermark on window ends drops a window's state once no
    reading can reach it.  Updates go to ``output`` per micro-batch."""
    accepted = parquet_stream(spark, f"{state_dir}/accepted/*", ACCEPTED_SCHEMA)
    coldest = F.min(F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"), F.col("epoch_s").alias("e")))
    mins = (
        accepted.withColumn("_end", F.timestamp_seconds("window_end_s"))
        .withWatermark("_end", WINDOW_STATE_DELAY)
        .groupBy("id", "_end")
        .agg(coldest.alias("_c"))
        .select(
            "id", F.unix_seconds("_end").alias("window_end_s"),
            F.col("_c.s").alias("seq"), F.col("_c.e").alias("epoch_s"), F.col("_c.t").alias("temperature"),
        )
    )
    return batch_writer(lambda df, b: write_batch(df, output, b), mins, checkpoint, "update")


def run_event_windows(stream: DataFrame, output: str, late_output: str, state_dir: str, checkpoint: str) -> None:
    """One run of the coldest-reading windows with 60 s of allowed lateness:
    classify what has arrived, then update the window state; both resume
    from their checkpoints on the next run."""
    run_until_caught_up(lateness_job(stream, state_dir, late_output, f"{checkpoint}/lateness"))
    run_until_caught_up(window_minimum_job(stream.sparkSession, state_dir, output, f"{checkpoint}/windows"))


def final_windows(spark: SparkSession, output: str) -> DataFrame:
    """The final value of every window from the update log (minima only
    decrease, so the smallest update is the last)."""
    log = spark.read.parquet(output)
    coldest = F.min(F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"), F.col("epoch_s").alias("e")))
    return log.groupBy("id", "window_end_s").agg(coldest.alias("_c")).select(
        "id", "window_end_s", F.col("_c.s").alias("seq"), F.col("_c.e").alias("epoch_s"),
        F.col("_c.t").alias("temperature"),
    )


TAKEN_SCHEMA = "path string, line_no bigint, batch bigint, day date"


def _taken_before(spark: SparkSession, folders: list[str], days: list, batch_id: int) -> DataFrame:
    """(path, line_no) of the lines that earlier batches wrote for ``days``."""
    known = spark.createDataFrame([], TAKEN_SCHEMA)
    for folder in folders:
        if folder_exists(spark, folder):
            known = known.unionByName(spark.read.schema(TAKEN_SCHEMA).parquet(folder))
    return known.filter((F.col("batch") < batch_id) & F.col("day").isin(days)).select("path", "line_no")


def ingest_lines_job(lines: DataFrame, readings_out: str, quarantine_out: str, checkpoint: str) -> StreamingQuery:
    """Parse a stream of landed lines into a readings table and a quarantine.

    A file listed twice repeats its lines with the same landing time; they are
    taken once, however late the second listing comes.  For that, outputs are
    partitioned by landing day and each micro-batch leaves out lines that
    earlier ones wrote for its days.  A file that lands late is kept, and a
    copy under a new path is a new file.  Each micro-batch writes both outputs
    under its batch id, so a replayed batch replaces its own rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["path", "line_no"]).withColumn("day", F.to_date("landed"))
        days = [r.day for r in new.select("day").distinct().collect()]
        taken = _taken_before(batch.sparkSession, [readings_out, quarantine_out], days, batch_id)
        b = new.join(taken, ["path", "line_no"], "left_anti").persist()
        try:
            accepted, malformed = split_parsed(b)
            landing_day = F.to_date("landed").alias("day")
            write_batch(accepted.select("path", "line_no", "landed", "id", "epoch_s", "temperature", landing_day),
                         readings_out, batch_id, "day")
            write_batch(malformed.select("path", "line_no", "landed", "value", landing_day),
                         quarantine_out, batch_id, "day")
        finally:
            b.unpersist()

    return batch_writer(write, lines, checkpoint)


def fan_out_job(
    stream: DataFrame,
    branches: dict[str, Callable[[DataFrame], DataFrame]],
    out_dir: str,
    checkpoint: str,
) -> StreamingQuery:
    """Feed one read of a stream to several branches: each micro-batch is
    persisted once and every branch writes its rows below
    ``out_dir/<branch>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        try:
            for name, branch in branches.items():
                write_batch(branch(b), f"{out_dir}/{name}", batch_id)
        finally:
            b.unpersist()

    return batch_writer(write, stream, checkpoint)
