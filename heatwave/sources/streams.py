"""Other reading sources: literal rows, text files and a socket.

Every source gives rows an explicit arrival order (``seq``) where it can,
because the order-dependent operators take order from a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwave.operators.parse import split_parsed
from heatwave.sources.landed import read_landed

READING_SCHEMA = "id string, epoch_s bigint, temperature double"


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str = READING_SCHEMA) -> DataFrame:
    """Literal rows as a frame, in the given order: ``seq`` is the 1-based
    position in ``rows``.  For small fixed inputs only; data goes through
    the driver."""
    numbered = [(i + 1, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(numbered, f"seq bigint, {schema}")


def text_file_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of text files as (path, line_no, value, landed); a stream picks
    up files as they appear.  ``(landed, path, line_no)`` is the arrival
    order."""
    return read_landed(spark, path, layout="text", streaming=streaming)


def readings_from_text(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Reading files parsed by the reading-line rule; malformed lines are
    dropped (use ``operators.parse.split_parsed`` to keep them)."""
    accepted, _ = split_parsed(text_file_lines(spark, path, streaming))
    return accepted


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """An unbounded stream of text lines from a TCP socket, each with the
    time it arrived (``arrival``) as the processing clock.  A socket cannot
    replay, so such a query does not survive a restart without loss; use it
    for interactive work and land data in files or a topic otherwise."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
        .withColumnRenamed("timestamp", "arrival")
    )
