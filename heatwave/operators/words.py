"""Word counts over note lines.

Words are the tokens of splitting a line at every U+0020 space, dropping
empty tokens at the end: case, punctuation, tabs, no-break spaces and
Unicode form are kept, and two adjacent spaces give the empty word ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.functions.text import split_dropping_trailing
from heatwave.operators.ordered import DEFAULT_MAX_CHUNKS, DEFAULT_ROWS_PER_CHUNK, carry, split_hot_keys


def tokens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(split_dropping_trailing(value, " ")).alias("pos", "word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """(word, count) over all lines.  A partial aggregation per task before
    the shuffle, so very common words are combined map-side."""
    return tokens(lines, value, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(
    lines: DataFrame,
    value: str = "value",
    order: str = "line_id",
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = DEFAULT_MAX_CHUNKS,
) -> DataFrame:
    """Each occurrence of a word, in (line order, position) order, with the
    number of occurrences of that word so far: (line_id, pos, word,
    running_count).

    Common words are split into ranges of lines, numbered per range and
    offset by the counts of the earlier ranges.
    """
    t = tokens(lines, value, keep=(order,))
    ch = split_hot_keys(t, ["word"], order, rows_per_chunk, max_chunks)
    df = carry(ch, {"_before": (F.count(F.lit(1)), "sum")})
    n = F.coalesce(F.col("_before"), F.lit(0)) + F.row_number().over(ch.window(order, "pos"))
    return df.select(order, F.col("pos").cast("int").alias("pos"), "word", n.cast("bigint").alias("running_count"))
