"""Parsing of comma-separated reading lines (``id,epoch_s,temperature``).

The rule: split at commas and drop empty fields at the end; fewer than
three fields is malformed and further fields are ignored.  The id is the
first field exactly as written.  The epoch is an optionally signed run of
ASCII digits within the 64-bit range.  The temperature is the third field,
trimmed of characters up to U+0020, in the JVM's floating-point grammar
(decimal or hexadecimal, optional suffix, NaN, Infinity).

Because the temperature must be non-empty to parse, a line parses exactly
when its first three comma-separated parts pass the field rules, so only
the first three parts are split off; long junk lines are not split whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwave.functions.numbers import parse_double, parse_long

READING_FIELDS = ["id", "epoch_s", "temperature"]


def reading_fields(value: Column | str = "value") -> dict[str, Column]:
    """Column expressions for id, epoch_s and temperature of a reading line,
    plus ``_ok``, true when the line follows the rule."""
    v = F.col(value) if isinstance(value, str) else value
    parts = F.split(v, ",", 4)
    id_ = F.get(parts, 0)
    epoch = parse_long(F.get(parts, 1))
    temp = parse_double(F.get(parts, 2))
    ok = v.isNotNull() & (F.size(parts) >= 3) & epoch.isNotNull() & temp.isNotNull()
    return {"id": id_, "epoch_s": epoch, "temperature": temp, "_ok": ok}


def with_reading_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add id, epoch_s, temperature and the flag ``_ok`` parsed from ``value``."""
    cols = reading_fields(value)
    return df.withColumns(cols)


def split_parsed(df: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Return (accepted, malformed): accepted rows gain id, epoch_s and
    temperature; malformed rows keep their columns unchanged."""
    parsed = with_reading_fields(df, value)
    accepted = parsed.filter(F.col("_ok")).drop("_ok")
    malformed = parsed.filter(~F.col("_ok")).select(*df.columns)
    return accepted, malformed


class MalformedLineError(ValueError):
    """Raised by the strict mode when a line breaks the reading-line rule."""


def require_all_parsed(malformed: DataFrame, where: str = "input") -> None:
    """Strict mode: fail the job if any line is malformed, as a parser that
    throws on its first bad line would.  Only one example row reaches the
    driver."""
    bad = malformed.limit(1).collect()
    if bad:
        raise MalformedLineError(f"malformed reading line in {where}: {bad[0].asDict()!r}")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop copies of landed lines.

    A file listed twice repeats each of its rows exactly, so exact copies
    are dropped and one of each kept; a copy under another path is a
    different file and stays.  A hash aggregation on the row, partial per
    task before the shuffle.
    """
    return lines.distinct()
