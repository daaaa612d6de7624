"""String functions with the semantics of the Java string methods that
reading files and note files were designed around.

All are column expressions evaluated inside the JVM, so they stay within
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(value: Column | str, sep: str) -> Column:
    """Split at every occurrence of the single character ``sep``, then drop
    empty tokens at the end, as Java's ``String.split`` does.

    ``'a,,b,,'`` gives ``[a, '', b]``; ``',a'`` gives ``['', a]``; ``',,'``
    gives ``[]``; an empty string gives ``['']``.  Inner empty tokens stay.
    """
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    v = _col(value)
    esc = re.escape(sep)
    # \z anchors at the true end, so a final carriage return is a character
    # of the last token rather than a line end.
    stripped = F.regexp_replace(v, f"{esc}+\\z", "")
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def utf16_length(value: Column | str) -> Column:
    """Number of UTF-16 code units, the length a JVM string reports: a
    character outside the Basic Multilingual Plane counts twice."""
    v = _col(value)
    return (F.octet_length(F.encode(v, "UTF-16BE")) / 2).cast("int")


def starts_with(value: Column | str, prefix: str) -> Column:
    """Literal prefix test; unlike ``LIKE`` an underscore is not a wildcard."""
    return _col(value).startswith(F.lit(prefix))


def utf8_text(binary: Column | str) -> Column:
    """Decode UTF-8 bytes to text, replacing each invalid sequence by U+FFFD.
    Null stays null and empty stays empty."""
    return F.make_valid_utf8(_col(binary).cast("string"))
