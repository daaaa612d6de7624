"""Number parsing and printing with the rules of the JVM's ``Long`` and
``Double`` text forms, written as Spark column expressions.

Spark's own casts are close but not equal: they trim spaces around a long,
accept ``inf`` and ``nan`` in any case, and print some doubles with more
digits than needed.  The expressions below guard and repair those cases
without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits.
LONG_PATTERN = r"^[+-]?[0-9]+\z"

# The grammar of Double.valueOf after trimming: optional sign, then NaN,
# Infinity, a decimal with optional exponent, or a hexadecimal significand
# with a binary exponent; decimal and hexadecimal forms may end in one of
# the type suffixes f, F, d or D.
DOUBLE_PATTERN = (
    r"^[+-]?(?:NaN|Infinity"
    r"|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)"
    r"|(?:0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))\z"
)

# Characters up to U+0020 are removed from both ends, as String.trim does.
_TRIM_PATTERN = r"(?s)^[\x00-\x20]*(.*?)[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text: Column | str) -> Column:
    """The 64-bit integer written in ``text``, or null if it is not an
    optionally signed run of ASCII digits within range."""
    t = _col(text)
    return F.when(t.rlike(LONG_PATTERN), t.try_cast("bigint"))


def java_trim(text: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.regexp_extract(_col(text), _TRIM_PATTERN, 1)


def parse_double(text: Column | str) -> Column:
    """The double written in ``text`` after trimming, or null if the text is
    not a decimal or hexadecimal floating number, NaN or Infinity."""
    core = java_trim(text)
    return F.when(core.rlike(DOUBLE_PATTERN), core.try_cast("double"))


def _shortest_digits(x: Column) -> Column:
    """Scientific form ``d.ddde±NN`` with the fewest significant digits that
    read back to ``x``: candidates with 1 to 17 digits are rounded from the
    value and the first that reads back is taken.  One higher-order
    expression, so the generated code stays small."""
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda k: F.call_function("format_string", F.concat(F.lit("%."), k.cast("string"), F.lit("e")), x),
    )
    return F.get(F.filter(candidates, lambda c: c.try_cast("double") == x), 0)


def _java_layout(sci: Column, x: Column) -> Column:
    """Lay out a scientific string the way Double.toString does: plain
    decimal for magnitudes in [1e-3, 1e7), else ``d.dddE<n>``; at least one
    digit after the point."""
    neg = sci.startswith("-")
    body = F.regexp_replace(sci, "^-", "")
    mant = F.regexp_extract(body, r"^([0-9.]+)e", 1)
    exp = F.regexp_extract(body, r"e([+-][0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    ndig = F.length(digits)
    rest = F.substring(digits, 2, 1000)
    sci_form = F.concat(
        F.substring(digits, 1, 1), F.lit("."),
        F.when(rest == "", F.lit("0")).otherwise(rest),
        F.lit("E"), exp.cast("string"),
    )
    int_len = exp + 1
    int_part = F.when(ndig >= int_len, F.substring(digits, F.lit(1), int_len)).otherwise(
        F.rpad(digits, int_len, F.lit("0"))
    )
    frac = F.when(ndig > int_len, F.substring(digits, int_len + 1, F.lit(1000))).otherwise(F.lit("0"))
    plain_pos = F.concat(int_part, F.lit("."), frac)
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    absx = F.abs(x)
    laid = (
        F.when((absx >= 1e7) | (absx < 1e-3), sci_form)
        .when(exp >= 0, plain_pos)
        .otherwise(plain_neg)
    )
    return F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), laid)


def double_text(x: Column | str) -> Column:
    """The shortest decimal that reads back to the same double, with at
    least one digit after the point: ``40.0``, ``15.4``, ``-0.0``, ``1.0E7``,
    ``9.99E-4``; ``NaN``, ``Infinity`` and ``-Infinity`` for the special
    values; null for null.

    Spark's cast already prints this form and is shortest except for some
    values with 16 or more significant digits and for subnormal values; only
    those take the slower search for the shortest digits.
    """
    v = _col(x)
    s = v.cast("string")
    # A non-shortest form has at least 16 significant digits, so at least
    # 17 characters; shorter strings skip the search.  Subnormal values are
    # also printed with a spare digit (4.9E-324).
    subnormal = (F.abs(v) < 2.2250738585072014e-308) & (v != 0)
    long_form = ~F.isnan(v) & (F.abs(v) != float("inf")) & ((F.length(s) >= 17) | subnormal)
    return F.when(long_form, _java_layout(_shortest_digits(v), v)).otherwise(s)
