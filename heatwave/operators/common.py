"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The smallest positive double, the starting "previous value" of the
# rising-temperature rule.
MIN_POSITIVE_DOUBLE = 5e-324


def not_nan(c: Column) -> Column:
    return ~F.isnan(c)


def strictly_greater(a: Column, b: Column) -> Column:
    """``a > b`` with IEEE semantics: false when either side is NaN.  (Spark
    orders NaN above every number, so a plain ``>`` would say true.)"""
    return not_nan(a) & not_nan(b) & (a > b)


def strictly_less(a: Column, b: Column) -> Column:
    return not_nan(a) & not_nan(b) & (a < b)
