"""Keeping NaN intact across pandas steps.

When pandas output returns to the JVM, Arrow treats a float NaN as a
missing value, so a NaN result would arrive as null.  Steps that produce
doubles in pandas send a ``<name>_isnan`` flag beside each double column and
``restore_nan`` puts the NaN back in the JVM.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

NAN_SUFFIX = "_isnan"


def parse_schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def flagged_schema(spark: SparkSession, ddl: str) -> tuple[str, list[str]]:
    """The DDL extended with a flag per double column, and those columns."""
    schema = parse_schema(spark, ddl)
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    extra = "".join(f", {c}{NAN_SUFFIX} boolean" for c in doubles)
    return ddl + extra, doubles


def add_flags(pdf: pd.DataFrame, doubles: list[str]) -> pd.DataFrame:
    """Flag NaN in each double column.  In an object column None stays a
    null; in a float column every NaN is taken as NaN."""
    for c in doubles:
        col = pdf[c]
        if col.dtype == object:
            flags = [isinstance(v, float) and math.isnan(v) for v in col]
        else:
            flags = np.isnan(col.to_numpy(dtype=float))
        pdf[c + NAN_SUFFIX] = pd.Series(flags, index=pdf.index, dtype=bool)
    return pdf


def restore_nan(df: DataFrame, columns: list[str]) -> DataFrame:
    """Put back the NaN values that the flags in ``<name>_isnan`` mark."""
    for c in columns:
        df = df.withColumn(c, F.when(F.col(c + NAN_SUFFIX), F.lit(float("nan"))).otherwise(F.col(c)))
    return df.drop(*[c + NAN_SUFFIX for c in columns])
