"""Running sums in a given order that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwave.session import stored


def with_earlier(rows: DataFrame, group: str, order: list[str | Column], **amounts: Column) -> DataFrame:
    """For each amount add ``<name>``, its sum over the rows of the group that
    come earlier in ``order``, and ``<name>_total``, its sum over the group.

    ``group`` must not be null.  Rows are dealt out by group and order, so a
    large group lies in many partitions; each partition is summed on its own and
    starts from the sums of those before it.  The rows are written once, which
    keeps their partitions the same for both steps.
    """
    dealt = rows.withColumns({f"_{name}": amount for name, amount in amounts.items()})
    dealt = stored(dealt.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    parts = dealt.groupBy(group, "_part").agg(*(F.sum(f"_{name}").alias(f"{name}_part") for name in amounts))
    all_parts = Window.partitionBy(group)
    earlier_parts = all_parts.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    parts = parts.select(group, "_part", *(c for name in amounts for c in (
        F.coalesce(F.sum(f"{name}_part").over(earlier_parts), zero).alias(f"{name}_before"),
        F.sum(f"{name}_part").over(all_parts).alias(f"{name}_total"))))
    summed = dealt.withColumns({name: F.coalesce(F.sum(f"_{name}").over(earlier_rows), zero) for name in amounts})
    summed = summed.join(parts, [group, "_part"]).withColumns({name: F.col(name) + F.col(f"{name}_before") for name in amounts})
    return summed.select(*rows.columns, *(c for name in amounts for c in (name, f"{name}_total")))
