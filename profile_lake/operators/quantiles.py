"""Exact medians of large groups, without a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Leading bits of a number that tell its range.
RANGE_BITS = 11


def number_range(value: Column) -> Column:
    """The range that a whole number is in; ranges rise with the numbers and are about a thousandth of them wide."""
    size = F.abs(value)
    rest = F.greatest(F.length(F.bin(size)) - RANGE_BITS, F.lit(0))
    place = rest * (1 << RANGE_BITS) + F.call_function("shiftright", size, rest.cast("int"))
    return F.signum(value).cast("long") * place


def middle_values(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """The one or two middle values of the whole numbers in ``value``, per group, as ``lower`` and ``upper``, with their count ``n``.

    Equal values are counted first. Then only the sizes of ranges of values are
    brought together for each group, which tells the ranges that hold the
    middle; only these are ordered. Null values are left out; no column of
    ``group`` may be null.
    """
    group = list(group)
    counted = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("times"))
    counted = counted.withColumn("range", number_range(F.col(value)))
    ranges = counted.groupBy(*group, "range").agg(F.sum("times").alias("size"))
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumns({
        "before": F.coalesce(F.sum("size").over(earlier), F.lit(0)),
        "n": F.sum("size").over(Window.partitionBy(*group)),
    })
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = ranges.where((F.col("before") < upper) & (F.col("before") + F.col("size") >= lower)).drop("size")
    up_to = Window.partitionBy(*group, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.join(middle, [*group, "range"]).withColumn("until", F.col("before") + F.sum("times").over(up_to))
    return placed.groupBy(*group, "n").agg(
        F.min(F.when(F.col("until") >= lower, F.col(value))).alias("lower"),
        F.min(F.when(F.col("until") >= upper, F.col(value))).alias("upper"),
    )
