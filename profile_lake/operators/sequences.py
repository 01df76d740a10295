"""Ordered scans per group that stay parallel when one group is huge.

Per-user sequences (bursts of activity, streaks of failures) need each row's
predecessor and running totals in time order. A window partitioned by user
alone sorts all of a user's rows in one task; a service account that runs a
third of all queries would then run a third of the job in one task.

These helpers split each group's timeline into time buckets. Row-level work
is a window over ``(group, bucket)``; only one summary row per bucket goes
through a window over the whole group, and that is joined back. The result is
the same as the group-wide window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def previous_value(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same group in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a group (a time
    bucket of the leading order column). Null for a group's first row.
    """
    group = list(group)
    in_bucket = Window.partitionBy(*group, bucket).orderBy(*order)
    rows = df.withColumn(out, F.lag(value).over(in_bucket)).withColumn(
        "_first_in_bucket", F.row_number().over(in_bucket) == 1
    )
    last_per_bucket = df.groupBy(*group, bucket).agg(
        F.max_by(F.col(value), _order_struct(order)).alias("_last")
    )
    by_bucket = Window.partitionBy(*group).orderBy(bucket)
    carry = last_per_bucket.select(
        *group, bucket, F.lag("_last").over(by_bucket).alias("_carry")
    )
    joined = rows.join(carry, on=[*group, bucket], how="left")
    return joined.withColumn(
        out, F.when(F.col("_first_in_bucket"), F.col("_carry")).otherwise(F.col(out))
    ).drop("_first_in_bucket", "_carry")


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows up to this one.

    Rows are taken in ``order``, which must be a total order within a group;
    ``bucket`` must be non-decreasing along it.
    """
    group = list(group)
    in_bucket = (
        Window.partitionBy(*group, bucket)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = df.withColumn("_in_bucket", F.sum(value).over(in_bucket))
    totals = df.groupBy(*group, bucket).agg(F.sum(value).alias("_total"))
    before = (
        Window.partitionBy(*group)
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *group, bucket, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    return (
        rows.join(offsets, on=[*group, bucket], how="left")
        .withColumn(out, F.col("_offset") + F.col("_in_bucket"))
        .drop("_in_bucket", "_offset")
    )


def hour_bucket(ts: Column | str) -> Column:
    """Whole hours since the epoch; a bucket key for :func:`running_sum`."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(3_600_000_000)).cast("long")
