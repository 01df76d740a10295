"""Sharing the warehouse's busy time among those who used it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.functions.times import DAY, MINUTE, whole_units
from profile_lake.operators.profiles import load_profiles
from profile_lake.operators.sequences import previous_value, running_sum


def busy_time_charges(profiles: DataFrame) -> DataFrame:
    """Per user and UTC day: the running time of the user's queries, and the part of the busy time charged for them.

    While n queries run, each is charged 1/n of the time. So a query's charge
    is what this share adds up to from its start to its end: the difference
    of two running sums, which are taken within minutes of a day and shifted
    by the minutes' totals. Queries are cut at midnight. Those that lack a
    time, or end no later than they start, don't count. A null user is one of
    its own.
    """
    start, end = F.unix_micros("start_time_parsed"), F.unix_micros("end_time_parsed")
    runs = profiles.select("user_id", start.alias("start"), end.alias("end")).where("start < end")
    days = F.sequence(whole_units(F.col("start"), DAY), whole_units(F.col("end") - 1, DAY))
    runs = runs.select("user_id", "start", "end", F.explode(days).alias("day"))
    # Times count from the day's midnight; a start adds a running query, an end takes it away.
    midnight = F.col("day") * DAY
    begins = F.struct(F.greatest(F.col("start") - midnight, F.lit(0)).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.least(F.col("end") - midnight, F.lit(DAY)).alias("at"), F.lit(-1).alias("change"))
    changes = runs.select("user_id", "day", F.inline(F.array(begins, ends)))
    changes = changes.groupBy("user_id", "day", "at").agg(F.sum("change").alias("change")).checkpoint()

    # Times at which one query ends and another starts stay, since users' changes refer to them.
    times = changes.groupBy("day", "at").agg(F.sum("change").alias("change")).withColumn("minute", whole_units(F.col("at"), MINUTE))
    times = running_sum(times, ["day"], "minute", ["at"], "change", "running")
    times = times.withColumn("state", F.struct("at", "running")).checkpoint()
    times = previous_value(times, ["day"], "minute", ["at"], "state", "before")
    share = (F.col("at") - F.col("before.at")) / F.nullif(F.col("before.running"), F.lit(0))
    times = times.select("day", "minute", "at", F.coalesce(share, F.lit(0.0)).alias("share"))
    times = running_sum(times, ["day"], "minute", ["at"], "share", "shared")

    charged = changes.join(times.select("day", "at", "shared"), ["day", "at"]).groupBy("user_id", "day").agg(
        (F.sum(-F.col("change") * F.col("at").cast("double")) / 1000).alias("running_ms"),
        (F.sum(-F.col("change") * F.col("shared")) / 1000).alias("charged_ms"),
    )
    return charged.select(
        "user_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "running_ms",
        # Sums of fractions can end a rounding error too high.
        F.least("charged_ms", "running_ms").alias("charged_ms"),
    )


def running_time_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """Split the time in which the warehouse was busy fairly among its users, day by day, to charge them for their use."""
    return busy_time_charges(load_profiles(spark, root, ["user_id", "start_time", "end_time"]))
