"""Who ran how many queries, when, and how often they failed.

Every report here starts from :func:`load_profiles`: decodable lines of the
profile log, one row per query id. Aggregations are plain ``groupBy`` with
map-side partial aggregation, so a user or day holding a large share of all
queries is combined before the shuffle. Per-user sequences use the bucketed
scans of :mod:`profile_lake.operators.sequences`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profile_lake.functions.times import utc_date, utc_hour_start
from profile_lake.operators.profiles import failed, load_profiles
from profile_lake.operators.sequences import hour_bucket, previous_value, running_sum
from profile_lake.schema import COORDINATOR
from profile_lake.sources.logs import path_partition


def _with_day(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("day", utc_date("start_time_parsed")).where(F.col("day").isNotNull())


def _failed_int():
    return F.when(failed(), 1).otherwise(0)


def counts_by_user_day(profiles: DataFrame) -> DataFrame:
    """Queries and failed queries per (user, UTC day of start)."""
    return (
        _with_day(profiles)
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("queries"), F.sum(_failed_int()).cast("long").alias("failed"))
    )


def query_counts_by_user_day(spark: SparkSession, root: str) -> DataFrame:
    """Count queries and failed queries per user per day."""
    p = load_profiles(spark, root, ["user_id", "start_time", "query_status"])
    return counts_by_user_day(p)


def failure_rate_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Share of each user's queries that failed over the whole log."""
    p = load_profiles(spark, root, ["user_id", "query_status"])
    return (
        p.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("queries"), F.sum(_failed_int()).cast("long").alias("failed"))
        .withColumn("failure_rate", F.col("failed") / F.col("queries"))
    )


def top_users(profiles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most queries, ranked 1..n, ties by user id."""
    counts = (
        profiles.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("queries"))
    )
    top = counts.orderBy(F.desc("queries"), F.asc("user_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("queries"), F.asc("user_id")))
    return top.select(rank.cast("int").alias("rank"), "user_id", "queries")


def top_users_by_queries(spark: SparkSession, root: str) -> DataFrame:
    """The ten users who ran the most queries."""
    return top_users(load_profiles(spark, root, ["user_id"]), 10)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per client session: its user, number of queries, failures and time span."""
    p = load_profiles(
        spark, root, ["session_id", "user_id", "start_time", "end_time", "query_status"]
    )
    return (
        p.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.count(F.lit(1)).alias("queries"),
            F.sum(_failed_int()).cast("long").alias("failed"),
            F.min("start_time_parsed").alias("first_start"),
            F.max("end_time_parsed").alias("last_end"),
        )
    )


def first_last_seen_users(spark: SparkSession, root: str) -> DataFrame:
    """When each user was first and last seen and on how many days."""
    p = _with_day(load_profiles(spark, root, ["user_id", "start_time"]))
    return (
        p.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("start_time_parsed").alias("first_seen"),
            F.max("start_time_parsed").alias("last_seen"),
            F.countDistinct("day").alias("active_days"),
        )
    )


def _user_days(spark: SparkSession, root: str) -> DataFrame:
    p = _with_day(load_profiles(spark, root, ["user_id", "start_time"]))
    return p.where(F.col("user_id").isNotNull()).select("user_id", "day").distinct()


def new_users(user_days: DataFrame) -> DataFrame:
    """Per day: distinct active users and users whose first day it is."""
    active = user_days.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))
    first = (
        user_days.groupBy("user_id")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    return active.join(first, "day", "left").select(
        "day", "active_users", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users")
    )


def new_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many users were active and how many appeared for the first time."""
    return new_users(_user_days(spark, root))


def _calendar(days: DataFrame, col: str = "day") -> DataFrame:
    """Every date from the least to the greatest ``col`` of ``days``."""
    bounds = days.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias(col)
    )


def rolling_active(user_days: DataFrame, width: int = 7) -> DataFrame:
    """Distinct users active in the ``width`` days ending on each calendar day."""
    spread = user_days.select(
        "user_id",
        F.explode(
            F.sequence(F.col("day"), F.date_add(F.col("day"), width - 1))
        ).alias("day"),
    ).distinct()
    counts = spread.groupBy("day").agg(F.count(F.lit(1)).alias("active"))
    cal = _calendar(user_days)
    return cal.join(counts, "day", "left").select(
        "day", F.coalesce("active", F.lit(0)).cast("long").alias(f"active_{width}d")
    )


def rolling_7day_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users active in the seven days ending on each day."""
    return rolling_active(_user_days(spark, root), 7)


def weekly_retention(user_days: DataFrame) -> DataFrame:
    """Weekly cohorts by first active week and how many return each later week."""
    weeks = user_days.select(
        "user_id", F.date_trunc("week", F.col("day").cast("timestamp")).cast("date").alias("week")
    ).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = (
        weeks.join(cohorts, "user_id")
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    return retained.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "retained"
    )


def weekly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohort retention: of users first seen in a week, how many return later."""
    return weekly_retention(_user_days(spark, root))


def daily_rates(profiles: DataFrame) -> DataFrame:
    return (
        _with_day(profiles)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("queries"), F.sum(_failed_int()).cast("long").alias("failed"))
        .withColumn("rate", F.col("failed") / F.col("queries"))
    )


def failure_rate_anomalies(daily: DataFrame, days_back: int = 7, min_days: int = 3,
                           sigmas: float = 3.0) -> DataFrame:
    """Flag days whose failure rate exceeds the preceding days' mean by ``sigmas`` std.

    The baseline covers the days among the ``days_back`` calendar days before
    each day that have profiles; it is null with fewer than ``min_days``.
    The window runs over one row per day, so its size is bounded by the span.
    """
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-days_back, -1)
    base = daily.select(
        "day", "queries", "failed", "rate",
        F.avg("rate").over(w).alias("_mean"),
        F.stddev_pop("rate").over(w).alias("_std"),
        F.count("rate").over(w).alias("_n"),
    )
    enough = F.col("_n") >= min_days
    mean = F.when(enough, F.col("_mean"))
    std = F.when(enough, F.col("_std"))
    return base.select(
        "day", "queries", "failed", "rate",
        mean.alias("baseline_mean"),
        std.alias("baseline_std"),
        F.when(enough, F.col("rate") > F.col("_mean") + sigmas * F.col("_std")).alias("anomaly"),
    )


def daily_failure_rate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Flag days whose failure rate is far above the preceding week."""
    p = load_profiles(spark, root, ["start_time", "query_status"])
    return failure_rate_anomalies(daily_rates(p))


def volume_outliers(user_day_counts: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """(user, day) counts at least ``sigmas`` population std from the user's mean."""
    w = Window.partitionBy("user_id")
    stats = user_day_counts.select(
        "user_id", "day", "queries",
        F.avg("queries").over(w).alias("mean"),
        F.stddev_pop("queries").over(w).alias("std"),
    )
    return stats.where(
        (F.col("std") > 0) & (F.abs(F.col("queries") - F.col("mean")) >= sigmas * F.col("std"))
    ).withColumn("z", (F.col("queries") - F.col("mean")) / F.col("std"))


def user_daily_volume_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Flag days on which a user ran far more or fewer queries than usual for them."""
    p = _with_day(load_profiles(spark, root, ["user_id", "start_time"]))
    counts = (
        p.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("queries"))
    )
    return volume_outliers(counts).select("user_id", "day", "queries", "mean", "std", "z")


def approx_distinct_users_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimate distinct active users per day with a HyperLogLog++ sketch.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the
    estimate well inside 5% of the exact count.
    """
    p = _with_day(load_profiles(spark, root, ["user_id", "start_time"]))
    return (
        p.where(F.col("user_id").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))
    )


def activity_bursts(profiles: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Split each user's starts into bursts separated by more than ``idle_minutes``.

    A burst starts at a user's first start and at every start more than
    ``idle_minutes`` after the previous one; equal starts share a burst.
    """
    p = profiles.where(
        F.col("user_id").isNotNull() & F.col("start_time_parsed").isNotNull()
    ).select("user_id", "query_id", "start_time_parsed")
    p = p.withColumn("_bucket", hour_bucket("start_time_parsed"))
    order = ["start_time_parsed", "query_id"]
    p = previous_value(p, ["user_id"], "_bucket", order, "start_time_parsed", "_prev")
    gap = F.unix_micros("start_time_parsed") - F.unix_micros("_prev")
    p = p.withColumn(
        "_new", F.when(F.col("_prev").isNull() | (gap > idle_minutes * 60_000_000), 1).otherwise(0)
    )
    p = running_sum(p, ["user_id"], "_bucket", order, "_new", "_burst")
    return p.groupBy("user_id", "_burst").agg(
        F.min("start_time_parsed").alias("activity_start"),
        F.max("start_time_parsed").alias("activity_end"),
        F.count(F.lit(1)).alias("queries"),
    ).drop("_burst")


def user_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Split each user's activity into bursts separated by more than thirty idle minutes."""
    return activity_bursts(load_profiles(spark, root, ["user_id", "start_time"]), 30)


def longest_failure_streaks(profiles: DataFrame) -> DataFrame:
    """Per user, the longest run of consecutive failed profiles and where it starts.

    Profiles are ordered by start then query id. Runs are found as islands:
    within a run, the row number among all rows minus the row number among
    failed rows is constant.
    """
    p = profiles.where(
        F.col("user_id").isNotNull() & F.col("start_time_parsed").isNotNull()
    ).select("user_id", "query_id", "start_time_parsed", _failed_int().alias("_failed"))
    p = p.withColumn("_bucket", hour_bucket("start_time_parsed")).withColumn("_one", F.lit(1))
    order = ["start_time_parsed", "query_id"]
    p = running_sum(p, ["user_id"], "_bucket", order, "_one", "_rn")
    p = running_sum(p, ["user_id"], "_bucket", order, "_failed", "_rn_failed")
    runs = (
        p.where(F.col("_failed") == 1)
        .groupBy("user_id", (F.col("_rn") - F.col("_rn_failed")).alias("_island"))
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min_by("start_time_parsed", F.col("_rn")).alias("start"),
            F.min("_rn").alias("_first_rn"),
        )
    )
    best = runs.groupBy("user_id").agg(
        F.max("length").alias("longest"),
        F.min_by("start", F.struct(F.negative("length"), F.col("_first_rn"))).alias("streak_start"),
    )
    users = p.select("user_id").distinct()
    return users.join(best, "user_id", "left").select(
        "user_id",
        F.coalesce("longest", F.lit(0)).cast("long").alias("longest"),
        "streak_start",
    )


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive failed queries per user."""
    p = load_profiles(spark, root, ["user_id", "start_time", "query_status"])
    return longest_failure_streaks(p)


def query_type_mix_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's mix of query types as counts and shares."""
    p = load_profiles(spark, root, ["user_id", "query_type"])
    counts = (
        p.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "query_type")
        .agg(F.count(F.lit(1)).alias("queries"))
    )
    total = F.sum("queries").over(Window.partitionBy("user_id"))
    return counts.withColumn("share", F.col("queries") / total)


def hourly_query_volume(spark: SparkSession, root: str) -> DataFrame:
    """Number of queries started per UTC hour, by query type."""
    p = load_profiles(spark, root, ["start_time", "query_type"])
    return (
        p.where(F.col("start_time_parsed").isNotNull())
        .groupBy(utc_hour_start("start_time_parsed").alias("hour_start"), "query_type")
        .agg(F.count(F.lit(1)).alias("queries"))
    )


def coordinator_load_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Queries and failures handled by each coordinator per UTC hour."""
    p = load_profiles(spark, root, ["start_time", "query_status"], extra_keys=[COORDINATOR])
    return (
        p.where(F.col("start_time_parsed").isNotNull())
        .groupBy(
            F.col(f"`{COORDINATOR}`").alias("coordinator"),
            utc_hour_start("start_time_parsed").alias("hour_start"),
        )
        .agg(F.count(F.lit(1)).alias("queries"), F.sum(_failed_int()).cast("long").alias("failed"))
    )


def late_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """How many days profiles reach the log after their query started, per log day."""
    p = load_profiles(spark, root, ["start_time"])
    dt = path_partition("file_path", "dt").cast("date")
    return (
        p.where(F.col("start_time_parsed").isNotNull())
        .select(dt.alias("dt"), F.datediff(dt, utc_date("start_time_parsed")).cast("int").alias("lag_days"))
        .groupBy("dt", "lag_days")
        .agg(F.count(F.lit(1)).alias("profiles"))
    )
