"""How long queries ran and how many ran at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.functions.text import fingerprint
from profile_lake.functions.times import MINUTE, duration_ms, utc_date, whole_units
from profile_lake.operators.profiles import failed, load_profiles
from profile_lake.operators.quantiles import middle_values
from profile_lake.operators.sequences import hour_bucket, previous_value, running_sum
from profile_lake.schema import QUERY_OPTIONS


def with_duration(profiles: DataFrame) -> DataFrame:
    """Add ``duration_ms``: end minus start in fractional milliseconds."""
    return profiles.withColumn("duration_ms", duration_ms("start_time_parsed", "end_time_parsed"))


def duration_stats(profiles: DataFrame) -> DataFrame:
    """Per query type: queries, timed queries and min/max/avg/total duration."""
    d = F.col("duration_ms")
    return with_duration(profiles).groupBy("query_type").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(d).alias("timed"),
        F.min(d).alias("min_ms"),
        F.max(d).alias("max_ms"),
        F.avg(d).alias("avg_ms"),
        F.sum(d).alias("total_ms"),
    )


def query_duration_stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Duration statistics of queries per query type."""
    p = load_profiles(spark, root, ["query_type", "start_time", "end_time"])
    return duration_stats(p)


def long_running_queries(spark: SparkSession, root: str, threshold_ms: float = 600_000) -> DataFrame:
    """Queries that ran at least ``threshold_ms`` milliseconds, for tuning."""
    p = with_duration(
        load_profiles(spark, root, ["user_id", "query_type", "query_status", "start_time", "end_time"])
    )
    return p.where(F.col("duration_ms") >= threshold_ms).select(
        "query_id", "user_id", "query_type", "query_status", "start_time_parsed", "duration_ms"
    )


def duration_percentiles(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of durations per query type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    query type holding most queries is summarised map-side; with
    ``accuracy`` 10,000 the rank error stays within 1/10,000 of the count.
    """
    d = F.col("duration_ms")
    timed = with_duration(profiles).where(d.isNotNull())
    q = F.percentile_approx(d, [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("query_type").agg(F.count(F.lit(1)).alias("timed"), q.alias("_q")).select(
        "query_type",
        "timed",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def approx_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile query durations per query type."""
    p = load_profiles(spark, root, ["query_type", "start_time", "end_time"])
    return duration_percentiles(p)


def request_pool(options: str) -> Column:
    """The value of the last ``REQUEST_POOL`` among comma-separated query options; null if there is none or it is empty."""
    entries = F.filter(F.split(F.col(options), ","), lambda entry: F.trim(F.substring_index(entry, "=", 1)) == "REQUEST_POOL")
    last = F.try_element_at(F.filter(entries, lambda entry: entry.contains("=")), F.lit(-1))
    return F.nullif(F.trim(F.substring(last, F.instr(last, "=") + 1, F.length(last))), F.lit(""))


def pool_latency(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ``pool``, null its own group: queries, those timed, and p50, p95 and p99 of their durations.

    A percentile's rank is wrong by a ``1 / accuracy`` of the pool's queries at
    most. Quantile sketches are merged, so a pool of any size is summed up where its rows are.
    """
    d = F.col("duration_ms")
    found = with_duration(profiles).groupBy("pool").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(d).alias("timed"),
        F.percentile_approx(d, [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return found.select(
        "pool", "queries", "timed",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))],
    )


def query_latency_by_pool(spark: SparkSession, root: str) -> DataFrame:
    """Run-time percentiles per request pool of the shared warehouse, for admission tuning."""
    p = load_profiles(spark, root, ["start_time", "end_time"], extra_keys=[QUERY_OPTIONS], table="pool_lines")
    return pool_latency(p.withColumn("pool", request_pool(f"`{QUERY_OPTIONS}`")))


def slowdowns(profiles: DataFrame, min_runs: int = 5, recent_days: int = 7) -> DataFrame:
    """Per statement shape with ``min_runs`` in both periods, its median run time in the last days and before.

    The last of the ``recent_days`` is the latest start date of all profiles
    that did not fail and have a duration.
    """
    micros = F.unix_micros("end_time_parsed") - F.unix_micros("start_time_parsed")
    runs = profiles.where(~failed()).select(
        fingerprint("sql_statement").alias("fingerprint"), utc_date("start_time_parsed").alias("day"), micros.alias("micros")
    )
    runs = runs.where("fingerprint is not null and micros is not null").checkpoint()
    latest = runs.agg(F.max("day").alias("latest")).scalar()
    runs = runs.select("fingerprint", (F.date_diff(latest, F.col("day")) < recent_days).alias("recent"), "micros")
    medians = middle_values(runs, ["fingerprint", "recent"], "micros")
    medians = medians.select("fingerprint", "recent", "n", ((F.col("lower") / 1000 + F.col("upper") / 1000) / 2).alias("median"))
    periods = {"before": F.when(~F.col("recent"), F.struct("n", "median")), "now": F.when(F.col("recent"), F.struct("n", "median"))}
    both = medians.groupBy("fingerprint").agg(*[F.max(period).alias(name) for name, period in periods.items()])
    return both.where((F.col("before.n") >= min_runs) & (F.col("now.n") >= min_runs)).select(
        "fingerprint",
        F.col("before.n").alias("runs_before"),
        F.col("now.n").alias("runs_recent"),
        F.col("before.median").alias("median_before_ms"),
        F.col("now.median").alias("median_recent_ms"),
        F.try_divide("now.median", "before.median").alias("slowdown"),
    )


def statement_slowdowns(spark: SparkSession, root: str, min_runs: int = 5) -> DataFrame:
    """Compare each statement shape's usual run time in the last week with the time before, to find queries that became slower."""
    return slowdowns(load_profiles(spark, root, ["sql_statement", "query_status", "start_time", "end_time"]), min_runs)


def concurrency_peaks(profiles: DataFrame) -> DataFrame:
    """Peak number of queries running at one instant within each UTC minute in which any ran.

    Each query runs over ``[start, end)``. Starts add one and ends remove one;
    changes at the same instant are netted first, so a query ending when
    another starts does not overlap it. Between two changes the number stays
    the same, in every minute that this time touches. Running sums are taken
    within hours, and only the hours' totals are added up.
    """
    start, end = F.unix_micros("start_time_parsed"), F.unix_micros("end_time_parsed")
    runs = profiles.select(start.alias("start"), end.alias("end")).where("start < end")
    begins = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    times = runs.select(F.inline(F.array(begins, ends))).groupBy("at").agg(F.sum("change").alias("change"))
    times = times.withColumn("hour", hour_bucket(F.timestamp_micros("at"))).checkpoint()
    times = running_sum(times, [], "hour", ["at"], "change", "running").withColumn("state", F.struct("at", "running"))
    spans = previous_value(times, [], "hour", ["at"], "state", "before").where("before.running > 0")
    minute = F.explode(F.sequence(whole_units(F.col("before.at"), MINUTE), whole_units(F.col("at") - 1, MINUTE)))
    peaks = spans.select(minute.alias("minute"), F.col("before.running").alias("running")).groupBy("minute").agg(
        F.max("running").alias("peak")
    )
    return peaks.select(F.timestamp_micros(F.col("minute") * MINUTE).alias("minute"), F.col("peak").cast("long").alias("peak"))


def concurrency_peak_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Peak number of queries running at the same time within each minute."""
    p = load_profiles(spark, root, ["start_time", "end_time"])
    return concurrency_peaks(p)
