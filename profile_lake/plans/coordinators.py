"""What coordinators log, and when they don't."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.functions.payload import log_token
from profile_lake.functions.times import epoch_millis_to_ts
from profile_lake.operators.decode import decodable, decode_lines, summary_value
from profile_lake.operators.profiles import first_copy_per_key
from profile_lake.operators.sequences import hour_bucket, previous_value, running_sum
from profile_lake.schema import COORDINATOR
from profile_lake.sources.logs import visible_lines
from profile_lake.sources.tables import read_table


def log_gaps(logged: DataFrame, min_gap_hours: float = 6.0) -> DataFrame:
    """Stretches of over ``min_gap_hours`` in which a coordinator logged nothing while others did.

    ``logged`` has one row per profile, with coordinator and log_ts, neither
    null. A gap lies between two neighbouring log times of a coordinator, or
    between one of them and the first or last log time of all coordinators.
    Gaps begin and end at log times, so what was logged inside follows from how
    many profiles all coordinators had logged up to either end. These running
    counts are taken within hours, and only the hours' totals are added up.
    """
    times = logged.groupBy("coordinator", "log_ts").agg(F.count(F.lit(1)).alias("profiles")).checkpoint()
    first, last = times.agg(F.min("log_ts"), F.max("log_ts")).first()
    own = times.select("coordinator", "log_ts")
    bounds = own.select("coordinator").distinct().select(
        "coordinator", F.explode(F.array(F.lit(first), F.lit(last)).cast("array<timestamp>")).alias("log_ts")
    )
    own = own.unionByName(bounds).distinct().withColumn("hour", hour_bucket("log_ts"))
    gaps = previous_value(own, ["coordinator"], "hour", ["log_ts"], "log_ts", "gap_start")
    long = F.unix_micros("log_ts") - F.unix_micros("gap_start") > F.lit(round(min_gap_hours * 3_600_000_000))
    gaps = gaps.where(long).select("coordinator", "gap_start", F.col("log_ts").alias("gap_end"))

    totals = times.groupBy("log_ts").agg(F.sum("profiles").alias("profiles")).withColumn("hour", hour_bucket("log_ts"))
    totals = running_sum(totals, [], "hour", ["log_ts"], "profiles", "until")
    starts = totals.select(F.col("log_ts").alias("gap_start"), F.col("until").alias("until_start"))
    ends = totals.select(F.col("log_ts").alias("gap_end"), (F.col("until") - F.col("profiles")).alias("before_end"))
    # The coordinator itself logged nothing in between.
    counted = gaps.join(starts, "gap_start").join(ends, "gap_end")
    counted = counted.withColumn("logged_by_others", F.col("before_end") - F.col("until_start"))
    return counted.where("logged_by_others > 0").select("coordinator", "gap_start", "gap_end", "logged_by_others")


def coordinator_log_gaps(spark: SparkSession, root: str, min_gap_hours: float = 6.0) -> DataFrame:
    """Find stretches in which one coordinator logged nothing while others did, to notice lost logs before reports rely on them."""
    lines = visible_lines(read_table(spark, root, "profile_lines")).withColumn("logged", log_token("value", 0))
    decoded = decodable(decode_lines(lines, keys=[COORDINATOR], keep=["file_path", "line_no", "logged"]))
    decoded = decoded.select("file_path", "line_no", "query_id", "logged", summary_value(COORDINATOR).alias("coordinator"))
    profiles = first_copy_per_key(decoded, "query_id").withColumn("log_ts", epoch_millis_to_ts("logged"))
    return log_gaps(profiles.where("log_ts is not null and coordinator is not null"), min_gap_hours)
