"""Reports and maintenance on the partitioned profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.functions.times import utc_date_int, utc_hour, utc_hour_12
from profile_lake.schema import PROFILE_TABLE
from profile_lake.sources.tables import read_table


def _loaded(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loaded_profiles")


def partition_stats(table: DataFrame) -> DataFrame:
    """Rows, distinct users and load-time range per (date, hour) partition."""
    return table.groupBy("ingestion_date", "ingestion_hour").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("user_id").alias("distinct_users"),
        F.min("ingestion_ts").alias("first_ingestion_ts"),
        F.max("ingestion_ts").alias("last_ingestion_ts"),
    )


def table_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count rows, users and load times in each load partition of the profile table."""
    return partition_stats(_loaded(spark, root))


def row_copies(table: DataFrame) -> DataFrame:
    """One row per distinct row of the table with ``copies``, nulls equal to nulls."""
    cols = [f.name for f in PROFILE_TABLE.fields]
    return table.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_loaded_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Collapse rows of the profile table that were loaded twice into single rows."""
    return row_copies(_loaded(spark, root))


def hour_audit(table: DataFrame) -> DataFrame:
    """Per load date: rows, and rows whose partition values disagree with ``ingestion_ts``."""
    bad = (F.col("ingestion_hour") != utc_hour("ingestion_ts")) | (
        F.col("ingestion_date") != utc_date_int("ingestion_ts")
    )
    return table.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.count(F.when(bad, 1)).alias("mismatched")
    )


def audit_ingestion_hours(spark: SparkSession, root: str) -> DataFrame:
    """Load partitions whose hour value disagrees with the stored load time."""
    return hour_audit(_loaded(spark, root))


def ingestion_hour_12(spark: SparkSession, root: str) -> DataFrame:
    """Each loaded row's load hour on the 12-hour clock beside the 24-hour one."""
    return _loaded(spark, root).select(
        "ingestion_ts",
        utc_hour("ingestion_ts").alias("hour_24"),
        utc_hour_12("ingestion_ts").alias("hour_12"),
    )


def schema_rows(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Column positions, names, simple type names and nullability of a table.

    Built from the table's schema, which Spark reads from file footers or
    the catalog; no data is scanned.
    """
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), True)
        for i, f in enumerate(table.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, col_name string, data_type string, nullable boolean"
    )


def describe_schema(spark: SparkSession, root: str) -> DataFrame:
    """Report the column names and types of the profile table."""
    return schema_rows(spark, _loaded(spark, root))


# The same reports stated in SQL over a ``loaded_profiles`` view (DuckDB
# dialect); the tests compare the DataFrame results with them.
TABLE_PARTITION_STATS_SQL = """
SELECT ingestion_date, ingestion_hour, count(*) AS row_count,
       count(DISTINCT user_id) AS distinct_users,
       min(ingestion_ts) AS first_ingestion_ts, max(ingestion_ts) AS last_ingestion_ts
FROM loaded_profiles GROUP BY ingestion_date, ingestion_hour
"""

DEDUPE_LOADED_PROFILES_SQL = """
SELECT session_id, session_type, user_id, sql_statement, start_time, end_time, query_type,
       start_time_parsed, end_time_parsed, ingestion_ts, file_name, ingestion_date,
       ingestion_hour, count(*) AS copies
FROM loaded_profiles
GROUP BY ALL
"""

AUDIT_INGESTION_HOURS_SQL = """
SELECT ingestion_date, count(*) AS row_count,
       count(*) FILTER (WHERE ingestion_hour <> hour(ingestion_ts)
                        OR ingestion_date <> CAST(strftime(ingestion_ts, '%Y%m%d') AS INTEGER)) AS mismatched
FROM loaded_profiles GROUP BY ingestion_date
"""

INGESTION_HOUR_12_SQL = """
SELECT ingestion_ts, hour(ingestion_ts) AS hour_24,
       (hour(ingestion_ts) + 11) % 12 + 1 AS hour_12
FROM loaded_profiles
"""
