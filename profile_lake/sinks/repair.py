"""Repairing the partitioned profile table in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.functions.text import one_line_statement, trim_control
from profile_lake.functions.times import utc_date_int, utc_hour
from profile_lake.schema import PARTITION_COLUMNS

#: Where a row was, beside the columns that say where it belongs.
OLD = {name: f"_old_{name}" for name in PARTITION_COLUMNS}


def repaired_rows(rows: DataFrame) -> DataFrame:
    """``rows`` of the profile table as they should be, with the partition they were in and whether they are ``_changed``.

    User names and statements are cleaned as a load cleans them, and the
    partition follows from the load time in UTC; a row without one stays where it is.
    """
    new = {
        "user_id": trim_control("user_id"),
        "sql_statement": one_line_statement("sql_statement"),
        "ingestion_date": F.coalesce(utc_date_int("ingestion_ts"), "ingestion_date"),
        "ingestion_hour": F.coalesce(utc_hour("ingestion_ts"), "ingestion_hour"),
    }
    same = [column.eqNullSafe(F.col(name)) for name, column in new.items()]
    changed = ~(same[0] & same[1] & same[2] & same[3])
    return rows.withColumns({old: F.col(name) for name, old in OLD.items()} | {"_changed": changed}).withColumns(new)


def rewrite_partitions(spark: SparkSession, table: str, rows: DataFrame, partitions: list[tuple]) -> None:
    """Replace these ``partitions`` of ``table`` by ``rows``, which must not be read from the table itself.

    Partitions that get no row are emptied and dropped, last: if a run is cut
    off, rows are rather there twice than lost, and the next repair mends that.
    """
    columns = spark.table(table).columns
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        # Few files for each partition, but a large partition is written by several tasks.
        rows.select(*columns).hint("rebalance", *PARTITION_COLUMNS).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)
    filled = {tuple(row) for row in rows.select(*PARTITION_COLUMNS).distinct().collect()}
    nothing = rows.drop(*PARTITION_COLUMNS).where("false")
    nothing.createOrReplaceTempView("no_rows")
    for partition in set(partitions) - filled:
        spec = ", ".join(f"{name} = {value}" for name, value in zip(PARTITION_COLUMNS, partition, strict=True))
        spark.sql(f"INSERT OVERWRITE {table} PARTITION ({spec}) TABLE no_rows")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")


def repair_table(spark: SparkSession, table: str, clean: bool = True) -> list[tuple]:
    """Store no row of the profile table twice, each in the partition of its load time, with clean text.

    Rows that then agree in all columns, nulls agreeing with nulls, become one.
    Only partitions that change are written. With ``clean`` off, only rows that
    are there twice are mended. Returns the partitions that were rewritten, as
    (date, hour); a second run returns none.
    """
    columns = spark.table(table).columns
    rows = spark.table(table)
    rows = repaired_rows(rows) if clean else rows.withColumns(
        {old: F.col(name) for name, old in OLD.items()} | {"_changed": F.lit(False)}
    )
    # Copies combine where they are read, so a row that is there very often isn't gathered.
    single = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"), F.max("_changed").alias("_changed"))
    touched = single.where("_copies > 1 or _changed").select(*PARTITION_COLUMNS)
    touched = touched.unionByName(rows.where("_changed").select(*[F.col(old).alias(name) for name, old in OLD.items()]))
    touched = touched.distinct().checkpoint()  # one row for each partition
    partitions = [tuple(row) for row in touched.collect()]
    if partitions:
        staged = single.select(*columns).join(touched, list(PARTITION_COLUMNS), "left_semi").checkpoint()
        rewrite_partitions(spark, table, staged, partitions)
    return partitions
