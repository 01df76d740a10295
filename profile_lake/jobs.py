"""Load jobs: encoded profile logs into the warehouse tables.

Each job is one Catalyst plan from the log files to the sink. Decoding is a
narrow step, so a load runs with as many tasks as the input has splits and
shuffles only to lay rows out by output partition. Paths, table names and the
load clock are arguments.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.operators.decode import decode_lines, summary_fields
from profile_lake.operators.enrich import with_ingestion, with_lineage, with_query_times
from profile_lake.schema import PROFILE_TABLE, PROFILE_TABLE_WIDE, QUARANTINE_TABLE
from profile_lake.sinks.tables import (
    append_to_table,
    create_delimited_table,
    create_profile_table,
    flatten_for_text,
)
from profile_lake.sources.archives import archive_lines
from profile_lake.sources.logs import number_lines, read_log_files, visible_lines, with_row_ids

log = logging.getLogger(__name__)

ON_ERROR = ("fail", "quarantine", "drop")


def profile_rows(
    lines: DataFrame,
    clock: Column | None = None,
    on_error: str = "drop",
    keep: Iterable[str] = ("file_path",),
) -> DataFrame:
    """Decoded, enriched profile rows of a frame of log lines.

    ``lines`` has ``value`` and ``file_path``. The result has every column of
    the wide profile table plus ``decode_error`` and ``keep``; with
    ``on_error="fail"`` an undecodable line fails the job when the rows are
    computed, otherwise such lines stay with null fields and a reason.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    keep = list(dict.fromkeys([*keep, "file_path"]))
    decoded = decode_lines(lines, keep=[*keep, "value"])
    if on_error == "fail":
        decoded = decoded.withColumn(
            "decode_error",
            F.when(
                F.col("decode_error").isNotNull(),
                F.raise_error(F.concat(F.lit("undecodable profile line ("), F.col("decode_error"),
                                       F.lit(") in "), F.col("file_path"))),
            ).cast("string"),
        )
    fields = summary_fields(decoded, keep=[*keep, "value", "query_id", "decode_error"])
    return with_ingestion(with_lineage(with_query_times(fields)), clock)


def _profile_columns(wide: bool) -> list[str]:
    return [f.name for f in (PROFILE_TABLE_WIDE if wide else PROFILE_TABLE).fields]


def load_lines(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    clock: Column | None = None,
    on_error: str = "fail",
    quarantine_table: str | None = None,
    location: str | None = None,
    wide: bool = False,
) -> None:
    """Append the decodable ones of ``lines``, just read by ``read_log_files``, to the Parquet profile table.

    Creates the schema and table when missing. ``on_error``: ``"fail"``
    stops at the first undecodable line; ``"quarantine"`` writes such lines
    with their reason and line number to ``quarantine_table`` (Parquet,
    created when missing); ``"drop"`` skips them. With a quarantine the
    decoded fields are persisted (memory and disk) so that both outputs come
    from one decode; of the raw lines only undecodable ones are.
    """
    if on_error == "quarantine" and not quarantine_table:
        raise ValueError("on_error='quarantine' needs quarantine_table")
    create_profile_table(spark, table, location, wide=wide)
    cached = on_error == "quarantine"
    if cached:
        rows = profile_rows(with_row_ids(lines), clock, keep=["file_path", "block_start", "row_id"])
        rows = rows.withColumn("value", F.when(F.col("decode_error").isNotNull(), F.col("value")))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    else:
        rows = profile_rows(lines, clock, on_error)
    try:
        good = rows.where(F.col("decode_error").isNull()).select(*_profile_columns(True))
        append_to_table(good, spark, table)
        if on_error == "quarantine":
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {quarantine_table} "
                f"({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in QUARANTINE_TABLE.fields)}) "
                "USING parquet"
            )
            bad = number_lines(rows.where(F.col("decode_error").isNotNull()), rows).select(
                "file_path", "line_no", "value", F.col("decode_error").alias("reason")
            )
            append_to_table(bad, spark, quarantine_table)
        log.info("loaded profile lines into %s", table)
    except Exception:
        log.exception("loading profile lines into %s failed", table)
        raise
    finally:
        if cached:
            rows.unpersist()


def ingest_batch(
    spark: SparkSession,
    log_root: str,
    table: str,
    clock: Column | None = None,
    on_error: str = "fail",
    quarantine_table: str | None = None,
    location: str | None = None,
    where: Column | None = None,
    show_schema: bool = True,
) -> None:
    """Load the plain and gzip log files under ``log_root`` once into ``table``.

    ``where`` filters on the path partitions ``dt``, ``ns`` and ``app`` so
    that only matching directories are listed and read. Repeated lines and
    twice-delivered files load twice: the table has no key and loads append.
    """
    lines = read_log_files(spark, log_root, where)
    load_lines(spark, lines, table, clock, on_error, quarantine_table, location)
    if show_schema:
        spark.table(table).printSchema()


def backfill_days(
    spark: SparkSession,
    log_root: str,
    table: str,
    first_dt: str | None = None,
    last_dt: str | None = None,
    clock: Column | None = None,
    on_error: str = "drop",
    location: str | None = None,
) -> None:
    """Reload the log days from ``first_dt`` to ``last_dt`` (inclusive, yyyy-MM-dd).

    Only the ``dt=`` directories in range are listed and read; lines stay
    with their file's day whatever their own start time.
    """
    cond = F.lit(True)
    if first_dt is not None:
        cond = cond & (F.col("dt") >= F.lit(first_dt).cast("date"))
    if last_dt is not None:
        cond = cond & (F.col("dt") <= F.lit(last_dt).cast("date"))
    ingest_batch(spark, log_root, table, clock, on_error, None, location, where=cond, show_schema=False)


def ingest_delimited(
    spark: SparkSession,
    log_root: str,
    table: str,
    location: str,
    clock: Column | None = None,
    quoted: bool = True,
    on_error: str = "drop",
) -> None:
    """Load the log files under ``log_root`` into the pipe-delimited text table.

    With ``quoted`` (the default) values holding pipes, quotes or line breaks
    are quoted and read back unchanged; otherwise each pipe, CR and LF in a
    value is replaced by a space before writing.
    """
    create_delimited_table(spark, table, location, quoted)
    rows = profile_rows(read_log_files(spark, log_root), clock, on_error if on_error == "fail" else "drop")
    rows = rows.where(F.col("decode_error").isNull())
    if not quoted:
        rows = flatten_for_text(rows)
    append_to_table(rows, spark, table)


def load_archives(
    spark: SparkSession,
    archives: DataFrame,
    table: str,
    damage_table: str,
    clock: Column | None = None,
    location: str | None = None,
) -> DataFrame:
    """Append the profiles of raw archive files (``file_path``, ``content``) to ``table``, whatever state the files are in.

    Each damaged file gets a row in ``damage_table``: what is wrong with it and
    how many lines were read. Both tables are created when missing. Hidden
    files and lines that don't decode are left out. Returns the loaded
    profiles with their ``line_no``.
    """
    create_profile_table(spark, table, location)
    lines = archive_lines(visible_lines(archives))
    rows = profile_rows(lines.where("damage is null"), clock, keep=["file_path", "line_no"])
    rows = rows.where("decode_error is null").drop("value", "decode_error").checkpoint()
    append_to_table(rows, spark, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {damage_table} (file_path STRING, damage STRING, lines_read BIGINT) USING parquet")
    damaged = lines.where("damage is not null").withColumnRenamed("line_no", "lines_read")
    append_to_table(damaged, spark, damage_table)
    return rows


def new_profiles(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidate rows whose identity the existing table lacks, one per identity.

    A profile's identity is (session id, start time, statement), nulls equal
    to nulls. Among candidates sharing an identity the least
    ``(file_path, line_no)`` wins; an aggregate picks it, so copies combine
    map-side. The anti join shuffles both sides on the identity.
    """
    ident = ["session_id", "start_time", "sql_statement"]
    others = [c for c in candidates.columns if c not in ident]
    order = [c for c in ("file_path", "line_no") if c in candidates.columns]
    picked = (
        candidates.groupBy(*ident)
        .agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
        .select(*ident, "_row.*")
    )
    held = existing.select(*ident).distinct()
    cond = [picked[c].eqNullSafe(held[c]) for c in ident]
    return picked.join(held, cond, "left_anti")


def merge_new_profiles(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    clock: Column | None = None,
) -> DataFrame:
    """Append to ``table`` one row per profile identity it does not yet hold.

    Existing rows are untouched, and new rows land in the run's own load
    partition, so a rerun with the same input adds nothing. The candidates
    are computed into a checkpoint before writing, because the write changes
    the table the anti join reads.
    """
    rows = profile_rows(lines, clock, "drop", keep=["file_path", "line_no"]).where(
        F.col("decode_error").isNull()
    )
    stored = {*spark.table(table).columns, "file_path", "line_no"}
    rows = rows.select(*[name for name in rows.columns if name in stored])
    fresh = new_profiles(rows, spark.table(table)).checkpoint()
    append_to_table(fresh, spark, table)
    return fresh


def copy_with_sum(source: DataFrame, clock: Column | None = None) -> DataFrame:
    """Source rows plus ``sum_a_b`` (64-bit, null on null or overflow) and the load date."""
    from profile_lake.functions.times import utc_date_int
    from profile_lake.operators.enrich import with_sum

    ts = F.current_timestamp() if clock is None else clock
    return with_sum(source).select("a", "b", "sum_a_b", utc_date_int(ts).alias("ingestion_date"))


def jdbc_copy_with_sum(
    spark: SparkSession,
    url: str,
    source_table: str,
    target_table: str,
    properties: dict[str, str] | None = None,
    clock: Column | None = None,
    bounds: tuple[int, int, int] | None = None,
    single_connection: bool = True,
) -> None:
    """Copy a remote table to another, adding ``sum_a_b`` and ``ingestion_date``.

    ``bounds`` = (lower, upper, partitions) splits the read by ranges of
    ``a``. The write raises on failure instead of logging and going on.
    """
    from profile_lake.sinks.jdbc import append_jdbc
    from profile_lake.sources.jdbc import read_jdbc

    if bounds is None:
        source = read_jdbc(spark, url, source_table, properties)
    else:
        lo, hi, n = bounds
        source = read_jdbc(spark, url, source_table, properties, "a", lo, hi, n)
    append_jdbc(copy_with_sum(source, clock), url, target_table, properties,
                single_connection=single_connection)


def table_preview(table: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows ordered by ``a`` then ``b`` (nulls first), with ``a_text``."""
    return table.orderBy(F.asc_nulls_first("a"), F.asc_nulls_first("b")).limit(n).select(
        "a", "b", F.col("a").cast("string").alias("a_text")
    )


def jdbc_table_preview(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """A remote table's first column as text, and its first twenty rows."""
    from profile_lake.sources.jdbc import query_first_column, read_jdbc

    first = query_first_column(spark, url, f"select * from {table}", properties)
    return table_preview(read_jdbc(spark, url, table, properties)), first


def ingest_to_jdbc(
    spark: SparkSession,
    log_root: str,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    clock: Column | None = None,
    single_connection: bool = True,
) -> None:
    """Load the log files under ``log_root`` into an existing remote profile table."""
    from profile_lake.sinks.jdbc import append_jdbc

    rows = profile_rows(read_log_files(spark, log_root), clock, "drop").where(
        F.col("decode_error").isNull()
    ).select(*_profile_columns(False))
    append_jdbc(rows, url, table, properties, single_connection=single_connection)
