"""Sources of encoded profile log lines.

Lines come either from files (plain or gzip text under a log root laid out as
``dt=<day>/ns=<cluster>/app=<app>/<dir>/<file>``), read in batch or as a file
stream, or from a table of already split lines with columns
``file_path, line_no, value``. Files whose base name starts with ``.`` or
``_`` are in-flight or partial copies and are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HIDDEN_NAME = r"^[._]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path or URI."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden(path: Column | str) -> Column:
    """True for files whose base name starts with ``.`` or ``_``."""
    return base_name(path).rlike(HIDDEN_NAME)


def path_partition(path: Column | str, key: str) -> Column:
    """Value of the ``key=`` directory of a path, null when absent."""
    value = F.regexp_extract(_col(path), rf"/{key}=([^/]*)/", 1)
    return F.when(value != "", value)


def visible_lines(lines: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Lines of a line table, without those of hidden files."""
    return lines.where(~is_hidden(path_col))


def read_log_files(
    spark: SparkSession,
    root: str,
    where: Column | None = None,
) -> DataFrame:
    """Lines of all plain and gzip log files under ``root``.

    Columns: ``value`` (the line), the path partitions ``dt`` (date), ``ns``
    and ``app`` discovered from the directory names, ``file_path`` (the
    file's URI) and ``block_start`` (for :func:`number_lines`). ``where`` may filter on the partition columns; Spark then
    lists and reads only the matching directories. Hidden files are skipped
    by the file source itself.
    """
    df = (
        spark.read.option("basePath", root)
        .text(root)
    )
    if where is not None:
        df = df.where(where)
    return df.select(
        "value", "dt", "ns", "app",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def stream_log_files(
    spark: SparkSession,
    root: str,
    max_file_age: str | None = None,
    max_files_per_trigger: int | None = None,
    latest_first: bool = False,
) -> DataFrame:
    """Streaming lines of the log files that appear under ``root``.

    Every directory level below ``root`` is watched; files present at the
    first start are read too. ``max_file_age`` (for example ``"7d"``) skips
    files older than that when first seen, relative to the newest file, as a
    file stream does by default after a week. Columns: ``value``,
    ``file_path``, ``arrival_ts`` (the file's modification time) and
    ``block_start``, which lets :func:`with_line_numbers` number lines
    inside a micro-batch.
    """
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
    )
    if max_file_age is not None:
        reader = reader.option("maxFileAge", max_file_age)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if latest_first:
        reader = reader.option("latestFirst", "true")
    df = reader.load(root)
    return df.select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def with_row_ids(lines: DataFrame) -> DataFrame:
    """Add ``row_id``, which rises by one from line to line of a file's block.

    Must be applied straight to the scan; :func:`number_lines` turns the ids
    into line numbers, also after lines were decoded and filtered.
    """
    return lines.withColumn("row_id", F.monotonically_increasing_id())


def number_lines(some: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace the ``row_id`` of ``some`` of the ``lines`` by ``line_no`` (1-based, per file).

    A file may be split into blocks read by different tasks. Only each
    block's first id and number of lines are gathered, so neither texts nor
    whole files are shuffled to be counted. ``block_start`` is dropped.
    """
    blocks = lines.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("row_id").alias("_first")
    )
    before = (
        Window.partitionBy("file_path").orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shifts = blocks.select(
        "file_path", "block_start",
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    return (
        some.join(shifts, ["file_path", "block_start"])
        .withColumn("line_no", F.col("row_id") + F.col("_shift"))
        .drop("_shift", "row_id", "block_start")
    )


def with_line_numbers(lines: DataFrame, some: DataFrame | None = None) -> DataFrame:
    """Add ``line_no`` to lines just read, such as one micro-batch of :func:`stream_log_files`, or to ``some`` of them.

    Files are read a second time to count their lines. To read them once,
    give persisted rows that already have the ids of :func:`with_row_ids`.
    """
    if "row_id" not in lines.columns:
        lines = with_row_ids(lines)
    return number_lines(lines if some is None else some, lines)
