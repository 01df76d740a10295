"""Profiles: one row per query id, built from decodable log lines.

Replayed writes and redelivered files log the same query more than once. A
report counts each query id once; among its copies the one with the smallest
``(file_path, line_no)`` supplies the fields. The pick is an aggregate
(``min_by``) rather than a window, so Spark combines copies map-side before
the shuffle and a query id with very many copies never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.functions.times import parse_profile_time
from profile_lake.operators.decode import decodable, decode_lines, summary_fields, summary_value
from profile_lake.schema import SUMMARY_COLUMNS, SUMMARY_KEYS
from profile_lake.sources.logs import visible_lines
from profile_lake.sources.tables import read_table


def first_copy_per_key(
    df: DataFrame,
    key: str | list[str],
    order: Iterable[str] = ("file_path", "line_no"),
) -> DataFrame:
    """Keep, per ``key``, the row that is least in ``order``.

    Ties on ``order`` between differing rows cannot happen when ``order``
    is a key of ``df``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*rest), F.struct(*order)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, "_first.*")


def decoded_lines(
    spark: SparkSession,
    root: str,
    extra_keys: Iterable[str] = (),
    keep: Iterable[str] = ("file_path", "line_no"),
    table: str = "profile_lines",
) -> DataFrame:
    """Decodable, visible lines of a table of log lines with their fields.

    Columns: ``keep``, ``query_id``, the eight summary fields, and one column
    per key of ``extra_keys`` named as the key.
    """
    extra = list(extra_keys)
    lines = visible_lines(read_table(spark, root, table))
    decoded = decodable(decode_lines(lines, keys={*SUMMARY_KEYS, *extra}, keep=list(keep)))
    return summary_fields(
        decoded.select("*", *[summary_value(k).alias(k) for k in extra]),
        keep=[*keep, "query_id", *extra],
    )


def profiles_from_lines(decoded: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per query id among decoded lines, with parsed times.

    Adds ``start_time_parsed`` and ``end_time_parsed``. ``columns`` limits
    what is carried through the shuffle (default: all).
    """
    cols = list(decoded.columns if columns is None else columns)
    for needed in ("query_id", "file_path", "line_no"):
        if needed not in cols:
            cols.append(needed)
    first = first_copy_per_key(decoded.select(*cols), "query_id")
    out = first
    if "start_time" in first.columns:
        out = out.withColumn("start_time_parsed", parse_profile_time("start_time"))
    if "end_time" in first.columns:
        out = out.withColumn("end_time_parsed", parse_profile_time("end_time"))
    return out


def load_profiles(
    spark: SparkSession,
    root: str,
    columns: Iterable[str] = SUMMARY_COLUMNS,
    extra_keys: Iterable[str] = (),
    table: str = "profile_lines",
) -> DataFrame:
    """Profiles of a table of log lines under ``root``.

    ``columns`` picks which decoded fields are kept; ``extra_keys`` adds
    further summary keys as columns named after the key.
    """
    extra = list(extra_keys)
    decoded = decoded_lines(spark, root, extra_keys=extra, table=table)
    return profiles_from_lines(decoded, [*columns, *extra])


def failed(status_col: str = "query_status"):
    """True when a query failed: a status present and not exactly ``OK``."""
    s = F.col(status_col)
    return s.isNotNull() & (s != F.lit("OK"))
