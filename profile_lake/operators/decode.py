"""Decoding encoded log lines into profile summaries.

``decode_lines`` adds the decoded summary map and a decode error to any frame
of lines; ``summary_fields`` projects and cleans the eight profile fields.
Both are narrow transformations: decoding never shuffles, so it scales with
the number of input splits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profile_lake.functions.payload import (
    base64_alphabet,
    decode_columns,
    decode_counters,
    log_token,
    payload_of,
)
from profile_lake.functions.text import one_line_statement, trim_control
from profile_lake.schema import SUMMARY_FIELDS, SUMMARY_KEYS


def decode_lines(
    lines: DataFrame,
    keys: Iterable[str] | None = SUMMARY_KEYS,
    value_col: str = "value",
    keep: Iterable[str] | None = None,
    partitions: int | None = None,
    **decoder_options,
) -> DataFrame:
    """Add ``query_id``, ``summary`` and ``decode_error`` to a frame of lines.

    ``query_id`` is the line's second token. ``summary`` is the info-string
    map of the profile's summary node restricted to ``keys`` (``None`` keeps
    every entry), null when the line does not decode; ``decode_error`` then
    names the failed step. ``keep`` lists the input columns to carry along
    (default: all). Decoding runs where the lines are read; for an input of
    few large splits, ``partitions`` deals the lines out to so many tasks first.
    """
    carried = list(lines.columns if keep is None else keep)
    if partitions is not None:
        lines = lines.repartition(partitions)
    # Two projections: the cleaned token is computed once, then referenced by
    # the padding arithmetic; Catalyst keeps them apart because collapsing
    # would repeat the regular expression.
    staged = lines.select(
        *carried,
        log_token(value_col, 1).alias("query_id"),
        base64_alphabet(log_token(value_col, 2)).alias("_b64"),
    )
    return staged.select(
        *carried,
        "query_id",
        F.inline(decode_columns("_b64", None if keys is None else tuple(keys), **decoder_options)),
    )


def counters_of_lines(lines: DataFrame, keep: Iterable[str]) -> DataFrame:
    """One row for each counter of each node of every decodable line, with ``keep`` and ``query_id``.

    Columns after these: node_index, parent_index, node_name, counter_name,
    unit and value. Repeated counters and lines stay.
    """
    staged = lines.select(
        *keep, log_token("value", 1).alias("query_id"), base64_alphabet(log_token("value", 2)).alias("_b64")
    )
    return staged.select(*keep, "query_id", F.inline(decode_counters(payload_of(F.col("_b64")))))


def summary_value(key: str) -> Column:
    """Raw value of one summary key, null when absent."""
    return F.try_element_at(F.col("summary"), F.lit(key))


def summary_fields(decoded: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The eight profile fields of decoded lines, cleaned.

    ``user_id`` is trimmed of code points U+0000 to U+0020 at both ends;
    ``sql_statement`` has each LF replaced by a space and is then trimmed the
    same way. Other fields are as stored. Absent keys give null.
    """
    cols = []
    for name, key in SUMMARY_FIELDS:
        raw = summary_value(key)
        if name == "user_id":
            raw = trim_control(raw)
        elif name == "sql_statement":
            raw = one_line_statement(raw)
        cols.append(raw.alias(name))
    return decoded.select(*keep, *cols)


def decodable(decoded: DataFrame) -> DataFrame:
    """Lines that decoded."""
    return decoded.where(F.col("decode_error").isNull())


def undecodable(decoded: DataFrame) -> DataFrame:
    """Lines that did not decode, with ``reason`` naming the failed step."""
    return decoded.where(F.col("decode_error").isNotNull()).withColumnRenamed(
        "decode_error", "reason"
    )
