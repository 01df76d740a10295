"""Column functions that take an encoded log line apart.

A profile log line reads ``<epoch millis> <query id> <payload>``, tokens split
at single spaces, where the payload is base64 of a zlib stream that holds a
Thrift compact-protocol profile tree. Everything up to the payload bytes is a
native Spark expression (whole-stage codegen); only inflating and walking the
tree runs in Python, as one vectorised Arrow UDF per batch of rows.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from profile_lake.functions import compact
from profile_lake.functions.compact import FewNodesError, TreeError, node_counters, node_info_strings, with_info_changed

# Reasons a line cannot be decoded, in the order the steps run.
SHORT_LINE = "short_line"
BAD_BASE64 = "bad_base64"
BAD_ZLIB = "bad_zlib"
BAD_TREE = "bad_tree"
FEW_NODES = "few_nodes"

SUMMARY_TYPE = "struct<summary: map<string,string>, decode_error: string>"

# Ship the decoder's code inside the pickled UDF, so Python workers need not
# have this package installed.
for module in (compact, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)


def line_tokens(value: Column | str) -> Column:
    """Space-separated tokens of a line, at most four (the rest stays in the last).

    Trailing spaces are dropped first, so ``"a b "`` has two tokens, as a
    string split that discards trailing empty tokens gives. Runs of spaces are
    not merged: ``"a  b c"`` has tokens ``a``, ``""``, ``b``, ``c``.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.split(F.rtrim(v), " ", 4)


def log_token(value: Column | str, index: int) -> Column:
    """Token ``index`` (0-based) of a line, null when the line is shorter."""
    return F.get(line_tokens(value), index)


def base64_alphabet(token: Column) -> Column:
    """First step of lenient base64: the token's base64 characters only.

    Stops at the first ``=``, reads ``-`` and ``_`` as ``+`` and ``/`` (the
    URL-safe alphabet) and drops every other character outside the alphabet.
    """
    t = F.substring_index(token, "=", 1)
    t = F.translate(t, "-_", "+/")
    # Few tokens hold others. To look for one at every place takes ten times as long as to match the whole token.
    clean = F.rlike(t, F.lit(r"\A[A-Za-z0-9+/]*+\z"))
    return F.when(clean, t).otherwise(F.regexp_replace(t, "[^A-Za-z0-9+/]", ""))


def base64_groups(clean: Column) -> Column:
    """Second step of lenient base64: bytes of a token holding only the alphabet.

    Padding is optional; a single dangling character after the last full
    group carries fewer than eight bits and is dropped. Gives empty bytes
    when nothing decodes. ``clean`` is referenced several times, so pass a
    column computed by an earlier projection (see :func:`decode_columns`),
    not an expression, or Spark evaluates the first step once per reference.
    """
    n = F.length(clean)
    usable = n - F.when(n % 4 == 1, F.lit(1)).otherwise(F.lit(0))
    padded = F.rpad(F.substring(clean, F.lit(1), usable), (F.ceil(usable / 4) * 4).cast("int"), "=")
    return F.coalesce(F.try_to_binary(padded, F.lit("base64")), F.lit(b"").cast("binary"))


def lenient_base64(token: Column) -> Column:
    """Decode base64 the forgiving way a log shipper's codec does, in one expression.

    See :func:`base64_alphabet` and :func:`base64_groups`; null for a null
    token. Convenient for single values; on large frames use the two-step
    form of :func:`decode_lines`.
    """
    return F.when(token.isNull(), F.lit(None).cast("binary")).otherwise(
        base64_groups(base64_alphabet(token))
    )


def payload_bytes(value: Column | str) -> Column:
    """Binary payload of a log line: its third token as lenient base64.

    Null when the line has fewer than three tokens; empty when the token
    holds no base64 data.
    """
    return lenient_base64(log_token(value, 2))


def _summary(raw: bytes | None, keys, **places) -> tuple[dict | None, str | None, bytes]:
    """The info strings of a payload's summary node or why there are none, and the inflated tree."""
    if raw is None:
        return None, SHORT_LINE, b""
    if len(raw) == 0:
        return None, BAD_BASE64, b""
    try:
        inflater = zlib.decompressobj()
        tree = inflater.decompress(raw)
    except zlib.error:
        return None, BAD_ZLIB, b""
    if not inflater.eof:
        return None, BAD_ZLIB, b""
    try:
        return node_info_strings(tree, keys=keys, **places), None, tree
    except FewNodesError:
        return None, FEW_NODES, tree
    except (TreeError, IndexError):
        return None, BAD_TREE, tree


def _summaries(payloads: pa.Array, keys, **places) -> pa.Array:
    offsets = [0]
    out_keys: list[str] = []
    out_values: list[str] = []
    errors: list[str | None] = []
    null_map: list[bool] = []
    for raw in payloads.to_pylist():
        info, error, _ = _summary(raw, keys, **places)
        null_map.append(info is None)
        out_keys.extend(info or ())
        out_values.extend((info or {}).values())
        offsets.append(len(out_keys))
        errors.append(error)
    summary = pa.MapArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.array(out_keys, pa.string()),
        pa.array(out_values, pa.string()),
        mask=pa.array(null_map, pa.bool_()),
    )
    return pa.StructArray.from_arrays(
        [summary, pa.array(errors, pa.string())], names=["summary", "decode_error"]
    )


def summary_decoder(
    keys=None,
    node_index: int = 1,
    nodes_field: int = 1,
    info_field: int = 6,
):
    """Build an Arrow UDF from payload bytes to ``struct<summary, decode_error>``.

    ``summary`` is the info-string map of node ``node_index`` (0-based) of the
    tree's node list (root field ``nodes_field``, node field ``info_field``);
    ``keys`` restricts it to the entries a job needs, which keeps large values
    such as plans out of the Arrow transfer. ``decode_error`` is null on
    success, else one of ``short_line``, ``bad_base64``, ``bad_zlib``,
    ``bad_tree`` or ``few_nodes``.
    """
    key_set = None if keys is None else frozenset(keys)

    @F.arrow_udf(SUMMARY_TYPE)
    def decode_summary(payloads: pa.Array) -> pa.Array:
        return _summaries(payloads, key_set, node_index=node_index, nodes_field=nodes_field, info_field=info_field)

    return decode_summary


COUNTERS_TYPE = (
    "array<struct<node_index: int, parent_index: int, node_name: string, counter_name: string, unit: int, value: bigint>>"
)
COUNTER_FIELDS = {
    "node_index": pa.int32(), "parent_index": pa.int32(), "node_name": pa.string(),
    "counter_name": pa.string(), "unit": pa.int32(), "value": pa.int64(),
}


def _counters(payloads: pa.Array) -> pa.Array:
    offsets, found = [], []
    for raw in payloads.to_pylist():
        info, _, tree = _summary(raw, frozenset())
        offsets.append(None if info is None else len(found))
        found += [] if info is None else node_counters(tree)
    offsets.append(len(found))
    columns = zip(*found, strict=True) if found else [[]] * len(COUNTER_FIELDS)
    arrays = [pa.array(column, kind) for column, kind in zip(columns, COUNTER_FIELDS.values(), strict=True)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(arrays, names=list(COUNTER_FIELDS)))


def decode_counters(payload: Column) -> Column:
    """All counters of a payload's profile tree; null for a payload without a summary."""
    return F.arrow_udf(_counters, COUNTERS_TYPE)(payload)


def change_info(payload: Column, change: Callable[[str, bytes], bytes]) -> Column:
    """The payload with ``change(name, value)`` for every info string of its tree; null for one without a summary."""

    def changed(payloads: pa.Array) -> pa.Array:
        found = []
        for raw in payloads.to_pylist():
            info, _, tree = _summary(raw, frozenset())
            found.append(None if info is None else zlib.compress(with_info_changed(tree, change)))
        return pa.array(found, pa.binary())

    return F.arrow_udf(changed, "binary")(payload)


def payload_of(clean: Column) -> Column:
    """The payload from the column of :func:`base64_alphabet`, null for a short line."""
    return F.when(clean.isNull(), F.lit(None).cast("binary")).otherwise(base64_groups(clean))


def decode_columns(clean: Column | str, keys=None, **options) -> Column:
    """``inline``-able array holding the decoded struct of one payload.

    ``clean`` is the column of :func:`base64_alphabet` (null for a short
    line). Wrapping the UDF result in ``inline(array(...))`` makes Catalyst
    evaluate the Python UDF exactly once per row even when later filters and
    projections reference several of its fields, while filters on other
    columns (such as path partitions) still push down to the scan.
    """
    c = F.col(clean) if isinstance(clean, str) else clean
    return F.array(summary_decoder(keys, **options)(payload_of(c)))
