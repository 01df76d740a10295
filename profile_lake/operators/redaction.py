"""Profile logs without the data values that users wrote in their statements.

Statements, error messages and plans quote the values that a query looked for.
These are replaced inside the encoded payload; a redacted line is a log line
like any other, and its statement has the same shape as before.
"""

from __future__ import annotations

import sys

import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.functions.payload import base64_alphabet, change_info, line_tokens, payload_of
from profile_lake.functions.text import NUMBER, SINGLE_QUOTED
from profile_lake.sources.logs import path_partition

# Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Info strings that hold values, and whether their numbers are values, too; those of a plan are its estimates.
WITH_VALUES = {"Sql Statement": True, "Query Status": True, "Plan": False}
#: A quoted literal; one that is never closed reaches to the end.
LITERAL = regex.compile(rf"(?s:{SINGLE_QUOTED}|'.*)")


def without_values(name: str, value: bytes) -> bytes:
    """An info string's bytes with ``?`` for each quoted literal and number, if strings of this ``name`` hold values."""
    if name not in WITH_VALUES:
        return value
    text = LITERAL.sub("?", value.decode("utf-8", "surrogateescape"))
    if WITH_VALUES[name]:
        text = regex.sub(NUMBER, "?", text)
    return text.encode("utf-8", "surrogateescape")


def redacted_lines(lines: DataFrame) -> DataFrame:
    """The decodable ones of ``lines``, with ``value`` redacted; other columns stay.

    A line keeps its first two tokens. Redacting a line again changes nothing.
    """
    others = [name for name in lines.columns if name != "value"]
    # The payload's characters are a column of their own, or the expression would be computed several times.
    staged = lines.select(*others, line_tokens("value").alias("_tokens"))
    staged = staged.select(*others, "_tokens", base64_alphabet(F.get("_tokens", F.lit(2))).alias("_b64"))
    redacted = change_info(payload_of(F.col("_b64")), without_values)
    found = staged.select(*others, "_tokens", F.explode(F.array(redacted)).alias("_payload")).where("_payload is not null")
    payload = F.translate(F.base64("_payload"), "\r\n", "")  # some settings break long base64 into lines
    value = F.concat_ws(" ", F.get("_tokens", F.lit(0)), F.get("_tokens", F.lit(1)), payload)
    return found.select(*others, value.alias("value"))


def write_redacted_logs(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Write ``lines`` (file_path, line_no, value) redacted to gzip log files under the folder ``target``.

    They have the ``dt=``, ``ns=`` and ``app=`` folders of the old files, and
    lines of one old file follow one another in their order. Returns the new
    lines, which ``target`` then holds without their old places.
    """
    redacted = redacted_lines(lines.select("file_path", "line_no", "value")).checkpoint()
    folders = {name: path_partition("file_path", name) for name in ("dt", "ns", "app")}
    placed = redacted.withColumns(folders).repartitionByRange("file_path", "line_no")
    placed = placed.sortWithinPartitions(*folders, "file_path", "line_no")
    placed.select("value", *folders).write.partitionBy(*folders).option("compression", "gzip").text(target)
    return redacted
