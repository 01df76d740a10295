"""Plain-text profile dumps: session ids and their check against the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.operators.decode import summary_fields
from profile_lake.operators.dumps import dump_summaries
from profile_lake.operators.profiles import decoded_lines
from profile_lake.sources.tables import read_table

# A whole line: optional leading white space, the exact key, then anything.
SESSION_ID_LINE = r"^\s*Session ID:(.*)\z"


def session_ids(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines of a dump that state a session id, with the text after the colon.

    A stored value holding line breaks (LF, CRLF or CR) is split into lines
    first. The captured text is not trimmed; a bare ``Session ID:`` gives
    the empty string. Filtering with ``rlike`` keeps such lines.
    """
    split = lines.select(
        "*", F.explode(F.split(F.col(value_col), r"\r\n|\r|\n")).alias("_line")
    )
    return split.where(F.col("_line").rlike(r"(?s)" + SESSION_ID_LINE)).withColumn(
        "session_id", F.regexp_extract(F.col("_line"), r"(?s)" + SESSION_ID_LINE, 1)
    ).drop("_line")


def extract_session_ids(spark: SparkSession, root: str) -> DataFrame:
    """Extract the text after 'Session ID:' from plain-text profile dumps."""
    texts = read_table(spark, root, "profile_texts")
    return session_ids(texts).select("file_path", "line_no", "session_id")


def profiles_from_text_dumps(spark: SparkSession, root: str) -> DataFrame:
    """The eight profile fields of queries known from plain-text dumps, cleaned like those of the logs."""
    return summary_fields(dump_summaries(read_table(spark, root, "profile_texts")), keep=["file_path", "query_id"])


def check_session_ids(extracted: DataFrame, decoded_ids: DataFrame) -> DataFrame:
    """Per dump file: extracted ids and how many equal an id decoded from the logs."""
    ids = extracted.select(
        "file_path", F.btrim("session_id", F.lit(" \t")).alias("sid")
    ).where(F.col("sid") != "")
    known = decoded_ids.select(F.col("session_id").alias("sid")).where(
        F.col("sid").isNotNull()
    ).distinct().withColumn("_known", F.lit(1))
    joined = ids.join(known, "sid", "left")
    return joined.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("extracted"), F.count("_known").alias("matched")
    ).withColumn("all_matched", F.col("matched") == F.col("extracted"))


def session_ids_vs_logs(spark: SparkSession, root: str) -> DataFrame:
    """Check session ids found in plain-text dumps against those decoded from the logs."""
    extracted = extract_session_ids(spark, root)
    decoded = decoded_lines(spark, root, keep=())
    return check_session_ids(extracted, decoded)


# Session ids stated in SQL over a ``profile_texts`` view (DuckDB dialect).
EXTRACT_SESSION_IDS_SQL = r"""
SELECT file_path, line_no, regexp_extract(value, '^\s*Session ID:(.*)$', 1) AS session_id
FROM profile_texts
WHERE regexp_matches(value, '^\s*Session ID:')
"""
