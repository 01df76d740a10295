"""Column names, summary keys and table schemas of the profile warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Decoded profile column -> key of the summary node's info-string map.
# Keys match case-sensitively.
SUMMARY_FIELDS: tuple[tuple[str, str], ...] = (
    ("session_id", "Session ID"),
    ("session_type", "Session Type"),
    ("user_id", "User"),
    ("sql_statement", "Sql Statement"),
    ("start_time", "Start Time"),
    ("end_time", "End Time"),
    ("query_status", "Query Status"),
    ("query_type", "Query Type"),
)
SUMMARY_COLUMNS = tuple(c for c, _ in SUMMARY_FIELDS)
SUMMARY_KEYS = tuple(k for _, k in SUMMARY_FIELDS)

# Further summary keys some reports read.
SQL_STATEMENT = "Sql Statement"
CONNECTED_USER = "Connected User"
DELEGATED_USER = "Delegated User"
COORDINATOR = "Coordinator"
QUERY_OPTIONS = "Query Options (set by configuration)"
DEFAULT_DB = "Default Db"
NETWORK_ADDRESS = "Network Address"

S = T.StringType()
TS = T.TimestampType()
I = T.IntegerType()

# The partitioned Parquet profile table, in table order; the two partition
# columns come last.
PROFILE_TABLE = T.StructType([
    T.StructField("session_id", S),
    T.StructField("session_type", S),
    T.StructField("user_id", S),
    T.StructField("sql_statement", S),
    T.StructField("start_time", S),
    T.StructField("end_time", S),
    T.StructField("query_type", S),
    T.StructField("start_time_parsed", TS),
    T.StructField("end_time_parsed", TS),
    T.StructField("ingestion_ts", TS),
    T.StructField("file_name", S),
    T.StructField("ingestion_date", I),
    T.StructField("ingestion_hour", I),
])

# The same table with every column a load produces, for an opt-in wide table.
PROFILE_TABLE_WIDE = T.StructType(
    PROFILE_TABLE.fields[:7]
    + [T.StructField("query_status", S)]
    + PROFILE_TABLE.fields[7:11]
    + [T.StructField("file_basename", S)]
    + PROFILE_TABLE.fields[11:]
)

# The pipe-delimited text profile table.
TEXT_TABLE = T.StructType([
    T.StructField("session_id", S),
    T.StructField("user_id", S),
    T.StructField("sql_statement", S),
    T.StructField("start_time", S),
    T.StructField("ingestion_ts", TS),
    T.StructField("ingestion_date", I),
    T.StructField("ingestion_hour", I),
])

PARTITION_COLUMNS = ("ingestion_date", "ingestion_hour")

# Quarantine table for lines that do not decode.
QUARANTINE_TABLE = T.StructType([
    T.StructField("file_path", S),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", S),
    T.StructField("reason", S),
])
