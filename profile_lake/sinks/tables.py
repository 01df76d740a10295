"""The profile warehouse tables: creating them and appending to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profile_lake.schema import PARTITION_COLUMNS, PROFILE_TABLE, PROFILE_TABLE_WIDE, TEXT_TABLE

# Options of the pipe-delimited table that make values read back unchanged:
# no trimming, microsecond timestamps, line breaks inside quoted values, and a
# null marker that no value is: values of one control character are trimmed.
DELIMITED_OPTIONS = {
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "multiLine": "true",
    "lineSep": "\n",
}

# The unquoted variant: values never carry the separator or line breaks.
UNQUOTED_OPTIONS = {**DELIMITED_OPTIONS, "quote": "\u0000", "escape": "\u0000", "multiLine": "false"}


def _ddl_columns(schema: T.StructType, skip=()) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields if f.name not in skip
    )


def _schema_of(table: str) -> str | None:
    parts = table.split(".")
    return parts[0] if len(parts) == 2 else None


def create_profile_table(
    spark: SparkSession, table: str, location: str | None = None, wide: bool = False
) -> None:
    """Create the schema and the Parquet profile table if missing.

    The table is partitioned by ``ingestion_date`` and ``ingestion_hour``.
    ``wide`` adds ``query_status`` and ``file_basename`` to the declared
    13 columns.
    """
    schema_name = _schema_of(table)
    if schema_name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema_name}`")
    schema = PROFILE_TABLE_WIDE if wide else PROFILE_TABLE
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl_columns(schema)}) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}){loc}"
    )


def create_delimited_table(
    spark: SparkSession, table: str, location: str, quoted: bool = True
) -> None:
    """Create the external pipe-delimited profile table if missing."""
    schema_name = _schema_of(table)
    if schema_name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema_name}`")
    options = DELIMITED_OPTIONS if quoted else UNQUOTED_OPTIONS
    opts = ", ".join(f"'{k}' '{_escape(v)}'" for k, v in options.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl_columns(TEXT_TABLE)}) USING csv "
        f"OPTIONS ({opts}) PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{location}'"
    )


def _escape(v: str) -> str:
    return (
        v.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\u0000", "\\u0000").replace("\u0001", "\\u0001")
    )


def conform(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """Rows reshaped to a table's columns by name; extra columns dropped, missing ones null."""
    target = spark.table(table).schema
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ])


def append_to_table(df: DataFrame, spark: SparkSession, table: str) -> None:
    """Append rows to a partitioned table, matching columns by name.

    Only the partitions the rows fall in are touched.
    """
    conform(df, spark, table).write.insertInto(table)


def flatten_for_text(df: DataFrame, columns=("session_id", "user_id", "sql_statement", "start_time")) -> DataFrame:
    """Replace each pipe, CR and LF inside string values by a space (unquoted mode)."""
    return df.withColumns({
        c: F.regexp_replace(F.col(c), r"[|\r\n]", " ") for c in columns if c in df.columns
    })


def preview(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order``; a top-k, not a scan of everything to the driver."""
    return df.orderBy(*order).limit(n)
