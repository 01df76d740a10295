"""Reading remote tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole remote table; schema as the database reports it.

    With ``column`` and bounds, Spark splits the read into
    ``num_partitions`` range queries on that column (rows outside the
    bounds still land in the first and last ranges); without them one task
    reads the table.
    """
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def query_first_column(
    spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Run ``sql`` in the remote database; return its first column as text, one row per row."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(F.col(df.columns[0]).cast("string").alias(df.columns[0]))
