"""Reading the warehouse's Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a warehouse folder of one file per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a warehouse folder; columns are pruned lazily."""
    return spark.read.parquet(table_path(root, name))
