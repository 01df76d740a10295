"""Merging the small files of a partitioned table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profile_lake.schema import PARTITION_COLUMNS

#: Merged files lie in folders of this name; the write that made a file is in the file's own name.
MERGED = "_merged"
WRITE = r"part-[0-9]+-(.*?)(?:[.]c[0-9]+)?[.]"


def partition_files(spark: SparkSession, table: str, keys: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Per partition of ``table``: its rows, files and bytes, and whether one compaction wrote all its files.

    Counting rows reads only the files' footers.
    """
    path = F.col("_metadata.file_path")
    files = spark.table(table).groupBy(*keys, path.alias("path"), F.col("_metadata.file_size").alias("size")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    write = F.when(F.col("path").contains(f"/{MERGED}/"), F.regexp_extract("path", WRITE, 1))
    return files.withColumn("write", write).groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        ((F.count("write") == F.count(F.lit(1))) & (F.min("write") == F.max("write"))).alias("merged"),
    )


def compact_table(
    spark: SparkSession, table: str, location: str, file_bytes: int = 128 << 20, keys: Sequence[str] = PARTITION_COLUMNS
) -> DataFrame:
    """Merge each partition's files to one, or to several of about ``file_bytes`` if they take up more together.

    Merged files are written to a new folder below ``location``, the table's
    own folder. Then the catalog is told, partition by partition, where the new
    files are. So whoever reads the table by its name finds every row once,
    also meanwhile and if the run breaks off. The old files stay for readers
    that have begun; delete them once none of these is left. Don't append to
    partitions while they are compacted.

    Partitions of one file, those that a compaction wrote and nobody has added
    to, and those without a value in one of ``keys`` are left alone. Returns
    the rewritten partitions.
    """
    keys = list(keys)
    known = F.lit(True)
    for key in keys:
        known &= F.col(key).isNotNull()
    small = partition_files(spark, table, keys).where((F.col("files") > 1) & ~F.col("merged") & known)
    targets = F.ceil(F.col("bytes") / file_bytes).cast("int")
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    small = small.select(*keys, targets.alias("_targets"))
    small = small.withColumn("_first", F.coalesce(F.sum("_targets").over(before), F.lit(0))).checkpoint()
    total = small.agg(F.sum("_targets")).first()[0]
    if not total:
        return small.select(*keys)

    rows = spark.table(table)
    columns = rows.columns
    # Rows are dealt out by their places, which a repeated task finds again.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = rows.select(*columns, place.alias("_place")).join(small, keys)
    target = (F.col("_first") + F.pmod("_place", F.col("_targets"))).cast("int")
    folder = f"{location.rstrip('/')}/{MERGED}/{uuid.uuid4().hex}"
    rows.repartitionById(total, target).select(*columns).write.partitionBy(*keys).parquet(folder)

    for partition in small.select(*keys).toLocalIterator():
        spec = ", ".join(f"`{key}` = '{partition[key]}'" for key in keys)
        path = "/".join([folder, *(f"{key}={partition[key]}" for key in keys)])
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return small.select(*keys)
