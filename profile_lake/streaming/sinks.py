"""Result tables that streaming queries keep current.

All of them are plain Parquet folders that any reader can use. A micro-batch
that runs again after a failure leaves the same rows as if it had run once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch"
#: The partition of a keyed table that a key's row lies in.
PART_COL = "_part"


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def _overwrite_parts(rows: DataFrame, path: str, *parts: str) -> None:
    """Replace those partitions of the table at ``path`` in which ``rows`` lie."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).parquet(path)


def keyed_table_writer(path: str, keys: Sequence[str], part: Column):
    """A ``foreachBatch`` function that keeps one row per key, null keys included, in the table at ``path``.

    A batch gives the whole new row of each key that changed. Only the
    partitions with such keys are read and written; ``part`` tells a key's
    partition, for example its day, so that a batch touches few of them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn(PART_COL, part.cast("string")).persist()
        try:
            parts = [row[0] for row in rows.select(PART_COL).distinct().collect()]
            if not parts:
                return
            merged = rows
            if _exists(spark, path):
                schema = rows.schema
                old = spark.read.schema(schema).parquet(path).where(F.col(PART_COL).isin(parts)).alias("old")
                same = [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys]
                kept = old.join(rows.select(*keys).alias("new"), same, "left_anti").select(*schema.names)
                # The partitions that are read are written next.
                merged = rows.unionByName(kept).checkpoint()
            _overwrite_parts(merged.repartition(PART_COL), path, PART_COL)
        finally:
            rows.unpersist()

    return write


def read_keyed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a keyed table; none if no batch has written any yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop(PART_COL)


def first_rows_writer(
    path: str, key: str, order: Sequence[str], arrival: str, remember_days: int, prepare, choices=lambda rows: rows
):
    """A ``foreachBatch`` function that appends each ``key`` once: its least row by ``order`` in the first batch that has it.

    ``prepare`` turns a batch into rows with ``arrival``, a timestamp. They are
    persisted, so that a batch is read once, and ``choices`` makes of them the
    rows to choose from, which have all these columns; ``arrival`` is null in
    rows that it leaves out. The table at ``path`` is its own memory: keys are
    looked up among the rows that arrived up to ``remember_days`` before the
    batch's first, which are found by partition, so older ones cost nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = prepare(batch).persist()
        try:
            since = stored.agg(F.date_sub(F.min(F.to_date(arrival)), remember_days)).first()[0]
            if since is None:
                return
            rows = choices(stored)
            others = [name for name in rows.columns if name != key]
            first = rows.groupBy(key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_first")).select(key, "_first.*")
            first = first.withColumns({PART_COL: F.to_date(arrival), BATCH_COL: F.lit(batch_id).cast("long")})
            new = first
            if _exists(spark, path):
                earlier = spark.read.schema(first.schema).parquet(path)
                earlier = earlier.where((F.col(PART_COL) >= F.lit(since)) & (F.col(BATCH_COL) < batch_id))
                new = first.join(earlier.select(key), key, "left_anti")
            _overwrite_parts(new, path, PART_COL, BATCH_COL)
        finally:
            stored.unpersist()

    return write


def changelog_writer(path: str):
    """A ``foreachBatch`` function appending a batch's rows to a change log at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            _overwrite_parts(batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), path, BATCH_COL)

    return write


def snapshot_writer(path: str):
    """A ``foreachBatch`` function for complete output: each batch is a full snapshot."""
    return changelog_writer(path)


def _read_log(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """The change log at ``path``; empty with ``schema`` when no batch wrote rows yet."""
    if _exists(spark, path):
        return spark.read.parquet(path)
    if schema is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], f"{schema}, {BATCH_COL} long")


def read_snapshot(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The latest full snapshot written by :func:`snapshot_writer`."""
    log = _read_log(spark, path, schema)
    last = log.agg(F.max(BATCH_COL).alias("b"))
    return log.join(last, log[BATCH_COL] == last["b"], "left_semi").drop(BATCH_COL)
