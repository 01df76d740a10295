"""Results that several later steps read, kept in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Lets Spark delete a write's shuffle files when it ends, and not only when the JVM next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or a local one for a session that names none."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` computed once; later steps read its rows from the shared folder, also after an executor is lost."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """Like :func:`settled`, as compressed Parquet; for frames that hold texts."""
    path = new_path(frame.sparkSession, name)
    conf = frame.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
