"""Appending to remote tables over JDBC."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    connections: int | None = None,
    single_connection: bool = False,
) -> None:
    """Append rows to an existing remote table whose columns they match by name.

    Each task writes its partition through its own connection; at most
    ``connections`` run at once (Spark's ``numPartitions``). With
    ``single_connection`` every row goes through one connection, as a
    loader that must not open many sessions needs. The remote table keeps
    its own partitioning. A failure is logged once and raised; a missing
    column fails the write before rows are added.
    """
    if single_connection:
        df = df.repartition(1)  # after the work on the rows, which stays parallel
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    if connections is not None:
        writer = writer.option("numPartitions", connections)
    try:
        writer.save()
    except Exception:
        log.exception("append to %s failed", table)
        raise
    log.info("appended to %s", table)
