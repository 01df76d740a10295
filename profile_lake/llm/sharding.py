"""Shards of bounded size by extendible hashing.

A directory is indexed by the first bits of each row's hash. A bucket that holds
more bytes than a shard may have is split by one more bit, and only such a bucket
is, until every shard fits. The directory is found from sums over hash prefixes,
twelve bits at a time, so rows are never moved to find out where they belong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.llm.storage import settled
from profile_lake.sources.tables import read_table

#: Bits by which oversized buckets are looked at in one go.
STEP = 12
#: Bits of a row's hash. The first 60 come from its content, the rest spread out rows that are the same.
BITS = 120
SHARD_BYTES = 64 << 20


def hash_bits(content: Column, position: Column) -> Column:
    """The bits of a row's hash as a string of 0 and 1."""
    half = [F.lpad(F.bin(F.shiftrightunsigned(h, 4)), BITS // 2, "0") for h in (content, F.xxhash64(content, position))]
    return F.concat(*half)


def _split(pending: DataFrame, done: int, limit: int) -> DataFrame:
    """The next ``STEP`` bits of oversized buckets: for each ``cell``, the bits its shard needs, or null if more."""
    cells = pending.groupBy(F.substring("bits", 1, done + STEP).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")
    )
    cells = settled(cells)
    depths = F.explode(F.sequence(F.lit(done + (1 if done else 0)), F.lit(done + STEP)))
    parts = cells.withColumn("depth", depths).withColumn("shard", F.expr("substring(cell, 1, depth)"))
    parts = parts.groupBy("shard", "depth").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    # A single row that is larger than a shard has one to itself.
    fits = parts.where((F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == BITS))
    places = cells.select("cell", F.explode(F.sequence(F.lit(done), F.lit(done + STEP))).alias("depth"))
    places = places.withColumn("shard", F.expr("substring(cell, 1, depth)")).join(fits.drop("rows"), ["shard", "depth"])
    return places.groupBy("cell").agg(F.min(F.struct("depth", "shard", F.col("bytes").alias("shard_bytes"))).alias("at"))


def sharded(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of each row of ``docs`` (doc_id, text), such that no shard has over ``limit`` bytes of text.

    Returns doc_id, row_key (a hash of id and text), bytes, shard (the bits that
    its rows' hashes begin with; empty if one shard holds all), depth (their
    number) and shard_bytes. Null and empty texts have 0 bytes. Rows that are
    the same are spread over several shards where one can't hold them. Only a
    single row of more than ``limit`` bytes makes a larger shard, its own.
    Other columns are ignored, and an empty table has no shards.
    """
    key = F.xxhash64("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select("doc_id", key.alias("row_key"), size.alias("bytes"), F.monotonically_increasing_id().alias("position"))
    rows = settled(rows).withColumn("bits", hash_bits(F.col("row_key"), F.col("position"))).drop("position")
    placed, pending, done = None, rows, 0
    while True:
        cells = settled(_split(pending, done, limit))
        pending = pending.withColumn("cell", F.substring("bits", 1, done + STEP)).join(cells, "cell", "left").drop("cell")
        settled_rows = pending.where("at is not null").select("doc_id", "row_key", "bytes", "at.shard", "at.depth", "at.shard_bytes")
        placed = settled_rows if placed is None else placed.unionByName(settled_rows)
        pending = settled(pending.where("at is null").drop("at"))
        done += STEP
        if pending.isEmpty():
            return placed


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Assign every document to a shard of at most 64 MiB of text."""
    return sharded(read_table(spark, root, "documents"))
