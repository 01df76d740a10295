"""Audit of archive replicas with Merkle trees: find damaged records without comparing all of them.

A replica's records are hashed where they are. The hashes of a range of offsets
in a file make one leaf, sixteen neighbouring ranges make a node, and so on up
to one root per file. Two replicas compare their roots, then only the children
of nodes that differ, and in the end the records of the few ranges that differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profile_lake.llm.storage import settled

#: Bytes of a file that a leaf covers, and children of a node.
RANGE = 1 << 16
FANOUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """The hash of each record (file string, offset long, record binary or string), computed once.

    A null record differs from an empty one. Records without a file or an offset
    have places of their own, by their content, so that they can be compared too.
    """
    digest = F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("null"))
    # The place is part of the hash, so a record that has moved differs.
    offset = F.coalesce("offset", -1 - F.pmod(F.xxhash64(digest), F.lit(1 << 20)))
    hashed = records.select("file", offset.cast("long").alias("offset"), digest.alias("digest"))
    return settled(hashed.withColumn("range", F.floor(F.col("offset") / RANGE).cast("long")))


def _sums() -> list[Column]:
    """Sums of four parts of the hashes: they don't depend on the order of rows, so no range is ever gathered."""
    placed = F.sha2(F.concat_ws(" ", "offset", "digest"), 256)
    parts = [F.conv(F.substring(placed, 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)") for i in range(4)]
    return [F.sum(part).alias(f"sum{i}") for i, part in enumerate(parts)]


def tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (file, node, digest) of each level, from the ranges up to the roots."""
    sums = hashes.groupBy("file", F.col("range").alias("node")).agg(F.count(F.lit(1)).alias("n"), *_sums())
    level = settled(sums.select("file", "node", F.sha2(F.concat_ws(" ", "n", *[f"sum{i}" for i in range(4)]), 256).alias("digest")))
    found = [level]
    for _ in range(levels):
        children = F.sort_array(F.collect_list(F.struct("node", "digest")))  # at most FANOUT
        joined = F.concat_ws(" ", F.transform(children, lambda c: F.concat_ws(" ", c["node"], c["digest"])))
        parent = F.floor(F.col("node") / FANOUT).cast("long").alias("parent")
        level = level.groupBy("file", parent).agg(F.sha2(joined, 256).alias("digest")).withColumnRenamed("parent", "node")
        found.append(level)
    return found


def _differing(one: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Keys whose digests differ or that only one side has."""
    both = one.alias("a").join(
        other.alias("b"), reduce(lambda x, y: x & y, (F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys)), "full"
    )
    differ = ~F.col("a.digest").eqNullSafe(F.col("b.digest"))
    there = F.col("a.digest").isNotNull()
    return both.where(differ).select(*[F.when(there, F.col(f"a.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in keys])


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Where a replica differs: file, offset, copies, replica_copies and state.

    Both have columns file, offset and record; others are ignored. ``state`` is
    missing, added or changed, or repeated if only the number of equal records
    differs. Offsets below 0 stand for records that have none. Equal replicas,
    also empty ones, give an empty result.
    """
    sides = [record_hashes(side) for side in (records, replica)]
    last = max(side.agg(F.max(F.abs("range"))).first()[0] or 0 for side in sides)
    levels = 1
    while FANOUT**levels <= last:
        levels += 1
    trees = [tree(side, levels) for side in sides]
    nodes = _differing(trees[0][-1], trees[1][-1], "file", "node")
    for one, other in zip(trees[0][-2::-1], trees[1][-2::-1], strict=True):
        nodes = nodes.withColumnRenamed("node", "parent")
        below = [_children(level, nodes) for level in (one, other)]
        nodes = _differing(*below, "file", "node")
    nodes = settled(nodes.withColumnRenamed("node", "range"))
    places = [_within(side, nodes, "range").groupBy("file", "offset").agg(*_place(name)) for side, name in zip(sides, "ab", strict=True)]
    one, other = (place.alias(name) for place, name in zip(places, "ab", strict=True))
    same_place = F.col("a.file").eqNullSafe(F.col("b.file")) & (F.col("a.offset") == F.col("b.offset"))
    found = one.join(other, same_place, "full").where(
        ~(F.col("a_sum").eqNullSafe(F.col("b_sum")) & F.col("a_copies").eqNullSafe(F.col("b_copies")))
    )
    state = (
        F.when(F.col("b_copies").isNull(), "missing").when(F.col("a_copies").isNull(), "added")
        .when((F.col("a_least") == F.col("b_least")) & (F.col("a_most") == F.col("b_most")), "repeated").otherwise("changed")
    )
    return found.select(
        F.when(F.col("a_copies").isNull(), F.col("b.file")).otherwise(F.col("a.file")).alias("file"),
        F.coalesce("a.offset", "b.offset").alias("offset"),
        F.coalesce("a_copies", F.lit(0)).alias("copies"), F.coalesce("b_copies", F.lit(0)).alias("replica_copies"),
        state.alias("state"),
    )


def _place(name: str) -> list[Column]:
    """What is stored at one offset; usually one record."""
    return [
        F.count(F.lit(1)).alias(f"{name}_copies"), F.min("digest").alias(f"{name}_least"), F.max("digest").alias(f"{name}_most"),
        F.sum(F.xxhash64("digest").cast("decimal(20,0)")).alias(f"{name}_sum"),
    ]


def _children(level: DataFrame, parents: DataFrame) -> DataFrame:
    return _within(level.withColumn("parent", F.floor(F.col("node") / FANOUT).cast("long")), parents, "parent")


def _within(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    rows, found = rows.alias("r"), found.alias("f")
    same = F.col("r.file").eqNullSafe(F.col("f.file")) & (F.col(f"r.{key}") == F.col(f"f.{key}"))
    return rows.join(found, same, "left_semi")
