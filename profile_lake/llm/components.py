"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profile_lake.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches.

    ``links`` has columns ``a`` and ``b``. Returns ``node`` and ``root`` for
    every node but the roots themselves. Each round hangs the greater
    neighbours of every node under its least neighbour, then the lesser ones
    (large star, small star), until every tree is one star. A node with many
    links is only ever aggregated to a minimum or joined on, never gathered.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = written(edges.where("node != root").distinct(), "edges")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            edges.select(F.col("root").alias("at"), F.col("node").alias("other"))
            .join(least.withColumnRenamed("node", "at").hint("merge"), "at")
            .select(F.col("other").alias("node"), F.least("at", "least").alias("root"))
        ).repartition("node")  # once, for the minimum and for the join
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least.hint("merge"), "node")
        hung = F.array(*[F.struct(F.col(end).alias("node"), F.col("least").alias("root")) for end in ("node", "root")])
        edges = written(small.select(F.inline(hung)).where("node != root").distinct(), "edges")
    return edges


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one root, which has none itself."""
    ends = edges.select(F.col("node").alias("end"), F.lit(1).alias("roots"))
    ends = ends.unionByName(edges.select(F.col("root").alias("end"), F.lit(0).alias("roots")))
    ends = ends.groupBy("end").agg(F.sum("roots").alias("roots"), F.min("roots").alias("least"))
    return ends.where("roots > 1 or roots > least").count() == 0
