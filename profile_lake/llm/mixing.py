"""A training mix in which every source has the share that its weight asks for, by weighted fair queueing.

Each source's documents wait in a shuffled queue, which is served up to a few
times over. A document's virtual finish time is the number of words of its
source up to its own end, divided by the source's weight. Served in order of
these times until the budget is spent, sources advance in proportion to their
weights, and one that runs out leaves its share to the others.

Nothing here needs all documents of a source in one task: queues are cut into
slots by a hash, and only the slots' sums are added up. Likewise only sums over
ranges of finish times are sorted, and then the one range in which the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profile_lake.llm.storage import settled
from profile_lake.llm.words import WORD
from profile_lake.sources.tables import read_table

#: Parts of a source's queue that are summed up apart.
SLOTS = 4096
#: Ranges of finish times up to the time at which the budget should be spent.
RANGES = 4096


def word_count(text: str | Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: int, most_passes: int) -> DataFrame:
    """For each source: its source_size, weight and target, and the virtual time ``ends`` when the budget is spent.

    ``sizes`` has one row per source. Sources in order of their names, null
    last, take the ``weights`` in turn. Targets are in proportion to weights,
    but stop at ``most_passes`` times the source's size; the others share what
    is then left. The time is the one at which the targets add up.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    limit = (F.lit(most_passes) * F.col("source_size")).cast("double")
    named = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    # Sources stop at their limits in this order; until then all are served.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    stopped = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    serving = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ends = named.withColumn("ends", (F.lit(budget) - stopped) / serving)
    ends = ends.withColumn("ends", F.max("ends").over(Window.partitionBy()))
    return ends.withColumn("target", F.least(F.col("weight") * F.col("ends"), limit))


def mixed(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), budget: int | None = None, most_passes: int = 3, seed: int = 0
) -> DataFrame:
    """How often each row of ``docs`` (doc_id, source, text) is taken into a mix of ``budget`` words.

    Returns doc_id, row_key (a hash of id, source and text), source, size (words
    of the text), source_size, target (words wanted of its source) and passes,
    0 to ``most_passes``. The budget defaults to the words of all documents.
    Rows without a source are a source of their own; null and empty texts have
    size 0, and whether they are taken changes nothing. Repeated rows queue as
    often as they occur. Ties are broken by a hash of the row, so that reruns
    agree. An empty table gives an empty result.
    """
    key = F.xxhash64("doc_id", "source", "text")
    queue = settled(docs.select("doc_id", key.alias("row_key"), "source", word_count("text").alias("size")))
    if budget is None:
        budget = queue.agg(F.sum("size")).first()[0] or 0
    shuffled = F.xxhash64("row_key", F.lit(seed))
    queue = queue.withColumn("place", shuffled).withColumn("slot", F.pmod("place", F.lit(SLOTS)))

    slots = queue.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("before", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
    targets = source_targets(sources, weights, budget, most_passes)
    slots = slots.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    slots = slots.select("s.source", "slot", "before", "source_size", "weight", "target", "ends")

    up_to = Window.partitionBy("source", "slot").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    queue = queue.withColumn("within", F.sum("size").over(up_to)).alias("q")
    same = F.col("q.source").eqNullSafe(F.col("s.source")) & (F.col("q.slot") == F.col("s.slot"))
    timed = settled(
        queue.join(slots.alias("s"), same).select(
            "doc_id", "row_key", "q.source", "size", "source_size", "weight", "target", "ends",
            (F.col("before") + F.col("within")).alias("served"),
        )
    )
    finish = [(F.lit(i) * F.col("source_size") + F.col("served")) / F.col("weight") for i in range(most_passes)]
    last = _last_finish(timed.select("size", "ends", F.explode(F.array(*finish)).alias("finish")), budget)
    passes = sum((F.when(time <= F.lit(last), 1).otherwise(0) for time in finish), F.lit(0))
    return timed.select("doc_id", "row_key", "source", "size", "source_size", "target", passes.alias("passes"))


def _last_finish(served: DataFrame, budget: int) -> float:
    """The latest finish time up to which the sizes stay within the budget."""
    part = F.least(F.floor(F.col("finish") / F.col("ends") * RANGES), F.lit(2 * RANGES))
    served = served.where("size > 0").withColumn("range", part)
    ranges = served.groupBy("range").agg(F.sum("size").alias("size"))
    so_far = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumn("until", F.sum("size").over(so_far))
    cut = ranges.where(F.col("until") > budget).orderBy("range").first()
    if cut is None:
        return float("inf")
    inside = served.where(F.col("range") == cut["range"])
    so_far = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("until", F.sum("size").over(so_far) + F.lit(cut["until"] - cut["size"]))
    found = inside.where(F.col("until") <= budget).agg(F.max("finish")).first()[0]
    if found is None:
        found = served.where(F.col("range") < cut["range"]).agg(F.max("finish")).first()[0]
    return -1.0 if found is None else found


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix of all documents, as large as they are, of sources that weigh 1, 2, 3, 1 and so on.

    ``taken`` is the number of a document's words in the mix, repeats counted.
    """
    mix = mixed(read_table(spark, root, "documents"))
    return mix.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mixed` takes it, with all their columns."""
    takes = mixed(docs).groupBy("row_key").agg(F.sum("passes").alias("_copies"))
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "source", "text")).join(
        takes.where("_copies > 0").withColumnRenamed("row_key", "_row_key"), "_row_key"
    )
    # Rows that are the same queue apart, so their copies are counted together.
    each = keyed.dropDuplicates(["_row_key"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return each.select(*docs.columns)
