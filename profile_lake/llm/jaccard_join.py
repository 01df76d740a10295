"""Groups of documents whose sets of word n-grams overlap, found with a prefix tree.

Every n-gram has a 62-bit code, and codes have one order for the whole corpus:
first those of ordinary n-grams, by value, then those of the most common
n-grams, the rarest of them first. A document's set is the sorted list of its
codes. Only sets that share a key are compared (`meeting_keys`). Most keys stand
for two ordinary codes that follow each other in the sorted list. Of two similar
sets, few codes are in one only, so some neighbours in the one are neighbours
in the other too. Unrelated texts share n-grams by chance, the more the larger
the corpus is, but hardly ever two that are neighbours in both sets.

Sets that consist mainly of common n-grams may share no such neighbours. They
have their first codes as keys too. Where in both sets a shared code stands
tells how much can follow it: of two similar sets, the smaller one has the first
code that they share near its start (`early`). Documents that merely quote the
same passage are told apart by that, without a comparison.

Sets that share a key aren't all paired. In each round a few of them,
the hubs, are compared with the others; what turns out to be connected needs no
further comparison, and a hub has met everyone and leaves. Only sets that have the
key early are hubs, and each round takes more of them. Of small groups, all
that is still unconnected is then paired. Rounds go on until nothing that shares a key is unconnected and
uncompared, so no link between components is lost, and a group of near copies
costs as much as its size.

Each set has a sketch of a few hundred bits. Two sets differ in at least as many
codes as their sketches do in bits, so most pairs that aren't similar are left
out before any text is read for them.

A hub is compared with many sets at once: they form a prefix tree, which is
walked once per hub. Sets with the same first codes share the counting of their
overlap, and a branch ends as soon as the codes that remain can't reach the
overlap that is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.llm.batches import free_kept, row_mapper, rows
from profile_lake.llm.components import connected_components
from profile_lake.llm.storage import written
from profile_lake.llm.words import distinct, mix, ngram_hashes, word_hashes
from profile_lake.sources.tables import read_table

#: Codes of common n-grams start here, in order of their frequency.
COMMON_CODE = 1 << 62
#: n-grams counted at a time when common ones are searched.
COUNT_AT_ONCE = 2_000_000
#: Sets in a prefix tree at a time.
TREE_SIZE = 256
#: Sets that share a key are all paired once they are no more than this many for each hub that a round takes.
SMALL_GROUP = 2
#: 64-bit numbers in the sketch of a set.
SKETCH_SIZE = 8
#: What is known of each document's set.
SIZED = "doc_id long, row_key long, size long, set long, sketch array<long>"


class CodeOrder:
    """The corpus-wide order of n-grams: ordinary ones by hash, then ``common`` ones, given rarest first."""

    def __init__(self, common: np.ndarray) -> None:
        by_code = np.argsort(common)
        self.common, self.codes = common[by_code], COMMON_CODE + by_code
        # Few ordinary codes share their first bits with a common one; only those are looked up.
        self.first_bits = np.zeros(1 << 22, bool)
        self.first_bits[common >> 40] = True

    def set_of(self, text: str | None, width: int) -> np.ndarray:
        """The sorted codes of a text's distinct n-grams."""
        codes = ngram_codes(text, width)
        maybe = np.flatnonzero(self.first_bits[codes >> 40])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.common, codes[maybe]), len(self.common) - 1)
            found = self.common[at] == codes[maybe]
            codes[maybe[found]] = self.codes[at[found]]
            codes.sort()
        return codes


def ngram_codes(text: str | None, width: int) -> np.ndarray:
    """The distinct n-grams of a text as sorted 62-bit hashes."""
    return distinct((ngram_hashes(word_hashes(text, lower=True), width) >> np.uint64(2)).astype(np.int64))


def set_id(codes: np.ndarray) -> int | None:
    """One number for a set; equal sets have equal ones, and the empty set has none."""
    return int.from_bytes(blake2b(codes.tobytes(), digest_size=8).digest(), "big", signed=True) if len(codes) else None


def sketch(codes: np.ndarray) -> list[int]:
    """Bits that tell whether an odd number of codes falls on them: two sets differ in as many codes as bits, or more."""
    at = (mix(codes.astype(np.uint64)) % np.uint64(64 * SKETCH_SIZE)).astype(np.int64)
    odd = np.bincount(at, minlength=64 * SKETCH_SIZE) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def prefix_size(size: int, percent: int) -> int:
    """How many first codes of a set to look at: any set similar enough shares one of them."""
    return size - -(-size * percent // 100) + 1


def meeting_keys(codes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set of codes: two sets that are similar enough have one in common.

    Codes stand for themselves, in order and before the others; negative keys
    stand for an ordinary code and the one that follows it. A code that only one
    set has parts it from both its neighbours there, and two neighbours in the
    other set. At most ``parted`` of a set's neighbours are parted that way, so
    one more is enough. If that may be all that start with an ordinary code, the
    first codes are needed as well.
    """
    size, ordinary = len(codes), int(np.searchsorted(codes, COMMON_CODE))
    parted = (100 - percent) * size * max(2 * percent, 100) // (100 * percent)
    count = min(ordinary, parted + 1)
    after = np.append(codes, -1)[1 : count + 1].astype(np.uint64)
    pairs = mix(mix(codes[:count].astype(np.uint64)) + after) | np.uint64(1 << 63)
    first = codes[: prefix_size(size, percent) if ordinary <= parted else 0]
    return np.concatenate([first, pairs.view(np.int64)])


def enough(shared: int, sizes: int, percent: int) -> bool:
    """Whether two sets that have ``sizes`` codes together and ``shared`` in common reach the similarity."""
    return (100 + percent) * shared >= percent * sizes


def tree_matches(query: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[int]:
    """Indices of the ``sets`` that are similar to ``query``.

    Sorted sets are a prefix tree: a node is a run of sets with the same first
    codes. Each entry on the stack is a node with what its path shares with the
    query; the codes that all its sets have next are counted once.
    """
    size = len(query)
    # Codes beyond the query's last one aren't shared.
    known = [codes[: np.searchsorted(codes, query[-1], "right")] for codes in sets]
    order = sorted(range(len(sets)), key=lambda i: known[i].tolist())
    stack = [(0, len(order), 0, 0)]
    while stack:
        first, end, depth, shared = stack.pop()
        low, high = known[order[first]], known[order[end - 1]]
        shortest = min(len(low), len(high))
        differ = np.flatnonzero(low[depth:shortest] != high[depth:shortest])
        until = depth + int(differ[0]) if len(differ) else shortest
        if until > depth:
            step = low[depth:until]
            shared += int(np.count_nonzero(query[np.searchsorted(query, step)] == step))
        passed = int(np.searchsorted(query, low[until - 1], "right")) if until else 0
        sizes = [len(sets[i]) for i in order[first:end]]
        most_of_sets, most_of_query = shared + max(sizes) - until, shared + size - passed
        if not (enough(most_of_sets, max(sizes) + size, percent) and enough(most_of_query, min(sizes) + size, percent)):
            continue
        while first < end and len(known[order[first]]) == until:
            if enough(shared, len(sets[order[first]]) + size, percent):
                yield order[first]
            first += 1
        while first < end:
            branch, code = first, known[order[first]][until]
            while first < end and known[order[first]][until] == code:
                first += 1
            stack.append((branch, first, until, shared))


def _repeated_codes(width: int):
    schema = pa.schema([("code", pa.int64()), ("texts", pa.int64())])

    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        codes, texts = np.unique(np.concatenate(held), return_counts=True)
        again = texts > 1
        return pa.RecordBatch.from_arrays([pa.array(codes[again]), pa.array(texts[again])], schema=schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        held, size = [], 0
        for (text,) in rows(batches):
            held.append(ngram_codes(text, width))
            size += len(held[-1])
            if size >= COUNT_AT_ONCE:
                yield count(held)
                held, size = [], 0
        if held:
            yield count(held)

    return run


def common_order(texts: DataFrame, width: int, most: int) -> Broadcast:
    """The order (:class:`CodeOrder`) in which up to ``most`` of the most common n-grams come last.

    n-grams are counted over all texts where they occur more than once in a
    few million; which of them count as common only decides how many sets meet.
    """
    counted = texts.mapInArrow(_repeated_codes(width), "code long, texts long")
    top = counted.groupBy("code").agg(F.sum("texts").alias("texts")).orderBy(F.desc("texts"), "code").limit(most)
    order = CodeOrder(top.toArrow()["code"].to_numpy()[::-1])
    return texts.sparkSession.sparkContext.broadcast(order)  # once, for all steps


def _sizes(order: Broadcast, width: int):
    def step(found: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, row_key, text in found:
            codes = order.value.set_of(text, width)
            yield doc_id, row_key, len(codes), set_id(codes), sketch(codes)

    numbers = [(name, pa.int64()) for name in ("doc_id", "row_key", "size", "set")]
    return row_mapper(step, pa.schema([*numbers, ("sketch", pa.list_(pa.int64()))]))


def _keys(order: Broadcast, width: int, percent: int):
    def step(found: Iterator[tuple]) -> Iterator[tuple]:
        seen: set[int | None] = {None}
        for (text,) in found:
            codes = order.value.set_of(text, width)
            of = set_id(codes)
            # Copies within a partition meet others only once.
            if of not in seen:
                seen.add(of)
                yield of, len(codes), meeting_keys(codes, percent)

    return row_mapper(step, pa.schema([("set", pa.int64()), ("size", pa.int64()), ("keys", pa.list_(pa.int64()))]), 256)


def _links(order: Broadcast, width: int, percent: int):
    def step(found: Iterator[tuple]) -> Iterator[tuple]:
        for (hub, _), group in groupby(found, key=lambda row: row[:2]):
            query = order.value.set_of(next(group)[4], width)
            while part := list(islice(group, TREE_SIZE)):
                for i in tree_matches(query, [order.value.set_of(row[4], width) for row in part], percent):
                    yield hub, part[i][3]

    return row_mapper(step, pa.schema([("hub", pa.int64()), ("set", pa.int64())]))


def _compare(pairs: DataFrame, texts: DataFrame, order: Broadcast, width: int, percent: int) -> DataFrame:
    """Those ``pairs`` (hub, set), which may repeat, whose ``texts`` (set, text) are similar.

    A hub with many sets meets them in several cells.
    """
    # Dealt out once, for counting and for joining. Without the condition Spark adds it to some uses only, and deals out again.
    pairs = pairs.where("hub is not null and set is not null").repartition("hub").distinct()
    cells = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / TREE_SIZE).alias("cells"))
    hubs = cells.select("hub", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"))
    hubs = hubs.select("hub", "cell", F.lit(0).alias("role"), F.col("hub").alias("set"))
    members = pairs.join(cells.hint("merge"), "hub")
    members = members.select("hub", F.pmod(F.xxhash64("set"), "cells").alias("cell"), F.lit(1).alias("role"), "set")
    sides = hubs.unionByName(members).hint("merge").join(texts, "set").select("hub", "cell", "role", "set", "text")
    sorted_sides = sides.repartition("hub", "cell").sortWithinPartitions("hub", "cell", "role", "set")
    return sorted_sides.mapInArrow(_links(order, width, percent), "hub long, set long")


def _meeting_sets(docs: DataFrame, sized: DataFrame, order: Broadcast, width: int, percent: int) -> DataFrame:
    """Sets by the keys that they share with others: code (the key), set, size, ``rest`` (the codes from there on), members, sketch.

    Of keys that the same sets share, one stays; ``members`` is how many sets share it.
    """
    keys = docs.select("text").mapInArrow(_keys(order, width, percent), "set long, size long, keys array<long>")
    keys = keys.select("set", "size", F.posexplode("keys").alias("at", "code"))
    # Neighbours may follow shared codes, so the whole sets may be shared.
    rest = F.when(F.col("code") < 0, F.col("size")).otherwise(F.col("size") - F.col("at"))
    packed = F.shiftleft("size", 32).bitwiseOR(rest)  # one number takes less room in the largest shuffle
    keys = keys.select("code", "set", packed.alias("packed")).repartition("code")  # once, for counting and for joining
    size, rest = F.shiftright("packed", 32), F.col("packed").bitwiseAND(F.lit((1 << 32) - 1))
    early = F.max(_reach(rest, 2 * size, percent)).alias("any_early")
    shared = keys.groupBy("code").agg(F.min("set").alias("least"), F.max("set").alias("most"), early)
    shared = shared.where("least < most and any_early")
    met = written(keys.join(shared.select("code").hint("merge"), "code").distinct(), "jaccard-meetings")
    groups = met.groupBy("code").agg(F.bit_xor(F.xxhash64("set", "packed")).alias("group"), F.count(F.lit(1)).alias("members"))
    groups = groups.groupBy("group", "members").agg(F.min("code").alias("code"))
    met = met.join(groups.select("code", "members").hint("merge"), "code")
    met = met.select("code", "set", size.alias("size"), rest.alias("rest"), "members")
    sketches = sized.select("set", "sketch").dropDuplicates(["set"])
    return written(met.join(sketches.hint("merge"), "set"), "jaccard-groups")


def _unconnected(met: DataFrame, roots: DataFrame) -> DataFrame:
    """Sets that share a code with one of another component, with their roots and how many share the code."""
    named = met.join(roots.withColumnRenamed("node", "set"), "set", "left").select(
        "code", "set", "size", "rest", "sketch", "early", F.coalesce("root", "set").alias("root")
    )
    still = named.groupBy("code").agg(
        F.min("root").alias("least"),
        F.max("root").alias("most"),
        F.max("early").alias("any_early"),
        F.count(F.lit(1)).alias("members"),
    )
    still = still.where("least < most and any_early").select("code", "members")
    return written(named.join(still.hint("merge"), "code"), "jaccard-unconnected")


def _reach(rest: Column, sizes: Column, percent: int) -> Column:
    """Whether sets with ``sizes`` codes together are similar if they share the ``rest`` of one, from a code on."""
    return (100 + percent) * rest >= percent * sizes


def _close(sizes: Column, percent: int) -> Column:
    """Whether the sketches of a member and a hub differ in no more bits than similar sets can differ in codes."""
    differ = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("hub_sketch")[i])) for i in range(SKETCH_SIZE))
    return (100 + percent) * differ <= (100 - percent) * sizes


def _meetings(members: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Pairs of a member and a hub that aren't connected yet and can be similar if no code before is shared.

    Any two similar sets pass at the first code that they share. Pairs that share several codes may repeat.
    """
    hubs = hubs.select("code", *[F.col(c).alias(f"hub_{c}") for c in ("set", "root", "size", "rest", "sketch")])
    sizes = F.col("size") + F.col("hub_size")
    near = _reach(F.least("rest", "hub_rest"), sizes, percent) & _close(sizes, percent)
    met = members.join(hubs.hint("merge"), "code").where((F.col("root") != F.col("hub_root")) & near)
    return met.select(F.least("hub_set", "set").alias("hub"), F.greatest("hub_set", "set").alias("set"))


def _hubs(met: DataFrame, small: int, slots: int) -> DataFrame:
    """Of a code with up to ``small`` members every early set, of others the least early set in each of the ``slots``."""
    slot = F.when(F.col("members") <= small, F.col("set")).otherwise(F.pmod(F.xxhash64("set"), F.lit(slots)))
    hubs = met.where("early").groupBy("code", slot.alias("slot"))
    return hubs.agg(F.min(F.struct("set", "root", "size", "rest", "sketch")).alias("hub")).select("code", "hub.*")


def similar_groups(
    docs: DataFrame, percent: int = 80, width: int = 5, common: int = 1 << 20, more_hubs: int = 64
) -> DataFrame:
    """For each row of ``docs`` (doc_id long, text string), the group of similar documents that it is in.

    Two documents are linked when ``100 * shared >= percent * all`` for their
    sets of distinct ``width``-word n-grams, A-Z taken as a-z; a document with
    fewer words has one n-gram, all of them. Returns doc_id, row_key (a hash of
    id and text), group_key (one number for the group, null without n-grams),
    n_shingles (the set's size) and component_id, the least doc_id that links
    reach; where ids repeat, several groups can have the same. A null, empty or blank text has no n-grams and is
    linked with nothing: component_id is its own doc_id. Rows without a doc_id
    are linked like others, but never name a group; component_id is null where
    a whole group has none. Repeated rows are returned as often as they occur.
    Columns other than doc_id and text are ignored. Each round takes up to
    ``more_hubs`` times as many hubs of a key as the one before.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    texts = docs.select("text")
    order = common_order(texts, width, common)
    sized = written(docs.mapInArrow(_sizes(order, width), SIZED), "jaccard-sizes")
    met = _meeting_sets(docs, sized, order, width, percent)
    met = met.withColumn("early", _reach(F.col("rest"), 2 * F.col("size"), percent))

    # One row of docs holds the text of each set that is still in question.
    holders = sized.join(met.select("set").distinct().hint("merge"), "set").groupBy("set").agg(F.min("row_key").alias("row_key"))
    held = docs.select("row_key", "text").join(holders.hint("merge"), "row_key").dropDuplicates(["row_key"])
    held = written(held.select("set", "text"), "jaccard-texts")

    def compared(pairs: DataFrame) -> DataFrame:
        found = _compare(pairs, held, order, width, percent)
        return written(found.select(F.col("hub").alias("a"), F.col("set").alias("b")), "jaccard-links")

    # At first each set is compared with one hub only, the least that its keys lead to and its sketch is close to:
    # that connects most copies.
    slots, small = more_hubs, SMALL_GROUP * more_hubs
    alone = met.withColumn("root", F.col("set"))
    first = _meetings(alone, _hubs(alone, small, slots), percent).groupBy("set").agg(F.min("hub").alias("hub"))
    roots = connected_components(compared(first))
    while True:
        met = _unconnected(met, roots)
        largest = met.agg(F.max("members")).first()[0]
        if largest is None:
            break
        hubs = _hubs(met, small, slots)
        links = compared(_meetings(met, hubs, percent))
        roots = connected_components(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
        if largest <= small:
            break
        met = met.where(F.col("members") > small).drop("root", "members")
        met = met.join(hubs.select("code", "set"), ["code", "set"], "left_anti")
        slots *= more_hubs
        small = SMALL_GROUP * slots
    order.destroy()

    sized = sized.join(roots.withColumnRenamed("node", "set"), "set", "left")
    sized = sized.withColumn("set", F.coalesce("root", "set"))
    least = sized.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("least"))
    return sized.join(least, "set", "left").select(
        "doc_id",
        "row_key",
        F.col("set").alias("group_key"),
        F.col("size").alias("n_shingles"),
        F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The groups of similar texts in all documents: 0.8 or more of distinct five-word n-grams in common."""
    return similar_groups(read_table(spark, root, "documents")).drop("row_key", "group_key")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of :func:`similar_groups`, the one with the least doc_id.

    Of rows with the same id and text, one stays. Rows without a doc_id stay
    where no row of their group has one.
    """
    groups = similar_groups(docs)
    best = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    alone = F.col("component_id").isNull() | F.col("group_key").isNull()
    group = F.struct(F.when(~alone, F.col("group_key")), F.when(alone, F.col("row_key")))
    kept = groups.groupBy(group.alias("of")).agg(F.min(best).alias("best")).select("best.row_key")
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(kept.withColumnRenamed("row_key", "_row_key"), "_row_key").dropDuplicates(["_row_key"]).drop("_row_key")
