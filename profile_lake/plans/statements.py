"""What the statements are: shapes, kinds, tables, options and errors."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profile_lake.functions.text import (
    error_class,
    expected_query_type,
    fingerprint,
    statement_kind,
    table_names,
)
from profile_lake.operators.profiles import failed, load_profiles
from profile_lake.schema import CONNECTED_USER, DELEGATED_USER, QUERY_OPTIONS

#: Similar statements are searched in pairs within groups up to this size; larger ones may be split first.
LARGE_GROUP = 32
#: How often groups are split at most.
SPLITS = 2


def _failed_int():
    return F.when(failed(), 1).otherwise(0)


def fingerprint_counts(profiles: DataFrame) -> DataFrame:
    """Per statement fingerprint: runs, distinct users, failures, first start."""
    return (
        profiles.where(F.col("sql_statement").isNotNull())
        .groupBy(fingerprint("sql_statement").alias("fingerprint"))
        .agg(
            F.count(F.lit(1)).alias("queries"),
            F.countDistinct("user_id").alias("users"),
            F.sum(_failed_int()).cast("long").alias("failed"),
            F.min("start_time_parsed").alias("first_start"),
        )
    )


def statement_fingerprint_counts(spark: SparkSession, root: str) -> DataFrame:
    """Group statements that differ only in literals and spacing; count runs, users, failures."""
    p = load_profiles(spark, root, ["sql_statement", "user_id", "query_status", "start_time"])
    return fingerprint_counts(p)


def top_fingerprints(profiles: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most run fingerprints, ranked, ties by fingerprint."""
    counts = (
        profiles.where(F.col("sql_statement").isNotNull())
        .groupBy(fingerprint("sql_statement").alias("fingerprint"))
        .agg(F.count(F.lit(1)).alias("queries"))
    )
    top = counts.orderBy(F.desc("queries"), F.asc("fingerprint")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("queries"), F.asc("fingerprint")))
    return top.select(rank.cast("int").alias("rank"), "fingerprint", "queries")


def top_statement_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequently run statement shapes."""
    return top_fingerprints(load_profiles(spark, root, ["sql_statement"]), 20)


def _heavy_hitter_summaries(counters: int):
    """Per-partition Misra-Gries summary of the ``fingerprint`` column.

    Emits at most ``counters`` rows ``(fingerprint, count, slack)`` per
    partition plus one row with a null fingerprint carrying the partition's
    total decrement ``slack``. A kept count is at most the true count and at
    least the true count minus ``slack``; an item not kept occurred at most
    ``slack`` times. ``slack`` stays within rows / (counters + 1).
    """

    def summarise(batches):
        counts: dict[str, int] = {}
        slack = 0
        for pdf in batches:
            for fp, c in pdf["fingerprint"].value_counts(dropna=True).items():
                counts[fp] = counts.get(fp, 0) + int(c)
            if len(counts) > counters:
                cut = sorted(counts.values(), reverse=True)[counters]
                slack += cut
                counts = {k: v - cut for k, v in counts.items() if v > cut}
        rows = [(k, v) for k, v in counts.items()] + [(None, slack)]
        yield pd.DataFrame(rows, columns=["fingerprint", "count"])

    return summarise


def approx_top_fingerprints(profiles: DataFrame, n: int = 20, epsilon: float = 0.001) -> DataFrame:
    """Most frequent fingerprints from one pass with bounded memory per task.

    Each task keeps a Misra-Gries summary of ``1/epsilon`` counters. The
    estimate of a fingerprint is the sum of its kept counts plus the sum of
    every task's slack, so it never falls below the true count and exceeds it
    by at most ``epsilon`` times the number of statements. Summaries are
    combined with an ordinary aggregation, never in a single task.
    """
    counters = int(round(1 / epsilon))
    fps = profiles.where(F.col("sql_statement").isNotNull()).select(
        fingerprint("sql_statement").alias("fingerprint")
    )
    # Stored once: slack and counts must come from the same summaries.
    summaries = fps.mapInPandas(
        _heavy_hitter_summaries(counters), "fingerprint string, count long"
    ).checkpoint()
    slack = summaries.where(F.col("fingerprint").isNull()).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("slack")
    )
    kept = (
        summaries.where(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.sum("count").alias("kept"))
    )
    # The slack is the same for every fingerprint, so it does not change the
    # ranking; it is added to the top rows only, as a scalar subquery.
    top = kept.orderBy(F.desc("kept"), F.asc("fingerprint")).limit(n)
    return top.select(
        "fingerprint", (F.col("kept") + slack.scalar()).cast("long").alias("est_queries")
    )


def approx_top_statement_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Find the most frequent statement shapes in one pass with bounded memory."""
    return approx_top_fingerprints(load_profiles(spark, root, ["sql_statement"]), 20, 0.001)


def statement_search(spark: SparkSession, root: str, term: str = "staging_batch") -> DataFrame:
    """Queries whose statement contains ``term``, both lower-cased; nothing else normalised."""
    p = load_profiles(spark, root, ["user_id", "start_time", "sql_statement"])
    return p.where(F.contains(F.lower("sql_statement"), F.lower(F.lit(term)))).select(
        "query_id", "user_id", "start_time_parsed", "sql_statement"
    )


def statement_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Statement lengths in code points, in power-of-two buckets."""
    p = load_profiles(spark, root, ["sql_statement"])
    n = F.char_length("sql_statement")
    # floor(log2(n)), exact on integers: the bit length of n minus one.
    bucket = F.when(n == 0, F.lit(-1)).otherwise(F.length(F.bin(n)) - 1)
    return (
        p.where(F.col("sql_statement").isNotNull())
        .select(bucket.cast("int").alias("bucket"), n.cast("long").alias("length"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("profiles"), F.max("length").alias("max_length"))
        .select(
            "bucket",
            F.when(F.col("bucket") < 0, F.lit(0))
            .otherwise(F.expr("shiftleft(1L, bucket)"))
            .alias("lower_bound"),
            "profiles",
            "max_length",
        )
    )


def statement_kind_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Leading statement keyword against the query type the warehouse reported."""
    p = load_profiles(spark, root, ["sql_statement", "query_type"])
    k = p.select(statement_kind("sql_statement").alias("kind"), "query_type")
    return (
        k.groupBy("kind", "query_type")
        .agg(F.count(F.lit(1)).alias("profiles"))
        .withColumn("expected_type", expected_query_type("kind"))
        .select(
            "kind", "query_type", "expected_type", "profiles",
            F.coalesce(F.col("expected_type") == F.col("query_type"), F.lit(False)).alias("matches"),
        )
    )


def error_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Failed queries grouped by the kind of error they reported."""
    p = load_profiles(spark, root, ["query_status", "user_id", "start_time"])
    return (
        p.where(failed())
        .groupBy(error_class("query_status").alias("error_class"))
        .agg(
            F.count(F.lit(1)).alias("failed"),
            F.countDistinct("user_id").alias("users"),
            F.min("start_time_parsed").alias("first_start"),
        )
    )


def profile_tables(profiles: DataFrame) -> DataFrame:
    """One row per (profile, distinct table name it mentions)."""
    return profiles.select(
        "*", F.explode(F.array_distinct(table_names("sql_statement"))).alias("table_name")
    )


def table_access_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each table is referenced, by how many users, with how many failures."""
    p = load_profiles(spark, root, ["sql_statement", "user_id", "query_status"])
    return (
        profile_tables(p)
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("queries"),
            F.countDistinct("user_id").alias("users"),
            F.sum(_failed_int()).cast("long").alias("failed"),
        )
    )


def user_table_access(spark: SparkSession, root: str) -> DataFrame:
    """Which users touch which tables, how often, first and last time; an access audit."""
    p = load_profiles(spark, root, ["sql_statement", "user_id", "start_time"])
    return (
        profile_tables(p.where(F.col("user_id").isNotNull()))
        .groupBy("user_id", "table_name")
        .agg(
            F.count(F.lit(1)).alias("queries"),
            F.min("start_time_parsed").alias("first_access"),
            F.max("start_time_parsed").alias("last_access"),
        )
    )


def delegated_user_audit(spark: SparkSession, root: str) -> DataFrame:
    """Queries whose connecting account differs from the user they ran as."""
    p = load_profiles(
        spark, root, ["user_id", "start_time"], extra_keys=[CONNECTED_USER, DELEGATED_USER]
    )
    connected = F.col(f"`{CONNECTED_USER}`")
    short = F.regexp_extract(connected, r"^([^/@]*)", 1)
    return p.where(connected.isNotNull() & ~short.eqNullSafe(F.col("user_id"))).select(
        "query_id",
        "user_id",
        connected.alias("connected_user"),
        F.col(f"`{DELEGATED_USER}`").alias("delegated_user"),
        "start_time_parsed",
    )


def query_options_usage(spark: SparkSession, root: str) -> DataFrame:
    """Which query options clients set, how often, and with how many values."""
    p = load_profiles(spark, root, [], extra_keys=[QUERY_OPTIONS])
    entries = p.select(
        "query_id", F.explode(F.split(F.col(f"`{QUERY_OPTIONS}`"), ",")).alias("entry")
    ).where(F.col("entry").contains("="))
    kv = entries.select(
        "query_id",
        F.trim(F.substring_index("entry", "=", 1)).alias("option_name"),
        F.trim(F.expr("substring(entry, instr(entry, '=') + 1)")).alias("option_value"),
    ).where(F.col("option_name") != "")
    return kv.groupBy("option_name").agg(
        F.countDistinct("query_id").alias("profiles"),
        F.countDistinct("option_value").alias("distinct_values"),
    )


def shingles(fp: str = "fingerprint"):
    """Distinct runs of three consecutive space-separated words of a fingerprint.

    A fingerprint of fewer than three words is its own single shingle.
    """
    words = F.split(F.col(fp), " ")
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.concat_ws(" ", F.slice(words, i + 1, 3)),
    )
    return F.array_distinct(F.when(F.size(words) < 3, F.array(F.col(fp))).otherwise(runs))


def _shingle_numbers(fps: DataFrame) -> DataFrame:
    """``id``, ``fingerprint`` and ``rest``: its shingles as sorted numbers, the corpus' rarest shingles first."""
    shapes = fps.select("fingerprint").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    tokens = shapes.select("id", F.explode(shingles()).alias("token"))
    counted = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).orderBy("df", "token")
    numbers = counted.select("token", F.monotonically_increasing_id().alias("number")).checkpoint()
    sets = tokens.join(numbers, "token").groupBy("id").agg(F.sort_array(F.collect_list("number")).alias("rest"))
    return shapes.join(sets, "id").select("id", "fingerprint", "rest")


def _with_next_shared(groups: DataFrame, num: int, den: int) -> DataFrame:
    """Deal members of ``groups`` out by each shingle that can be the next one they share with a similar set.

    A set of ``n`` shingles shares ``threshold * n`` of them with any similar
    set, so only so many can be passed over. One that needs no further shared
    shingle is also dealt to those like it (number -1).
    """
    needed = F.floor((F.col("n") * num + den - 1) / den) - F.col("shared")
    spare = (F.size("rest") - needed + 1).cast("int")
    following = F.slice("rest", 1, F.greatest(F.least(spare, F.size("rest")), F.lit(0)))
    following = F.when(needed <= 0, F.array_append(following, F.lit(-1).cast("long"))).otherwise(following)
    dealt = groups.select("*", F.posexplode(following).alias("at", "number"))
    ends = F.col("number") < 0
    return dealt.select(
        F.xxhash64("key", "number").alias("key"), F.col("key").alias("parent"), "id", "n",
        F.when(ends, F.col("shared")).otherwise(F.col("shared") + 1).alias("shared"),
        F.when(ends, F.array().cast("array<long>")).otherwise(F.expr("slice(rest, at + 2, size(rest))")).alias("rest"),
    )


def _narrowed(groups: DataFrame, num: int, den: int) -> DataFrame:
    """``groups`` in which those that have far fewer pairs if split by the next shared shingle are split."""
    large = groups.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > LARGE_GROUP)
    large = groups.join(large, "key")
    parts = _with_next_shared(large, num, den).groupBy("parent", "key").agg(F.count(F.lit(1)).alias("part"))
    pairs = parts.groupBy("parent").agg(F.sum(F.col("part") * F.col("part")).alias("pairs"))
    members = large.groupBy("key").agg(F.first("members").alias("members"))
    split = members.join(pairs, members["key"] == pairs["parent"]).where(
        F.col("pairs") * 2 < F.col("members") * F.col("members")
    ).select("key", F.lit(True).alias("split")).checkpoint()
    marked = groups.join(split, "key", "left")
    whole = marked.where("split is null").drop("split")
    return whole.unionByName(_with_next_shared(marked.where("split").drop("split"), num, den).drop("parent"))


def similar_pairs(fps: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of fingerprints whose shingle sets have Jaccard similarity >= ``threshold``.

    Exact prefix filtering: shingles are ordered rarest first, and two sets
    with similarity at least ``threshold`` must share a shingle among the
    first ``|s| - ceil(threshold * |s|) + 1`` of each. Sets that share one
    form a group. Where that is large, it is split by the shingle that
    members share next, and again by the one after that, so statements made
    of the same few words are still told apart. Within a group each pair is
    compared where it meets, so only similar pairs are ever stored: no pair is
    missed and none is reported wrongly.
    """
    num, den = Fraction(str(threshold)).as_integer_ratio()
    sets = _shingle_numbers(fps).checkpoint()
    start = sets.select(
        F.lit(0).cast("long").alias("key"), "id", F.size("rest").cast("long").alias("n"),
        F.lit(0).cast("long").alias("shared"), "rest",
    )
    groups = _with_next_shared(start, num, den).drop("parent")
    for _ in range(SPLITS):
        groups = _narrowed(groups, num, den)
    other = groups.select("key", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "shared", "rest")])

    def reaches(further):
        """Whether two sets are similar that share so many shingles after those of their group."""
        return (F.col("shared") + further) * (num + den) >= (F.col("n") + F.col("n_b")) * num

    alike = F.when(
        reaches(F.least(F.size("rest"), F.size("rest_b"))), reaches(F.size(F.array_intersect("rest", "rest_b")))
    )
    met = groups.join(other.hint("merge"), "key").where((F.col("id") < F.col("id_b")) & alike)
    met = met.select("id", "id_b").distinct()
    one = sets.select("id", F.col("fingerprint").alias("one"), F.col("rest").alias("sa"))
    two = sets.select(F.col("id").alias("id_b"), F.col("fingerprint").alias("two"), F.col("rest").alias("sb"))
    shared, either = F.size(F.array_intersect("sa", "sb")), F.size(F.array_union("sa", "sb"))
    verified = met.join(one, "id").join(two, "id_b").where(shared * den >= either * num)
    return verified.select(
        F.least("one", "two").alias("fp_a"), F.greatest("one", "two").alias("fp_b"), (shared / either).alias("jaccard")
    )


def near_duplicate_statements(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of statement shapes that are nearly the same, to spot copied or drifting queries."""
    p = load_profiles(spark, root, ["sql_statement"])
    fps = p.where(F.col("sql_statement").isNotNull()).select(
        fingerprint("sql_statement").alias("fingerprint")
    ).distinct()
    return similar_pairs(fps, threshold)
