"""Families of similar statements, and how their shares of the workload shift.

Profiles are counted per distinct statement shape and week first. A family is
given by an example, one of the shapes; all shapes join the family whose
example is most similar to them.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.functions.text import fingerprint
from profile_lake.functions.times import utc_date
from profile_lake.operators.profiles import load_profiles

# Ship this module's code with its functions, so Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Shapes that are considered as examples.
CANDIDATES = 1000


class Examples:
    """Compares statement shapes with a fixed list of others: words in both, divided by words in either."""

    def __init__(self, shapes: list[str]) -> None:
        self.with_word = defaultdict(list)
        words = [set(shape.split(" ")) for shape in shapes]
        for i, found in enumerate(words):
            for word in found:
                self.with_word[word].append(i)
        self.sizes = np.array([len(found) for found in words])

    def similarity(self, shape: str) -> np.ndarray:
        words = set(shape.split(" "))
        places = [self.with_word[word] for word in words if word in self.with_word]
        shared = np.bincount(np.concatenate(places), minlength=len(self.sizes)) if places else np.zeros(len(self.sizes))
        return shared / (len(words) + self.sizes - shared)


def _compared(batches: Iterable[pa.RecordBatch], examples: Examples) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The queries of a batch's shapes, and their similarities to the examples, one row for each shape."""
    for batch in batches:
        shapes = batch["fingerprint"].to_pylist()
        for start in range(0, len(shapes), 1024):
            part = slice(start, start + 1024)
            yield batch["queries"].to_numpy()[part], np.array([examples.similarity(shape) for shape in shapes[part]])


def candidate_examples(shapes: DataFrame, most: int = CANDIDATES) -> list[str]:
    """Up to ``most`` of the ``shapes`` (fingerprint, queries) that can stand for many others.

    Shapes are put together by the least hash of their words, which similar
    ones often share. The groups with most queries give their most frequent shape.
    """
    least = F.array_min(F.transform(F.split("fingerprint", " "), lambda word: F.xxhash64(word)))
    groups = shapes.groupBy(least.alias("group")).agg(
        F.sum("queries").alias("queries"), F.min(F.struct(-F.col("queries"), F.col("fingerprint"))).alias("best")
    )
    rows = groups.orderBy(F.desc("queries"), "best").limit(most).select("best.fingerprint").collect()
    found = {row[0] for row in rows}
    if len(found) < most:  # few groups: the most frequent shapes fill up the list
        more = shapes.orderBy(F.desc("queries"), "fingerprint").limit(most).select("fingerprint").collect()
        found.update([row[0] for row in more if row[0] not in found][: most - len(found)])
    return sorted(found)


def choose_examples(shapes: DataFrame, families: int = 20, most: int = CANDIDATES) -> list[str]:
    """Examples for ``families`` families: in turn the candidate that most raises the queries' total similarity to their example.

    What a candidate would add is summed up over all ``shapes`` (fingerprint,
    queries); the driver gets one number for each candidate.
    """
    candidates = candidate_examples(shapes, most)
    examples = Examples(candidates)
    chosen: list[int] = []

    def gains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(candidates))
        for queries, near in _compared(batches, examples):
            best = near[:, chosen].max(axis=1) if chosen else np.zeros(len(near))
            total += queries @ np.maximum(near - best[:, None], 0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["at", "gain"])

    while len(chosen) < min(families, len(candidates)):
        found = shapes.mapInArrow(gains, "at int, gain double").groupBy("at").agg(F.sum("gain").alias("gain"))
        # Sums of fractions differ in their last digits from run to run.
        best = found.where(~F.col("at").isin(chosen)).orderBy(F.desc(F.round("gain", 6)), "at").first()
        chosen.append(best["at"])
    return sorted(candidates[i] for i in chosen)


def family_of(shapes: DataFrame, examples: list[str]) -> DataFrame:
    """fingerprint and family, the most similar of the ``examples``; of equally similar ones the first in code-point order."""
    ordered = sorted(examples)
    near = Examples(ordered)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ordered[int(np.argmax(near.similarity(shape)))] for shape in batch["fingerprint"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["fingerprint"], pa.array(found, pa.string())], names=["fingerprint", "family"])

    return shapes.select("fingerprint").mapInArrow(assign, "fingerprint string, family string")


def family_shares(profiles: DataFrame, families: int = 20) -> DataFrame:
    """Per family and week with profiles, zeros included: queries and their share of that week's profiles."""
    started = profiles.where("sql_statement is not null and start_time_parsed is not null")
    week = F.date_trunc("week", utc_date("start_time_parsed")).cast("date")
    weekly = started.groupBy(fingerprint("sql_statement").alias("fingerprint"), week.alias("week_start"))
    weekly = weekly.agg(F.count(F.lit(1)).alias("queries")).checkpoint()
    shapes = weekly.groupBy("fingerprint").agg(F.sum("queries").alias("queries")).checkpoint()
    examples = choose_examples(shapes, families)
    found = weekly.join(family_of(shapes, examples), "fingerprint").groupBy("family", "week_start").agg(F.sum("queries").alias("queries"))
    weeks = weekly.groupBy("week_start").agg(F.sum("queries").alias("all_queries"))
    grid = weeks.withColumn("family", F.explode(F.array(*map(F.lit, examples)).cast("array<string>")))
    return grid.join(found, ["family", "week_start"], "left").select(
        "family", "week_start", F.coalesce("queries", F.lit(0)).alias("queries"),
        (F.coalesce("queries", F.lit(0)) / F.col("all_queries")).alias("share"),
    )


def statement_family_drift(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of each family of similar statements, to spot workload shifts."""
    return family_shares(load_profiles(spark, root, ["sql_statement", "start_time"]))
