"""A sample of documents that resembles a target corpus, by importance resampling on hashed n-grams.

Words and n-grams are hashed to buckets. A bucket's gain is the logarithm of how
much more frequent it is in the target than in the corpus, and a document weighs
the mean gain of its n-grams. Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement, in proportion to the weights'
exponentials.

Texts are read in batches: they are joined with a separator between them, and
one pass of a regular expression finds all words of a batch. From the places
where texts begin follows which document a word is in, so n-grams that reach
from one text into the next are left out before buckets are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profile_lake.llm.batches import rows
from profile_lake.llm.storage import written
from profile_lake.sources.tables import read_table

#: Words in UTF-8: letters, digits and all characters beyond ASCII.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Stands between two texts; no word holds it.
SEPARATOR = b"\n"
#: Bytes of texts that are joined at a time; a longer text is a batch of its own.
BATCH_BYTES = 1 << 20


def hashed_ngrams(texts: list[bytes], width: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document and bucket of each n-gram of 1 to ``width`` words, and the number of words of each document."""
    begins = np.cumsum([0, *(len(text) + len(SEPARATOR) for text in texts)])
    joined = SEPARATOR.join(texts).lower()  # of bytes, this takes A-Z only
    found = [(word.start(), word[0]) for word in WORDS.finditer(joined)]
    words = [word for _, word in found]
    place = np.searchsorted(begins, np.array([start for start, _ in found], np.int64), "right") - 1
    hashes = [crc32(word) for word in words]
    of_docs, in_buckets = [place], [np.array(hashes, np.int64) % buckets]
    for more in range(1, width):
        hashes = [crc32(word, crc32(b" ", before)) for before, word in zip(hashes, words[more:], strict=False)]
        inside = place[more:] == place[: len(hashes)]
        of_docs.append(place[more:][inside])
        in_buckets.append(np.array(hashes, np.int64)[inside] % buckets)
    return np.concatenate(of_docs), np.concatenate(in_buckets), np.bincount(place, minlength=len(texts))


def _joined(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts in batches of bounded size."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= BATCH_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def bucket_counts(texts: DataFrame, width: int, buckets: int) -> np.ndarray:
    """How many n-grams of all ``texts`` (one column) fall in each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(buckets, np.int64)
        for part in _joined(text for (text,) in rows(batches)):
            times += np.bincount(hashed_ngrams(part, width, buckets)[1], minlength=buckets)
        used = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(times[used])], names=["bucket", "times"])

    counted = texts.mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times"))
    found = counted.toArrow()  # one row for each bucket
    times = np.zeros(buckets, np.int64)
    times[found["bucket"].to_numpy()] = found["times"].to_numpy()
    return times


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the corpus, one added to each count."""
    of_corpus, of_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = ((t + 1) * of_corpus / ((s + 1) * of_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([np.floor(1000 * log(ratio)) for ratio in ratios], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, width: int) -> DataFrame:
    """doc_id, n_words, n_features and weight, the rounded-down mean gain, of each row of ``docs`` (doc_id, text)."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = []
        for part in _joined(text for (text,) in rows([pa.RecordBatch.from_arrays([texts], names=["text"])])):
            place, bucket, n_words = hashed_ngrams(part, width, len(gains))
            n_features = np.bincount(place, minlength=len(part))
            total = np.bincount(place, gains[bucket], len(part)).astype(np.int64)  # exact: whole numbers below 2**53
            parts.append((n_words, n_features, total // np.maximum(n_features, 1)))
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    return docs.select("doc_id", F.inline(F.array(weigh("text"))))


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    width: int = 2,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: str = "2024",
) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) so that their n-grams are distributed as in ``target`` (text).

    Returns, for each row of ``docs``, doc_id, n_words, n_features, weight,
    score (weight and noise) and rank: 1, 2, 3 and so on for the drawn ones,
    else null. Only documents of ``least_words`` words or more are drawn, and
    the percentage is of these. Noise depends on doc_id and ``seed`` alone, so
    reruns agree; a missing doc_id is an empty one. Equal scores rank by doc_id,
    and repeated rows one after the other. A null or empty text has no words and
    weighs 0. An empty target only favours rare n-grams; an empty table gives an
    empty result. Other columns are ignored.
    """
    gains = bucket_gains(
        bucket_counts(docs.select("text"), width, buckets), bucket_counts(target.select("text"), width, buckets)
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = written(weighted(docs, gains, width).withColumn("score", F.col("weight") + noise), "importance-scores")
    # Scores are whole numbers in a narrow range, so one row for each is little, and noise spreads documents over them.
    able = F.col("n_words") >= least_words
    levels = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("docs"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("before", F.coalesce(F.sum("docs").over(higher), F.lit(0)))
    wanted = F.floor(F.sum("docs").over(Window.partitionBy()) * percent / 100)
    levels = levels.withColumn("wanted", wanted).where("before < wanted").select("score", "before", "wanted")
    placed = scored.join(levels, [scored["score"] == levels["score"], able], "left")
    placed = placed.select(scored["*"], "before", "wanted")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = placed.where("before is not null").withColumn("rank", rank)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")))
    rest = placed.where("before is null").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).drop("before", "wanted")


def resampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws, with all their columns. Rows of one doc_id go together."""
    drawn = importance_ranks(docs, target, **options).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["doc_id"]), "left_semi")


def document_importance(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of all documents to resemble the benchmark's texts in their words."""
    ranks = importance_ranks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), width=1)
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
