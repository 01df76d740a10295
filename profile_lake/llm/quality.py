"""Quality rules: counts over a document's words and lines, then a classifier trained on labelled documents.

The classifier is a logistic regression on hashed word and character n-grams.
It learns from a bounded sample of labelled rows; a part of the sample that it
doesn't see calibrates its scores to probabilities. Every whole text is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profile_lake.llm.batches import free_kept, row_mapper, rows
from profile_lake.llm.words import mix, ngram_hashes, word_hashes
from profile_lake.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

#: Buckets of hashed features.
BUCKETS = 1 << 15
#: Labelled rows of each class that are used at most, those with the least hash of their id.
TRAIN_ROWS = 1500
#: Documents that are less likely than this to be good are rejected.
LEAST_PROBABILITY = 0.5
#: Characters whose n-grams are hashed at a time.
SLAB = 1 << 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: str, hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS`` for a text with these word hashes."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    if len(hashes) > 3:
        windows = ngram_hashes(hashes, 3)
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        if len(times) < len(windows):
            inside = np.zeros(len(hashes), bool)
            for i in range(3):
                inside[i : i + len(windows)] |= times[which] > 1
            repeated = int(np.count_nonzero(inside))
    return (
        len(hashes),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def fails_base(n_words: int, n_repeat_words: int, least_words: int = 50, most_repeated: int = 50) -> bool:
    """Too short, or more than ``most_repeated`` percent of the words stand in repeated three-word windows."""
    return n_words < least_words or 100 * n_repeat_words > most_repeated * n_words


def features(text: str, hashes: np.ndarray) -> np.ndarray:
    """Buckets of the text's words, word pairs and three-character runs; as many as there are of them."""
    found = [hashes, ngram_hashes(hashes, 2)]
    for start in range(0, len(text), SLAB):
        chars = np.frombuffer(text[start : start + SLAB + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        chars = chars.astype(np.uint64)
        if len(chars) > 2:
            found.append(mix(chars[:-2] | chars[1:-1] << np.uint64(21) | chars[2:] << np.uint64(42)))
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int32)


@dataclass
class QualityModel:
    """``weights`` of the buckets; a text's score is their mean over its features, times ``slope`` plus ``offset``."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, buckets: np.ndarray) -> float:
        score = float(self.weights[buckets].mean()) if len(buckets) else 0.0
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -30, 30))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    buckets: list[np.ndarray], shares: list[np.ndarray], good: np.ndarray, prior: float, rounds: int = 120
) -> QualityModel:
    """Train on two of three documents, calibrate on the third; ``prior`` is the share of good ones among all labels.

    Each document is given by its distinct buckets and the share of its features in each.
    """
    held_out = np.arange(len(good)) % 3 == 2
    sizes = np.array([len(b) for b in buckets])
    at, share = np.concatenate(buckets), np.concatenate(shares).astype(np.float64)
    doc = np.repeat(np.arange(len(good)), sizes)
    train = ~held_out[doc]
    t_at, t_share, t_doc = at[train], share[train], doc[train]
    # Both classes count alike in training, whatever their numbers are.
    balance = np.where(good, 0.5 / max(1, (good & ~held_out).sum()), 0.5 / max(1, (~good & ~held_out).sum()))
    balance[held_out] = 0
    weights, moved = np.zeros(BUCKETS), np.full(BUCKETS, 1e-12)
    for _ in range(rounds):
        score = np.bincount(t_doc, weights[t_at] * t_share, len(good))
        error = (_sigmoid(score) - good) * balance
        slope = np.bincount(t_at, error[t_doc] * t_share, BUCKETS) + 1e-9 * weights
        moved += slope**2
        weights -= 2.0 * slope / np.sqrt(moved)
    score = np.bincount(doc, weights[at] * share, len(good))[held_out]
    good = good[held_out]
    weight = np.where(good, prior / max(1, good.sum()), (1 - prior) / max(1, (~good).sum()))
    # Platt's targets keep a perfect split from giving endless slopes.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = _sigmoid(a * score + b)
        curve, gap = weight * p * (1 - p), weight * (p - target)
        hessian = np.array([[(curve * score**2).sum(), (curve * score).sum()], [(curve * score).sum(), curve.sum()]])
        step = np.linalg.solve(hessian + 1e-6 * np.eye(2), [(gap * score).sum(), gap.sum()])
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    return QualityModel(weights.astype(np.float32), float(a), float(b))


def _training_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def step(found: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, quality, text in found:
            at, times = np.unique(features(text or "", word_hashes(text)), return_counts=True)
            yield doc_id, quality, at, (times / max(1, times.sum())).astype(np.float32)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("quality", pa.int32()), ("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]
    )
    return row_mapper(step, schema, 64)(batches)


def train(docs: DataFrame, labels: DataFrame, rows_of_class: int = TRAIN_ROWS) -> QualityModel | None:
    """A model from labelled rows (doc_id, quality 1 or 0), or None unless there are rows of both classes.

    At most ``rows_of_class`` labels of each class are used, so the sample that
    the driver gathers has a fixed bound. Labels without a quality are skipped.
    """
    counts = dict(labels.where("quality in (0, 1)").groupBy("quality").count().collect())
    order = F.xxhash64("doc_id")
    sample = None
    for quality in (0, 1):
        part = labels.where((F.col("quality") == quality) & F.col("doc_id").isNotNull())
        part = part.select("doc_id", F.col("quality").cast("int")).orderBy(order, "doc_id").limit(rows_of_class)
        sample = part if sample is None else sample.unionByName(part)
    # The sample is small by its bound; one document for each label.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.dropDuplicates(["doc_id"])), "doc_id")
    chosen = chosen.select("doc_id", "quality", "text").mapInArrow(
        _training_features, "doc_id long, quality int, buckets array<int>, shares array<float>"
    )
    table = chosen.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    good = table["quality"].to_numpy() == 1
    # Every third row of each class calibrates.
    order = np.argsort(~good, kind="stable")
    good = good[order]
    if len(counts) < 2 or good.sum() < 3 or (~good).sum() < 3:
        return None
    table = table.take(order).combine_chunks()
    buckets = [np.asarray(x.values) for x in table["buckets"]]
    shares = [np.asarray(x.values) for x in table["shares"]]
    return fit(buckets, shares, good, counts[1] / sum(counts.values()))


def rated(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``COUNTS``, base_failed, kept and quality (the probability) for each row of ``docs`` (doc_id long, text string).

    A null text has no words, so it fails. Without a model the counts decide
    alone, and quality is null. Repeated rows are rated alike; other columns
    are ignored.
    """

    def step(found: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in found:
            text = text or ""
            hashes = word_hashes(text)
            counts = text_counts(text, hashes)
            failed = fails_base(counts[0], counts[-1])
            quality = model.probability(features(text, hashes)) if model else None
            yield doc_id, *counts, failed, not failed and (quality is None or quality >= LEAST_PROBABILITY), quality

    schema = pa.schema(
        [("doc_id", pa.int64()), *((name, pa.int64()) for name in COUNTS)]
        + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("quality", pa.float64())]
    )
    ddl = f"doc_id long, {', '.join(f'{name} long' for name in COUNTS)}, base_failed boolean, kept boolean, quality double"
    return docs.select("doc_id", "text").mapInArrow(row_mapper(step, schema), ddl)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rate every document, with a classifier trained on the table of labels."""
    docs = read_table(spark, root, "documents")
    return rated(docs, train(docs, read_table(spark, root, "labels")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the counts and the classifier, with all their columns."""
    model = train(docs, labels)

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            keep = []
            for (text,) in rows([batch.select(["text"])]):
                hashes = word_hashes(text)
                counts = text_counts(text or "", hashes)
                keep.append(
                    not fails_base(counts[0], counts[-1])
                    and (model is None or model.probability(features(text or "", hashes)) >= LEAST_PROBABILITY)
                )
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(step, docs.schema)
