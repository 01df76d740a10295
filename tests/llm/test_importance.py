import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from profile_lake.llm.importance import hashed_ngrams, importance_ranks, resampled

BUCKETS = 97


def features(text, width):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + k]) for k in range(1, width + 1) for i in range(len(words) - k + 1)]
    return len(words), [crc32(gram.encode()) % BUCKETS for gram in grams]


def expected(docs, target, width, percent, least_words):
    corpus, wanted = (Counter(b for x in texts for b in features(x, width)[1]) for texts in ([t for _, t in docs], target))
    sizes = corpus.total() + BUCKETS, wanted.total() + BUCKETS
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1]))) for b in range(BUCKETS)]
    rows = {}
    for doc_id, text in docs:
        n_words, found = features(text, width)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        chance = (int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[doc_id] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    able = sorted((i for i in rows if rows[i][0] >= least_words), key=lambda i: (-rows[i][3], i))
    for rank, doc_id in enumerate(able[: len(able) * percent // 100], 1):
        rows[doc_id][4] = rank
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


@pytest.mark.parametrize("width", [1, 3])
def test_equals_plain_counting(spark, make_docs, width):
    texts = ["Red apples and GREEN pears", "the sea, the sea", "", None, "one", "été à la mer\0mer", "9x9 x", "w " * 5000]
    docs = [(i, texts[i % len(texts)]) for i in range(200)]
    target = ["red pears and apples", "green", None]
    frame = make_docs([(i, text, "s") for i, text in docs])
    rows = importance_ranks(
        frame, spark.createDataFrame([(t,) for t in target], "text string"), width, BUCKETS, percent=30, least_words=2
    ).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(docs, target, width, 30, 2)


def test_ngrams_stay_within_their_text():
    place, _, n_words = hashed_ngrams([b"a b", b"", b"c", b"d e f"], 2, BUCKETS)
    assert Counter(place.tolist()) == {0: 3, 2: 1, 3: 5}
    assert n_words.tolist() == [2, 0, 1, 3]


def test_drawn_documents_resemble_the_target(spark, make_docs):
    docs = make_docs([(i, f"{'sea fish boat' if i % 10 == 0 else 'stock bond tax'} {i % 7}", "s") for i in range(1000)])
    target = spark.createDataFrame([("boat fish sea fish " * 100,)], "text string")
    drawn = resampled(docs, target, percent=5, least_words=1)
    assert drawn.columns == docs.columns
    texts = [r.text for r in drawn.collect()]
    assert len(texts) == 50
    assert sum("sea" in text for text in texts) > 40


def test_odd_tables(spark, make_docs):
    target = spark.createDataFrame([], "text string")
    assert importance_ranks(make_docs([]), target).count() == 0
    rows = importance_ranks(make_docs([(None, "a b", "s"), (1, "a b", "s"), (1, "a b", "s")]), target, least_words=1, percent=100)
    assert sorted(r["rank"] for r in rows.collect()) == [1, 2, 3]
