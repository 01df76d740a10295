import random
from collections import Counter

from profile_lake.llm.quality import COUNTS, good_documents, rated, text_counts, train
from profile_lake.llm.words import WORDS, word_hashes


def brute_counts(text):
    words = WORDS.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    times, inside, seen, again = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            inside |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if WORDS.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(inside)


def test_counts_equal_brute_force():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab \n\t\x1c\x85é#|", k=rng.randrange(50))) for _ in range(2000)]
    for text in [*texts, "", "a b c a b c", "word " * 300_000]:
        assert text_counts(text, word_hashes(text)) == brute_counts(text)


def labelled(make_docs, spark, seed=3):
    """Made-up documents: prose of known words is good, shouted signs are poor."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    rows = []
    for i in range(1200):
        text = rng.choices(words, k=80)
        rows.append((i, " ".join(text if i % 3 else [w.upper() + "!!" for w in text]), "s"))
    labels = [(i, int(i % 3 > 0)) for i in range(0, 1200, 2)] + [(1, None), (None, 1), (9999, 0)]
    return make_docs(rows), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_documents_are_told_apart(make_docs, spark):
    docs, labels = labelled(make_docs, spark)
    for row in rated(docs, train(docs, labels)).where("doc_id % 2 = 1").collect():
        assert row.kept == (row.doc_id % 3 > 0) and not row.base_failed
    assert good_documents(docs, labels).columns == docs.columns
    assert {row.doc_id % 3 for row in good_documents(docs, labels).collect()} == {1, 2}


def test_few_labels_tell_documents_apart(make_docs, spark):
    docs, labels = labelled(make_docs, spark)
    few = labels.where("doc_id < 60")
    assert few.where("quality = 0").count() == 10
    for row in rated(docs, train(docs, few)).where("doc_id >= 60").collect():
        assert row.kept == (row.doc_id % 3 > 0)
    assert {row.doc_id % 3 for row in good_documents(docs, few).collect()} == {1, 2}


def test_odd_rows_and_missing_labels(make_docs, spark):
    docs = make_docs([(1, None, None), (1, "", None), (None, "a b " * 40, None), (2, " ".join(map(str, range(50))), None)])
    model = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert model is None
    rows = rated(docs, model).collect()
    assert [row.kept for row in rows] == [False, False, False, True]
    assert rows[0].asDict().keys() >= set(COUNTS)
    assert rated(docs.limit(0), model).count() == 0
