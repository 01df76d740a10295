from collections import Counter
from itertools import permutations

from profile_lake.llm.spelling import letter_runs, near_words, spelling_variants


def near(a, b):
    """Whether one letter was inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words, least_length=7, least_times=2, times_more=10):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= least_length and n >= least_times}
    found, forms = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= times_more * n else None
        forms[word] = form
        found[word] = [form, n, len(others), counts.get(form)]
    for word in found:
        root = word
        while forms[root]:
            root = forms[root]
        found[word].insert(1, root)
    return {word: tuple(row) for word, row in found.items()}


def grouped(words, **options):
    rows = spelling_variants(words, **options).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_equals_comparing_all_pairs(spark):
    # Made-up words: chains of misspellings, ties, anagrams, letters beyond ASCII, long words.
    words = ["receive"] * 400 + ["receeve"] * 40 + ["recewve"] * 4 + ["reveice"] * 30 + ["eceive"] * 50
    words += ["colours"] * 20 + ["colourz"] * 20 + ["colour"] * 300 + ["colourx"] * 2 + ["éclairé"] * 30 + ["éclaire"] * 3
    words += ["a" * 40] * 30 + ["a" * 41] * 3 + ["a" * 43] * 3 + ["once"], ["onceonly"]
    words = [w for part in words for w in (part if isinstance(part, list) else [part])]
    words += ["".join(p) + "xyz" for p in permutations("abcde", 4)] * 2
    frame = spark.createDataFrame([(w, "s") for w in words] + [(None, "s")], "word string, shared string")
    assert grouped(frame) == expected(words)
    assert grouped(frame, least_length=2, least_times=1, times_more=2) == expected(words, 2, 1, 2)


def test_letter_runs(make_docs):
    docs = make_docs([(1, "Ünder THE_sea, déjà-vu 7x\ta", "s"), (2, None, None), (3, "", "s"), (4, "漢字 ×÷", "s")])
    runs = [(r.doc_id, r.word) for r in letter_runs(docs).collect()]
    assert runs == [(1, w) for w in ("Ünder", "the", "sea", "déjà", "vu", "x", "a")] + [(4, "×÷")]


def test_no_words(spark):
    assert grouped(spark.createDataFrame([], "word string")) == {}


def test_signatures_are_not_broadcast(spark, capsys):
    words = spark.createDataFrame([("receive", 40), ("receeve", 4)], "word string, n long")
    near_words(words).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
