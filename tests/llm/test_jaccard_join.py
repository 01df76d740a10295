import random

import numpy as np

from profile_lake.llm.jaccard_join import (
    COMMON_CODE,
    meeting_keys,
    similar_groups,
    sketch,
    tree_matches,
    without_near_copies,
)
from profile_lake.llm.words import WORDS


def brute_groups(rows):
    """Component of each row by comparing all pairs of five-word sets."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows:
        words = WORDS.findall((text or "").translate(lower))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    found = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [d for (d, _), g in zip(rows, group) if g == group[i] and d is not None]
        found.append((doc_id, len(sets[i]), min(ids) if ids and sets[i] else doc_id))
    return sorted(found, key=str)


def sample_rows():
    """Made-up texts: chains of near copies, a group larger than a tree's branches, a shared passage, odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    rows, text = [], rng.choices(words, k=120)
    for i in range(90):
        if i % 30 == 0:
            text = rng.choices(words, k=120)
        text = list(text)
        text[rng.randrange(120)] = rng.choice(words)
        rows.append((i, " ".join(text)))
    passage = rng.choices(words, k=60)
    rows += [(100 + i, " ".join(passage + rng.choices(words, k=60))) for i in range(20)]
    rows += [(200, "One two"), (201, "one  TWO"), (202, ""), (203, None), (204, " \n"), (205, "one two three")]
    return [*rows, (None, rows[0][1]), (7, rows[0][1]), (7, rows[0][1]), (206, "x " * 3000), (None, "alone in its group here now")]


def test_groups_equal_brute_force(make_docs):
    rows = sample_rows()
    docs = make_docs([(i, text, None) for i, text in rows])
    for common in (2, 1 << 18):
        got = similar_groups(docs, common=common).select("doc_id", "n_shingles", "component_id")
        assert sorted(map(tuple, got.collect()), key=str) == brute_groups(rows)


def test_whole_sets_match_only_if_similar():
    rng = random.Random(3)
    sets = [{1, 2, 3, 4, 5, 50}, {1, 2, 3, 4, 5, 100}]
    sets += [set(range(12)) - set(rng.sample(range(12), 2)) | set(rng.sample(range(12, 99), 2)) for _ in range(60)]
    known = [np.array(sorted(codes)) for codes in sets]
    for codes, query in zip(sets, known):
        similar = [i for i, other in enumerate(sets) if 100 * len(codes & other) >= 80 * len(codes | other)]
        assert sorted(tree_matches(query, known, 80)) == similar


def test_similar_sets_share_a_key():
    rng = random.Random(4)
    for percent in (30, 50, 80, 95):
        for _ in range(3000):
            # Made-up codes, of which the last ones may be common; one set loses some and gains others.
            size, limit = rng.randrange(1, 60), rng.choice((0, 500, 900, 1000))
            codes = rng.sample(range(1000), 2 * size)
            lost = rng.randrange(size)
            sets = set(codes[:size]), set(codes[lost : size + rng.randrange(1 + size // 4)])
            if 100 * len(sets[0] & sets[1]) >= percent * len(sets[0] | sets[1]):
                one, other = (np.array(sorted(c if c < limit else COMMON_CODE + c for c in codes)) for codes in sets)
                assert np.isin(meeting_keys(one, percent), meeting_keys(other, percent)).any()


def test_sets_that_share_scattered_codes_share_no_key():
    one, other = np.arange(0, 3000, 3), np.sort(np.append(np.arange(0, 3000, 30), np.arange(1, 3000, 3)))
    assert len(np.intersect1d(one, other)) == 100
    assert not np.isin(meeting_keys(one, 80), meeting_keys(other, 80)).any()


def test_common_passages_behind_a_shared_header_are_told_apart(make_docs):
    # Made-up texts: pairs with the same header before different passages, which other texts quote more or less often.
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(6):
        header = rng.choices(words, k=14)
        for quotes in (3, 9):
            passage = rng.choices(words, k=200)
            texts += [header + passage, *(rng.choices(words, k=200) + passage for _ in range(quotes))]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    got = similar_groups(make_docs([(i, text, None) for i, text in rows]).coalesce(1))
    got = got.select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == brute_groups(rows)


def test_sketches_differ_in_no_more_bits_than_codes():
    rng = random.Random(6)
    for size in (10, 40, 900):
        for changed in (0, 1, 7, 300):
            codes = rng.sample(range(1 << 62), size + changed)
            one, other = (np.array(sorted(part), np.int64) for part in (codes[:size], codes[changed:]))
            differ = sum(((a ^ b) & (1 << 64) - 1).bit_count() for a, b in zip(sketch(one), sketch(other)))
            assert 0 < differ <= len(np.setxor1d(one, other)) if changed else differ == 0


def test_copies_that_are_similar_to_one_text_only_take_few_jobs(make_docs, spark):
    # Made-up texts: each copy has changes of its own, so two copies differ by twice as much as copy and original.
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    original = rng.choices(words, k=200)
    rows = [(200, " ".join(original))]
    for i in range(200):
        text = list(original)
        for at in rng.sample(range(10, 190, 5), 4):
            text[at] = f"{i}-{at}"
        rows.append((i, " ".join(text)))
    docs = make_docs([(i, text, None) for i, text in rows])
    spark.sparkContext.setJobGroup("similar-copies", "groups of similar copies")
    got = similar_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("similar-copies"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, got), key=str) == brute_groups(rows)
    assert jobs < 150


def test_one_document_of_each_group_stays(make_docs):
    rows = sample_rows()
    docs = make_docs([(i, text, None) for i, text in rows])
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    names = {group for doc_id, _, group in brute_groups(rows)}
    ids = [row.doc_id for row in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(i for i in names if i is not None)
    assert ids.count(None) == 1


def test_unrelated_texts_with_the_same_id_stay(make_docs):
    texts = ["one two three four five six", "red green blue white black grey", ""]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[2]), (2, texts[0]), (3, texts[1])]
    kept = without_near_copies(make_docs([(i, text, None) for i, text in rows])).collect()
    assert sorted((row.doc_id, row.text) for row in kept) == sorted((1, text) for text in texts)


def test_empty_table(make_docs):
    assert similar_groups(make_docs([])).count() == 0
