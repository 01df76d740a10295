from collections import defaultdict

from profile_lake.llm.mixing import mixed, mixed_documents


def brute_targets(sizes, weights):
    """Share the total by weight; cap at three times each size; share what is over again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        whole = sum(weight[s] for s in names if s not in capped)
        targets = {s: 3 * sizes[s] if s in capped else left * weight[s] / whole for s in names}
        over = {s for s in names if targets[s] > 3 * sizes[s]}
        if not over:
            return targets
        capped |= over


def test_sources_get_their_shares(make_docs):
    rows = [(i, "word " * (1 + i % 7), source) for source, n in (("a", 600), ("b", 20), ("é", 300), (None, 40)) for i in range(n)]
    rows += [(5, None, "a"), (5, "", "b"), (None, "x y", "a"), (5, "word " * 6, "a")]
    mix = mixed(make_docs(rows)).collect()
    assert len(mix) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for row in mix:
        sizes[row.source] += row["size"]
        taken[row.source] += row["size"] * row.passes
        targets[row.source] = row.target
        assert 0 <= row.passes <= 3
    wanted = brute_targets(sizes, (1, 2, 3))
    for source, size in sizes.items():
        assert abs(targets[source] - wanted[source]) < 1e-6 * wanted[source]
        assert abs(taken[source] - wanted[source]) <= 7
    assert sum(taken.values()) <= sum(sizes.values())
    again = mixed(make_docs(rows[::-1])).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))


def test_documents_are_repeated(make_docs):
    docs = make_docs([(i, "one two", "ab"[i % 4 == 0]) for i in range(400)])
    rows = mixed_documents(docs)
    assert rows.columns == docs.columns
    assert abs(rows.where("source = 'b'").count() - 800 / 6) < 2 or abs(rows.where("source = 'b'").count() - 800 / 3) < 2
    assert mixed_documents(docs.limit(0)).count() == 0
