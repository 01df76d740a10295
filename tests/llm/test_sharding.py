from collections import defaultdict

from profile_lake.llm.sharding import sharded


def test_shards_fit_and_split_only_where_needed(make_docs):
    rows = [(i, "x" * (i % 90), None) for i in range(3000)] + [(1, "same row " * 3, None)] * 500
    rows += [(None, "no id", None), (2, None, None), (3, "long " * 500, None)]
    found = sharded(make_docs(rows), limit=1000).collect()
    assert len(found) == len(rows)
    sizes, counts = defaultdict(int), defaultdict(int)
    for row in found:
        sizes[row.shard] += row.bytes
        counts[row.shard] += 1
        assert row.depth == len(row.shard)
    for row in found:
        assert row.shard_bytes == sizes[row.shard]
        assert row.shard_bytes <= 1000 or counts[row.shard] == 1
    # Shards are the leaves of a binary tree, and no two siblings would fit together.
    for shard in sizes:
        assert not any(shard[:n] in sizes for n in range(len(shard)))
        if shard:
            whole = sum(size for other, size in sizes.items() if other.startswith(shard[:-1]))
            assert whole > 1000


def test_few_rows_and_none(make_docs):
    docs = make_docs([(1, "a", None)])
    assert [(row.shard, row.depth) for row in sharded(docs).collect()] == [("", 0)]
    assert sharded(docs.limit(0)).count() == 0
