"""Merging the small files of the profile table."""

import os
from collections import Counter

import pytest

from profile_lake.sinks.compaction import compact_table, partition_files
from profile_lake.sinks.tables import append_to_table, create_profile_table


class BreaksOff:
    """A session in which the first statements work and the next one doesn't."""

    def __init__(self, spark, statements):
        self.spark, self.left = spark, statements

    def __getattr__(self, name):
        return getattr(self.spark, name)

    def sql(self, statement):
        self.left -= 1
        if self.left < 0:
            raise InterruptedError
        return self.spark.sql(statement)


@pytest.fixture
def table(spark, small, tmp_path):
    name = f"small_files_{tmp_path.name.replace('-', '_')}"
    create_profile_table(spark, name, f"{tmp_path}/table")
    rows = spark.read.parquet(os.path.join(small, "loaded_profiles.parquet"))
    append_to_table(rows.unionByName(rows).repartition(5), spark, name)
    yield name
    spark.sql(f"DROP TABLE {name}")


def rows(spark, table):
    return Counter(map(tuple, spark.table(table).collect()))


def files(spark, table):
    return {tuple(r)[:2]: (r.rows, r.files) for r in partition_files(spark, table).collect()}


def test_merges_small_files_once(spark, table, tmp_path):
    want, before = rows(spark, table), files(spark, table)
    sizes = Counter()
    for row, times in want.items():
        sizes[row[-2:]] += times
    assert {key: n for key, (n, _) in before.items()} == sizes
    done = {tuple(r) for r in compact_table(spark, table, f"{tmp_path}/table").collect()}
    assert done == {key for key, (_, n) in before.items() if n > 1}
    assert rows(spark, table) == want
    assert files(spark, table) == {key: (n, 1) for key, n in sizes.items()}
    assert compact_table(spark, table, f"{tmp_path}/table").count() == 0

    # A later load is merged with what was merged before.
    append_to_table(spark.table(table).checkpoint().coalesce(1), spark, table)
    assert compact_table(spark, table, f"{tmp_path}/table").count() == len(sizes)
    assert rows(spark, table) == want + want


def test_large_partitions_get_several_files(spark, table, tmp_path):
    want = rows(spark, table)
    large = {tuple(r)[:2]: -(-r.bytes // 9000) for r in partition_files(spark, table).collect() if r.files > 1}
    compact_table(spark, table, f"{tmp_path}/table", file_bytes=9000)
    after = files(spark, table)
    # Few rows can leave a file without any.
    assert max(large.values()) > 1 and all(1 <= after[key][1] <= n for key, n in large.items())
    assert rows(spark, table) == want
    assert compact_table(spark, table, f"{tmp_path}/table", file_bytes=9000).count() == 0


def test_a_run_that_breaks_off_leaves_every_row_once(spark, table, tmp_path):
    want = rows(spark, table)
    with pytest.raises(InterruptedError):
        compact_table(BreaksOff(spark, 2), table, f"{tmp_path}/table")
    assert rows(spark, table) == want
    compact_table(spark, table, f"{tmp_path}/table")
    assert rows(spark, table) == want and all(n == 1 for _, n in files(spark, table).values())


def test_empty_table(spark, tmp_path):
    create_profile_table(spark, "no_files", f"{tmp_path}/table")
    assert compact_table(spark, "no_files", f"{tmp_path}/table").count() == 0
    spark.sql("DROP TABLE no_files")
