"""Tables that micro-batches keep current, also when a batch runs twice."""

import datetime as dt

from pyspark.sql import functions as F

from profile_lake.streaming.sinks import first_rows_writer, keyed_table_writer, read_keyed

SCHEMA = "user_id string, lines long"


def test_keyed_table_has_one_row_per_key(spark, tmp_path):
    path = f"{tmp_path}/keyed"
    write = keyed_table_writer(path, ["user_id"], F.pmod(F.xxhash64("user_id"), F.lit(3)))
    assert read_keyed(spark, path, SCHEMA).count() == 0
    batches = [[("a", 1), ("b", 1), (None, 2)], [], [("a", 5), ("c", 1)], [(None, 7), ("d", 2)]]
    want = {}
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, SCHEMA)
        write(batch, number)
        write(batch, number)  # a batch that is run again after a failure
        want |= dict(rows)
        assert sorted(map(tuple, read_keyed(spark, path, SCHEMA).collect()), key=repr) == sorted(want.items(), key=repr)
    assert spark.read.parquet(path).count() == len(want)


def test_first_rows_are_kept_and_old_ones_forgotten(spark, tmp_path):
    path = f"{tmp_path}/first"
    write = first_rows_writer(path, "id", ["at", "line"], "at", 13, lambda batch: batch)

    def batch(*rows):
        return spark.createDataFrame([(i, dt.datetime(2025, 1, day), line) for i, day, line in rows], "id string, at timestamp, line long")

    for number, rows in enumerate([[("a", 2, 9), ("a", 2, 3), ("b", 3, 1)], [("a", 4, 1), ("c", 4, 1)], [], [("a", 30, 1), ("c", 30, 5)]]):
        write(batch(*rows), number)
        write(batch(*rows), number)
    found = sorted((r.id, r["at"].day, r.line) for r in spark.read.parquet(path).collect())
    assert found == [("a", 2, 3), ("a", 30, 1), ("b", 3, 1), ("c", 4, 1), ("c", 30, 5)]
