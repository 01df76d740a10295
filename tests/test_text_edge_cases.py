import zlib

import pytest
from pyspark.sql import functions as F
from profile_lake.functions.payload import summary_decoder
from profile_lake.functions.text import fingerprint, table_names
from profile_lake.functions.times import epoch_millis_to_ts
from profile_lake.plans.statements import similar_pairs
from profile_lake.sinks.tables import append_to_table, create_delimited_table
from tests import thrift_writer


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "s string").select(column("s").alias("r")).first().r


@pytest.mark.parametrize(("statement", "shape"), [
    ("SELECT 1.5e3, é1, 12, 1.5", "select 1.5e3, é1, ?, ?"),
    ("SELECT '" + "''" * 100_000 + "'", "select ?"),
])
def test_fingerprints(spark, statement, shape):
    assert one(spark, statement, fingerprint) == shape


@pytest.mark.parametrize(("statement", "names"), [
    ("INSERT INTO TABLE (SELECT 1)", []),
    ("DROP TABLE IF EXISTS", []),
    ("DROP TABLE IF EXISTS db.Straße", ["db.straße"]),
    ("SELECT * FROM a JOIN b.c ON 1", ["a", "b.c"]),
    ('SELECT "' + '""' * 100_000 + '" FROM t', ["t"]),
])
def test_table_names(spark, statement, names):
    assert one(spark, statement, table_names) == names


def test_long_digit_tokens(spark):
    assert one(spark, "0" * 30 + "1000", lambda c: F.unix_millis(epoch_millis_to_ts(c))) == 1000
    assert one(spark, "9" * 30, epoch_millis_to_ts) is None


def test_four_of_five_shingles_are_similar(spark):
    shapes = ["a b c d e f", "a b c d e f g", "x y z", " ".join(f"w{i}" for i in range(3000))]
    shapes.append(shapes[-1] + " end")
    pairs = similar_pairs(spark.createDataFrame([(s,) for s in shapes], "fingerprint string")).collect()
    assert {(r.fp_a, r.fp_b) for r in pairs} == {(shapes[0], shapes[1]), (shapes[3], shapes[4])}


def test_delimited_values_read_back_unchanged(spark, tmp_path):
    values = [None, "", "\\N", "a|b", 'say ""', '"', "x\r\ny", " padded ", "\\", "é"]
    create_delimited_table(spark, "delimited_values", f"{tmp_path}/t")
    rows = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "session_id string, sql_statement string")
    rows = rows.withColumns({"ingestion_date": F.lit(20250203), "ingestion_hour": F.lit(1)})
    append_to_table(rows, spark, "delimited_values")
    got = {int(r.session_id): r.sql_statement for r in spark.table("delimited_values").collect()}
    spark.sql("DROP TABLE delimited_values")
    assert [got[i] for i in range(len(values))] == values


def test_a_profile_of_any_size_is_decoded(spark):
    nodes = [thrift_writer.node({"Plan": "x" * (70 << 20)}), thrift_writer.node({"User": "ann"})]
    payload = bytearray(zlib.compress(thrift_writer.tree(nodes)))
    found = spark.createDataFrame([(payload,)], "p binary").select(summary_decoder(("User",))("p").alias("d")).first().d
    assert found.decode_error is None
    assert found.summary == {"User": "ann"}
