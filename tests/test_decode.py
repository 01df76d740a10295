import base64
import zlib

import pytest
from pyspark.sql import functions as F

from profile_lake.functions.payload import lenient_base64
from profile_lake.operators.decode import decode_lines, summary_fields
from tests.thrift_writer import encode_line, node, tree


@pytest.mark.parametrize(
    "token, expected",
    [
        ("YW*Jj", b"abc"),
        ("YWI", b"ab"),
        ("-_-_", b"\xfb\xff\xbf"),
        ("YQ==YQ==", b"a"),
        ("YWJjZ", b"abc"),
        ("", b""),
        ("***", b""),
    ],
)
def test_lenient_base64(spark, token, expected):
    got = spark.range(1).select(lenient_base64(F.lit(token)).alias("b")).first()["b"]
    assert bytes(got) == expected


def _decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")
    return {r.line_no: r for r in decode_lines(df, keys=None).collect()}


def test_decode_error_reasons(spark):
    good = encode_line(tree([node({}), node({"User": " u "}), node({})]))
    one_node = encode_line(tree([node({"User": "u"})]))
    cut_tree = "1 q " + base64.b64encode(zlib.compress(tree([node({}), node({"User": "u"})])[:-6])).decode()
    not_zlib = "1 q " + base64.b64encode(b"not a zlib stream at all").decode()
    cut_zlib = "1 q " + base64.b64encode(zlib.compress(tree([node({}), node({})]))[:-4]).decode()
    rows = _decode(spark, [good, "", "a b", "a\tb\tc", "1 q ***", cut_zlib, not_zlib, cut_tree, one_node,
                           good.replace(" ", "  ", 1), good + " extra"])
    assert rows[0].decode_error is None and rows[0].summary == {"User": " u "}
    assert [rows[i].decode_error for i in range(1, 9)] == [
        "short_line", "short_line", "short_line", "bad_base64", "bad_zlib", "bad_zlib", "bad_tree", "few_nodes"
    ]
    # A double space makes an empty second token and shifts the payload.
    assert rows[9].decode_error == "bad_zlib" or rows[9].decode_error is not None
    assert rows[10].decode_error is None


def test_url_safe_unpadded_payload(spark):
    line = encode_line(tree([node({}), node({"User": "x"}), node({})]))
    ts, qid, payload = line.split(" ")
    url_safe = payload.replace("+", "-").replace("/", "_").rstrip("=")
    rows = _decode(spark, [f"{ts} {qid} {url_safe}"])
    assert rows[0].decode_error is None and rows[0].summary == {"User": "x"}


def test_cleaning(spark):
    # Non-breaking spaces lie outside U+0000 to U+0020, so trimming keeps them.
    info = {"User": "\u00a0x\u00a0", "Sql Statement": "\t a\r\nb \r\n"}
    row = summary_fields(decode_lines(spark.createDataFrame(
        [(encode_line(tree([node({}), node(info), node({})])),)], "value string"))).first()
    assert row.user_id == "\u00a0x\u00a0"
    assert row.sql_statement == "a\r b"
    assert row.session_id is None
