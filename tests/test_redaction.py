"""Redacted log lines, compared with the same change to plainly decoded trees."""

import os
import re
import zlib
from collections import Counter

import pytest

from profile_lake.operators.redaction import redacted_lines, without_values, write_redacted_logs
from profile_lake.sources.logs import read_log_files
from tests import brute, thrift_writer
from tests.reading import shape, visible_lines

SCHEMA = "file_path string, line_no long, value string"


def tree(value):
    return brute.Reader(zlib.decompress(brute.payload(value))).struct()


def redacted(name, text):
    if name in ("Sql Statement", "Query Status", "Plan"):
        text = re.sub(r"'(?:[^']|'')*'(?!')|'.*", "?", text, flags=re.DOTALL)
    if name in ("Sql Statement", "Query Status"):
        text = re.sub(r"(?<![^\W_])(?<![0-9_])[0-9]++(?:\.[0-9]++)?+(?![\w])", "?", text)
    return text


def expected(value):
    found = tree(value)
    for node in found[1][1]:
        kind, info = node.get(6, (None, {}))
        info.update({name: redacted(name.decode(), text.decode()).encode() for name, text in info.items()})
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_logs(spark, data_dir, tmp_path, folder):
    lines = visible_lines(os.path.join(data_dir, folder))
    old = Counter((r.file_path, r.line_no, r.value) for r in lines.itertuples() if brute.summary(r.value)[0] is not None)
    table = spark.createDataFrame(list(lines[["file_path", "line_no", "value"]].itertuples(index=False, name=None)), SCHEMA)
    new = write_redacted_logs(spark, table, f"{tmp_path}/logs").collect()
    assert Counter((r.file_path, r.line_no) for r in new) == Counter((path, n) for path, n, _ in old.elements())
    by_place = {(path, n): value for path, n, value in old}
    for r in new:
        value = by_place[r.file_path, r.line_no]
        assert r.value.split(" ")[:2] == value.split(" ")[:2] and len(r.value.split(" ")) == 3
        assert tree(r.value) == expected(value)
        before, after = brute.fields(value)["sql_statement"], brute.fields(r.value)["sql_statement"]
        assert before is None or before.count("'") % 2 or shape(before) == shape(after)

    files = {}
    for r in read_log_files(spark, f"{tmp_path}/logs").collect():
        files.setdefault(r.file_path, []).append(r.value)
    assert Counter(value for values in files.values() for value in values) == Counter(r.value for r in new)
    places = {r.value: (r.file_path, r.line_no) for r in new}
    if len(places) == len(new):  # lines are told apart by their values
        assert all([*map(places.get, values)] == sorted(map(places.get, values)) for values in files.values())


@pytest.mark.parametrize(("text", "want"), [
    ("a = 'O''Neil' and b in (1, 2.5) or t1.c2 = '7", "a = ? and b in (?, ?) or t1.c2 = ?"),
    ("at 10.0.0.1:21 é1 1e5 _3 '' ''''", "at ?.?:? é1 1e5 _3 ? ?"),
    ("'a''", "?"), ("", ""), ("\udcff9 '\udcff'", "\udcff? ?"),
])
def test_texts(text, want):
    def bytes_of(text):
        return text.encode("utf-8", "surrogateescape")

    assert without_values("Sql Statement", bytes_of(text)) == bytes_of(want)
    assert without_values("Sql Statement", bytes_of(want)) == bytes_of(want)
    assert without_values("User", bytes_of(text)) == bytes_of(text)


def test_long_values_and_lines_without_a_tree(spark):
    info = {"Sql Statement": "SELECT '" + "x" * 300 + "', " + "1, " * 9000, "Plan": "rows=5 's'", "User": "u 1"}
    value = thrift_writer.encode_line(thrift_writer.tree([thrift_writer.node({}), thrift_writer.node(info)]))
    rows = [("f", 1, value), ("f", 2, "1 q"), ("f", 3, "1 q !!"), ("f", 4, None), (None, None, value)]
    found = redacted_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.line_no for r in found] == [1, None]
    assert brute.summary(found[0].value)[0] == {"Sql Statement": "SELECT ?, " + "?, " * 9000, "Plan": "rows=5 ?", "User": "u 1"}
    again = redacted_lines(spark.createDataFrame(found[:1], SCHEMA)).first()
    assert tree(again.value) == tree(found[0].value)
