"""Text dumps and node counters, compared with plain readers of the same lines."""

import os
import re
import zlib

import pandas as pd
import pytest
from profile_lake.operators.dumps import dump_summaries
from profile_lake.plans import texts
from tests import brute
from tests.thrift_writer import node, tree


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def plain_dump(found):
    """query_id and entries of a dump, by regular expressions over its whole text."""
    text = "".join(line + "\n" for line in found)
    query = re.search(r"Query \(id=([^)]*)\)", text)
    summary = re.search(r"(?m)^([ \t]+)Summary:\n((?:\1\1.*\n)*)", text)
    if not summary:
        return None
    w = summary[1]
    entries = {}
    for entry in re.findall(rf"(?m)^{w}{w}(?!{w})(.*\n(?:{w}{w}{w}.*\n)*)", summary[2]):
        first, *more = entry[:-1].split("\n")
        key, colon, value = first.partition(":")
        if colon:
            entries.setdefault(key, "\n".join([value.removeprefix(" "), *(line[3 * len(w) :] for line in more)]))
    return query and query[1], entries


def test_profiles_from_text_dumps(spark, root):
    want = {}
    table = pd.read_parquet(os.path.join(root, "profile_texts.parquet")).sort_values(["file_path", "line_no"])
    for path, group in table.groupby("file_path"):
        if dump := plain_dump(group.value):
            fields = {column: dump[1].get(key) for column, key in brute.KEYS.items()}
            fields["user_id"] = fields["user_id"] and fields["user_id"].strip(brute.WS)
            fields["sql_statement"] = fields["sql_statement"] and fields["sql_statement"].replace("\n", " ").strip(brute.WS)
            want[path] = {"file_path": path, "query_id": dump[0], **fields}
    rows = texts.profiles_from_text_dumps(spark, root).collect()
    assert len(rows) == len(want)
    assert {r.file_path: r.asDict() for r in rows} == want


# Dumps made up for the test.
DUMPS = {
    "twice": ["Query (id=a:1):", "  Summary:", "    User: x", "    User: y", "  Summary:", "    Session ID: late"],
    "cut": ["Query (id=a", "b):", "\tSummary:", "\t\t\tlost", "\t\tno colon", "\t\t\tUser: lost", "\t\tUser:  two spaces", "", "\t\tQuery Type: no"],
    "longer": [" Summary:", "  Sql Statement: SELECT", "   1", "      , 2", "  End Time:", " x"],
    "none": ["Summary:", "    User: x", "  Summary: ", "Query (id=b)"],
    "empty": [" Summary:"],
}


def test_dumps_of_odd_form(spark):
    rows = [(name, i, line) for name, found in DUMPS.items() for i, line in enumerate(found)]
    found = dump_summaries(spark.createDataFrame(rows[::-1], "file_path string, line_no long, value string")).collect()
    assert {r.file_path: (r.query_id, r.summary) for r in found} == {
        "twice": ("a:1", {"User": "x"}),
        "cut": ("a\nb", {"User": " two spaces"}),
        "longer": (None, {"Sql Statement": "SELECT\n1\n   , 2", "End Time": ""}),
        "empty": (None, {}),
    }


def unzigzag(z):
    return (z >> 1) ^ -(z & 1)


def plain_counters(value):
    if brute.summary(value)[0] is None:
        return []
    nodes = brute.Reader(zlib.decompress(brute.payload(value))).struct()[1][1]
    parents, left = {}, iter(range(len(nodes)))

    def descend(parent):
        at = next(left, None)
        if at is not None:
            parents[at] = parent
            for _ in range(unzigzag(nodes[at].get(2, (5, 0))[1])):
                descend(at)

    while len(parents) < len(nodes):
        descend(None)
    return [
        (i, parents[i], node[1][1].decode(), counter[1][1].decode(), unzigzag(counter[2][1]), unzigzag(counter[3][1]))
        for i, node in enumerate(nodes) for counter in node.get(3, (9, []))[1]
    ]
