"""Load jobs over small log trees that the tests write."""

import gzip
import uuid

import pytest

from profile_lake.jobs import ingest_batch
from profile_lake.sources.logs import read_log_files, with_line_numbers
from tests.thrift_writer import encode_line, node, tree


@pytest.fixture
def small_blocks(spark):
    """Files are split every few hundred bytes while the test runs."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "300")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _log_tree(root, plain, packed):
    folder = root / "dt=2024-01-02" / "ns=a" / "app=b"
    folder.mkdir(parents=True)
    (folder / "plain.log").write_text("".join(f"{line}\n" for line in plain))
    (folder / "packed.log.gz").write_bytes(gzip.compress("".join(f"{line}\n" for line in packed).encode()))
    return str(root)


def test_line_numbers_of_split_files(spark, tmp_path, small_blocks):
    plain, packed = [f"plain {i} {'x' * (i % 90)}" for i in range(1, 200)], [f"packed {i}" for i in range(1, 50)]
    lines = read_log_files(spark, _log_tree(tmp_path / "logs", plain, packed))
    assert lines.select("block_start").distinct().count() > 10
    got = with_line_numbers(lines).select("value", "line_no").collect()
    assert len(got) == len(plain) + len(packed)
    assert all(int(r.value.split(" ")[1]) == r.line_no for r in got)


def test_quarantine_keeps_line_numbers_and_texts(spark, tmp_path, small_blocks):
    good = encode_line(tree([node({"User": "ann"}), node({"Sql Statement": "select 1"})]))
    # Made up for the test: lines cut short or damaged on purpose.
    plain = [good, "cut", good, "", good, good, "1 q !!!"]
    root = _log_tree(tmp_path / "logs", plain, ["1 q YWJj", good])
    name = uuid.uuid4().hex[:10]
    table, aside = f"load_tests.profiles_{name}", f"load_tests.aside_{name}"
    ingest_batch(spark, root, table, on_error="quarantine", quarantine_table=aside, location=str(tmp_path / "table"))
    assert spark.table(table).count() == 5
    found = {(r.file_path.rsplit("/", 1)[1], r.line_no, r.value, r.reason) for r in spark.table(aside).collect()}
    assert found == {
        ("plain.log", 2, "cut", "short_line"),
        ("plain.log", 4, "", "short_line"),
        ("plain.log", 7, "1 q !!!", "bad_base64"),
        ("packed.log.gz", 1, "1 q YWJj", "bad_zlib"),
    }
