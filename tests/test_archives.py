"""Lines of raw archives, whole and damaged; the damage is made up for the test."""

import gzip
import os
import random
import re
import zlib

import pandas as pd
import pytest

from profile_lake.jobs import load_archives
from profile_lake.sources import archives
from profile_lake.sources.archives import archive_lines, archive_text, text_lines
from tests import brute

TEXT = b"".join(b"%d line %d%s" % (i * i, i, end) for i, end in enumerate([b"\n", b"\r\n", b"\r", b"\n\n"] * 500)) + b"last"


def read(data):
    """All text of an archive, and its damage."""
    pieces, found = archive_text(data), []
    while True:
        try:
            found.append(next(pieces))
        except StopIteration as stop:
            return b"".join(found), stop.value


def one_by_one(data):
    """What one gzip member holds up to where it's cut off or invalid, fed byte by byte."""
    inflater, found = zlib.decompressobj(zlib.MAX_WBITS | 16), []
    for i in range(len(data)):
        try:
            found.append(inflater.decompress(data[i : i + 1]))
        except zlib.error:
            break
    return b"".join(found)


@pytest.fixture(params=[1 << 20, 100])
def piece(request, monkeypatch):
    monkeypatch.setattr(archives, "PIECE", request.param)


def test_intact_archives(piece):
    for data in (TEXT, gzip.compress(TEXT), gzip.compress(TEXT[:777]) + gzip.compress(b"") + gzip.compress(TEXT[777:], 0), b"", b"\x1f"):
        text = TEXT if len(data) > 1 else data
        assert read(data) == (text, None)
    named = gzip.compress(TEXT)
    named = named[:3] + b"\x1e" + named[4:10] + b"\x03\0abcname\0comment\0##" + named[10:]
    assert read(named) == (TEXT, None)
    assert read(gzip.compress(TEXT) + b"\0" * 99) == (TEXT, None)


def test_damaged_archives(piece):
    data = gzip.compress(TEXT)
    for end in (3, 10, 11, 500, len(data) // 2, len(data) - 9):
        assert read(data[:end]) == (one_by_one(data[:end]), "cut_off")
        assert read(gzip.compress(b"first") + data[:end]) == (b"first" + one_by_one(data[:end]), "cut_off")
    assert read(data[:-3]) == (TEXT, "cut_off")
    assert read(data[:-6] + b"##" + data[-4:] + data) == (TEXT * 2, "bad_checksum")
    assert read(data[:-1] + b"#") == (TEXT, "bad_checksum")
    assert read(data + b"no member" + data) == (TEXT, "bytes_left")
    assert read(data[:2] + b"\x07" + data[3:]) == (b"", "bad_data")
    choice = random.Random(5)
    for _ in range(60):
        at = choice.randrange(10, len(data) - 8)
        wrong = data[:at] + bytes([data[at] ^ 1 << choice.randrange(8)]) + data[at + 1 :]
        text, damage = read(wrong)
        assert damage
        if damage == "bad_data":
            assert text.startswith(one_by_one(wrong)) and len(text) - len(one_by_one(wrong)) < 300


def test_lines_in_pieces():
    choice = random.Random(7)
    for text in (TEXT, b"", b"\r", b"\n\n", b"a\r\nb\r", b"\r\r\n\r"):
        for _ in range(20):
            cuts = sorted(choice.choices(range(len(text) + 1), k=9))
            pieces = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
            want = re.split(b"\r\n|\r|\n", text)
            assert [*text_lines(pieces)] == (want if want[-1] else want[:-1])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_load(spark, data_dir, tmp_path, folder):
    path = os.path.join(data_dir, folder, "log_archives.parquet")
    want, damaged = {}, {}
    for r in pd.read_parquet(path).itertuples():
        if r.file_path.rsplit("/", 1)[1][0] not in "._":
            text, damage = read(r.content)
            lines = text.decode("utf-8", "replace").replace("\r\n", "\n").replace("\r", "\n").removesuffix("\n").split("\n")
            want |= {(r.file_path, i): fields for i, line in enumerate(lines, 1) if (fields := brute.fields(line))}
            if damage:
                damaged[r.file_path] = (damage, len(lines) if text else 0)
    tables = [f"{kind}_{folder.replace('.', '_')}" for kind in ("archived", "damaged")]
    rows = load_archives(spark, spark.read.parquet(path), *tables, location=f"{tmp_path}/table").collect()
    assert {(r.file_path, r.line_no): {name: r[name] for name in brute.KEYS} for r in rows} == want and len(rows) == len(want)
    stored = spark.table(tables[0]).select("file_name", "session_id", "sql_statement").collect()
    assert sorted(map(str, stored)) == sorted(str(s) for s in spark.createDataFrame(
        [(path, f["session_id"], f["sql_statement"]) for (path, _), f in want.items()],
        "file_name string, session_id string, sql_statement string").collect())
    assert {r.file_path: (r.damage, r.lines_read) for r in spark.table(tables[1]).collect()} == damaged
    for table in tables:
        spark.sql(f"DROP TABLE {table}")


def test_null_and_empty_archives(spark):
    rows = [("a", None), (None, b"x\ny"), ("b", b"")]
    found = archive_lines(spark.createDataFrame(rows, "file_path string, content binary")).collect()
    assert [tuple(r) for r in found] == [(None, 1, "x", None), (None, 2, "y", None)]
