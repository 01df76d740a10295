"""Log lines of raw archive files, whole or damaged.

An archive is taken by its bytes, not by its name: gzip data, perhaps several
members in a row, or plain text. What a damaged file still holds is read.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Generator, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GZIP = b"\x1f\x8b"
DEFLATE = 8
# Flags of a gzip header: which optional parts follow its ten bytes.
HEADER_SUM, EXTRA, NAME, COMMENT, UNKNOWN = 2, 4, 8, 16, 0xE0

#: Bytes that are inflated at a time, and that lines returned together have at most, but for a single longer one.
PIECE = 1 << 20

# What can be wrong with a file; the first that is found is reported.
CUT_OFF = "cut_off"
BAD_DATA = "bad_data"
BAD_CHECKSUM = "bad_checksum"
BYTES_LEFT = "bytes_left"

LINES_SCHEMA = "file_path string, line_no bigint, value string, damage string"
ARROW_LINES = pa.schema(
    {"file_path": pa.string(), "line_no": pa.int64(), "value": pa.string(), "damage": pa.string()}
)


def _member_data(data: bytes, at: int) -> int | None:
    """Where the compressed data of the gzip member at ``at`` begins; None if its header is cut off."""
    flags = data[at + 3] if at + 10 <= len(data) else 0
    start = at + 10
    if flags & EXTRA:
        start += 2 + int.from_bytes(data[start : start + 2], "little")
    for part in (NAME, COMMENT):
        if flags & part:
            start = data.find(b"\0", start) + 1 or len(data) + 1
    start += 2 if flags & HEADER_SUM else 0
    return start if start <= len(data) else None


def _inflated(data: bytes, at: int) -> Generator[bytes, None, tuple[int | None, str | bytes]]:
    """The text of the deflate stream at ``at``, in pieces, up to where it's invalid or cut off.

    Returns where the stream ends and the checksum and length that should follow, or None and the damage.
    """
    inflater, rest, size, checksum, length = zlib.decompressobj(-zlib.MAX_WBITS), b"", PIECE, 0, 0
    while not inflater.eof:
        if not rest:
            rest, at = data[at : at + PIECE], at + PIECE
        before = inflater.copy()
        try:
            text = inflater.decompress(rest, size)
        except zlib.error:
            # Text before the invalid place is lost with the call, so approach it in smaller steps.
            if size == 1:
                return None, BAD_DATA
            inflater, size = before, max(1, size // 16)
            continue
        rest = inflater.unconsumed_tail
        checksum, length = zlib.crc32(text, checksum), length + len(text)
        if text:
            yield text
        elif not rest and at >= len(data) and not inflater.eof:
            return None, CUT_OFF
    # What was read of ``data`` but isn't part of the stream comes after it.
    trailer = checksum.to_bytes(4, "little") + (length % 2**32).to_bytes(4, "little")
    return min(at, len(data)) - len(inflater.unused_data), trailer


def archive_text(data: bytes) -> Generator[bytes, None, str | None]:
    """The text of an archive file, in pieces; returns the damage, None for an intact file.

    All members' texts follow one another. Whatever comes after the last one is
    left; a wrong checksum or length at a member's end loses nothing.
    """
    if not data.startswith(GZIP):
        yield data
        return None
    damage, at = None, 0
    while data.startswith(GZIP, at):
        start = _member_data(data, at)
        if start is None:
            return damage or CUT_OFF
        if data[at + 2] != DEFLATE or data[at + 3] & UNKNOWN:
            return damage or BAD_DATA
        end, trailer = yield from _inflated(data, start)
        if end is None:
            return damage or trailer
        at = end + 8
        if at > len(data):
            return damage or CUT_OFF
        if data[end:at] != trailer:
            damage = damage or BAD_CHECKSUM
    return damage or (BYTES_LEFT if data[at:].strip(b"\0") else None)


def text_lines(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Lines of a text in pieces, ended by LF, CR or CRLF; a last line needs no end."""
    open_line: list[bytes] = []
    for piece in pieces:
        if b"\n" not in piece and b"\r" not in piece and not (open_line and open_line[-1].endswith(b"\r")):
            open_line.append(piece)
            continue
        lines = b"".join([*open_line, piece]).splitlines(keepends=True)
        # A CR at the end may be half of a CRLF.
        open_line = [] if lines[-1].endswith(b"\n") else [lines.pop()]
        yield from (line.rstrip(b"\r\n") for line in lines)
    if any(open_line):
        yield b"".join(open_line).rstrip(b"\r\n")


def _file_rows(path: str | None, data: bytes | None) -> Iterator[tuple]:
    damage = None

    def pieces() -> Iterator[bytes]:
        nonlocal damage
        damage = yield from archive_text(data or b"")

    count = 0
    for count, line in enumerate(text_lines(pieces()), 1):
        yield path, count, line.decode("utf-8", "replace"), None
    if damage:
        yield path, count, None, damage


def archive_lines(archives: DataFrame) -> DataFrame:
    """All lines of archive files (``file_path``, ``content``), and a last row for each damaged one.

    A line has its 1-based ``line_no`` and its ``value``. A damaged file's last
    row has no value, but the ``damage`` and the number of lines that were read.
    A null content is an empty file. Files are inflated piece by piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for path, content in zip(*batch.columns, strict=True):
                for row in _file_rows(path.as_py(), content.as_py()):
                    rows.append(row)
                    size += len(row[2] or "") + 100
                    if size > PIECE:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)

    return archives.select("file_path", "content").mapInArrow(run, LINES_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, ARROW_LINES)], ARROW_LINES)
