"""Plain-text profile dumps: their summaries, read line by line.

A dump shows one query. Under a line ``Summary:`` stand its entries, ``key:
value``, indented twice as far; lines that are indented further continue the
entry above.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from profile_lake.schema import SUMMARY_KEYS

# Ship this module's code with its functions, so Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_LINE = re.compile(r"([ \t]+)Summary:")
ID_START, ID_END = "Query (id=", ")"
FIELDS = [("file_path", pa.string()), ("query_id", pa.string()), ("summary", pa.map_(pa.string(), pa.string()))]
#: Dumps held before they leave as a batch.
HELD = 256


class DumpReader:
    """What is known of a dump after the lines fed so far."""

    def __init__(self) -> None:
        self.id_text: str | None = None  # the text from the query id on, until its end is found
        self.query_id: str | None = None
        self.indent: str | None = None
        self.in_summary = False
        self.entry: list[str] = []
        self.summary: dict[str, str] = {}

    def feed(self, line: str) -> None:
        if self.query_id is None:
            self._look_for_id(line)
        if self.indent is None:
            found = SUMMARY_LINE.fullmatch(line)
            if found:
                self.indent, self.in_summary = found[1], True
        elif self.in_summary:
            self._read_entry(line)

    def _look_for_id(self, line: str) -> None:
        if self.id_text is not None:
            self.id_text += "\n" + line
        elif ID_START in line:
            self.id_text = line.split(ID_START, 1)[1]
        if self.id_text is not None and ID_END in self.id_text:
            self.query_id = self.id_text.split(ID_END, 1)[0]

    def _read_entry(self, line: str) -> None:
        if not line.startswith(2 * self.indent):
            self.finish()
        elif line.startswith(3 * self.indent):
            if self.entry:
                self.entry.append(line[3 * len(self.indent) :])
        else:
            self._keep_entry()
            self.entry = [line[2 * len(self.indent) :]]

    def _keep_entry(self) -> None:
        key, colon, value = self.entry[0].partition(":") if self.entry else ("", "", "")
        if colon and key in SUMMARY_KEYS:
            self.summary.setdefault(key, "\n".join([value.removeprefix(" "), *self.entry[1:]]))

    def finish(self) -> None:
        """End the summary."""
        self._keep_entry()
        self.entry, self.in_summary = [], False


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def lines() -> Iterator[tuple[str, str]]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    held = []
    for file_path, found in groupby(lines(), key=lambda line: line[0]):
        dump = DumpReader()
        for _, line in found:
            dump.feed(line or "")
        dump.finish()
        if dump.indent is not None:
            held.append((file_path, dump.query_id, list(dump.summary.items())))
        if len(held) == HELD:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def _batch(held: list[tuple]) -> pa.RecordBatch:
    columns = zip(*held, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, (_, kind) in zip(columns, FIELDS, strict=True)], names=[name for name, _ in FIELDS]
    )


def dump_summaries(lines: DataFrame) -> DataFrame:
    """file_path, query_id and summary of each dump among ``lines`` (file_path, line_no, value) that has a summary.

    ``summary`` maps the keys of the eight profile fields. Each file's lines
    are brought together and read in order; of a file only its summary is held.
    """
    in_order = lines.select("file_path", "value", "line_no").repartition("file_path").sortWithinPartitions("file_path", "line_no")
    return in_order.select("file_path", "value").mapInArrow(
        _read, "file_path string, query_id string, summary map<string, string>"
    )
