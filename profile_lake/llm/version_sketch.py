"""Fingerprints of documents that tell which paragraphs differ: invertible Bloom lookup sketches.

Every paragraph's digest is added to three cells of a small table. Subtracting
the table of another version cancels what both have; digests that are then
alone in a cell are taken out one after the other, which uncovers more of them,
until all differences are known. If the table was too small for that, both
versions are put in a larger one.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from operator import sub, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from profile_lake.llm.batches import row_mapper

#: Cells of the sketch that is kept as a fingerprint, and how much larger the next one is.
FIRST_CELLS = 30
LARGER = 4
#: Longer paragraphs count as several, of so many words each.
PARAGRAPH_WORDS = 8
#: As many words as a paragraph may have, each with the space after it; a longer word, or text that is written without
#: spaces, counts as several.
PARAGRAPHS = {size: re.compile(f"(?:[^ ]{{1,16}}+ ?+| ){{0,{size}}}+") for size in (1, 2, 4, PARAGRAPH_WORDS)}


def paragraph_digests(text: str | None) -> list[int]:
    """A 64-bit digest of each paragraph; the second of two equal ones has another than the first. An empty text has none.

    The first paragraphs of a text are shorter, so that a text of few words has several, too.
    """
    digests: list[int] = []
    seen: dict[str, int] = {}
    for line in text.split("\n") if text else ():
        start = 0
        while True:
            size = min(PARAGRAPH_WORDS, 1 << min(len(digests) // 2, 3))
            paragraph = PARAGRAPHS[size].match(line, start)[0]
            seen[paragraph] = times = seen.get(paragraph, 0) + 1
            data = f"{times} {paragraph}".encode("utf-8", "surrogatepass")
            digests.append(int.from_bytes(blake2b(data, digest_size=8).digest(), "little"))
            start += len(paragraph)
            if start == len(line):
                break
    return digests


class Sketch:
    """A table of cells: how many digests are in each, and their exclusive or."""

    def __init__(self, cells: int, digests: Iterable[int] = ()) -> None:
        self.counts, self.sums, self.checks = counts, sums, checks = [0] * cells, [0] * cells, [0] * cells
        third = cells // 3
        for digest in digests:
            check = (digest * 0x9E3779B97F4A7C15 >> 29) & 0xFFFFFFFF
            for cell in (digest % third, third + (digest >> 20) % third, 2 * third + (digest >> 40) % third):
                counts[cell] += 1
                sums[cell] ^= digest
                checks[cell] ^= check

    def differences(self, other: Sketch) -> tuple[list[int], list[int]] | None:
        """The digests that only this one has and that only ``other`` has; None if there are too many to tell."""
        counts = list(map(sub, self.counts, other.counts))
        sums = list(map(xor, self.sums, other.sums))
        checks = list(map(xor, self.checks, other.checks))
        third = len(counts) // 3
        own: list[int] = []
        others: list[int] = []
        open_cells = [i for i, count in enumerate(counts) if count in (1, -1)]
        while open_cells:
            cell = open_cells.pop()
            count, digest = counts[cell], sums[cell]
            if count not in (1, -1):
                continue
            check = (digest * 0x9E3779B97F4A7C15 >> 29) & 0xFFFFFFFF
            if checks[cell] != check:
                continue
            (own if count == 1 else others).append(digest)
            for i in (digest % third, third + (digest >> 20) % third, 2 * third + (digest >> 40) % third):
                counts[i] -= count
                sums[i] ^= digest
                checks[i] ^= check
                if counts[i] in (1, -1):
                    open_cells.append(i)
        return None if any(counts) or any(sums) else (own, others)

    def to_text(self) -> str:
        """The cells in base64; equal documents have equal ones."""
        parts = (np.array(self.counts, "<i4"), np.array(self.sums, "<u8"), np.array(self.checks, "<u4"))
        return b64encode(b"".join(part.tobytes() for part in parts)).decode()


class Fingerprint:
    """A version of a document: its paragraphs' digests, and its sketches by their size."""

    def __init__(self, text: str | None) -> None:
        self.digests = paragraph_digests(text)
        self.sketches: dict[int, Sketch] = {}

    def sketch(self, cells: int = FIRST_CELLS) -> Sketch:
        if cells not in self.sketches:
            self.sketches[cells] = Sketch(cells, self.digests)
        return self.sketches[cells]

    def differences(self, other: Fingerprint) -> tuple[list[int], list[int]]:
        """The digests of paragraphs that only this version has, and that only ``other`` has."""
        cells = FIRST_CELLS
        while (found := self.sketch(cells).differences(other.sketch(cells))) is None:
            cells *= LARGER
        return found

    def likeness(self, other: Fingerprint) -> float:
        """The share of common paragraphs among all of both, 0 to 1; 1 for two empty texts."""
        differ = sum(map(len, self.differences(other)))
        both = len(self.digests) + len(other.digests)
        return (both - differ) / (both + differ) if both else 1.0


def compared(versions: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Compare a column ``text`` with other columns of texts in the same row, by their fingerprints.

    ``others`` maps a column to a short name. Returns ``versions`` without these
    texts, with ``fingerprint`` and, for each name, ``fingerprint_<name>`` and
    ``near_<name>``, the likeness. Null texts are empty. Other columns stay, but
    for those that have the names of new ones.
    """
    texts = [text, *others]
    new = ["fingerprint"] + [f"{kind}_{name}" for name in others.values() for kind in ("fingerprint", "near")]
    kept = [name for name in versions.columns if name not in texts and name not in new]

    def step(found: Iterator[tuple]) -> Iterable[tuple]:
        known: dict[str | None, Fingerprint] = {}
        for row in found:
            # A text is often compared again in the next row, as when a document follows its neighbour.
            known = {text: known.get(text) or Fingerprint(text) for text in row[len(kept) :]}
            first, *rest = (known[text] for text in row[len(kept) :])
            yield *row[: len(kept)], first.sketch().to_text(), *(
                value for other in rest for value in (other.sketch().to_text(), first.likeness(other))
            )

    versions = versions.select(*kept, *texts)
    schema = versions.select(*kept).schema
    for name in new:
        schema = schema.add(name, "double" if name.startswith("near_") else "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = [batch.schema.field(name) for name in kept]
            types += [pa.field(name, pa.float64() if name.startswith("near_") else pa.string()) for name in new]
            yield from row_mapper(step, pa.schema(types), 512)(iter([batch]))

    return versions.mapInArrow(run, schema)
