"""Words of a text, and 64-bit hashes of its words and word n-grams, computed for a whole text at once.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import re

import numpy as np

#: The same words as a pattern, for Python and for Spark.
WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)

#: Bytes hashed at a time, cut where a word ends.
SLAB = 1 << 20

_INSIDE = np.ones(256, bool)
_INSIDE[[0x20, *range(0x09, 0x0E)]] = False
#: What each byte counts in a hash, as it is and with A-Z as a-z.
_AS_IS = np.arange(1, 257, dtype=np.uint64)
_LOWER = _AS_IS.copy()
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)

_FACTOR = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _factor_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``size`` of an odd factor and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= size:
        n = max(1 << 16, 1 << size.bit_length())
        steps = [np.full(n, f, np.uint64) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64))]
        for step in steps:
            step[0] = 1
        _powers = (np.cumprod(steps[0]), np.cumprod(steps[1]))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash's differences over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, in order; ``lower`` takes A-Z as a-z first. Null has no words."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) <= SLAB:
        return _hash_slab(data, lower)
    parts, start = [], 0
    while start < len(data):
        end = start + SLAB
        while end < len(data) and _INSIDE[data[end]]:
            end += 1
        parts.append(_hash_slab(data[start:end], lower))
        start = end
    return np.concatenate(parts)


def _hash_slab(data: np.ndarray, lower: bool) -> np.ndarray:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _INSIDE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _factor_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    values = (_LOWER if lower else _AS_IS)[data]
    values *= powers[: len(data)]
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words; of the whole sequence where it is shorter; none without words."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    found = np.full(count, width, np.uint64)
    for i in range(width):
        found += hashes[i : i + count] * np.uint64(pow(_FACTOR, i + 1, 1 << 64))
    return mix(found)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes
