"""Token ids in raw binary files, with an index in each file that finds a document in constant time.

Documents lie in ascending order of their ids, in shards ``part-00000-…``,
``part-00001-…`` and so on. A shard begins with nothing but token ids, two
bytes each, every document closed by the end id, so a trainer can map it into
memory as one long array. Behind them stands the index (:class:`ShardIndex`):
a minimal perfect hash gives each document's key a slot of its own, where a
fingerprint of the key and the document's place are stored.

The files are written by Spark's text writer, which commits only whole shards:
a row is one document's bytes, and the line separator is the end id.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from profile_lake.llm.batches import row_mapper
from profile_lake.llm.byte_bpe import PIECES_REMEMBERED, pieces, vocabulary_path
from profile_lake.llm.storage import new_path, settled
from profile_lake.llm.words import mix
from profile_lake.sources.tables import read_table

#: Closes each document.
END = 2
#: Documents whose new pieces are encoded together.
TOGETHER = 128


class PieceCoder:
    """Ids by a ``tokenizers`` vocabulary, which gets each distinct piece of the texts only once."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # in a text, their strings are ordinary text
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids must fit two bytes")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as two bytes each."""
        if len(self.known) > PIECES_REMEMBERED:
            self.known.clear()
        split = [pieces(text) for text in texts]
        new = list({piece for of_text in split for piece in of_text if piece not in self.known})
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[piece] = np.array(found.ids, "<u2").tobytes()
        return [b"".join(map(self.known.__getitem__, of_text)) for of_text in split]


@lru_cache(maxsize=1)
def piece_coder(path: str) -> PieceCoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process per core
    return PieceCoder(path)


class PerfectHash:
    """Gives each of n keys its own number below n.

    Keys that fall alone on a bit of the first level own it; the others go on
    to the next level. A key's number is how many owned bits come before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        counts = np.bitwise_count(bits)
        self.before = np.cumsum(counts, dtype=np.int64) - counts

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = cls._place(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, "<u8"))

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or any other key's, for a key that isn't one of them."""
        found, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._place(keys[open_], level, int(size))
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            owned = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[owned]] = (self.before[at >> 6] + below)[owned]
            open_, start = open_[~owned], start + int(size)
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype("<u4")


class ShardIndex:
    """Where each document of a shard lies.

    ``bounds`` are the places, counted in ids, at which its documents begin, and
    the end of the last. ``keys`` are the distinct document ids; slot by slot,
    ``prints`` has a key's fingerprint and ``rows`` its first document and how
    many share the key. Documents without an id come first and have no key.
    """

    MAGIC = b"TOKENIDX"

    def __init__(self, bounds: np.ndarray, keys: np.ndarray, hashed: PerfectHash, prints: np.ndarray, rows: np.ndarray) -> None:
        self.bounds, self.keys, self.hashed, self.prints, self.rows = bounds, keys, hashed, prints, rows

    @classmethod
    def of(cls, doc_ids: list[int | None], sizes: list[int]) -> ShardIndex:
        nameless = sum(doc_id is None for doc_id in doc_ids)
        keys, first, times = np.unique(np.array(doc_ids[nameless:], "<i8"), return_index=True, return_counts=True)
        hashed = PerfectHash.of(keys)
        slots = hashed.numbers(keys)
        prints, rows = np.zeros(len(keys), "<u4"), np.zeros((len(keys), 2), "<i8")
        prints[slots], rows[slots] = _fingerprints(keys), np.stack([first + nameless, times], 1)
        return cls(np.concatenate([[0], np.cumsum(sizes)]).astype("<i8"), keys, hashed, prints, rows)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """For each key its first document and how many have it; -1 and 0 if the fingerprint says there is none."""
        if not len(self.keys):
            return np.tile([-1, 0], (len(keys), 1))
        slots = self.hashed.numbers(keys)
        known = (slots >= 0) & (self.prints[slots] == _fingerprints(keys))
        return np.where(known[:, None], self.rows[slots], [-1, 0])

    def to_bytes(self) -> bytes:
        arrays = (self.bounds, self.keys, self.hashed.sizes, self.hashed.bits, self.prints, self.rows)
        body = b"".join(array.tobytes() for array in arrays)
        return body + struct.pack("<4q", len(body), len(self.bounds), len(self.keys), len(self.hashed.sizes)) + self.MAGIC

    @classmethod
    def from_shard(cls, shard: memoryview) -> ShardIndex:
        """The index at the end of a shard, before the last separator."""
        end = len(shard) - 2 - len(cls.MAGIC)
        if bytes(shard[end : end + len(cls.MAGIC)]) != cls.MAGIC:
            raise ValueError("not a whole shard of token ids")
        size, n_bounds, n_keys, n_levels = struct.unpack("<4q", shard[end - 32 : end])
        at = end - 32 - size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            at += count * np.dtype(kind).itemsize
            return np.frombuffer(bytes(shard[at - count * np.dtype(kind).itemsize : at]), kind)

        bounds, keys, sizes = take("<i8", n_bounds), take("<i8", n_keys), take("<i8", n_levels)
        bits = take("<u8", int(sizes.sum()) // 64)
        return cls(bounds, keys, PerfectHash(sizes, bits), take("<u4", n_keys), take("<i8", 2 * n_keys).reshape(-1, 2))


def _shard_rows(path: str):
    def step(found: Iterator[tuple]) -> Iterable[tuple]:
        doc_ids, sizes = [], []
        while part := list(islice(found, TOGETHER)):
            for (doc_id, _), ids in zip(part, piece_coder(path).encode([text or "" for _, text in part]), strict=True):
                doc_ids.append(doc_id)
                sizes.append(len(ids) // 2 + 1)
                yield (ids,)
        if doc_ids:
            yield (ShardIndex.of(doc_ids, sizes).to_bytes(),)

    return row_mapper(step, pa.schema([("ids", pa.binary())]), 256)


def write_token_ids(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Write the ids of ``docs`` (doc_id long, text string) to a new folder.

    ``vocabulary`` is a file of the tokenizers library. A null or empty text is
    an end id alone. Rows that share a doc_id are kept, side by side; rows
    without one come first and are found only by reading a shard through. Other
    columns are ignored. An empty table makes a folder without shards.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = ordered.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ids = ordered.mapInArrow(_shard_rows(vocabulary), "ids binary")
    ids.select(F.col("ids").cast("string")).write.option("lineSep", struct.pack("<H", END).decode()).text(path)


def _read_documents(found: Iterator[tuple]) -> Iterable[tuple]:
    for shard_no, content in found:
        shard = memoryview(content)
        index = ShardIndex.from_shard(shard)
        ids = np.frombuffer(shard[: 2 * int(index.bounds[-1])], "<u2")
        nameless = len(index.bounds) - 1 - int(index.rows[:, 1].sum())
        places = [(None, row, 1) for row in range(nameless)]
        places += [(key, *place) for key, place in zip(index.keys.tolist(), index.find(index.keys).tolist(), strict=True)]
        for doc_id, first, times in places:
            for row in range(first, first + times):
                start, end = index.bounds[row : row + 2].tolist()
                yield shard_no, doc_id, start, end - start, crc32(ids[start:end].astype("<u4").tobytes())


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Every document as the files in ``path`` have it, found through the index.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32, taken over the ids as four bytes each.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("long")
    fields = ("shard", "doc_id", "at", "n_tokens", "ids_crc32")
    read = files.select(number.alias("shard"), "content").mapInArrow(
        row_mapper(_read_documents, pa.schema([(name, pa.int64()) for name in fields])), ", ".join(f"{f} long" for f in fields)
    )
    read = settled(read)
    # One row per shard.
    sizes = read.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return read.join(starts, "shard").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to the shared folder, and read each document back from there."""
    path = new_path(spark, "token-ids")
    write_token_ids(read_table(spark, root, "documents"), vocabulary_path("byte_bpe_50k.json"), path)
    return read_back(spark, path)
