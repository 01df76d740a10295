"""Byte-level BPE as a finite-state transducer: token ids from texts, and texts from token ids.

The vocabulary is a file of base64 byte strings and ranks. A text is cut into
pieces by a split pattern, and in each piece the pair of neighbours with the
least rank is merged until none is left. The transducer gives the same ids
while it reads a piece once, byte by byte:

* After every byte there is exactly one way to write the bytes so far as tokens
  in which no two neighbours would have merged otherwise. The transition for
  that byte gives the last token of this way.
* That token begins where an earlier way ended. A state holds the beginnings
  from which a longer token is still possible, with the token before each.
* Once no token can reach across the present place, the tokens up to there are
  final and are emitted; so output lags by a few tokens' length.

States and their transitions are made when first needed, then looked up.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from profile_lake.llm.batches import kept, row_mapper
from profile_lake.sources.tables import read_table

#: Transitions and pairs of tokens, and pieces, remembered at a time; when full, a table starts anew.
REMEMBERED = 400_000
PIECES_REMEMBERED = 900_000


#: Words, numbers and signs, each with a space before it, contractions, and white space.
PIECES = regex.compile(
    r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same for texts of ASCII characters, which ``re`` splits faster.
ASCII_PIECES = re.compile(
    r" ?[A-Za-z]++|'(?:[stmd]|re|ve|ll)| ?[0-9]++| ?[^\t-\r A-Za-z0-9]++|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)


def pieces(text: str) -> list[str]:
    """The pieces of a text that are encoded apart."""
    return (ASCII_PIECES if text.isascii() else PIECES).findall(text)


class Transducer:
    """Token ids of single pieces, by the ranks of byte strings."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.length = {rank: len(token) for token, rank in ranks.items()}
        # A prefix tree of all tokens: a node's number and the next byte lead to a node.
        self.child: dict[int, int] = {}
        self.token_at: list[int | None] = [None]
        self.longer = [True]  # whether a longer token goes on from the node
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                after = self.child.get(node << 8 | byte)
                if after is None:
                    after = self.child[node << 8 | byte] = len(self.token_at)
                    self.token_at.append(None)
                    self.longer.append(False)
                    self.longer[node] = True
                node = after
            self.token_at[node] = rank
        self.halves: dict[int, tuple[int, int] | None] = {}
        self._forget()

    def _forget(self) -> None:
        self.neighbours: dict[tuple[int | None, int], bool] = {}
        # A state: the node reached from each beginning that matters, and the token before it.
        self.states: list[tuple] = [((0, None),)]
        self.numbers: dict[tuple, int] = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int, bool]] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into ``token`` at last; None for single bytes and what merging never makes."""
        if token not in self.halves:
            data = self.tokens[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 2:
                found = [self.ranks.get(a + b, sys.maxsize) for a, b in zip(parts, parts[1:], strict=False)]
                least = min(found)
                if least == sys.maxsize:
                    break
                at = found.index(least)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _fit(self, before: int | None, token: int) -> bool:
        """Whether merging leaves ``token`` after ``before`` (None: at the start) as they are.

        The merges that made the two are undone, the latest first. A merge
        across the border that was possible before then would have come first.
        """
        fit = self.neighbours.get((before, token))
        if fit is None:
            made = self.length[token] == 1 or self._halves(token) is not None
            fit = self.neighbours[before, token] = made and (before is None or self._border_holds(before, token))
        return fit

    def _border_holds(self, left: int, right: int) -> bool:
        sooner = sys.maxsize  # a merge of lesser rank would have come first
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], sys.maxsize) < sooner:
                return False
            of_left, of_right = self._halves(left), self._halves(right)
            if of_left and (left > right or not of_right):
                sooner, left = left, of_left[1]
            elif of_right:
                sooner, right = right + 1, of_right[0]  # of equal merges, the leftmost comes first
            else:
                return True

    def _move(self, state: int, byte: int) -> tuple[int, int, bool]:
        """The state after one more byte, the token that ends there, and whether no other can reach across."""
        going, ended = [], None
        for node, before in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            if self.longer[node]:
                going.append((node, before))
            if ended is None and (token := self.token_at[node]) is not None and self._fit(before, token):
                ended = token
        key = (*going, (0, ended))
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
        move = self.moves[state << 8 | byte] = number, ended, not going
        return move

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece; a piece that is a token itself is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.moves) > REMEMBERED or len(self.neighbours) > REMEMBERED:
            self._forget()
        ids: list[int] = []
        ends: list[int] = []  # the last token at each place since the last final one
        state, moves = 0, self.moves
        for byte in piece:
            state, token, final = moves.get(state << 8 | byte) or self._move(state, byte)
            ends.append(token)
            if final:
                ids += self._way(ends)
                ends.clear()
        return ids + self._way(ends)

    def _way(self, ends: list[int]) -> list[int]:
        """The tokens that lead to the last place: each begins where the one before it ended."""
        way, at = [], len(ends)
        while at:
            way.append(ends[at - 1])
            at -= self.length[way[-1]]
        return way[::-1]


class Utf8Stream:
    """Text from bytes that arrive in parts: a character that is cut waits for its other bytes.

    The state is what the next byte must be: how many more bytes the character
    takes, and between which bounds the next one lies. Bytes that can't be part
    of a character become U+FFFD.
    """

    #: Lead bytes from, to; bytes that follow; bounds of the first of them.
    LEADS = (
        (0xC2, 0xDF, 1, 0x80, 0xBF), (0xE0, 0xE0, 2, 0xA0, 0xBF), (0xE1, 0xEC, 2, 0x80, 0xBF),
        (0xED, 0xED, 2, 0x80, 0x9F), (0xEE, 0xEF, 2, 0x80, 0xBF), (0xF0, 0xF0, 3, 0x90, 0xBF),
        (0xF1, 0xF3, 3, 0x80, 0xBF), (0xF4, 0xF4, 3, 0x80, 0x8F),
    )

    def __init__(self) -> None:
        self.waiting = b""

    def unfinished(self, data: bytes) -> int:
        """How many of the last bytes begin a character that more bytes may finish."""
        for size in range(1, min(3, len(data)) + 1):
            lead, rest = data[-size], data[len(data) - size + 1 :]
            for low, high, follow, least, most in self.LEADS:
                if low <= lead <= high:
                    fits = all((least if i == 0 else 0x80) <= b <= (most if i == 0 else 0xBF) for i, b in enumerate(rest))
                    return size if fits and len(rest) < follow else 0
            if not 0x80 <= lead <= 0xBF:
                return 0
        return 0

    def feed(self, data: bytes, last: bool = False) -> str:
        data = self.waiting + data
        keep = 0 if last else self.unfinished(data)
        self.waiting = data[len(data) - keep :]
        return data[: len(data) - keep].decode("utf-8", "replace")


class ByteBpe:
    """Encodes texts and decodes ids by one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.transducer = Transducer(ranks)
        self.tokens = self.transducer.tokens
        self.known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        if len(self.known) > PIECES_REMEMBERED:
            self.known.clear()
        ids = self.transducer.encode(piece.encode("utf-8", "replace"))
        self.known[piece] = packed = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; null is an empty text."""
        known = self.known.get
        return np.frombuffer(b"".join([known(p) or self._piece(p) for p in pieces(text or "")]), "<u4")

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray, step: int = 4096) -> Iterator[str]:
        """The text of ``ids``, in parts of ``step`` tokens."""
        stream = Utf8Stream()
        for start in range(0, len(ids), step):
            yield stream.feed(self.decode_bytes(ids[start : start + step]))
        yield stream.feed(b"", last=True)


def byte_bpe(path: str) -> ByteBpe:
    """The coder of a vocabulary file, which knows the pieces of earlier tasks of this Python worker."""
    return kept(ByteBpe, path)


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` (doc_id long, text string) as doc_id and ``ids``, an array of ints; a null or empty text has none."""

    def step(found: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in found:
            yield doc_id, byte_bpe(path).encode(text)

    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
    return docs.select("doc_id", "text").mapInArrow(row_mapper(step, schema, 256), "doc_id long, ids array<int>")


def decoded(ids: DataFrame, path: str) -> DataFrame:
    """The texts of ``ids`` as :func:`encoded` returns them: doc_id and text. No ids, or null, are an empty text."""

    def step(found: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, tokens in found:
            yield doc_id, "".join(byte_bpe(path).decode(np.array(tokens or [], "<u4")))

    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    return ids.select("doc_id", "ids").mapInArrow(row_mapper(step, schema, 256), "doc_id long, text string")


def _round_trips(path: str):
    def step(found: Iterator[tuple]) -> Iterable[tuple]:
        coder = byte_bpe(path)
        for doc_id, text in found:
            ids = coder.encode(text)
            back = sha256()
            for part in coder.decode(ids):
                back.update(part.encode("utf-8"))
            yield doc_id, len(ids), sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(), back.hexdigest()

    return step


def round_trips(docs: DataFrame, path: str) -> DataFrame:
    """Proof of lossless coding: per row its number of tokens and SHA-256 of its ids and of the decoded text.

    ``docs`` needs doc_id and text; other columns are ignored. ids_sha256 is
    taken over the decimal ids with commas between them. A null text is empty;
    an empty table gives an empty result, a repeated row is coded again.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    )
    ddl = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(row_mapper(_round_trips(path), schema), ddl)


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the vocabulary for many languages."""
    return round_trips(read_table(spark, root, "documents"), vocabulary_path("byte_bpe_multi_50k.tiktoken"))
