"""SentencePiece encoding and decoding with a model of merge type (BPE).

Such a model merges the two neighbouring pieces whose union has the best score,
the leftmost first, until no union is a piece. Here the same ids are found from
left to right:

* An Aho-Corasick automaton gives the longest piece that begins at each place.
* A piece may follow another one if merging the text of both gives just these
  two again. A row of pieces in which all neighbours pass is what merging the
  whole text gives, and there is only one.
* So the longest piece is tried first, then the shorter ones that begin it. If
  none fits, the place has failed: a bit notes that, and the piece before gets
  shorter. No place fails twice, so the work grows with the text's length.

Characters that are in no piece become the pieces of their UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from profile_lake.llm.batches import row_mapper
from profile_lake.llm.byte_bpe import vocabulary_path
from profile_lake.sources.tables import read_table

#: The character that stands for a space in pieces.
SPACE = "▁"
#: Ways to cut a text into words that are encoded apart, the finest first; a model takes the first that cuts no piece.
CUTS = [
    re.compile(pattern)
    for pattern in (r" *[A-Za-z\u00C0-\u024F]+(?=[.,!?\n])| +[^ \n]*|[^ \n]+|\n+", r" +[^ ]*|[^ ]+", r"(?s).+")
]
#: Words and pairs of pieces remembered at a time; when full, a table starts anew.
WORDS_REMEMBERED = 600_000
PAIRS_REMEMBERED = 600_000


class MergePieces:
    """Splits words into pieces, given each piece's score."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.automaton = Automaton()
        for piece in scores:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter: dict[str, str | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces that plain merging makes; for short texts."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` after ``before`` (empty at the start) as they are."""
        fit = self.pairs.get((before, piece))
        if fit is None:
            if len(self.pairs) > PAIRS_REMEMBERED:
                self.pairs.clear()
            fit = self.pairs[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return fit

    def _shorter(self, piece: str) -> str | None:
        """The next shorter piece, or the single character, that ``piece`` begins with."""
        if piece not in self.shorter:
            starts = (piece[:size] for size in range(len(piece) - 1, 0, -1))
            self.shorter[piece] = next((start for start in starts if len(start) == 1 or start in self.scores), None)
        return self.shorter[piece]

    def split(self, word: str) -> list[str]:
        """The pieces of ``word``; a character that is in no piece stands alone."""
        longest = list(word)
        for end, piece in self.automaton.iter(word):
            longest[end + 1 - len(piece)] = piece  # later ends come later
        failed = None
        found, before = [], ""
        at, piece, pairs = 0, longest[0], self.pairs
        while True:
            while piece:
                fit = pairs.get((before, piece))
                if fit is None:
                    fit = self._fit(before, piece)
                end = at + len(piece)
                if fit and not (failed and failed[end >> 3] >> (end & 7) & 1):
                    break
                piece = self._shorter(piece)
            if piece:
                found.append(piece)
                if end == len(word):
                    return found
                at, before, piece = end, piece, longest[end]
            else:
                failed = failed or bytearray(len(word) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                found.pop()
                at -= len(before)
                before, piece = found[-1] if found else "", self._shorter(before)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class SentencePieces:
    """Encodes texts and decodes ids by one model file."""

    def __init__(self, path: str) -> None:
        self.library = library = SentencePieceProcessor(model_file=path)
        ids = range(library.vocab_size())
        if any(map(library.is_unused, ids)):
            raise ValueError(f"{path} has pieces that are merged, but not used")
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        pieces = {library.id_to_piece(i).replace(SPACE, " "): i for i in ids if i not in special}
        self.words = next(cut for cut in CUTS if all(len(cut.findall(piece)) == 1 for piece in pieces))
        self.pieces = MergePieces({piece: library.get_score(i) for piece, i in pieces.items()})
        self.packed = {piece: _packed([i]) for piece, i in pieces.items()}
        self.end = _packed([library.eos_id()])
        self.known: dict[str, bytes] = {}

    def _bytes(self, character: str) -> bytes:
        return _packed([self.library.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()])

    def _word(self, word: str) -> bytes:
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        packed = b"".join([self.packed.get(piece) or self._bytes(piece) for piece in self.pieces.split(word)])
        self.known[word] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text and the end id; null is an empty text."""
        words = self.words.findall(self.library.normalize(text or "").replace(SPACE, " "))
        known = self.known.get
        return np.frombuffer(b"".join([known(word) or self._word(word) for word in words]) + self.end, "<u4")

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` as the library gives it."""
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def sentence_pieces(path: str) -> SentencePieces:
    """The coder of a model file, made once in each Python process."""
    return SentencePieces(path)


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` (doc_id long, text string) as doc_id and ``ids``, an array of ints that ends with the end id."""

    def step(found: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in found:
            yield doc_id, sentence_pieces(path).encode(text)

    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
    return docs.select("doc_id", "text").mapInArrow(row_mapper(step, schema, 256), "doc_id long, ids array<int>")


def decoded(ids: DataFrame, path: str) -> DataFrame:
    """The texts of ``ids`` as :func:`encoded` returns them: doc_id and text. No ids, or null, are an empty text."""

    def step(found: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, pieces in found:
            yield doc_id, sentence_pieces(path).decode(pieces or [])

    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    return ids.select("doc_id", "ids").mapInArrow(row_mapper(step, schema, 256), "doc_id long, text string")


def round_trips(docs: DataFrame, path: str) -> DataFrame:
    """Per row its number of ids and SHA-256 of the ids and of the text decoded from them.

    ``docs`` needs doc_id and text; other columns are ignored. ids_sha256 is
    taken over the decimal ids with spaces between them. A null text is empty
    and has the end id only; an empty table gives an empty result, a repeated
    row is coded again.
    """

    def step(found: Iterator[tuple]) -> Iterable[tuple]:
        coder = sentence_pieces(path)
        for doc_id, text in found:
            ids = coder.encode(text).tolist()
            digests = (sha256(part.encode()).hexdigest() for part in (" ".join(map(str, ids)), coder.decode(ids)))
            yield doc_id, len(ids), *digests

    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    )
    ddl = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(row_mapper(step, schema), ddl)


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the model of 32,000 pieces."""
    return round_trips(read_table(spark, root, "documents"), vocabulary_path("piece_bpe_32k.model"))
