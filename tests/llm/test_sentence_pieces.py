import random

import pytest
from sentencepiece import SentencePieceProcessor

from profile_lake.llm.byte_bpe import vocabulary_path
from profile_lake.llm.sentence_pieces import MergePieces, decoded, encoded, round_trips, sentence_pieces

TEXTS = [
    "Hello world, hello", "  two  spaces \n\n and lines", "", None, "漢字 and ▁ and \0 end", "<s> </s> <0x0A> <unk>", "x²." * 9,
    "a" * 30_000, " " * 700 + "deep", "no_spaces" * 3000, "𝒳é‍👩‍👩‍👧",
]


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("piece_bpe_32k.model")


def test_same_ids_as_the_library(path):
    library, coder = SentencePieceProcessor(model_file=path), sentence_pieces(path)
    pieces = list(coder.packed)
    chance = random.Random(5)
    made = ["".join(chance.choices(pieces, k=chance.randrange(15))) for _ in range(3000)]
    made += ["".join(chance.choices("theinrs .,▁\n", k=chance.randrange(60))) for _ in range(3000)]
    for text in TEXTS + made:
        assert coder.encode(text).tolist() == library.encode(text or "") + [library.eos_id()]


def test_search_goes_back_where_the_longest_piece_fits_nowhere():
    # "abc" is the longest piece at the start of "abcd", but merging makes "cd" first.
    scores = {"a": 0, "b": 0, "c": 0, "d": 0, "cd": -1, "ab": -2, "abc": -3}
    pieces = MergePieces(scores)
    for word in ("abcd", "abc", "abcdabc", "ababcd", "dcba", "cdcdab"):
        assert pieces.split(word) == pieces.merged(word)


def test_round_trip(make_docs, path):
    docs = make_docs([(i, text, "s") for i, text in enumerate(TEXTS)])
    back = {r.doc_id: r.text for r in decoded(encoded(docs, path), path).collect()}
    assert back == {i: (text or "").replace("▁", " ") for i, text in enumerate(TEXTS)}
    rows = round_trips(docs.union(docs), path).collect()
    assert len(rows) == 2 * len(TEXTS) == 2 * len(set(rows))
    assert round_trips(docs.limit(0), path).count() == 0
