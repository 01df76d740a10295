import os
import random
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from profile_lake.llm.byte_bpe import ByteBpe, Utf8Stream, decoded, encoded, round_trips, vocabulary_path
from profile_lake.llm.token_store import PerfectHash, ShardIndex, read_back, write_token_ids

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS = "byte_bpe_multi_50k.tiktoken"


def odd_texts(count=4000):
    rng = random.Random(1)
    chars = [*map(chr, range(256)), *"   　\U0001f600一́Ⅷ", "  ", "'ll", " the", "<|endoftext|>"]
    return ["".join(rng.choices(chars, k=rng.randrange(60))) for _ in range(count)] + ["ab" * 40, "a" * 500, ""]


def test_transducer_equals_merging():
    coder = ByteBpe(vocabulary_path(RANKS))
    whole = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=coder.transducer.ranks, special_tokens={})
    for text in odd_texts():
        ids = coder.encode(text)
        assert ids.tolist() == whole.encode_ordinary(text)
        assert "".join(coder.decode(ids, step=3)) == text


def test_utf8_stream_takes_single_bytes_and_marks_bad_ones():
    for data in ("aé€😀z".encode(), b"\xff\xc3(\xe2\x82", b"\xed\xa0\x80\xf0\x9f"):
        stream = Utf8Stream()
        parts = [stream.feed(data[i : i + 1]) for i in range(len(data))]
        assert "".join([*parts, stream.feed(b"", last=True)]) == data.decode("utf-8", "replace")


def test_tables_are_encoded_and_decoded(make_docs):
    rows = [(1, None), (1, ""), (None, "naïve 😀 text"), (2, "a " * 9), (2, "a " * 9)]
    docs, path = make_docs([(i, text, None) for i, text in rows]), vocabulary_path(RANKS)
    assert [(r.doc_id, r.text) for r in decoded(encoded(docs, path), path).collect()] == [(i, text or "") for i, text in rows]
    assert round_trips(docs, path).count() == 5
    assert round_trips(docs.limit(0), path).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 20_000)
    assert sorted(PerfectHash.of(keys).numbers(keys)) == list(range(len(keys)))


def test_index_finds_keys_and_refuses_others():
    index = ShardIndex.of([None, -5, 3, 3, 9], [2, 1, 4, 1, 6])
    assert index.find(np.array([-5, 3, 9])).tolist() == [[1, 1], [2, 2], [4, 1]]
    assert index.find(np.array([4, 10**12])).tolist() == [[-1, 0]] * 2


@pytest.mark.parametrize("count", [0, 300])
def test_files_give_back_all_ids(make_docs, spark, tmp_path, count):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i * 7 % 301, text) for i, text in enumerate(odd_texts(count)[:count])]
    rows += [(None, "no id"), (5, "x" * 9), (5, None)] if count else []
    write_token_ids(make_docs([(i, text, None) for i, text in rows]), path, f"{tmp_path}/ids")
    if not count:
        return
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    wanted = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        wanted.append((doc_id, len(ids), crc32(np.array(ids, "<u4").tobytes())))
    got = read_back(spark, f"{tmp_path}/ids").orderBy("start").collect()
    assert sorted([(r.doc_id, r.n_tokens, r.ids_crc32) for r in got], key=str) == sorted(wanted, key=str)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    assert [r.doc_id for r in got[1:]] == sorted(r.doc_id for r in got[1:])
