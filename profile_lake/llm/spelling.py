"""Spelling variants: words that differ in one letter from a much more frequent one.

Two words that differ by one inserted, deleted or replaced letter have nearly
the same letters. Take a word's letters as a vector of ones and zeros, with a
place for the first "a", one for the second "a" and so on: the vectors then
differ in one place if the words' lengths differ, else in two. The places are
dealt to a few groups. Whichever places differ, the other groups agree, so each
choice of groups to keep gives a signature, and near words share one exactly.

One changed letter can't be in both halves of a word. So each signature is made
twice, with the text of the first half and with that of the last one; that tells
apart the many words that are made of the same syllables. Words are joined on
these signatures and then compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import blake2b
from itertools import combinations
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profile_lake.llm.batches import row_mapper
from profile_lake.llm.storage import settled, written

#: Runs of Latin letters.
LETTERS = r"[A-Za-z\u00C0-\u00FF]+"
#: Groups of places, of which two are kept if two places may differ, and of which one is kept if one may.
GROUPS, HALVES = 4, 2
#: What a word is in a pair: one of two with the same length, or the shorter or the longer one.
SAME, SHORTER, LONGER = 0, 1, 2


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word: each run of letters in the whole texts of ``docs``, with A-Z as a-z. A null text has none."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", upper, upper.lower()))


@cache
def _place(letter: str, time: int) -> tuple[int, int]:
    """The group and hash of a vector's place for a letter that occurs for the given time."""
    digest = blake2b(f"{letter} {time}".encode(), digest_size=8).digest()
    return (ord(letter) + time) % GROUPS, int.from_bytes(digest, "big")


def signatures(word: str) -> Iterator[tuple[int, int]]:
    """What the word is in a pair, and a signature that it then shares with the other word."""
    groups = [0] * GROUPS
    for letter, times in Counter(word).items():
        for time in range(times):
            group, value = _place(letter, time)
            groups[group] += value
    both = [sum(groups[half::HALVES]) for half in range(HALVES)]
    for role, shorter in ((SAME, len(word)), (SHORTER, len(word)), (LONGER, len(word) - 1)):
        half = shorter // 2
        first, last = crc32(word[:half].encode()), crc32(word[len(word) - shorter + half :].encode())
        kept = combinations(enumerate(groups), GROUPS - 2) if role == SAME else combinations(enumerate(both), HALVES - 1)
        for part in kept:
            for end in ((0, first), (1, last)):
                yield role, hash((role == SAME, shorter, end, part))


def _signed(found: Iterator[tuple]) -> Iterable[tuple]:
    for word, times in found:
        roles, shared = zip(*signatures(word), strict=True)
        yield word, times, roles, shared


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ in exactly one letter: word, n, near, near_n, in both directions."""
    schema = [("word", pa.string()), ("n", pa.int64()), ("roles", pa.list_(pa.int8())), ("shared", pa.list_(pa.int64()))]
    signed = words.select("word", "n").mapInArrow(
        row_mapper(_signed, pa.schema(schema)), "word string, n long, roles array<byte>, shared array<long>"
    )
    signed = signed.select(F.inline(F.arrays_zip("roles", "shared")), "word", "n")
    signed = signed.select("shared", F.col("roles").alias("role"), "word", "n")
    other = signed.select("shared", F.col("role").alias("near_role"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    in_order = (F.col("role") == SAME) & (F.col("word") < F.col("near"))
    in_order |= (F.col("role") == SHORTER) & (F.col("near_role") == LONGER)
    # Spark takes the signatures to be as few as the words, and would gather millions of them to broadcast them.
    met = signed.join(other.hint("merge"), "shared").where(in_order & (F.levenshtein("word", "near", 1) == 1))
    met = met.select("word", "n", "near", "near_n").distinct()
    back = met.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.unionByName(back)


def last_forms(forms: DataFrame) -> DataFrame:
    """The word at which each word of ``forms`` (word, form) arrives if it is followed from form to form: word, root.

    Each round doubles the steps taken, and a form is much more frequent than
    its word, so a few rounds do.
    """
    links = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = settled(links.join(further.hint("merge"), "root", "left").select("word", "root", "further"))
        if moved.where("further is not null").isEmpty():
            return links
        links = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(
    runs: DataFrame, least_length: int = 7, least_times: int = 2, times_more: int = 10
) -> DataFrame:
    """Group the words in column ``word`` of ``runs``, one row for each occurrence, by what they are misspellings of.

    Only words of ``least_length`` letters that occur ``least_times`` count.
    Returns, for each: word, form (the most frequent of its near words, the
    first in code-point order of equally frequent ones, if it is at least
    ``times_more`` times as frequent as the word; else null), root (where forms
    lead in the end; the word itself if it has none), n (occurrences), n_near
    (number of near words) and form_n (occurrences of the form, or null). Null
    words are ignored, as are other columns; an empty table gives an empty
    result.
    """
    words = runs.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = written(words.where(F.col("n") >= least_times), "spelling-words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"),
    )
    found = words.join(near.hint("merge"), "word", "left").withColumn("form_n", -F.col("best.order"))
    is_form = F.col("form_n") >= times_more * F.col("n")
    found = found.select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    found = written(found, "spelling-forms")
    roots = last_forms(found.where("form is not null"))
    found = found.join(roots.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
