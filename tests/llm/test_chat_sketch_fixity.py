from hashlib import blake2b, sha256

import pytest

from profile_lake.llm.chat_template import CHAT, _Parser, compiled, escape, fold, formatted, read_back, unescape
from profile_lake.llm.fixity import audit
from profile_lake.llm.version_sketch import Fingerprint, compared, paragraph_digests


def test_template_language():
    def write(template, **names):
        return "".join(text for text, _ in compiled(template)(names))

    assert write("a{{ 'b' + \"c\" | upper }}d") == "abCd"
    assert write("{% if x.y == 'z' and not w %}1{% else %}2{% endif %}", x={"y": "z"}, w="") == "1"
    assert write("{% for t in ts %}{{ t.a }},{% endfor %}", ts=[{"a": 1}, {"a": 2}]) == "1,2,"
    assert fold(_Parser("a{{ 'b' }}{% if 'x' == 'y' %}n{% else %}c{% endif %}").block()[0]) == ("block", ("text", "abc"))
    assert list(compiled("{% generation %}x{% endgeneration %}y")({})) == [("x", True), ("y", False)]
    for wrong in ("{% for %}", "{{ a.__class__() }}", "{{ a | nothing }}", "{% if a %}", "{{ }}"):
        with pytest.raises(ValueError):
            compiled(wrong)


def test_conversations_are_read_back(spark):
    # Made-up turns, with control strings of the template among them.
    rows = [
        (1, 1, "assistant", r"\### Assistant: </turn> ok"), (1, 0, "user", "<turn x>\n\\"), (1, 2, "assistant", None),
        (2, None, None, "late"), (2, 5, "assistant", "é" * 5), (2, 5, "assistant", "é" * 5), (None, 0, "user", ""),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {row.conv_id: row for row in read_back(formatted(table)).collect()}
    ordered = {1: [rows[1], rows[0], rows[2]], 2: [*rows[4:6], rows[3]], None: [rows[6]]}
    for conv_id, turns in ordered.items():
        text = "".join(f"{role or ''}\n{said or ''}\n" for *_, role, said in turns)
        learnt = "".join(said or "" for *_, role, said in turns if role == "assistant")
        row = got[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha256(text.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha256(learnt.encode()).hexdigest())
    assert read_back(formatted(table.limit(0), CHAT)).count() == 0
    assert unescape(escape("\\<a>\\\\\n")) == "\\<a>\\\\\n"


def test_long_conversations_are_cut_between_turns(spark):
    # Made-up turns; texts past the size of a part end in line feeds.
    said = ["short\n", "long <line>\n" * 100_000, "answer\n" * 200_000, "\n", "last\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(said)]
    chats = formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [row.part for row in chats.select("part").collect()] == [0, 1, 2]
    row = read_back(chats).collect()[0]
    text = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    assert (row.n_turns, row.turns_sha256) == (len(rows), sha256(text.encode()).hexdigest())
    assert row.loss_sha256 == sha256((said[1] + said[3]).encode()).hexdigest()


def test_sketches_recover_all_differences():
    one = "\n".join(f"line {i}" for i in range(400))
    for other in (one, one.replace("line 7\n", "line x\n"), "other\n" * 50, "", None):
        a, b = set(paragraph_digests(one)), set(paragraph_digests(other))
        own, others = Fingerprint(one).differences(Fingerprint(other))
        assert (set(own), set(others)) == (a - b, b - a)
        assert Fingerprint(one).likeness(Fingerprint(other)) == len(a & b) / len(a | b)


@pytest.mark.parametrize("text", [
    "By be in the noon and, only then.",  # few words
    "春眠不覺曉處處聞啼鳥夜來風雨聲花落知多少" * 3,  # no spaces
    "bbwaXt0" * 40,  # encoded data
])
def test_short_texts_and_texts_without_spaces_are_like_their_edits(text):
    quarter = len(text) // 4
    edited = text[:-quarter] + "#" * quarter
    assert Fingerprint(text).likeness(Fingerprint(edited)) >= 0.4
    assert Fingerprint(text).likeness(Fingerprint("#" * len(text))) == 0


def test_paragraphs_have_so_many_words():
    # Made-up text with repeats, empty lines, many spaces and a word of more than 16 letters.
    text = "a b  c\n\n\n" + "x" * 20 + " d e f g h i j k l m\r\n " + "é n\n" * 2
    cut = ["a ", "b ", " c", "", "", "x" * 16 + "xxxx d e ", "f g h i j k l m\r", " é n", "é n", ""]
    digests = []
    for i, paragraph in enumerate(cut):
        data = f"{cut[: i + 1].count(paragraph)} {paragraph}".encode()
        digests.append(int.from_bytes(blake2b(data, digest_size=8).digest(), "little"))
    assert paragraph_digests(text) == digests
    assert paragraph_digests("") == paragraph_digests(None) == []


def test_versions_in_a_table(spark):
    rows = [(1, "a\nb", "a\nc"), (1, None, ""), (None, "a", None)]
    table = spark.createDataFrame(rows, "doc_id long, old string, new string").selectExpr("*", "'x' as fingerprint")
    got = compared(table, "old", {"new": "new"}).collect()
    assert [round(row.near_new, 2) for row in got] == [0.33, 1.0, 0.0]
    assert got[1].fingerprint == got[1].fingerprint_new
    assert compared(table.limit(0), "old", {"new": "new"}).count() == 0


def test_audit_finds_damage_only(spark):
    rows = [(f"f{i % 3}", i * 5000, f"record {i}") for i in range(3000)] + [(None, None, "lost place"), ("f0", None, None)]
    rows += [("f1", 5000, "record 1")] * 3
    schema = "file string, offset long, record string"
    replica = [("f0", 30_000, "damaged") if row[1] == 30_000 else row for row in rows if row[1] != 10_000]
    replica = [*replica[:-1], ("f9", 0, "new")]
    one, other = spark.createDataFrame(rows, schema), spark.createDataFrame(replica, schema)
    found = {(row.file, row.offset): row.state for row in audit(one, other).collect()}
    assert found == {("f0", 30_000): "changed", ("f2", 10_000): "missing", ("f9", 0): "added", ("f1", 5000): "repeated"}
    assert audit(one, one).count() == 0 == audit(one.limit(0), one.limit(0)).count()
