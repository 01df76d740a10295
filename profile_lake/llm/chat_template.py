"""A small template language for conversations, compiled to Python closures.

A template is text with these marks::

    {{ turn.text | escape }}                          a value, through filters
    {% for turn in turns %} … {% endfor %}            once for each turn
    {% if turn.role == 'assistant' %} … {% else %} … {% endif %}
    {% generation %} … {% endgeneration %}            text that a model shall learn to write

Values are strings in quotes, names, ``name.field``, ``+``, ``==``, ``!=``,
``not``, ``and``, ``or`` and parentheses. A template sees only the names that it
is given and their fields, and can call nothing but the filters.

It is parsed into a syntax tree of tuples; what doesn't depend on a
conversation is computed once; the rest becomes functions that yield the output
piece by piece, so that a conversation of any length can be written.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profile_lake.llm.batches import row_mapper

#: Output pieces: text, and whether it is to be learnt.
Pieces = Iterator[tuple[str, bool]]
Value = Callable[[dict], object]

#: Each turn between marks, in which < and > can't occur unescaped.
CHAT = (
    "{% for turn in turns %}<turn {{ turn.role | escape }}>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
TURN = re.compile(r"<turn ((?:[^\\>]++|\\.)*+)>((?:[^\\<]++|\\.)*+)</turn>\n", re.DOTALL)
#: After so many characters, a conversation's next turn begins a new row.
PART = 1 << 20


def escape(text: str) -> str:
    """``text`` in which no mark of a template can occur; :func:`unescape` gives it back."""
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class _Parser:
    """Turns a template into a tree: nodes are tuples that begin with their kind."""

    MARKS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
    TOKENS = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\w+)|(==|!=|[|+.()]))")

    def __init__(self, template: str) -> None:
        self.parts: list[tuple[str, str]] = []
        end = 0
        for mark in self.MARKS.finditer(template):
            self.parts.append(("text", template[end : mark.start()]))
            self.parts.append(("value", mark[1]) if mark[1] is not None else ("tag", mark[2].strip()))
            end = mark.end()
        self.parts.append(("text", template[end:]))
        self.parts.reverse()
        self.tokens: list[str] = []

    def block(self, *ends: str) -> tuple[tuple, str]:
        """Nodes up to a tag among ``ends``, and that tag; with none, up to the end."""
        nodes = []
        while self.parts:
            kind, content = self.parts.pop()
            if kind == "text":
                nodes.append(("text", content))
            elif kind == "value":
                nodes.append(("value", self.expression(content)))
            elif content in ends:
                return ("block", *nodes), content
            elif found := re.fullmatch(r"for (\w+) in (\w+)", content):
                nodes.append(("for", found[1], found[2], self.block("endfor")[0]))
            elif content.startswith("if "):
                test = self.expression(content[3:])
                yes, end = self.block("else", "endif")
                nodes.append(("if", test, yes, self.block("endif")[0] if end == "else" else ("block",)))
            elif content == "generation":
                nodes.append(("generation", self.block("endgeneration")[0]))
            else:
                raise ValueError(f"unexpected tag: {content}")
        if ends:
            raise ValueError(f"missing tag: {' or '.join(ends)}")
        return ("block", *nodes), ""

    def expression(self, text: str) -> tuple:
        self.tokens = []
        text, at = text.strip(), 0
        while at < len(text):
            found = self.TOKENS.match(text, at)
            if not found:
                raise ValueError(f"not a value: {text}")
            self.tokens.append(found[found.lastindex])
            at = found.end()
        self.tokens.reverse()
        node = self.either()
        if self.tokens:
            raise ValueError(f"not a value: {text}")
        return node

    def next_is(self, *tokens: str) -> str | None:
        return self.tokens.pop() if self.tokens and self.tokens[-1] in tokens else None

    def chain(self, inner: Callable[[], tuple], *operators: str) -> tuple:
        node = inner()
        while operator := self.next_is(*operators):
            node = (operator, node, inner())
        return node

    def either(self) -> tuple:
        return self.chain(lambda: self.chain(self.negation, "and"), "or")

    def negation(self) -> tuple:
        return ("not", self.negation()) if self.next_is("not") else self.chain(lambda: self.chain(self.filtered, "+"), "==", "!=")

    def filtered(self) -> tuple:
        node = self.atom()
        while self.next_is("|"):
            name = self.tokens.pop() if self.tokens else ""
            if name not in FILTERS:
                raise ValueError(f"no such filter: {name}")
            node = ("filter", name, node)
        return node

    def atom(self) -> tuple:
        token = self.tokens.pop() if self.tokens else ""
        if token == "(":
            node = self.either()
            if not self.next_is(")"):
                raise ValueError("missing )")
            return node
        if token[:1] in ("'", '"'):
            return ("constant", token[1:-1])
        if not re.fullmatch(r"[^\W\d]\w*", token):
            raise ValueError(f"not a value: {token}")
        return ("field", token, self.tokens.pop()) if self.next_is(".") and self.tokens else ("name", token)


OPERATORS: dict[str, Callable] = {
    "+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
}


def fold(node: tuple) -> tuple:
    """The tree with all that is constant computed, choices made and neighbouring texts joined."""
    kind = node[0]
    if kind in OPERATORS or kind == "filter":
        function = OPERATORS.get(kind) or FILTERS[node[1]]
        inner = [fold(x) for x in node[1:] if isinstance(x, tuple)]
        if all(x[0] == "constant" for x in inner):
            return ("constant", function(*(x[1] for x in inner)))
        return (kind, *(x for x in node[1:] if not isinstance(x, tuple)), *inner)
    if kind == "value":
        inner = fold(node[1])
        return ("text", str(inner[1])) if inner[0] == "constant" else ("value", inner)
    if kind == "if":
        test = fold(node[1])
        return fold(node[2] if test[1] else node[3]) if test[0] == "constant" else ("if", test, fold(node[2]), fold(node[3]))
    if kind in ("for", "generation"):
        return (*node[:-1], fold(node[-1]))
    if kind == "block":
        nodes: list[tuple] = []
        for part in map(fold, node[1:]):
            for x in part[1:] if part[0] == "block" else (part,):
                if x[0] == "text" and nodes and nodes[-1][0] == "text":
                    nodes[-1] = ("text", nodes[-1][1] + x[1])
                elif x != ("text", ""):
                    nodes.append(x)
        return ("block", *nodes)
    return node


def _value(node: tuple) -> Value:
    kind = node[0]
    if kind == "constant":
        return lambda names: node[1]
    if kind == "name":
        return lambda names: names[node[1]]
    if kind == "field":
        return lambda names: names[node[1]][node[2]]
    if kind == "filter":
        change, inner = FILTERS[node[1]], _value(node[2])
        return lambda names: change(inner(names))
    first, *second = map(_value, node[1:])
    if kind == "not":
        return lambda names: not first(names)
    if kind == "and":
        return lambda names: first(names) and second[0](names)
    if kind == "or":
        return lambda names: first(names) or second[0](names)
    function = OPERATORS[kind]
    return lambda names: function(first(names), second[0](names))


def _writer(node: tuple, learnt: bool = False) -> Callable[[dict], Pieces]:
    kind = node[0]
    if kind == "text":
        return lambda names: iter([(node[1], learnt)])
    if kind == "value":
        value = _value(node[1])
        return lambda names: iter([(str(value(names)), learnt)])
    if kind == "generation":
        return _writer(node[1], True)
    if kind == "if":
        test, yes, no = _value(node[1]), _writer(node[2], learnt), _writer(node[3], learnt)
        return lambda names: (yes if test(names) else no)(names)
    if kind == "for":
        name, of, body = node[1], node[2], _writer(node[3], learnt)
        return lambda names: (piece for each in names[of] for piece in body(names | {name: each}))
    parts = [_writer(part, learnt) for part in node[1:]]
    return lambda names: (piece for part in parts for piece in part(names))


@lru_cache(maxsize=16)
def compiled(template: str) -> Callable[[dict], Pieces]:
    """The template as a function from names to pieces of output."""
    return _writer(fold(_Parser(template).block()[0]))


def _formatted(template: str):
    def step(found: Iterator[tuple]) -> Iterable[tuple]:
        write, begun = compiled(template), 0

        def turns(rows: Iterable[tuple]) -> Iterator[dict]:
            nonlocal begun
            for _, role, text in rows:
                begun += 1
                yield {"role": role or "", "text": text or ""}

        for conv_id, rows in groupby(found, key=lambda row: row[0]):
            part, texts, spans, size, written = 0, [], [], 0, begun
            for text, learnt in write({"turns": turns(rows)}):
                # A turn begins only when all of the one before has been written.
                if size >= PART and begun > written:
                    yield conv_id, part, "".join(texts), spans
                    part, texts, spans, size = part + 1, [], [], 0
                written = begun
                if learnt:
                    spans.append((size, size + len(text)))
                texts.append(text)
                size += len(text)
            if texts or not part:
                yield conv_id, part, "".join(texts), spans

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("learnt", pa.list_(span))])
    return row_mapper(_with_structs(step), schema, 64)


def _with_structs(step):
    def run(found: Iterator[tuple]) -> Iterable[tuple]:
        for *row, spans in step(found):
            yield *row, [{"start": start, "end": end} for start, end in spans]

    return run


def formatted(conversations: DataFrame, template: str = CHAT) -> DataFrame:
    """Each conversation as one text, written by ``template``, with the spans that a model shall learn.

    ``conversations`` has conv_id (long), turn, role and text; other columns are
    ignored. Returns conv_id, part, text and learnt (start and end, in
    characters of this part). Very long conversations go on in further parts,
    cut between turns, which follow each other in the same partition. Turns
    are written in order, those without a number last, equal ones by role and
    text; repeated rows are repeated. Null roles and texts are empty. Rows
    without a conv_id are one conversation.
    """
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
    turns = turns.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text").select("conv_id", "role", "text")
    return turns.mapInArrow(
        _formatted(template), "conv_id long, part long, text string, learnt array<struct<start: long, end: long>>"
    )


def _read_back(found: Iterator[tuple]) -> Iterable[tuple]:
    for conv_id, parts in groupby(found, key=lambda row: row[0]):
        turns, learnt, n_turns, n_learnt, size = sha256(), sha256(), 0, 0, 0
        for _, _, text, spans in parts:
            size += len(text)
            end = 0
            while mark := TURN.match(text, end):
                turns.update(f"{unescape(mark[1])}\n{unescape(mark[2])}\n".encode())
                n_turns, end = n_turns + 1, mark.end()
            if end < len(text):
                raise ValueError(f"conversation {conv_id} can't be read back")
            for span in spans:
                own = unescape(text[span["start"] : span["end"]])
                n_learnt += len(own)
                learnt.update(own.encode())
        yield conv_id, n_turns, turns.hexdigest(), n_learnt, learnt.hexdigest(), size


def read_back(chats: DataFrame) -> DataFrame:
    """What :func:`formatted` wrote with the template ``CHAT``, read again from its texts.

    Returns for each conversation its number of turns, SHA-256 over all roles and
    texts, each with a line feed behind it, the length and SHA-256 of what is to
    be learnt, unescaped, and the length of the formatted text. ``chats`` must be
    as :func:`formatted` returns it, with a conversation's parts in order.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
        + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )
    ddl = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chats.mapInArrow(row_mapper(_read_back, schema), ddl)
