"""String column functions for decoded profile fields.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points U+0000 to U+0020: what a JVM String.trim() strips at both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


# A quoted literal in which a doubled quote stands for one quote. Written as
# an unrolled loop so that long literals do not deepen the regex engine's stack.
SINGLE_QUOTED = r"'[^']*+(?:''[^']*+)*+'"
DOUBLE_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# Digits, perhaps with a fraction, that touch no letter, digit or underscore.
NUMBER = r"(?<![\p{L}0-9_])[0-9]++(?:\.[0-9]++)?+(?![\p{L}0-9_])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip every code point from U+0000 to U+0020 at both ends, nothing else.

    Spark's ``trim`` strips only spaces and a regex ending in ``$`` would also
    stop before a final line separator, so the set is spelled out.
    """
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def one_line_statement(c: Column | str) -> Column:
    """Replace each LF by one space, then trim as :func:`trim_control` does.

    Runs of line breaks are not collapsed; CR, tabs and other characters stay.
    """
    return trim_control(F.translate(_col(c), "\n", " "))


def fingerprint(statement: Column | str) -> Column:
    """Shape of a statement with literals and spacing taken out.

    Steps, in order: each single-quoted literal (a doubled quote inside stays
    part of it) becomes ``?``; each number (digits, optionally a dot and
    digits) not touching a letter, digit or underscore becomes ``?``; each
    parenthesised list of only ``?`` and commas becomes ``(?)``; white-space
    runs collapse to one space; the result is trimmed and lower-cased.
    """
    s = _col(statement)
    s = F.regexp_replace(s, SINGLE_QUOTED, "?")
    s = F.regexp_replace(s, NUMBER, "?")
    s = F.regexp_replace(s, r"\(\s*+\?(?:\s*+,\s*+\?)*+\s*+\)", "(?)")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.lower(F.trim(s))


# Words after which a statement names a table.
TABLE_KEYWORDS = (
    "FROM", "JOIN", "INTO", "TABLE", "OVERWRITE", "STATS",
    "METADATA", "REFRESH", "PARTITIONS", "FORMATTED",
)


def strip_literals_and_comments(statement: Column | str) -> Column:
    """Blank out quoted literals, ``/* */`` comments and ``--`` line comments.

    Each is replaced by a space so that words on either side stay apart.
    """
    s = _col(statement)
    return F.regexp_replace(
        s, rf"(?s){SINGLE_QUOTED}|{DOUBLE_QUOTED}|/\*.*?\*/|--[^\n]*", " "
    )


def table_names(statement: Column | str) -> Column:
    """Array of lower-cased table names a statement mentions, repeats kept.

    A name is the word after one of :data:`TABLE_KEYWORDS` (any case), past
    any ``IF NOT EXISTS`` / ``IF EXISTS`` and past further keywords of the
    list, made of letters, digits and underscores and optionally dotted once.
    A parenthesis where the name would be yields nothing. Quoted literals
    and comments are ignored.
    """
    kw = "|".join(TABLE_KEYWORDS)
    text = F.concat(F.lit(" "), strip_literals_and_comments(statement))
    pattern = (
        rf"(?is)(?<![\p{{L}}0-9_])(?:{kw})(?![\p{{L}}0-9_])"
        rf"(?:\s+(?:IF\s+NOT\s+EXISTS|IF\s+EXISTS|(?:{kw})(?![\p{{L}}0-9_])))*+"
        r"\s+([\p{L}0-9_]+(?:\.[\p{L}0-9_]+)?)"
    )
    names = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.transform(names, lambda n: F.lower(n))


def tables_after(statement: Column | str, keywords: Iterable[str]) -> Column:
    """Like :func:`table_names`, but only names that directly follow one of ``keywords``."""
    text = F.concat(F.lit(" "), strip_literals_and_comments(statement))
    pattern = (
        rf"(?is)(?<![\p{{L}}0-9_])(?:{'|'.join(keywords)})(?![\p{{L}}0-9_])(?:\s+(?:IF\s+NOT\s+EXISTS|IF\s+EXISTS))*+\s+"
        rf"(?!(?:{'|'.join(TABLE_KEYWORDS)})(?![\p{{L}}0-9_]))([\p{{L}}0-9_]+(?:\.[\p{{L}}0-9_]+)?)"
    )
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), lambda name: F.lower(name))


def statement_kind(statement: Column | str) -> Column:
    """Leading keyword of a statement, upper-cased.

    ``/* */`` comments are removed first; ``COMMENT`` when the remaining text
    starts with ``--`` (after white space); null for a null statement or one
    without letters.
    """
    s = F.regexp_replace(_col(statement), r"(?s)/\*.*?\*/", "")
    word = F.regexp_extract(s, r"([A-Za-z]+)", 1)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(F.ltrim(trim_control(s)).startswith("--"), F.lit("COMMENT"))
        .when(word == "", F.lit(None).cast("string"))
        .otherwise(F.upper(word))
    )


# Leading statement keyword -> query type the warehouse reports for it.
KIND_TO_QUERY_TYPE = {
    "SELECT": "QUERY", "WITH": "QUERY", "SHOW": "QUERY", "VALUES": "QUERY",
    "INSERT": "DML", "UPSERT": "DML", "DELETE": "DML", "UPDATE": "DML",
    "CREATE": "DDL", "ALTER": "DDL", "DROP": "DDL", "COMPUTE": "DDL",
    "REFRESH": "DDL", "INVALIDATE": "DDL", "DESCRIBE": "DDL", "TRUNCATE": "DDL",
    "LOAD": "LOAD",
    "SET": "SET", "USE": "SET",
    "EXPLAIN": "EXPLAIN",
}


def expected_query_type(kind: Column | str) -> Column:
    """Query type implied by a leading keyword, null when none is."""
    pairs = []
    for k, v in KIND_TO_QUERY_TYPE.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(kind))


def error_class(status: Column | str) -> Column:
    """Kind of error in a query status message.

    The first line of the status, cut before the first ``": "``, with each
    maximal run of ``0-9`` and ``a-f`` that holds a digit replaced by ``?``.
    """
    first = F.regexp_extract(_col(status), r"^([^\r\n]*)", 1)
    head = F.substring_index(first, ": ", 1)
    return F.regexp_replace(head, r"(?<![0-9a-f])[0-9a-f]*[0-9][0-9a-f]*(?![0-9a-f])", "?")
