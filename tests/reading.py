"""Tables of a test folder as plain Python values, read without the library."""

import datetime as dt
import os
import re

import pandas as pd

from tests import brute


def visible_lines(root, table="profile_lines"):
    df = pd.read_parquet(os.path.join(root, f"{table}.parquet"))
    return df[~df.file_path.str.rsplit("/", n=1).str[-1].str.match(r"^[._]")]


def parse_time(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,9})?)?", s):
        return None
    try:
        return dt.datetime.fromisoformat(s[:26])
    except ValueError:
        return None


def profiles(root, table="profile_lines"):
    """One dict for each query id: the eight fields, ``info`` (the whole summary), start, end, failed and logged."""
    found = {}
    for r in visible_lines(root, table).sort_values(["file_path", "line_no"]).itertuples():
        fields = brute.fields(r.value)
        tokens = r.value.split(" ")
        if fields is None or tokens[1] in found:
            continue
        start, end = parse_time(fields["start_time"]), parse_time(fields["end_time"])
        failed = fields["query_status"] is not None and fields["query_status"] != "OK"
        found[tokens[1]] = fields | dict(info=brute.summary(r.value)[0], start=start, end=end, failed=failed, logged=tokens[0])
    return list(found.values())


def shape(statement):
    """A statement's fingerprint."""
    s = re.sub(r"'(?:[^']|'')*'", "?", statement)
    s = re.sub(r"(?<![^\W_])(?<![0-9_])[0-9]++(?:\.[0-9]++)?+(?![\w])", "?", s)
    s = re.sub(r"\(\s*\?(?:\s*,\s*\?)*\s*\)", "(?)", s)
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", s).strip(" ").lower()
