"""Straightforward, independent decoding of profile lines, for comparisons."""

from __future__ import annotations

import base64
import re
import zlib

KEYS = {
    "session_id": "Session ID", "session_type": "Session Type", "user_id": "User",
    "sql_statement": "Sql Statement", "start_time": "Start Time", "end_time": "End Time",
    "query_status": "Query Status", "query_type": "Query Type",
}
WS = "".join(chr(c) for c in range(0x21))


class Bad(Exception):
    pass


class Reader:
    def __init__(self, b: bytes):
        self.b = b
        self.i = 0

    def byte(self):
        if self.i >= len(self.b):
            raise Bad("eof")
        v = self.b[self.i]
        self.i += 1
        return v

    def varint(self):
        shift = result = 0
        while True:
            v = self.byte()
            result |= (v & 0x7F) << shift
            shift += 7
            if not v & 0x80:
                return result

    def raw(self, n):
        if self.i + n > len(self.b):
            raise Bad("eof")
        v = self.b[self.i:self.i + n]
        self.i += n
        return v

    def value(self, t, in_container=False):
        if t in (1, 2):
            return (self.byte() == 1) if in_container else (t == 1)
        if t == 3:
            return self.byte()
        if t in (4, 5, 6):
            return self.varint()
        if t == 7:
            return self.raw(8)
        if t == 8:
            return self.raw(self.varint())
        if t in (9, 10):
            h = self.byte()
            n = h >> 4
            if n == 15:
                n = self.varint()
            return [self.value(h & 15, True) for _ in range(n)]
        if t == 11:
            n = self.varint()
            if n == 0:
                return {}
            kv = self.byte()
            out = {}
            for _ in range(n):
                k = self.value(kv >> 4, True)
                out[k] = self.value(kv & 15, True)
            return out
        if t == 12:
            return self.struct()
        raise Bad(f"type {t}")

    def struct(self):
        fields = {}
        last = 0
        while True:
            h = self.byte()
            if h == 0:
                return fields
            t = h & 15
            d = h >> 4
            if d:
                fid = last + d
            else:
                z = self.varint()
                fid = (z >> 1) ^ -(z & 1)
            last = fid
            fields[fid] = (t, self.value(t))


def payload(value: str):
    toks = value.rstrip(" ").split(" ")
    if len(toks) < 3:
        return None
    t = toks[2].split("=")[0].replace("-", "+").replace("_", "/")
    t = re.sub(r"[^A-Za-z0-9+/]", "", t)
    if len(t) % 4 == 1:
        t = t[:-1]
    return base64.b64decode(t + "=" * (-len(t) % 4))


def summary(value: str):
    """(summary map or None, reason or None)."""
    raw = payload(value)
    if raw is None:
        return None, "short_line"
    if not raw:
        return None, "bad_base64"
    d = zlib.decompressobj()
    try:
        tree = d.decompress(raw)
    except zlib.error:
        return None, "bad_zlib"
    if not d.eof:
        return None, "bad_zlib"
    try:
        root = Reader(tree).struct()
    except (Bad, IndexError, RecursionError):
        return None, "bad_tree"
    nodes = root.get(1, (None, []))[1]
    if len(nodes) < 2:
        return None, "few_nodes"
    info = nodes[1].get(6, (None, {}))[1]
    return {k.decode("utf-8", "replace"): v.decode("utf-8", "replace") for k, v in info.items()}, None


def fields(value: str):
    info, reason = summary(value)
    if info is None:
        return None
    out = {c: info.get(k) for c, k in KEYS.items()}
    if out["user_id"] is not None:
        out["user_id"] = out["user_id"].strip(WS)
    if out["sql_statement"] is not None:
        out["sql_statement"] = out["sql_statement"].replace("\n", " ").strip(WS)
    return out
