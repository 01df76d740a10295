"""A minimal Thrift compact-protocol writer, to build profile trees in tests."""

from __future__ import annotations

import base64
import zlib


def varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def zigzag(n: int) -> int:
    return (n << 1) ^ (n >> 63)


def field(fid: int, last: int, wtype: int) -> bytes:
    delta = fid - last
    if 0 < delta <= 15:
        return bytes([delta << 4 | wtype])
    return bytes([wtype]) + varint(zigzag(fid))


def string(s: str | bytes) -> bytes:
    b = s.encode("utf-8") if isinstance(s, str) else s
    return varint(len(b)) + b


def string_map(m: dict[str, str]) -> bytes:
    if not m:
        return varint(0)
    out = varint(len(m)) + bytes([8 << 4 | 8])
    for k, v in m.items():
        out += string(k) + string(v)
    return out


def node(info: dict[str, str], name: str = "n", extra: bool = True, children: int = 0) -> bytes:
    """A node: name (1), child count (2), counters list (3), a bool (5), info map (6)."""
    out = field(1, 0, 8) + string(name)
    out += field(2, 1, 5) + varint(zigzag(children))
    out += field(3, 2, 9) + bytes([1 << 4 | 12]) + field(1, 0, 8) + string("c") + field(2, 1, 6) + varint(zigzag(42)) + b"\x00"
    last = 3
    if extra:
        out += field(5, last, 1)
        last = 5
    out += field(6, last, 11) + string_map(info)
    return out + b"\x00"


def tree(nodes: list[bytes], trailing_field: bool = True) -> bytes:
    n = len(nodes)
    header = bytes([n << 4 | 12]) if n < 15 else bytes([0xF0 | 12]) + varint(n)
    out = field(1, 0, 9) + header + b"".join(nodes)
    if trailing_field:
        out += field(3, 1, 5) + varint(zigzag(7))
    return out + b"\x00"


def encode_line(tree_bytes: bytes, ts: str = "1700000000000", qid: str = "q1") -> str:
    payload = base64.b64encode(zlib.compress(tree_bytes)).decode("ascii")
    return f"{ts} {qid} {payload}"
