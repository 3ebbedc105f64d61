"""A plain character-by-character CSV reader used as a brute-force check of the Spark parser."""

from __future__ import annotations

import re

from starmart.schemas import STAGING_COLUMNS


def raw_records(body: str) -> list[list[str]]:
    """Records of ``body`` as lists of raw field texts (quotes kept), header included."""
    records: list[list[str]] = []
    fields: list[str] = []
    buf: list[str] = []
    in_quotes = False
    i, n = 0, len(body)
    while i < n:
        ch = body[i]
        if in_quotes:
            if ch == '"' and i + 1 < n and body[i + 1] == '"':
                buf.append('""')
                i += 2
                continue
            if ch == '"':
                in_quotes = False
            buf.append(ch)
        elif ch == '"':
            in_quotes = True
            buf.append(ch)
        elif ch == ",":
            fields.append("".join(buf))
            buf = []
        elif ch == "\n" or (ch == "\r" and i + 1 < n and body[i + 1] == "\n"):
            fields.append("".join(buf))
            buf = []
            records.append(fields)
            fields = []
            if ch == "\r":
                i += 1
        else:
            buf.append(ch)
        i += 1
    if buf or fields:
        fields.append("".join(buf))
        records.append(fields)
    return records


def decode(raw: str) -> str | None:
    if raw == "":
        return None
    if len(raw) >= 2 and raw.startswith('"') and raw.endswith('"'):
        return raw[1:-1].replace('""', '"')
    return raw


def records(body: str) -> list[list[str | None]]:
    """Decoded records after the header."""
    return [[decode(f) for f in r] for r in raw_records(body)[1:]]


_INT = re.compile(r"-?[0-9]+")
_DEC = re.compile(r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")
_RANGE = {"int": 2**31, "bigint": 2**63}


def converts(value: str, type_name: str) -> bool:
    if type_name in _RANGE:
        return bool(_INT.fullmatch(value)) and -_RANGE[type_name] <= int(value) < _RANGE[type_name]
    if type_name == "double":
        return bool(_DEC.fullmatch(value))
    return True


def problem(fields: list[str | None]) -> tuple[bool, str | None]:
    """(is bad, first failing column or None)."""
    if len(fields) != len(STAGING_COLUMNS):
        return True, None
    for value, (name, t) in zip(fields, STAGING_COLUMNS):
        if value is not None and not converts(value, t):
            return True, name
    return False, None
