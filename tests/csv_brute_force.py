"""A plain-Python reader of the CSV drop rules, used to check the Spark loader.

It walks the text character by character, so it shares no code or regular
expression with the loader it checks.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from starmart.schema import STAGING_COLUMNS

BARE_EMPTY = object()


def split_records(text: str) -> list[list[tuple[bool, str]]] | None:
    """Records as lists of (quoted, text) fields; None when a quote is left open or misplaced."""
    out, record, field, quoted, i, n = [], [], [], False, 0, len(text)
    started = False  # the current record has content
    while i < n:
        ch = text[i]
        if ch == '"' and not field and not quoted:
            j = i + 1
            buf = []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            i = j + 1
            if i < n and text[i] not in ',\n' and text[i:i + 2] != "\r\n":
                return None
            record.append((True, "".join(buf)))
            quoted, started = True, True
            continue
        if ch == '"':
            return None
        if ch == ",":
            if not quoted:
                record.append((False, "".join(field)))
            field, quoted, started = [], False, True
            i += 1
            continue
        if text[i:i + 2] == "\r\n":
            i += 1
            continue
        if ch == "\n":
            if not quoted:
                record.append((False, "".join(field)))
            out.append(record)
            record, field, quoted, started = [], [], False, False
            i += 1
            continue
        field.append(ch)
        started = True
        i += 1
    if started:
        if not quoted:
            record.append((False, "".join(field)))
        out.append(record)
    return out


def convert(quoted: bool, text: str, kind: str):
    """Typed value, or raise ValueError when the field is invalid for ``kind``."""
    if not quoted and text == "":
        return None
    if kind == "string":
        return text
    if kind in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            raise ValueError(text)
        v = int(text)
        limit = 2**31 if kind == "int" else 2**63
        if not -limit <= v < limit:
            raise ValueError(text)
        return v
    if kind in ("money", "rating"):
        if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", text):
            raise ValueError(text)
        try:
            v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation as e:
            raise ValueError(text) from e
        digits = 8 if kind == "money" else 1
        if abs(v) >= Decimal(10) ** digits:
            raise ValueError(text)
        return v
    if kind == "date":
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text)
        if m:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
        if m:
            return dt.date(int(m[3]), int(m[1]), int(m[2]))
        raise ValueError(text)
    raise ValueError(kind)


def parse_file(content: str):
    """(records after the header, accepted, typed rows of an accepted file)."""
    if content.startswith("\ufeff"):
        content = content[1:]
    recs = split_records(content)
    if recs is None:
        return None, False, []
    body = recs[1:]
    rows = []
    try:
        for rec in body:
            if len(rec) != len(STAGING_COLUMNS):
                raise ValueError("field count")
            rows.append(tuple(convert(q, t, kind) for (q, t), (_, kind) in zip(rec, STAGING_COLUMNS)))
    except ValueError:
        return len(body), False, []
    return len(body), True, rows
