"""A plain-Python document encoder, written from the encoding rules, to check Spark's output."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import zoneinfo

ESCAPES = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}


def json_string(s: str) -> str:
    out = []
    for ch in s:
        if ch in ESCAPES:
            out.append(ESCAPES[ch])
        elif ord(ch) < 0x20:
            out.append("\\u%04X" % ord(ch))
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


def java_double(x: float) -> str:
    """Java's Double.toString form built from the shortest round-trip digits."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    d = decimal.Decimal(repr(abs(x)))
    digits = "".join(map(str, d.as_tuple().digits)).rstrip("0") or "0"
    exp10 = d.adjusted()
    if 1e-3 <= abs(x) < 1e7:
        if exp10 >= 0:
            whole = digits[: exp10 + 1].ljust(exp10 + 1, "0")
            frac = digits[exp10 + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp10 - 1) + digits
        return f"{sign}{whole}.{frac}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{exp10}"


def timestamp_text(ts: dt.datetime, zone: str = "UTC") -> str:
    local = ts.astimezone(zoneinfo.ZoneInfo(zone))
    offset = local.utcoffset()
    minutes = int(offset.total_seconds() // 60)
    sign = "+" if minutes >= 0 else "-"
    minutes = abs(minutes)
    return local.strftime("%Y-%m-%dT%H:%M:%S.") + f"{local.microsecond // 1000:03d}{sign}{minutes // 60:02d}{minutes % 60:02d}"


def value_text(v, zone: str = "UTC") -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return '"NaN"'
        if math.isinf(v):
            return '"Infinity"' if v > 0 else '"-Infinity"'
        return java_double(v)
    if isinstance(v, str):
        return json_string(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return json_string(timestamp_text(v, zone))
    raise TypeError(type(v))


def document(row: dict, columns, zone: str = "UTC", fill_null: bool = False) -> str:
    parts = []
    for c in columns:
        v = row[c]
        if v is None:
            if fill_null:
                parts.append(json_string(c) + ":null")
            continue
        parts.append(json_string(c) + ":" + value_text(v, zone))
    return "{" + ",".join(parts) + "}"


def cut(sizes, max_docs, max_bytes):
    """The batching rule, one document at a time."""
    out, batch, docs, size = [], 0, 0, 0
    for s in sizes:
        out.append(batch)
        docs += 1
        size += s
        if docs >= max_docs or (max_bytes is not None and size >= max_bytes):
            batch, docs, size = batch + 1, 0, 0
    return out
