"""Plain-Python statements of the row rules, used as brute-force checks."""

from __future__ import annotations

import math

from cirrus.schemas import FIELD_MAP

_LOOKUP = dict(FIELD_MAP)


def ingest_one(body: bytes | None):
    """(error_code, {column: value}) for one logger message body."""
    if body is None:
        return "bad_encoding", {}
    try:
        text = bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", {}
    text = text.strip()
    data = {}
    for token in text.split(","):
        parts = token.split("=")
        if len(parts) != 2:
            return "bad_token", {}
        key, value = parts
        if key in _LOOKUP:
            try:
                data[_LOOKUP[key]] = float(value)
            except ValueError:
                return "bad_number", {}
    if "vp" in data:
        vp = data["vp"]
        if math.isnan(vp) or vp <= 0 or vp == math.inf:
            data["dewpoint_temp"] = math.nan
        else:
            g = math.log(vp / 6.112)
            data["dewpoint_temp"] = math.inf if g == 17.67 else 243.5 * g / (17.67 - g)
    return None, data


def same_double(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def decode_one(body: str | None):
    """(status, error_code, timestamp, no, data) for one poll response body."""
    import json

    bad_shape = ("error", "bad_shape", None, None, None)
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return ("error", "bad_json", None, None, None)
    if not isinstance(doc, dict):
        return bad_shape
    head = doc.get("head")
    fields = head.get("fields") if isinstance(head, dict) else None
    if not isinstance(fields, list) or any(not isinstance(f, dict) or f.get("name") is None for f in fields):
        return bad_shape
    data = doc.get("data")
    if not isinstance(data, list) or not data:
        return bad_shape
    rec = data[0]
    if not isinstance(rec, dict) or any(k not in rec for k in ("time", "no", "vals")):
        return bad_shape
    if not isinstance(rec["vals"], list):
        return bad_shape
    names = [str(f["name"]) for f in fields]
    return ("ok", None, rec["time"], rec["no"], dict(zip(names, rec["vals"])))


def float_literal(value):
    """float(value) for numbers and float literals, else None."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        try:
            return float(value)
        except ValueError:
            return None
    return None
