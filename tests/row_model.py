"""Row-at-a-time models of the decoding and stream operators.

They run on small inputs in plain Python and serve as the brute-force
answer the Spark jobs are compared with.
"""

from __future__ import annotations

import json

INT32 = (-(2**31), 2**31 - 1)


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "str"
    return type(v).__name__


def _load(raw: bytes):
    try:
        s = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, False
    try:
        return json.loads(s), True
    except json.JSONDecodeError:
        return None, False


def decode_message(key, value):
    """Return (row_fields, reason) for one messages-log record."""
    if value is None:
        return None, "null_value"
    obj, ok = _load(value)
    if not ok or not isinstance(obj, dict):
        return None, "bad_json"
    for f in ("time", "userId", "topic", "rate"):
        if obj.get(f) is None:
            return None, "missing_field"
    t, u, s, r = obj["time"], obj["userId"], obj["topic"], obj["rate"]
    if _json_type(t) != "int" or not (-(2**63) <= t < 2**63):
        return None, "bad_type"
    if _json_type(u) != "str" or u == "":
        return None, "bad_type"
    if _json_type(s) != "str":
        return None, "bad_type"
    if _json_type(r) != "int" or not (INT32[0] <= r <= INT32[1]):
        return None, "bad_type"
    return (t, u, s, r), None


def decode_profile(key, value):
    """Return (row_fields, reason) for one users-log record; deletes give ('delete',)."""
    if value is None:
        return (("delete",), None) if key is not None else (None, "null_value")
    obj, ok = _load(value)
    if not ok or not isinstance(obj, dict):
        return None, "bad_json"
    for f in ("userId", "rank"):
        if obj.get(f) is None:
            return None, "missing_field"
    u, r, a = obj["userId"], obj["rank"], obj.get("age")
    if _json_type(u) != "str" or u == "":
        return None, "bad_type"
    if _json_type(r) != "int" or not (INT32[0] <= r <= INT32[1]):
        return None, "bad_type"
    if a is not None and (_json_type(a) != "int" or not (INT32[0] <= a <= INT32[1])):
        return None, "bad_type"
    return (u, r, a), None
