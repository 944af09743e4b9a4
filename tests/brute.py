"""A row-at-a-time Python model of the change rules, used only to check the Spark jobs.

It parses with the standard ``json`` module and applies changes with plain lists
and dicts, so it shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

CHANGE_TYPES = ("INSERT", "UPDATE", "DELETE")
INT_TEXT = re.compile(r"-?[0-9]+")
NUM_TEXT = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?")


class Num:
    """A JSON number with its text as written."""

    def __init__(self, text: str, integer: bool):
        self.text = text
        self.integer = integer


def _reject_constant(name):
    raise ValueError(name)


def load(line: str):
    """The parsed JSON object, or None when the line is not exactly one JSON object."""
    if line is None:
        return None
    try:
        obj = json.loads(
            line,
            parse_int=lambda s: Num(s, True),
            parse_float=lambda s: Num(s, False),
            parse_constant=_reject_constant,
        )
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Num):
        return v.text if v.integer else repr(float(v.text))
    return json.dumps(v, separators=(",", ":"))


def to_int(v):
    if isinstance(v, Num) and v.integer:
        n = int(v.text)
    elif isinstance(v, str) and INT_TEXT.fullmatch(v):
        n = int(v)
    else:
        return None
    return n if -(2**63) <= n < 2**63 else None


def to_double(v):
    if isinstance(v, Num):
        return float(v.text)
    if isinstance(v, str) and NUM_TEXT.fullmatch(v):
        return float(v)
    return None


def to_instant(v):
    if not (isinstance(v, str) and ISO.fullmatch(v)):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def is_product_path(path: str, folder: str = "/public_products/") -> bool:
    return path.endswith(".jsonl") and "/cdc-staging/" in path and folder in path


def classify(line: str, fields=(("name", "any"), ("price", "double"), ("updated_at", "instant"))):
    """(reason, change) for one line; change is a dict when valid."""
    obj = load(line)
    if obj is None:
        return "malformed_json", None
    payload = obj.get("payload")
    if not isinstance(payload, dict) or payload.get("id") is None:
        return "missing_key", None
    meta = obj.get("source_metadata")
    op = text_of(meta.get("change_type")) if isinstance(meta, dict) else None
    if op not in CHANGE_TYPES:
        return "unknown_op", None
    key = to_int(payload["id"])
    if key is None:
        return "bad_key", None
    seq = meta.get("seq")
    change = {
        "seq": int(seq.text) if isinstance(seq, Num) and seq.integer and -(2**63) <= int(seq.text) < 2**63 else None,
        "op": op,
        "id": key,
    }
    for name, kind in fields:
        value = payload.get(name)
        if op == "DELETE" or value is None:
            change[name] = None
            continue
        if kind == "any":
            converted = text_of(value)
        elif kind == "double":
            converted = to_double(value)
        elif kind == "instant":
            converted = to_instant(value)
        elif kind == "text":
            converted = value if isinstance(value, str) else None
        elif kind == "int":
            converted = to_int(value)
        else:
            raise ValueError(kind)
        if converted is None:
            return "bad_value", None
        change[name] = converted
    return None, change


def parse(lines, folder="/public_products/", fields=None):
    """(valid, rejected): valid changes with file_path/line_no, rejected (file, line_no, line, reason)."""
    valid, rejected = [], []
    for path, line_no, line in lines:
        if not is_product_path(path, folder):
            continue
        reason, change = classify(line, fields) if fields else classify(line)
        if reason:
            rejected.append((path, line_no, line, reason))
        else:
            valid.append({**change, "file_path": path, "line_no": line_no})
    return valid, rejected


def order_key(c):
    return (c["seq"] is not None, c["seq"] if c["seq"] is not None else 0, c["file_path"], c["line_no"])


def winners(changes):
    best = {}
    for c in changes:
        if c["id"] not in best or order_key(c) > order_key(best[c["id"]]):
            best[c["id"]] = c
    return best


def apply_latest(target, changes, columns=("id", "name", "price", "updated_at")):
    """Target rows (tuples) after the batch, newest change per key winning."""
    best = winners(changes)
    kept = [r for r in target if r[0] is None or r[0] not in best]
    return kept + [tuple(c[k] for k in columns) for c in best.values() if c["op"] != "DELETE"]


def apply_literal(target, changes, columns=("id", "name", "price", "updated_at")):
    kept_changes = [c for c in changes if c["id"] != 0]
    touched = {c["id"] for c in kept_changes}
    kept = [r for r in target if r[0] is None or r[0] not in touched]
    return kept + [tuple(c[k] for k in columns) for c in kept_changes if c["op"] != "DELETE"]


def bag(rows):
    return Counter(tuple(r) for r in rows)
