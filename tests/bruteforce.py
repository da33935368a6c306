"""Plain-Python statements of the relay's rules, used to check the Spark jobs.

Each function handles one record at a time and is only meant for small test
inputs; the library itself never runs these.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, getcontext

import numpy as np

getcontext().prec = 1200

TARGET = ("groups", "vehicle-monitoring", "can-logger")


def decode_key(key):
    if key is None:
        return None
    rest = key[11:].rstrip("/")
    seg = rest.split("/")
    if len(seg) < 6:
        return (False, None, None, None, None)
    return (True, seg[0], seg[1], seg[3][3:], seg[5])


def _reject_constant(name):
    raise ValueError(name)


def _strict_load(text):
    return json.loads(
        text,
        parse_constant=_reject_constant,
        parse_float=lambda s: ("num", s),
        parse_int=lambda s: ("num", s),
    )


def body_status(value, field="velocity"):
    """(status, number) of a JSON body for a top-level field."""
    if value is None:
        return None, None
    if value.lower() == "null":
        return "null_body", None
    try:
        if value.strip(" \t\n\r") != value.strip(" \t\n\r") or not value.strip(" \t\n\r"):
            raise ValueError
        doc = _strict_load(value)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(doc, dict):
        return "not_object", None
    if field not in doc:
        return "missing", None
    member = doc[field]
    if member is None:
        return "null_field", 0.0
    if isinstance(member, tuple) and member[0] == "num":
        return "ok", float(member[1])
    return "not_numeric", None


def six_decimal_text(x):
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    neg = math.copysign(1.0, x) < 0
    if math.isinf(x):
        return ("-" if neg else "") + "Infinity"
    d = Decimal(abs(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return ("-" if neg else "") + format(d, "f")


_READING = re.compile(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)")


def float_reading(text):
    """Nearest float32 of a reading text, widened to a Python float."""
    if text is None:
        return None
    core = text.strip(" \t\n\x0b\f\r")
    if not _READING.fullmatch(core):
        return None
    if core.lstrip("+-") == "NaN":
        return float("nan")
    if core.lstrip("+-") == "Infinity":
        return float("-inf") if core.startswith("-") else float("inf")
    d = Decimal(core)
    with np.errstate(over="ignore"):
        f = np.float32(float(d))
    # correct the double rounding step where it matters: pick the nearest float32
    cands = [f, np.nextafter(f, np.float32(np.inf)), np.nextafter(f, np.float32(-np.inf))]
    finite = [c for c in cands if np.isfinite(c)]
    if not finite:
        return float(f)
    best = min(finite, key=lambda c: (abs(Decimal(float(c)) - d), int(np.frombuffer(c.tobytes(), np.uint32)[0]) & 1))
    if abs(d) > Decimal(float(np.finfo(np.float32).max)) * (1 + Decimal(2) ** -25):
        return float("-inf") if d < 0 else float("inf")
    res = float(best)
    if res == 0.0 and (d < 0 or core.startswith("-")):
        return -0.0
    return res


def text(b):
    return None if b is None else b.decode("utf-8")


def annotate(row, target=TARGET, field="velocity"):
    """The relay's view of one broker record (None if key or value is null)."""
    key, value = text(row["key"]), text(row["value"])
    if key is None or value is None:
        return None
    valid, scope, scope_id, bucket_id, object_id = decode_key(key)
    in_target = bool(valid) and (scope, scope_id, bucket_id) == target
    status = number = None
    if in_target:
        status, number = body_status(value, field)
    value_text = six_decimal_text(number) if status in ("ok", "null_field") else None
    return {
        "partition": row["partition"],
        "offset": row["offset"],
        "key": key,
        "value": value,
        "valid_key": valid,
        "scope": scope,
        "scope_id": scope_id,
        "bucket_id": bucket_id,
        "object_id": object_id,
        "in_target": in_target,
        "status": status,
        "number": number,
        "value_text": value_text,
    }


def reject_reason(a):
    if not a["valid_key"]:
        return "invalid_key"
    if a["in_target"] and a["status"] not in ("ok", "null_field"):
        return a["status"]
    return None


def mean(values):
    """Mean as Spark computes it up to summation order (compare with a tolerance)."""
    values = list(values)
    if not values:
        return None
    return math.fsum(values) / len(values)
