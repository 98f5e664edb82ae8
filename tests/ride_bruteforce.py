"""Brute-force reading of ride messages in plain Python, for comparison."""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

import pyarrow.parquet as pq

DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def java_double(x: float) -> str:
    """Java's Double.toString for finite doubles, from Python's shortest repr."""
    if x == 0:
        return "0.0" if math.copysign(1, x) > 0 else "-0.0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    point = len(digits) + exp          # digits before the decimal point
    prefix = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{prefix}0.{'0' * -point}{ds}"
        whole, frac = ds[:point].ljust(point, "0"), ds[point:]
        return f"{prefix}{whole}.{frac or '0'}"
    return f"{prefix}{ds[0]}.{ds[1:] or '0'}E{point - 1}"


class Number(str):
    """A JSON number kept as the text it was written with."""


def classify(data: bytes):
    """(reason, ride_id, latitude, longitude) with reason None when valid."""
    text = data.decode("utf-8", "replace")
    try:
        obj = json.loads(text, parse_float=Number, parse_int=Number,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json", None, None, None
    if not isinstance(obj, dict):
        return "not_object", None, None, None
    if any(obj.get(k) is None for k in ("ride_id", "latitude", "longitude")):
        return "missing_field", None, None, None
    rid = obj["ride_id"]
    coords = []
    for k in ("latitude", "longitude"):
        v = obj[k]
        if isinstance(v, bool) or not isinstance(v, str):
            return "bad_type", None, None, None
        if not isinstance(v, Number) and not DECIMAL.match(v):
            return "bad_type", None, None, None
        coords.append(float(v))
    if isinstance(rid, (dict, list)):
        return "bad_type", None, None, None
    rid_text = "true" if rid is True else "false" if rid is False else str.__str__(rid)
    return None, rid_text, coords[0], coords[1]


def messages(tables_dir: str) -> list[dict]:
    rows = pq.read_table(f"{tables_dir}/ride_messages.parquet").to_pylist()
    for r in rows:
        r["value"] = r["data"].decode("utf-8", "replace")
        r["reason"], r["ride_id"], r["latitude"], r["longitude"] = classify(r["data"])
    return rows


def first_per_msg(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r["msg_id"] not in seen:
            seen.add(r["msg_id"])
            out.append(r)
    return out
