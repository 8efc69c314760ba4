"""A plain-Python statement of the message rules, used to check the Spark jobs row by row.

It is deliberately naive: one message at a time, standard-library JSON.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
FIELDS = ("order_id", "customer_name", "restaurant_name", "item", "amount", "order_status", "created_at")
TEXT = ("customer_name", "restaurant_name", "item", "order_status")
ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$"
)
UTC = dt.timezone.utc


def parse_object(value: bytes | None):
    """The top-level JSON object of a payload, or None when it is not exactly one object."""
    if value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"), parse_float=decimal.Decimal)
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def _amount(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, decimal.Decimal)):
        d = decimal.Decimal(v)
    elif isinstance(v, str):
        try:
            d = decimal.Decimal(v)
        except decimal.InvalidOperation:
            return None
        if not d.is_finite() or v != v.strip():
            return None
    else:
        return None
    q = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return None if abs(q) >= 100000000 else q


def _created(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, decimal.Decimal)):
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(v * 1_000_000))
    if not isinstance(v, str):
        return None
    m = ISO.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    micros = int((frac or "0").ljust(6, "0"))
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        t = t - sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return t


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, decimal.Decimal)):
        return str(v)
    return None


def decode(value: bytes | None) -> dict:
    """The seven typed fields of one message (naive UTC datetimes)."""
    obj = parse_object(value)
    out = dict.fromkeys(FIELDS)
    if obj is None:
        return out
    oid = obj.get("order_id")
    if isinstance(oid, int) and not isinstance(oid, bool) and INT_MIN <= oid <= INT_MAX:
        out["order_id"] = oid
    for f in TEXT:
        out[f] = _text(obj.get(f))
    out["amount"] = _amount(obj.get("amount"))
    out["created_at"] = _created(obj.get("created_at"))
    return out


def reason(value: bytes | None) -> str | None:
    """Why the message is rejected, or None when it is kept."""
    if value is None or len(value) == 0:
        return "empty"
    if parse_object(value) is None:
        return "malformed"
    d = decode(value)
    if d["order_id"] is None:
        return "null_key"
    if d["amount"] is None:
        return "bad_amount"
    if d["amount"] <= 0:
        return "non_positive_amount"
    return None


def warning(value: bytes | None) -> str | None:
    if reason(value) is not None:
        return None
    obj = parse_object(value)
    if obj.get("created_at") is None:
        return "missing_created_at"
    return "bad_created_at" if decode(value)["created_at"] is None else None


def utc_date(t: dt.datetime | None) -> dt.date | None:
    return None if t is None else t.date()
