"""Plain-Python versions of the jobs that have no reference SQL, row by row over whole tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq

from tests import reference_decoder as R

EPOCH = dt.datetime(1970, 1, 1)


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def load(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return [{k: _naive(v) for k, v in r.items()} for r in rows]


LAKE = ("order_id", "customer_name", "restaurant_name", "item", "amount", "order_status", "created_at", "date")


def kept_rows(messages: list[dict]) -> list[dict]:
    """Decoded, cleaned rows with their message coordinates."""
    out = []
    for m in messages:
        d = R.decode(m["value"])
        if d["order_id"] is not None and d["amount"] is not None and d["amount"] > 0:
            d["date"] = R.utc_date(d["created_at"])
            d.update(partition=m["partition"], offset=m["offset"], timestamp=m["timestamp"])
            out.append(d)
    return out


def positions(offsets: list[dict]) -> dict[int, int]:
    committed = [o["batch_id"] for o in offsets if o["committed_at"] is not None]
    if not committed:
        return {}
    last = max(committed)
    pos: dict[int, int] = {}
    for o in offsets:
        if o["batch_id"] == last:
            pos[o["partition"]] = max(pos.get(o["partition"], o["end_offset"]), o["end_offset"])
    return pos


def pending(messages: list[dict], offsets: list[dict]) -> list[dict]:
    pos = positions(offsets)
    return [m for m in messages if m["partition"] not in pos or m["offset"] >= pos[m["partition"]]]


def first_per_key(rows: list[dict], order) -> dict:
    best = {}
    for r in rows:
        k = r["order_id"]
        if k not in best or order(r) < order(best[k]):
            best[k] = r
    return best


def as_lake(rows) -> list[tuple]:
    return sorted((tuple(r[c] for c in LAKE) for r in rows), key=repr)


def cursor(ledger: list[dict]) -> dt.datetime:
    saved = [r["cursor_to"] for r in ledger if r["cursor_to"] is not None]
    return max(saved) if saved else EPOCH


def topic_keys(messages: list[dict]) -> set:
    return {R.decode(m["value"])["order_id"] for m in messages} - {None}


def counter(items) -> dict:
    return dict(collections.Counter(items))
