"""Following single orders through all stages, and orders that only misspelt messages hold."""

import json
import os

import pytest

from inflow.functions.mending import mend_message
from inflow.plans import lake_repairs, order_insights, stage_audits
from tests import brute
from tests import reference_decoder as R


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_order_journey(spark, data_root, name):
    folder = os.path.join(data_root, name)
    source, messages, offsets, lake = (brute.load(folder, n) for n in ("source_orders", "topic_messages", "consumer_offsets", "lake_orders"))
    sent, stored, ranges = {}, {}, {}
    for o in offsets:
        if None not in (o["committed_at"], o["start_offset"], o["end_offset"]):
            ranges.setdefault(o["partition"], []).append(o)
    for m in messages:
        d = R.decode(m["value"])
        covering = [o["committed_at"] for o in ranges.get(m["partition"], ()) if m["offset"] is not None and o["start_offset"] <= m["offset"] < o["end_offset"]]
        sent.setdefault(d["order_id"], []).append((m["timestamp"], covering, d["amount"] is not None and d["amount"] > 0))
    for r in lake:
        stored.setdefault(r["order_id"], []).append(r["file_time"])
    least, want = (lambda values: min((v for v in values if v is not None), default=None)), []
    for r in source:
        found = sent.get(r["order_id"], []) if r["order_id"] is not None else []
        times = least(t for t, _, _ in found), least(c for _, cs, _ in found for c in cs), least(stored.get(r["order_id"], []) if r["order_id"] is not None else [])
        usable = any(cs and good for _, cs, good in found)
        outcome = "stored" if times[2] else "not_published" if not found else "not_consumed" if not times[1] else "lost" if usable else "filtered"
        want.append((r["order_id"], r["created_at"], *times, outcome))
    got = [tuple(r) for r in stage_audits.order_journey(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _mended(value):
    """The message decoded with both allowances, one object at a time."""
    given = R.parse_object(value)
    if given is None:
        return None
    pairs = json.loads(bytes(value), object_pairs_hook=list, parse_float=R.decimal.Decimal)
    fields = {}
    for f in R.FIELDS:
        similar = [v for k, v in pairs if k.isascii() and k.lower() == f]
        if f in given or len(similar) == 1:
            fields[f] = given[f] if f in given else similar[0]
    key = fields.get("order_id")
    if isinstance(key, str) and key.isascii() and key.isdigit():
        fields["order_id"] = int(key)
    return R.decode(json.dumps(fields, default=float).encode())


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_recovered_orders_and_a_second_run(spark, data_root, name, tmp_path):
    folder = os.path.join(data_root, name)
    messages, lake = brute.load(folder, "topic_messages"), brute.load(folder, "lake_orders")
    kept = brute.kept_rows(messages)
    known, places = {r["order_id"] for r in [*lake, *kept]}, {(r["partition"], r["offset"]) for r in kept}
    rows = []
    for m in messages:
        d = None if (m["partition"], m["offset"]) in places else _mended(m["value"])
        if d and d["order_id"] is not None and d["order_id"] not in known and d["amount"] is not None and d["amount"] > 0:
            rows.append(d | {"date": R.utc_date(d["created_at"]), "arrival": (m["timestamp"], m["partition"], m["offset"])})
    got = lake_repairs.recover_rejected_messages(spark, folder, f"{tmp_path}/lake")
    assert brute.as_lake(r.asDict() for r in got.collect()) == brute.as_lake(brute.first_per_key(rows, lambda r: r["arrival"]).values())
    assert lake_repairs.recover_rejected_messages(spark, folder, f"{tmp_path}/lake").count() == 0


def test_mended_messages():
    # Messages made up for this test.
    assert mend_message('{"ORDER_ID": "007", "Amount":1.50, "item":"a\\"b", "x":{"item":1}}') == '{"order_id":7,"item":"a\\"b","amount":1.50}'
    assert mend_message('{"order_id":"1a","ITEM":1,"Item":2}') == '{"order_id":"1a"}'
    assert mend_message("{ }") == "{}" and mend_message('{"item":\'x\'}') == '{"item":\'x\'}'


def test_parameters(spark, small):
    one = order_insights.restaurant_recommendations(spark, small, n=1).collect()
    assert one and all(r.position == 1 for r in one) and len({r.restaurant_name for r in one}) == len(one)
    assert order_insights.suspicious_amounts(spark, small, factor=1.5).count() > order_insights.suspicious_amounts(spark, small).count()
