"""Jobs whose stored results grow with every batch: live sales and the capture walkthrough."""

import datetime as dt
import decimal
import os
import random

import pyarrow.parquet as pq
import pytest

from inflow.plans import stream_jobs
from inflow.sources.topics import file_topic_stream
from inflow.streaming import sales
from tests import brute


def _sales(messages):
    totals = {}
    best = brute.first_per_key(brute.kept_rows(messages), lambda r: (r["timestamp"], r["partition"], r["offset"]))
    for r in best.values():
        hour = r["created_at"] and r["created_at"].replace(minute=0, second=0, microsecond=0)
        orders, total = totals.get((hour, r["restaurant_name"]), (0, decimal.Decimal(0)))
        totals[hour, r["restaurant_name"]] = orders + 1, total + r["amount"]
    return {(*k, *v) for k, v in totals.items()}


def test_live_sales_over_the_whole_topic(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = stream_jobs.live_restaurant_sales(spark, folder).collect()
    assert {tuple(r) for r in got} == _sales(brute.load(folder, "topic_messages")) and len(got) == len({(r[0], r[1]) for r in got})


def test_live_sales_do_not_depend_on_cuts_restarts_or_redone_batches(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(sales, "WHOLE_EVERY", 2)
    table = pq.read_table(os.path.join(small, "topic_messages.parquet"))
    order = list(range(table.num_rows))
    random.Random(7).shuffle(order)
    os.makedirs(f"{tmp_path}/topic")
    for n in range(4):
        pq.write_table(table.take(order[n::4]), f"{tmp_path}/topic/{n}.parquet")
        for redo in range(2 if n in (1, 2) else 1):
            for name in (str(n), f".{n}.crc") if redo else ():
                os.remove(f"{tmp_path}/cp/commits/{name}")  # as if the run had stopped before it committed
            topic = file_topic_stream(spark, f"{tmp_path}/topic", max_files=1)
            sales.start_restaurant_sales(topic, f"{tmp_path}/lake", f"{tmp_path}/totals", f"{tmp_path}/cp", available_now=True, buckets=2).awaitTermination()
    assert {tuple(r) for r in sales.read_sales(spark, f"{tmp_path}/totals").collect()} == _sales(table.to_pylist())


@pytest.mark.parametrize("cuts", [None, ["2026-03-05"], ["2020-01-01", "2026-04-02", "2026-04-03"]])
def test_capture_walkthrough(spark, small, cuts):
    given = {} if cuts is None else {"cuts": [dt.datetime.fromisoformat(c).replace(tzinfo=dt.timezone.utc) for c in cuts]}
    bounds = [dt.datetime.fromisoformat(c) for c in cuts or ["2026-04-01", "2026-04-16"]]
    source, want, cursor, sent = brute.load(small, "source_orders"), [], brute.EPOCH, []
    for step, end in enumerate([*bounds, None, None], 1):
        here = [r for r in source if end is None or r["created_at"] is None or r["created_at"] < end]
        new = [r for r in here if r["created_at"] is not None and r["created_at"] > cursor]
        sent += new
        cursor = max([cursor, *(r["created_at"] for r in new)])
        kept = [r["amount"] for r in sent if r["amount"] > 0]
        want.append((step, len(here), len(new), cursor, len(kept), sum(kept, decimal.Decimal(0))))
    assert [tuple(r) for r in stream_jobs.capture_cycle_scenario(spark, small, **given).collect()] == want
