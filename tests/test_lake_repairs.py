"""Rewriting a lake in place: repairs, status changes, and rows that a stream appends meanwhile."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from inflow.plans import lake_jobs, lake_repairs
from inflow.schemas import LAKE_COLUMNS, LAKE_SCHEMA, SOURCE_SCHEMA
from inflow.sources.tables import read_table
from inflow.sources.versions import VersionedLake
from inflow.streaming.ingest import write_batch
from tests import brute


def _rows(df):
    return sorted((tuple(r[c] for c in LAKE_COLUMNS) for r in df.collect()), key=repr)


def _repaired(folder):
    lake, messages, offsets = (brute.load(folder, n) for n in ("lake_orders", "topic_messages", "consumer_offsets"))

    def order(r):
        names = ("file_time", "file_path", "created_at", "amount", "customer_name", "restaurant_name", "item", "order_status")
        return tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in names)

    place, waiting = (lambda m: (m["partition"], m["offset"])), brute.pending(messages, offsets)
    ahead = {place(m) for m in waiting}
    consumed = brute.kept_rows([m for m in messages if place(m) not in ahead])
    best = brute.first_per_key(consumed, lambda r: (r["timestamp"], r["partition"], r["offset"])) | brute.first_per_key(lake, order)
    return brute.as_lake(r | {"date": r["created_at"] and r["created_at"].date()} for r in best.values())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repair_and_second_repair(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = lake_repairs.repair_lake(spark, folder)
    assert _rows(got) == _repaired(folder)
    again = got.withColumns({"file_time": F.lit(dt.datetime(2026, 6, 1)), "file_path": F.lit("one")})
    topic, offsets = read_table(spark, folder, "topic_messages"), read_table(spark, folder, "consumer_offsets")
    consumed = lake_repairs.with_consumed_flag(topic, offsets).where("consumed")
    assert _rows(lake_repairs.repaired_orders(again, consumed)) == _rows(got)


def _order(key, status="PLACED", day=1):
    # A made-up order.
    return (key, "c", "r", "i", decimal.Decimal("5.00"), status, dt.datetime(2026, 5, day), dt.date(2026, 5, day))


@pytest.mark.parametrize("job", [lake_repairs.repair_lake, lake_jobs.dedup_lake, lake_jobs.lake_compaction, lake_repairs.refresh_lake_status])
def test_rows_appended_during_a_rewrite_stay(spark, small, tmp_path, monkeypatch, job):
    appended, keys = f"{tmp_path}/appended", [10**8, 10**8 + 1, 10**8 + 2, 10**8 + 3]

    def append(batch):
        write_batch(spark.createDataFrame([_order(keys[batch])], LAKE_SCHEMA), appended, "stream", batch)

    append(0)
    append(1)
    module = lake_repairs if job.__module__ == lake_repairs.__name__ else lake_jobs
    write = module.write_lake

    def write_while_a_stream_runs(*args, **kwargs):
        write(*args, **kwargs)
        append(2)

    table = f"lake_{job.__name__}_{os.path.basename(tmp_path).replace('-', '_')}"
    monkeypatch.setattr(module, "write_lake", write_while_a_stream_runs)
    first = job(spark, small, table=table, appended=appended).count()
    monkeypatch.setattr(module, "write_lake", write)
    append(3)
    for _ in range(2):
        found = [r["order_id"] for r in spark.table(table).where(F.col("order_id") >= keys[0]).collect()]
        assert sorted(found) == keys
        job(spark, small, table=table, appended=appended)
    assert spark.table(table).count() >= first


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_refreshed_statuses_are_those_of_the_source(spark, data_root, name):
    folder = os.path.join(data_root, name)
    now = {r["order_id"]: r["order_status"] for r in brute.load(folder, "source_orders")}
    want = brute.as_lake(r | {"order_status": now.get(r["order_id"], r["order_status"])} for r in brute.load(folder, "lake_orders"))
    assert _rows(lake_repairs.refresh_lake_status(spark, folder)) == want


def test_a_refresh_rewrites_only_dates_with_changed_statuses(spark, tmp_path):
    def source(changed):
        rows = [(k, "c", "r", "i", decimal.Decimal("5.00"), "DELIVERED" if k in changed else "PLACED", dt.datetime(2026, 5, 1)) for k in range(1, 5)]
        spark.createDataFrame(rows, SOURCE_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/source_orders.parquet")

    stored = spark.createDataFrame([_order(1), _order(2, day=2), _order(3, None, 3), _order(9, None, 4), (*_order(4)[:6], None, None)], LAKE_SCHEMA)
    stored.withColumns({"file_path": F.lit("f"), "file_time": F.lit(dt.datetime(2026, 5, 9))}).write.parquet(f"{tmp_path}/lake_orders.parquet")
    table = f"lake_{os.path.basename(tmp_path).replace('-', '_')}"

    def refresh():
        rows = lake_repairs.refresh_lake_status(spark, str(tmp_path), table=table).collect()
        files = {r["date"]: r["file_path"] for r in VersionedLake(spark, table).version().collect()}
        return {r["order_id"]: r["order_status"] for r in rows}, files

    source({1})
    statuses, files = refresh()
    assert statuses == {1: "DELIVERED", 2: "PLACED", 3: "PLACED", 4: "PLACED", 9: None}
    assert refresh() == (statuses, files)
    source({1, 2, 4})
    later, moved = refresh()
    assert later == statuses | {2: "DELIVERED", 4: "DELIVERED"}
    assert {d for d in files if files[d] != moved[d]} == {dt.date(2026, 5, 2), None}
