"""Lake write jobs: round trips, rewrites, compaction and the reader jobs with parameters."""

import datetime as dt
import decimal
import os
import tempfile

import pytest

from inflow.plans import capture_jobs, lake_jobs, lake_reports
from inflow.schemas import LAKE_COLUMNS, LAKE_SCHEMA
from inflow.sources.lake import FORMATS, lake_file_counts, read_lake, write_lake
from tests import brute
from tests import reference_decoder as R

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(df, cols=LAKE_COLUMNS):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _stored(folder):
    return brute.as_lake(brute.load(folder, "lake_orders"))


@pytest.mark.parametrize("fmt", FORMATS)
def test_lake_write_format_round_trip(spark, folder, fmt):
    assert _rows(lake_jobs.lake_write_format(spark, folder, format=fmt)) == _stored(folder)


@pytest.mark.parametrize("fmt", FORMATS)
def test_text_formats_keep_awkward_values(spark, fmt):
    # Made-up rows: spaces, quotes, separators, newlines, empty text against NULL.
    rows = [
        (1, "  Ana  ", 'Café "Q", Ltd', "a\nb", decimal.Decimal("0.01"), "", dt.datetime(2026, 3, 1, 1, 2, 3, 456789), dt.date(2026, 3, 1)),
        (2, None, "赵吴", "é", decimal.Decimal("99999999.99"), None, None, None),
        (3, "", "x", "y", decimal.Decimal("-5.00"), "PLACED", dt.datetime(1970, 1, 1), dt.date(1970, 1, 1)),
    ]
    path = f"{tempfile.mkdtemp(prefix='inflow-test-')}/lake"
    write_lake(spark.createDataFrame(rows, LAKE_SCHEMA), path, fmt=fmt)
    assert _rows(read_lake(spark, path, fmt=fmt)) == sorted(rows, key=repr)


def test_dedup_lake_keeps_first_arrival(spark, folder):
    lake = brute.load(folder, "lake_orders")

    def order(r):
        return tuple(
            (r[c] is not None, r[c] if r[c] is not None else 0)
            for c in ("file_time", "file_path", "created_at", "amount", "customer_name", "restaurant_name", "item", "order_status")
        )

    best = brute.first_per_key(lake, order)
    got = lake_jobs.dedup_lake(spark, folder, table=f"dedup_{os.path.basename(folder).replace('.', '_')}")
    assert _rows(got) == brute.as_lake(best.values())


def test_compaction_keeps_rows_and_bounds_files(spark, folder):
    limit = 40
    got = lake_jobs.lake_compaction(spark, folder, max_rows_per_file=limit, table=f"compact_{os.path.basename(folder).replace('.', '_')}")
    assert _rows(got) == _stored(folder)
    per_date = {}
    for r in brute.load(folder, "lake_orders"):
        per_date[r["date"]] = per_date.get(r["date"], 0) + 1
    for r in got.select("date", "new_files").distinct().collect():
        assert 1 <= r["new_files"] <= -(-per_date[r["date"]] // limit)


def test_rebuild_lake_from_source(spark, folder):
    src = brute.load(folder, "source_orders")
    want = sorted(
        (
            (r["order_id"], r["customer_name"], r["restaurant_name"], r["item"], r["amount"], r["order_status"], r["created_at"], r["created_at"].date())
            for r in src
            if r["created_at"] is not None and r["created_at"] > brute.EPOCH and r["amount"] > 0
        ),
        key=repr,
    )
    assert _rows(lake_jobs.rebuild_lake_from_source(spark, folder)) == want


def test_encode_messages_decode_to_source_values(spark, folder):
    src = {r["order_id"]: r for r in brute.load(folder, "source_orders")}
    for r in capture_jobs.encode_messages(spark, folder).collect():
        d = R.decode(r["value"].encode("utf-8"))
        assert {f: d[f] for f in R.FIELDS} == {f: src[r["order_id"]][f] for f in R.FIELDS}


def test_publish_keyed_messages(spark, folder):
    rows = capture_jobs.publish_keyed_messages(spark, folder, partitions=8).collect()
    by_key = {}
    for r in rows:
        key = bytes(r["key"]).decode("utf-8")
        assert key == str(int(key)) and 0 <= r["partition"] < 8
        assert by_key.setdefault(key, r["partition"]) == r["partition"]
        assert R.decode(r["value"].encode("utf-8"))["order_id"] == int(key)


def test_lake_scan_date_range_bounds(spark, folder):
    lake = brute.load(folder, "lake_orders")
    dates = sorted({r["date"] for r in lake if r["date"] is not None})
    first, last = dates[len(dates) // 3], dates[2 * len(dates) // 3]
    want = brute.as_lake(r for r in lake if r["date"] is not None and first <= r["date"] <= last)
    assert _rows(lake_reports.lake_scan_date_range(spark, folder, first=first, last=last)) == want
    open_end = brute.as_lake(r for r in lake if r["date"] is not None and r["date"] >= first)
    assert _rows(lake_reports.lake_scan_date_range(spark, folder, first=first)) == open_end
    assert len(_rows(lake_reports.lake_scan_date_range(spark, folder))) == len(lake)


def test_lake_preview_returns_actual_rows(spark, folder):
    stored = {}
    for t in _stored(folder):
        stored[t] = stored.get(t, 0) + 1
    got = _rows(lake_reports.lake_preview(spark, folder, n=7))
    assert len(got) == min(7, sum(stored.values()))
    for t in set(got):
        assert got.count(t) <= stored.get(t, 0)


def test_customer_lookup_is_exact(spark, folder):
    lake = brute.load(folder, "lake_orders")
    name = next(r["customer_name"] for r in sorted(lake, key=lambda r: r["order_id"]) if r["customer_name"])
    for probe in (name, f" {name}", name.upper()):
        want = brute.as_lake(r for r in lake if r["customer_name"] == probe)
        assert _rows(lake_reports.customer_lookup(spark, folder, name=probe)) == want


def test_approx_distinct_keys_by_date(spark, folder):
    exact = {}
    for r in brute.load(folder, "lake_orders"):
        rows, keys = exact.setdefault(r["date"], [0, set()])
        exact[r["date"]][0] += 1
        if r["order_id"] is not None:
            keys.add(r["order_id"])
    for r in lake_reports.approx_distinct_keys_by_date(spark, folder).collect():
        rows, keys = exact[r["date"]]
        assert r["rows"] == rows
        n = len(keys)
        if n <= 100:
            assert r["approx_keys"] == n
        else:
            assert abs(r["approx_keys"] - n) <= 0.05 * n


def test_file_counts_per_date(spark):
    rows = [(i, "c", "r", "i", decimal.Decimal("1.00"), "PLACED", None, dt.date(2026, 3, 1 + i % 2)) for i in range(10)]
    path = f"{tempfile.mkdtemp(prefix='inflow-test-')}/lake"
    write_lake(spark.createDataFrame(rows, LAKE_SCHEMA).repartition(3), path, max_records_per_file=2)
    counts = {r["_date"]: r["new_files"] for r in lake_file_counts(spark, path).collect()}
    assert set(counts) == {dt.date(2026, 3, 1), dt.date(2026, 3, 2)}
    assert all(v >= 3 for v in counts.values())
