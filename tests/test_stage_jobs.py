"""Cross-stage audits and capture reports against plain-Python versions."""

import collections
import datetime as dt
import os
import tempfile

import pytest

from inflow.plans import capture_jobs, stage_audits
from inflow.sources.ledger import CursorLedger
from inflow.sources.tables import read_table
from inflow.sources.topics import file_target, file_topic_read
from tests import brute
from tests import reference_decoder as R

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def tables(folder):
    return {t: brute.load(folder, t) for t in ("source_orders", "topic_messages", "lake_orders", "capture_runs", "consumer_offsets")}


def test_reconcile_stages(spark, folder, tables):
    src, msgs, lake = tables["source_orders"], tables["topic_messages"], tables["lake_orders"]
    skeys = {r["order_id"] for r in src}
    tkeys = brute.topic_keys(msgs)
    lkeys = {r["order_id"] for r in lake} - {None}
    want = {
        "source": (len(src), len(skeys), 0, 0),
        "topic": (
            len(msgs),
            len(tkeys),
            len({r["order_id"] for r in src if r["created_at"] is not None} - tkeys),
            len(tkeys - skeys),
        ),
        "lake": (
            len(lake),
            len(lkeys),
            len({r["order_id"] for r in src if r["created_at"] is not None and r["amount"] > 0} - lkeys),
            len(lkeys - skeys),
        ),
    }
    got = {
        r["stage"]: (r["rows"], r["distinct_keys"], r["missing_keys"], r["unexpected_keys"])
        for r in stage_audits.reconcile_stages(spark, folder).collect()
    }
    assert got == want


def test_missing_in_lake(spark, folder, tables):
    src, msgs, offs, lake = (tables[t] for t in ("source_orders", "topic_messages", "consumer_offsets", "lake_orders"))
    pos = brute.positions(offs)
    lkeys = {r["order_id"] for r in lake}
    per_key = collections.defaultdict(list)
    for m in msgs:
        k = R.decode(m["value"])["order_id"]
        if k is not None:
            per_key[k].append(m["partition"] in pos and m["offset"] < pos[m["partition"]])
    want = {}
    for r in src:
        if r["amount"] > 0 and r["created_at"] is not None and r["order_id"] not in lkeys:
            seen = per_key.get(r["order_id"])
            stage = "not_published" if not seen else ("not_consumed" if not any(seen) else "lost")
            want[r["order_id"]] = (r["created_at"], stage)
    got = {r["order_id"]: (r["created_at"], r["stage"]) for r in stage_audits.missing_in_lake(spark, folder).collect()}
    assert got == want


def test_lookback_recapture(spark, folder, tables):
    c = brute.cursor(tables["capture_runs"]) - dt.timedelta(days=1)
    tkeys = brute.topic_keys(tables["topic_messages"])
    want = sorted(r["order_id"] for r in tables["source_orders"] if r["created_at"] is not None and r["created_at"] > c and r["order_id"] not in tkeys)
    got = sorted(r["order_id"] for r in capture_jobs.lookback_recapture(spark, folder).collect())
    assert got == want


def test_missed_by_cursor(spark, folder, tables):
    src = sorted(tables["source_orders"], key=lambda r: r["order_id"])
    c = brute.cursor(tables["capture_runs"])
    tkeys = brute.topic_keys(tables["topic_messages"])
    want, later = {}, None
    for r in src:
        ts = r["created_at"]
        if r["order_id"] not in tkeys and (ts is None or ts <= c):
            if ts is None:
                reason = "null_created_at"
            elif ts <= brute.EPOCH:
                reason = "not_after_epoch"
            elif later is not None and later > ts:
                reason = "back_dated"
            else:
                reason = "unexplained"
            want[r["order_id"]] = (ts, reason)
        if ts is not None:
            later = ts if later is None else max(later, ts)
    got = {r["order_id"]: (r["created_at"], r["reason"]) for r in capture_jobs.missed_by_cursor(spark, folder).collect()}
    assert got == want


def test_ingest_rate_hourly(spark, folder, tables):
    def hour(t):
        return t.replace(minute=0, second=0, microsecond=0)

    counts = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in tables["source_orders"]:
        if r["created_at"] is not None:
            counts[hour(r["created_at"])][0] += 1
    for m in tables["topic_messages"]:
        counts[hour(m["timestamp"])][1] += 1
        if R.reason(m["value"]) is not None:
            counts[hour(m["timestamp"])][3] += 1
    for r in tables["lake_orders"]:
        counts[hour(r["file_time"])][2] += 1
    got = {
        r["hour"]: [r["inserted"], r["published"], r["stored"], r["rejected"]]
        for r in stage_audits.ingest_rate_hourly(spark, folder).collect()
    }
    assert got == dict(counts)


def _latencies(tables):
    first = {}
    for r in tables["lake_orders"]:
        k = r["order_id"]
        first[k] = min(first.get(k, r["file_time"]), r["file_time"])
    return sorted(
        (first[r["order_id"]] - r["created_at"]).total_seconds()
        for r in tables["source_orders"]
        if r["created_at"] is not None and r["order_id"] in first
    )


def test_approx_latency_percentiles_rank_error(spark, folder, tables):
    lat = _latencies(tables)
    row = stage_audits.approx_latency_percentiles(spark, folder).first()
    assert row["matched"] == len(lat)
    n = len(lat)
    for p, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds"), (0.99, "p99_seconds")):
        v = row[col]
        assert v in lat
        ranks = [i for i, x in enumerate(lat) if x == v]
        target = p * (n - 1)
        assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_ledger_replay_audit(spark, folder, tables):
    tkeys = brute.topic_keys(tables["topic_messages"])
    want = set()
    for run in tables["capture_runs"]:
        if run["status"] not in ("ok", "save_failed", "replay"):
            continue
        end = run["cursor_to"] if run["cursor_to"] is not None else run["started_at"]
        for r in tables["source_orders"]:
            ts = r["created_at"]
            if ts is not None and run["cursor_from"] < ts <= end:
                want.add((run["run_id"], r["order_id"], r["order_id"] in tkeys))
    got = {(r["run_id"], r["order_id"], r["published"]) for r in capture_jobs.ledger_replay_audit(spark, folder).collect()}
    assert got == want


def test_published_by_the_run_itself(spark, folder, tables):
    """A plain loop over runs and messages."""
    source = {r["order_id"]: r["created_at"] for r in tables["source_orders"]}
    runs = [r for r in tables["capture_runs"] if r["status"] != "read_failed"]

    def covers(run, key):
        end = run["cursor_to"] if run["cursor_to"] is not None else run["started_at"]
        return source.get(key) is not None and run["cursor_from"] < source[key] <= end

    owned = set()
    for m in tables["topic_messages"]:
        key = R.decode(m["value"])["order_id"]
        owners = [r["run_id"] for r in runs if covers(r, key) and r["started_at"] <= m["timestamp"]]
        if owners:
            owned.add((max(owners), key))
    want = {(r["run_id"], r["status"], key, source[key], (r["run_id"], key) in owned) for r in runs for key in source if covers(r, key)}
    got = [tuple(r) for r in capture_jobs.ledger_replay_audit_columns(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_capture_run_summary(spark, folder, tables):
    tkeys = brute.topic_keys(tables["topic_messages"])
    want = {}
    for run in tables["capture_runs"]:
        covered = published = 0
        if run["status"] in ("ok", "save_failed", "replay"):
            end = run["cursor_to"] if run["cursor_to"] is not None else run["started_at"]
            for r in tables["source_orders"]:
                if r["created_at"] is not None and run["cursor_from"] < r["created_at"] <= end:
                    covered += 1
                    published += r["order_id"] in tkeys
        want[run["run_id"]] = (covered, published, covered - published)
    got = {
        r["run_id"]: (r["covered_rows"], r["published_rows"], r["skipped_rows"])
        for r in capture_jobs.capture_run_summary(spark, folder).collect()
    }
    assert got == want


def test_capture_cycle_on_the_recorded_ledger(spark, folder, tables):
    work = tempfile.mkdtemp(prefix="inflow-test-")
    ledger = CursorLedger(spark, f"{work}/ledger", history=read_table(spark, folder, "capture_runs"))
    cursor = brute.cursor(tables["capture_runs"])
    out = capture_jobs.publish_increment(read_table(spark, folder, "source_orders"), ledger, file_target(f"{work}/topic"), f"{work}/stage")
    want = {r["order_id"]: r for r in tables["source_orders"] if r["created_at"] is not None and r["created_at"] > cursor}
    assert sorted(r["order_id"] for r in out.collect()) == sorted(want)
    messages = file_topic_read(spark, f"{work}/topic").collect()
    assert len(messages) == len(want)
    for m in messages:
        d = R.decode(m["value"])
        assert {f: d[f] for f in R.FIELDS} == {f: want[d["order_id"]][f] for f in R.FIELDS}
    oldest_first = sorted(want.values(), key=lambda r: (r["created_at"], r["order_id"]))
    assert [R.decode(m["value"])["order_id"] for m in sorted(messages, key=lambda m: m["offset"])] == [r["order_id"] for r in oldest_first]
    runs = ledger.runs().collect()
    assert len(runs) == len(tables["capture_runs"]) + 1
    new = max(runs, key=lambda r: r["run_id"])
    assert new["cursor_from"] == cursor and new["cursor_to"] == max(r["created_at"] for r in want.values())
