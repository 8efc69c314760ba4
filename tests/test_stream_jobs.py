"""Streaming jobs: results equal the plain-Python versions; restarts and redos add nothing."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inflow.operators.audits import ingest_rate
from inflow.operators.cleaning import ingest_rows
from inflow.plans import lake_jobs, stream_jobs
from inflow.schemas import ENVELOPE_SCHEMA, LAKE_COLUMNS
from inflow.sources.tables import read_table
from inflow.sources.topics import file_topic_stream
from inflow.streaming import ingest
from tests import brute

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _lake_rows(df):
    return sorted((tuple(r[c] for c in LAKE_COLUMNS) for r in df.collect()), key=repr)


def test_stream_ingest_equals_clean_messages(spark, folder):
    want = brute.as_lake(brute.kept_rows(brute.load(folder, "topic_messages")))
    assert _lake_rows(stream_jobs.stream_ingest_lake(spark, folder)) == want


def test_restart_with_same_checkpoint_adds_nothing(spark, small):
    work = tempfile.mkdtemp(prefix="inflow-test-")
    lake, cp = f"{work}/lake", f"{work}/cp"
    first = stream_jobs.stream_ingest_lake(spark, small, lake=lake, checkpoint=cp).count()
    again = stream_jobs.stream_ingest_lake(spark, small, lake=lake, checkpoint=cp).count()
    assert first == again > 0


def test_resume_after_stop(spark, folder):
    msgs, offs = brute.load(folder, "topic_messages"), brute.load(folder, "consumer_offsets")
    want = brute.as_lake(brute.kept_rows(brute.pending(msgs, offs)))
    log = f"{tempfile.mkdtemp(prefix='inflow-test-')}/offset_log"
    assert _lake_rows(stream_jobs.resume_after_stop(spark, folder, offset_log=log)) == want
    # The new batches are recorded: together they cover exactly the resumed messages.
    ranges = {}
    for m in brute.pending(msgs, offs):
        lo, hi = ranges.get(m["partition"], (m["offset"], m["offset"]))
        ranges[m["partition"]] = (min(lo, m["offset"]), max(hi, m["offset"]))
    logged = ingest.read_offset_log(spark, log).groupBy("partition").agg(
        F.min("start_offset").alias("lo"), F.max("end_offset").alias("hi"), F.countDistinct("batch_id").alias("b")
    )
    got = {r["partition"]: (r["lo"], r["hi"] - 1) for r in logged.collect()}
    assert got == ranges


def test_kafka_starting_offsets():
    text = ingest.kafka_starting_offsets("orders", {0: 120, 2: 7}, [0, 1, 2])
    assert json.loads(text) == {"orders": {"0": 120, "1": -2, "2": 7}}


def _earliest(rows):
    best = brute.first_per_key(rows, lambda r: (r["timestamp"], r["partition"], r["offset"]))
    return brute.as_lake(best.values())


def test_exactly_once_keeps_earliest_copy(spark, folder):
    want = _earliest(brute.kept_rows(brute.load(folder, "topic_messages")))
    assert _lake_rows(stream_jobs.exactly_once_ingest(spark, folder)) == want


def test_exactly_once_across_batches_and_restarts(spark, small):
    """Republished keys arriving in a later micro-batch are not stored twice."""
    msgs = pq.read_table(os.path.join(small, "topic_messages.parquet"))
    work = tempfile.mkdtemp(prefix="inflow-test-")
    topic, lake, cp = f"{work}/topic", f"{work}/lake", f"{work}/cp"
    os.makedirs(topic)
    half = msgs.num_rows // 2
    pq.write_table(msgs.slice(0, half), f"{topic}/part-0.parquet")
    q = ingest.start_exactly_once(file_topic_stream(spark, topic), lake, cp, available_now=True)
    q.awaitTermination()
    # The second file repeats the whole first half (a replay) and adds the rest.
    later = pa.concat_tables([msgs.slice(half), msgs.slice(0, half)])
    pq.write_table(later, f"{topic}/part-1.parquet")
    for _ in range(2):
        q = ingest.start_exactly_once(file_topic_stream(spark, topic), lake, cp, available_now=True)
        q.awaitTermination()
    stored = ingest.read_batched_lake(spark, lake)
    keys = [r["order_id"] for r in stored.select("order_id").collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == {r["order_id"] for r in brute.kept_rows(brute.load(small, "topic_messages"))}


def test_multi_sink_writes_each_row_once_per_sink(spark, folder):
    want = brute.as_lake(brute.kept_rows(brute.load(folder, "topic_messages")))
    both = stream_jobs.multi_sink_ingest(spark, folder)
    for sink in ("lake", "archive"):
        assert _lake_rows(both.where(F.col("sink") == sink)) == want


def test_multi_sink_redo_of_a_batch_is_idempotent(spark, small):
    work = tempfile.mkdtemp(prefix="inflow-test-")
    envelope = spark.read.parquet(os.path.join(small, "topic_messages.parquet"))
    batch = ingest_rows(envelope)
    for _ in range(2):
        ingest.write_batch(batch, f"{work}/lake", "first", 7)
    assert ingest.read_batched_lake(spark, f"{work}/lake").count() == batch.count()
    ingest.write_batch(batch, f"{work}/lake", "second", 7)
    assert ingest.read_batched_lake(spark, f"{work}/lake").count() == 2 * batch.count()


def test_append_new_without_duplicates(spark, folder):
    msgs, offs = brute.load(folder, "topic_messages"), brute.load(folder, "consumer_offsets")
    stored = {r["order_id"] for r in brute.load(folder, "lake_orders")}
    rows = [r for r in brute.kept_rows(brute.pending(msgs, offs)) if r["order_id"] not in stored]
    assert _lake_rows(lake_jobs.append_new_without_duplicates(spark, folder)) == _earliest(rows)


def test_dedup_within_watermark_keeps_each_key_once(spark, small):
    rows = stream_jobs.dedup_within_watermark(spark, small).collect()
    keys = [r["order_id"] for r in rows]
    assert len(keys) == len(set(keys))
    clean = {tuple(r) for r in brute.as_lake(brute.kept_rows(brute.load(small, "topic_messages")))}
    assert {tuple(r[c] for c in LAKE_COLUMNS) for r in rows} <= clean


def test_stream_reports_per_batch_counts(spark, small):
    work = tempfile.mkdtemp(prefix="inflow-test-")
    stream = file_topic_stream(spark, os.path.join(small, "topic_messages.parque[t]"))
    q = ingest.start_ingest(stream, f"{work}/lake", f"{work}/cp", available_now=True)
    q.awaitTermination()
    metrics = ingest.batch_metrics(q)
    msgs = brute.load(small, "topic_messages")
    assert sum(m["messages"] for m in metrics) == len(msgs)
    assert sum(m["kept"] for m in metrics) == len(brute.kept_rows(msgs))
    assert ingest.source_lag(q)


def test_ingest_rate_windows(spark, small):
    src = brute.load(small, "source_orders")
    got = {r["window_start"]: r["rows"] for r in ingest_rate(read_table(spark, small, "source_orders"), width="1 day").collect()}
    want = brute.counter(dt.datetime.combine(r["created_at"].date(), dt.time()) for r in src if r["created_at"] is not None)
    assert got == want


def test_exactly_once_catches_copies_with_other_dates_and_checkpoints(spark):
    # Made-up messages: order 5 is sent again with other, then unreadable times.
    def message(offset, created):
        value = f'{{"order_id":5,"customer_name":"c","restaurant_name":"r","item":"i","amount":3.00,"order_status":"PLACED","created_at":"{created}"}}'
        return (None, value.encode(), "orders", 0, offset, dt.datetime(2026, 3, 1) + dt.timedelta(days=offset), 0)

    work = tempfile.mkdtemp(prefix="inflow-test-")
    topic, lake = f"{work}/topic", f"{work}/lake"
    for offset, (created, checkpoint) in enumerate([("2026-03-01T10:00:00Z", "a"), ("2026-03-08T10:00:00Z", "a"), ("nope", "a"), ("nope", "b")]):
        spark.createDataFrame([message(offset, created)], ENVELOPE_SCHEMA).write.parquet(f"{topic}/{offset}")
        ingest.start_exactly_once(file_topic_stream(spark, f"{topic}/*"), lake, f"{work}/{checkpoint}", available_now=True).awaitTermination()
        assert ingest.read_batched_lake(spark, lake).count() == 1


def test_a_new_checkpoint_keeps_stored_rows_and_continues_the_log(spark, small):
    work = tempfile.mkdtemp(prefix="inflow-test-")
    topic = read_table(spark, small, "topic_messages")
    half = topic.agg(F.expr("CAST(median(offset) AS BIGINT)")).first()[0]
    for name, part in (("a", topic.where(F.col("offset") < half)), ("b", topic.where(F.col("offset") >= half))):
        part.write.parquet(f"{work}/{name}")
        ingest.start_logged_ingest(file_topic_stream(spark, f"{work}/{name}"), f"{work}/lake", f"{work}/cp-{name}", f"{work}/log", available_now=True).awaitTermination()
    assert ingest.read_batched_lake(spark, f"{work}/lake").count() == len(brute.kept_rows(brute.load(small, "topic_messages")))
    log = ingest.read_offset_log(spark, f"{work}/log")
    assert sorted(r[0] for r in log.select("batch_id").distinct().collect()) == [0, 1]
