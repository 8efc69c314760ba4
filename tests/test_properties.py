"""Properties of the whole flow: any split into polls and restarts gives the same lake."""

import datetime as dt
import decimal
import os
import tempfile
import uuid

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from inflow.functions.dates import local_date, utc_date
from inflow.plans import capture_jobs
from inflow.schemas import LAKE_COLUMNS, SOURCE_SCHEMA
from inflow.sources.jdbc import jdbc_append, jdbc_scan, quote_identifier
from inflow.sources.lake import FORMATS, read_lake
from inflow.sources.ledger import CursorLedger
from inflow.sources.topics import file_target, file_topic_stream
from inflow.streaming import ingest
from tests import brute


def _source_rows(n):
    # Made-up orders: every fourth amount is not positive, every seventh time repeats the previous one.
    rows, t = [], dt.datetime(2026, 3, 1, 23, 50)
    for i in range(1, n + 1):
        if i % 7:
            t = t + dt.timedelta(minutes=3)
        amount = decimal.Decimal(i % 4 - 1) if i % 4 < 2 else decimal.Decimal(f"{i}.25")
        rows.append((i, f"c{i}", "r", "item", amount, "PLACED", t))
    return rows


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(cuts=st.lists(st.integers(min_value=1, max_value=29), max_size=3, unique=True), restarts=st.lists(st.booleans(), min_size=4, max_size=4))
def test_any_split_into_polls_gives_the_clean_source(spark, cuts, restarts):
    rows = _source_rows(30)
    work = tempfile.mkdtemp(prefix="inflow-prop-")
    src, topic, lake = f"{work}/source", f"{work}/topic", f"{work}/lake"
    ledger = CursorLedger(spark, f"{work}/ledger")
    bounds = [0, *sorted(cuts), len(rows)]
    cp = f"{work}/cp-0"
    for step, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        spark.createDataFrame(rows[lo:hi], SOURCE_SCHEMA).write.mode("append").parquet(src)
        source = spark.read.schema(SOURCE_SCHEMA).parquet(src)
        capture_jobs.publish_increment(source, ledger, file_target(topic), f"{work}/stage-{step}", composite=True)
        if restarts[step % len(restarts)]:
            q = ingest.start_ingest(file_topic_stream(spark, topic), lake, cp, available_now=True)
            q.awaitTermination()
    q = ingest.start_ingest(file_topic_stream(spark, topic), lake, cp, available_now=True)
    q.awaitTermination()
    got = sorted(tuple(r[c] for c in LAKE_COLUMNS) for r in read_lake(spark, lake).collect())
    want = sorted((*r, r[6].date()) for r in rows if r[4] > 0)
    assert got == want


def test_strict_cursor_loses_a_tie_that_commits_later(spark):
    """The default strict cursor cannot see a row stamped with the cursor time that commits after the poll."""
    rows = _source_rows(7)  # rows 6 and 7 share one timestamp
    work = tempfile.mkdtemp(prefix="inflow-prop-")
    src, topic = f"{work}/source", f"{work}/topic"
    ledger = CursorLedger(spark, f"{work}/ledger")
    published = []
    for step, part in enumerate((rows[:6], rows[6:])):
        spark.createDataFrame(part, SOURCE_SCHEMA).write.mode("append").parquet(src)
        out = capture_jobs.publish_increment(spark.read.schema(SOURCE_SCHEMA).parquet(src), ledger, file_target(topic), f"{work}/stage-{step}")
        published += [r["order_id"] for r in out.collect()]
    assert sorted(published) == [1, 2, 3, 4, 5, 6]


def test_late_rows_land_in_their_own_old_date(spark, small):
    msgs = pq.read_table(os.path.join(small, "topic_messages.parquet"))
    work = tempfile.mkdtemp(prefix="inflow-test-")
    topic, lake, cp = f"{work}/topic", f"{work}/lake", f"{work}/cp"
    os.makedirs(topic)
    half = msgs.num_rows // 2
    pq.write_table(msgs.slice(half), f"{topic}/part-0.parquet")  # the newer half arrives first
    ingest.start_ingest(file_topic_stream(spark, topic), lake, cp, available_now=True).awaitTermination()
    pq.write_table(msgs.slice(0, half), f"{topic}/part-1.parquet")
    ingest.start_ingest(file_topic_stream(spark, topic), lake, cp, available_now=True).awaitTermination()
    got = sorted((tuple(r[c] for c in LAKE_COLUMNS) for r in read_lake(spark, lake).collect()), key=repr)
    assert got == brute.as_lake(brute.kept_rows(brute.load(small, "topic_messages")))


def test_stream_sink_in_every_format(spark, small):
    want = brute.as_lake(brute.kept_rows(brute.load(small, "topic_messages")))
    for fmt in FORMATS:
        work = tempfile.mkdtemp(prefix="inflow-test-")
        stream = file_topic_stream(spark, os.path.join(small, "topic_messages.parque[t]"))
        ingest.start_ingest(stream, f"{work}/lake", f"{work}/cp", fmt=fmt, available_now=True).awaitTermination()
        got = sorted((tuple(r[c] for c in LAKE_COLUMNS) for r in read_lake(spark, f"{work}/lake", fmt=fmt).collect()), key=repr)
        assert got == want, fmt


def test_dates_do_not_depend_on_the_session_zone(spark):
    rows = [(dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc),), (dt.datetime(2026, 3, 2, 0, 30, tzinfo=dt.timezone.utc),), (None,)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame(rows, "ts timestamp")
        got = [tuple(r) for r in df.select(utc_date("ts"), local_date("ts", "America/New_York")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(dt.date(2026, 3, 1), dt.date(2026, 3, 1)), (dt.date(2026, 3, 2), dt.date(2026, 3, 1)), (None, None)]


def test_table_name_starting_with_a_digit(spark):
    url = f"jdbc:derby:memory:inflow_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    name = quote_identifier("2025_orders")
    rows = spark.createDataFrame(_source_rows(5), SOURCE_SCHEMA)
    jdbc_append(rows, url, name, props)
    got = jdbc_scan(spark, url, name, props, partitions=2)
    assert sorted(tuple(r) for r in got.collect()) == sorted(_source_rows(5))
    assert got.rdd.getNumPartitions() == 2
