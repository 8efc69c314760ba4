"""The capture cycle end to end: database -> capture -> topic -> stream -> lake.

The database is embedded, in-memory Derby. Rows, names and amounts follow
the seed-and-increment walkthrough of the service; all names are made up.
"""

import datetime as dt
import decimal
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from inflow.operators.capture import after_composite_cursor, after_cursor, assign_serial_keys
from inflow.plans import capture_jobs
from inflow.schemas import ORDER_FIELDS, SOURCE_SCHEMA
from inflow.sources.jdbc import jdbc_append, jdbc_scan
from inflow.sources.ledger import CursorLedger
from inflow.sources.topics import file_target, file_topic_read, file_topic_stream
from inflow.streaming import ingest

COLUMN_TYPES = "customer_name VARCHAR(255), restaurant_name VARCHAR(255), item VARCHAR(255), order_status VARCHAR(50)"
PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
STATUSES = ["PLACED", "PREPARING", "DELIVERED"]


class Scenario:
    def __init__(self, spark, tmp):
        self.spark = spark
        self.url = f"jdbc:derby:memory:inflow_{uuid.uuid4().hex[:8]};create=true"
        self.table = "orders"
        self.next_key = 1
        self.topic, self.lake, self.cp = f"{tmp}/topic", f"{tmp}/lake", f"{tmp}/cp"
        self.stage = f"{tmp}/stage"
        self.ledger = CursorLedger(spark, f"{tmp}/ledger")
        self.send = file_target(self.topic)

    def insert(self, amounts, times, statuses=None):
        rows = [
            (f"customer {self.next_key + i}", "Made-up Diner", "Dish", decimal.Decimal(a), (statuses or ["PLACED"] * len(amounts))[i], t)
            for i, (a, t) in enumerate(zip(amounts, times))
        ]
        df = self.spark.createDataFrame(rows, "customer_name string, restaurant_name string, item string, amount decimal(10,2), order_status string, created_at timestamp")
        keyed = assign_serial_keys(df.withColumn("_n", F.monotonically_increasing_id()), self.next_key, ["_n"])
        self.next_key += len(rows)
        jdbc_append(keyed.select(*ORDER_FIELDS), self.url, self.table, PROPS, COLUMN_TYPES)

    def source(self):
        return jdbc_scan(self.spark, self.url, self.table, PROPS, partitions=3)

    def poll(self, now):
        return capture_jobs.publish_increment(self.source(), self.ledger, self.send, self.stage, now=now)

    def consume(self):
        q = ingest.start_ingest(file_topic_stream(self.spark, self.topic), self.lake, self.cp, available_now=True)
        q.awaitTermination()
        return self.spark.read.parquet(self.lake)


def _t(h, m, s=0):
    return dt.datetime(2025, 1, 18, h, m, s)


@pytest.fixture()
def scenario(spark, tmp_path):
    return Scenario(spark, str(tmp_path))


def _state(lake):
    row = lake.agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")).first()
    return row["n"], row["s"]


def test_seed_and_increments(scenario):
    s = scenario
    s.insert([220, 350, 450, 180, 320, 250, 400, 500, 200, 280], [_t(12, 24 + i) for i in range(10)], [STATUSES[i % 3] for i in range(10)])
    assert s.poll(_t(12, 40)).count() == 10
    assert s.ledger.cursor() == _t(12, 33)
    assert _state(s.consume()) == (10, decimal.Decimal("3150.00"))
    assert s.spark.read.parquet(s.lake).select("date").distinct().count() == 1

    s.insert([240, 380, 480, 220, 340], [_t(13, 0)] * 5)
    assert s.poll(_t(13, 1)).count() == 5
    assert _state(s.consume()) == (15, decimal.Decimal("4810.00"))
    lake = s.spark.read.parquet(s.lake)
    assert lake.groupBy("order_id").count().where("count > 1").count() == 0

    s.insert([260, 420, 520, 280, 360], [_t(14, 0)] * 5)
    s.poll(_t(14, 1))
    assert _state(s.consume()) == (20, decimal.Decimal("6650.00"))

    s.insert([-100], [_t(15, 0)])
    s.poll(_t(15, 1))
    assert s.ledger.cursor() == _t(15, 0)
    assert s.source().count() == 21
    assert _state(s.consume()) == (20, decimal.Decimal("6650.00"))

    # The consumer is stopped while a row is published; the restart picks it up.
    s.insert([100], [_t(16, 0)])
    s.poll(_t(16, 1))
    assert _state(s.consume()) == (21, decimal.Decimal("6750.00"))
    assert s.spark.read.parquet(s.lake).where(F.col("customer_name") == "customer 22").count() == 1

    s.insert([100], [_t(17, 0)])
    s.poll(_t(17, 1))
    assert _state(s.consume()) == (22, decimal.Decimal("6850.00"))

    # An empty poll publishes nothing and appends no ledger row.
    topic_rows, runs = file_topic_read(s.spark, s.topic).count(), s.ledger.runs().count()
    assert s.poll(_t(18, 0)).count() == 0
    assert (file_topic_read(s.spark, s.topic).count(), s.ledger.runs().count()) == (topic_rows, runs)


def test_cursor_filter_reaches_the_database(scenario):
    s = scenario
    s.insert([1], [_t(12, 0)])
    plan = after_cursor(s.source(), _t(11, 0))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "created_at" in plan


def test_crash_before_cursor_save_is_deduplicated_downstream(scenario, monkeypatch):
    s = scenario
    s.insert([10, 20, 30], [_t(12, 0), _t(12, 1), _t(12, 2)])

    def crash(*args, **kwargs):
        raise RuntimeError("made-up crash after publishing")

    with monkeypatch.context() as m:
        m.setattr(s.ledger, "append", crash)
        with pytest.raises(RuntimeError):
            s.poll(_t(12, 5))
    assert s.ledger.cursor() == dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    s.poll(_t(12, 6))  # republishes the same three rows
    assert file_topic_read(s.spark, s.topic).count() == 6
    lake, cp = s.lake + "_once", s.cp + "_once"
    q = ingest.start_exactly_once(file_topic_stream(s.spark, s.topic), lake, cp, available_now=True)
    q.awaitTermination()
    stored = ingest.read_batched_lake(s.spark, lake)
    assert stored.count() == 3 and stored.select("order_id").distinct().count() == 3


def test_row_committed_during_a_cycle_waits_for_the_next_poll(scenario):
    s = scenario
    s.insert([10, 20], [_t(12, 0), _t(12, 1)])
    plain = s.send

    def send_then_insert(messages):
        plain(messages)
        s.insert([30], [_t(12, 2)])  # commits while the cycle is running

    s.send = send_then_insert
    assert s.poll(_t(12, 3)).count() == 2
    s.send = plain
    assert s.ledger.cursor() == _t(12, 1)
    assert s.poll(_t(12, 4)).count() == 1
    assert _state(s.consume()) == (3, decimal.Decimal("60.00"))


def test_source_schema_is_declared(scenario):
    s = scenario
    s.insert([5], [_t(12, 0)])
    assert [f.name for f in s.source().schema] == [f.name for f in SOURCE_SCHEMA]


def test_checkpoint_records_offsets_and_commits(scenario):
    s = scenario
    s.insert([10, 20], [_t(12, 0), _t(12, 1)])
    s.poll(_t(12, 2))
    s.consume()
    listing = set(os.listdir(s.cp))
    assert {"offsets", "commits", "metadata"} <= listing
    assert os.listdir(os.path.join(s.cp, "commits"))


def test_new_row_reaches_the_lake_within_the_limit(scenario):
    """A row inserted while capture and ingest run live appears in the lake within 20 seconds."""
    s = scenario
    s.insert([10], [_t(12, 0)])
    s.poll(_t(12, 1))
    q = ingest.start_ingest(file_topic_stream(s.spark, s.topic), s.lake, s.cp, interval="1 second")
    try:
        q.processAllAvailable()
        start = time.time()
        s.insert([77], [dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)])
        seen = False
        while time.time() - start < 20 and not seen:
            s.poll(dt.datetime.now(dt.timezone.utc))
            q.processAllAvailable()
            seen = s.spark.read.parquet(s.lake).where(F.col("amount") == 77).count() == 1
        assert seen and time.time() - start <= 20
    finally:
        q.stop()


def test_composite_cursor_filter_reaches_the_database(scenario):
    s = scenario
    s.insert([1, 2, 3], [_t(12, 0), _t(12, 0), _t(12, 1)])
    inc = after_composite_cursor(s.source(), _t(12, 0), 1)
    plan = inc._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "Or(" in plan
    assert sorted(r["order_id"] for r in inc.collect()) == [2, 3]
