"""Change-capture jobs: cursors, increments, catch-up, recapture and the capture cycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.functions.dates import EPOCH
from inflow.functions.messages import encode_json
from inflow.operators import capture
from inflow.operators.cleaning import decode_messages
from inflow.operators.sequence import with_position
from inflow.plans._io import load
from inflow.schemas import ORDER_FIELDS
from inflow.session import run_dir
from inflow.sources.ledger import CursorLedger
from inflow.sources.topics import Send, file_target, keyed_messages

EXTRACT_AFTER_CURSOR_SQL = """
SELECT order_id, customer_name, restaurant_name, item, amount, order_status, created_at
FROM source_orders WHERE created_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
"""


def extract_after_cursor(spark: SparkSession, root: str, cursor: dt.datetime = EPOCH) -> DataFrame:
    """Source rows strictly after a cursor timestamp; the filter is pushed into the scan."""
    (source,) = load(spark, root, "source_orders")
    return capture.after_cursor(capture.project_columns(source), cursor)


COMPOSITE_CURSOR_EXTRACT_SQL = """
WITH inc AS (
  SELECT order_id, customer_name, restaurant_name, item, amount, order_status, created_at FROM source_orders
  WHERE created_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
     OR (created_at = TIMESTAMPTZ '1970-01-01 00:00:00+00' AND order_id > 0))
SELECT inc.*, top.created_at AS next_ts, top.order_id AS next_key
FROM inc, (SELECT created_at, order_id FROM inc ORDER BY created_at DESC, order_id DESC LIMIT 1) top
"""


def composite_cursor_extract(spark: SparkSession, root: str, cursor_ts: dt.datetime = EPOCH, cursor_key: int = 0) -> DataFrame:
    """Rows after a (timestamp, key) cursor, with the next cursor on every row."""
    (source,) = load(spark, root, "source_orders")
    inc = capture.after_composite_cursor(capture.project_columns(source), cursor_ts, cursor_key)
    return capture.with_next_composite(inc).select(*ORDER_FIELDS, "next_ts", "next_key")


CURRENT_CURSOR_SQL = """
SELECT coalesce(max(cursor_to), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS cursor,
       min(run_id) FILTER (WHERE cursor_to = (SELECT max(cursor_to) FROM capture_runs)) AS run_id,
       count(cursor_to) AS saved_runs
FROM capture_runs
"""


def current_cursor(spark: SparkSession, root: str) -> DataFrame:
    """The cursor remembered across runs: the last saved high-water mark in the ledger."""
    (ledger,) = load(spark, root, "capture_runs")
    return capture.ledger_cursor(ledger)


HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(created_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS next_cursor, count(*) AS rows
FROM source_orders WHERE created_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
"""


def high_water_mark(spark: SparkSession, root: str, cursor: dt.datetime = EPOCH) -> DataFrame:
    """The next cursor and the size of the increment after a cursor."""
    (source,) = load(spark, root, "source_orders")
    return capture.high_water_mark(capture.after_cursor(source, cursor), cursor)


CAPTURE_CATCH_UP_SQL = """
SELECT order_id, created_at,
       CAST((row_number() OVER (ORDER BY created_at, order_id) - 1) // 10000 + 1 AS INTEGER) AS poll
FROM source_orders WHERE created_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
"""


def capture_catch_up(spark: SparkSession, root: str, start: dt.datetime = EPOCH, limit: int = 10000) -> DataFrame:
    """Limited polls until an empty one, each advancing a (timestamp, key) cursor."""
    (source,) = load(spark, root, "source_orders")
    return capture.catch_up_polls(source, start, limit)


def _published_keys(envelope: DataFrame) -> DataFrame:
    decoded = decode_messages(envelope, keep=(), fields=("order_id",)).where(F.col("order_id").isNotNull())
    return decoded.select(F.col("order_id").cast("long").alias("order_id")).distinct()


def lookback_recapture(spark: SparkSession, root: str, lookback: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Rows inside the lookback window before the cursor that never reached the topic."""
    source, ledger, envelope = load(spark, root, "source_orders", "capture_runs", "topic_messages")
    cursor = capture.cursor_value(ledger)
    candidates = capture.recapture_candidates(source, cursor, lookback)
    return candidates.join(_published_keys(envelope), "order_id", "left_anti").select(*ORDER_FIELDS)


def missed_by_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Rows the strict cursor can never capture, with the reason for each."""
    source, ledger, envelope = load(spark, root, "source_orders", "capture_runs", "topic_messages")
    cursor = capture.cursor_value(ledger)
    unpublished = source.select("order_id", "created_at").join(_published_keys(envelope), "order_id", "left_anti")
    return capture.missed_reasons(unpublished, source, cursor)


LEDGER_OVERLAPS_SQL = """
WITH r AS (SELECT run_id, status, cursor_from, cursor_to,
                  max(cursor_to) OVER (ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_cursor,
                  lag(cursor_to) OVER (ORDER BY run_id) AS prev_to,
                  lag(status) OVER (ORDER BY run_id) AS prev_status,
                  row_number() OVER (ORDER BY run_id) AS pos
           FROM capture_runs)
SELECT run_id, status, cursor_from, prior_cursor,
       CASE WHEN prior_cursor > cursor_from THEN epoch_us(prior_cursor - cursor_from) / 1e6 ELSE 0.0 END AS overlap_seconds
FROM r
WHERE cursor_from < prior_cursor OR (pos > 1 AND prev_to IS NULL AND prev_status <> 'read_failed')
"""


def ledger_replay_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per capture run, every source row its cursor range covers and whether that row reached the topic."""
    ledger, source, envelope = load(spark, root, "capture_runs", "source_orders", "topic_messages")
    return capture.replay_runs(ledger, source, _published_keys(envelope))


def ledger_replay_audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per capture run and source row in its range: whether that very run published the row or skipped it."""
    ledger, source, envelope = load(spark, root, "capture_runs", "source_orders", "topic_messages")
    decoded = decode_messages(envelope, keep=("timestamp",), fields=("order_id",)).where(F.col("order_id").isNotNull())
    messages = decoded.select(F.col("order_id").cast("long").alias("order_id"), "timestamp")
    return capture.published_by_run(capture.covered_rows(ledger, source), messages)


def capture_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per capture run: source rows its cursor range covered, published and skipped."""
    ledger, source, envelope = load(spark, root, "capture_runs", "source_orders", "topic_messages")
    covered = capture.replay_runs(ledger, source, _published_keys(envelope))
    return capture.run_summary(ledger, covered)


def ledger_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs that re-read an already captured range."""
    (ledger,) = load(spark, root, "capture_runs")
    return capture.ledger_overlaps(ledger)


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """The JSON message text the capture job publishes for each source row."""
    (source,) = load(spark, root, "source_orders")
    return source.select("order_id", encode_json(*ORDER_FIELDS).alias("value"))


def publish_keyed_messages(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """Keyed messages: the key is the order id, so one order's messages share a partition."""
    (source,) = load(spark, root, "source_orders")
    return keyed_messages(source, partitions).select("key", F.col("value"), "partition")


def publish_increment(
    source: DataFrame,
    ledger: CursorLedger,
    send: Send,
    stage_path: str,
    now: dt.datetime | None = None,
    composite: bool = False,
) -> DataFrame:
    """One capture cycle: extract after the cursor, stage, send, then record the new cursor.

    ``send`` writes the messages to their target (``sources.topics``:
    ``kafka_target`` or ``file_target``), oldest first within each topic
    partition. The increment is written once to a staging table, so the sent
    rows and the new cursor come from the same snapshot: a row committed
    while the cycle runs waits for the next one instead of being skipped.
    The ledger row is appended only after sending succeeded. If it fails,
    the next run sends the whole increment again, and exactly-once ingest
    keeps one copy. An empty increment sends nothing and appends no ledger
    row. Returns the sent rows with their ``position``, from 1 by time and key.

    By default the cursor is the strict timestamp ``created_at > cursor``:
    a row that ties with the cursor but commits after the poll is never
    captured. ``composite=True`` uses a ``(created_at, order_id)`` cursor
    instead, recording the key in the ledger, so such a row (with a higher
    key, as serial keys are) is captured by the next poll.
    """
    spark = source.sparkSession
    started = now or dt.datetime.now(dt.timezone.utc)
    cursor, key, run_id = ledger.state()
    rows = capture.project_columns(source)
    if composite:
        increment = capture.after_composite_cursor(rows, cursor, key if key is not None else -(2**63))
    else:
        increment = capture.after_cursor(rows, cursor)
    increment.write.mode("overwrite").parquet(stage_path)
    staged = spark.read.schema(source.select(*ORDER_FIELDS).schema).parquet(stage_path)
    top = staged.agg(
        F.max(F.struct("created_at", "order_id")).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    sent = with_position(staged, [F.col("created_at").asc(), F.col("order_id").asc()], known_rows=top["n"])
    if top["n"] == 0:
        return sent
    send(sent.select("position", encode_json(*ORDER_FIELDS).alias("value")))
    hi_ts, hi_key = top["hi"]["created_at"], top["hi"]["order_id"]
    ledger.append(run_id, started, cursor, hi_ts, "ok", cursor_key=hi_key if composite else None)
    return sent


def _capture_recorded(spark: SparkSession, root: str, send: Send | None) -> DataFrame:
    """One capture cycle on the folder's source and ledger; new ledger rows go to a ledger of their own."""
    source, ledger_rows = load(spark, root, "source_orders", "capture_runs")
    work = run_dir(spark, "capture")
    ledger = CursorLedger(spark, f"{work}/ledger", history=ledger_rows)
    return publish_increment(source, ledger, send or file_target(f"{work}/topic"), f"{work}/stage")


def capture_increment(spark: SparkSession, root: str) -> DataFrame:
    """Run one capture cycle on the source against the recorded ledger; returns the published rows."""
    return _capture_recorded(spark, root, None).select(*ORDER_FIELDS)


def publish_increment_to_broker(spark: SparkSession, root: str, target: Send | None = None) -> DataFrame:
    """Send the pending source rows to ``target`` (by default a folder of message files); returns the messages sent."""
    return _capture_recorded(spark, root, target).select("position", "order_id", encode_json(*ORDER_FIELDS).alias("value"))
