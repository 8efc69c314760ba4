"""Audits across stages: reconciliation, losses, lag, latency, rates and drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.operators import audits
from inflow.operators.capture import cursor_value
from inflow.plans._io import load
from inflow.session import ensure_checkpoint_dir


def reconcile_stages(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct keys per stage, with missing and unexpected keys."""
    source, envelope, lake = load(spark, root, "source_orders", "topic_messages", "lake_orders")
    return audits.reconcile_stages(source, envelope, lake)


def missing_in_lake(spark: SparkSession, root: str) -> DataFrame:
    """Clean source orders absent from the lake, with the stage where each was lost."""
    source, envelope, offsets, lake = load(spark, root, "source_orders", "topic_messages", "consumer_offsets", "lake_orders")
    return audits.missing_in_lake(source, envelope, offsets, lake)


UNEXPECTED_IN_LAKE_SQL = """
SELECT order_id, count(*) AS rows, min(file_time) AS first_arrival FROM lake_orders
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM source_orders)
GROUP BY order_id
"""


def unexpected_in_lake(spark: SparkSession, root: str) -> DataFrame:
    """Lake keys the source never had."""
    lake, source = load(spark, root, "lake_orders", "source_orders")
    return audits.unexpected_in_lake(lake, source)


LAKE_VS_SOURCE_DAILY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS source_orders,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM lake_orders WHERE order_id IS NOT NULL)) AS in_lake,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM lake_orders WHERE order_id IS NOT NULL)) AS missing
FROM source_orders WHERE amount > 0 AND created_at IS NOT NULL GROUP BY 1
"""


def lake_vs_source_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per source day: clean source orders against those in the lake."""
    source, lake = load(spark, root, "source_orders", "lake_orders")
    return audits.lake_vs_source_daily(source, lake)


INGEST_LAG_SQL = """
WITH cur AS (SELECT coalesce(max(cursor_to), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS c FROM capture_runs),
last AS (SELECT max(batch_id) AS b FROM consumer_offsets WHERE committed_at IS NOT NULL),
pos AS (SELECT partition, max(end_offset) AS p FROM consumer_offsets, last WHERE batch_id = last.b GROUP BY partition),
msg AS (SELECT t."timestamp", (pos.p IS NULL OR t."offset" >= pos.p) AS pending
        FROM topic_messages t LEFT JOIN pos ON t.partition = pos.partition),
cap AS (SELECT count(*) FILTER (WHERE created_at > cur.c) AS backlog,
               min(created_at) FILTER (WHERE created_at > cur.c) AS oldest_pending,
               max(created_at) AS newest FROM source_orders, cur),
con AS (SELECT count(*) FILTER (WHERE pending) AS backlog, min("timestamp") FILTER (WHERE pending) AS oldest_pending,
               max("timestamp") AS newest FROM msg)
SELECT 'capture' AS stage, backlog, oldest_pending,
       CASE WHEN backlog > 0 THEN epoch_us(newest - oldest_pending) / 1e6 ELSE 0.0 END AS lag_seconds FROM cap
UNION ALL
SELECT 'consume', backlog, oldest_pending,
       CASE WHEN backlog > 0 THEN epoch_us(newest - oldest_pending) / 1e6 ELSE 0.0 END FROM con
"""


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Backlog and time lag of the capture and consume stages."""
    source, ledger, envelope, offsets = load(spark, root, "source_orders", "capture_runs", "topic_messages", "consumer_offsets")
    return audits.ingest_lag(source, cursor_value(ledger), envelope, offsets)


TOPIC_PARTITION_LAG_SQL = """
WITH last AS (SELECT max(batch_id) AS b FROM consumer_offsets WHERE committed_at IS NOT NULL),
pos AS (SELECT partition, max(end_offset) AS p FROM consumer_offsets, last WHERE batch_id = last.b GROUP BY partition),
ends AS (SELECT partition, max("offset") + 1 AS end_offset FROM topic_messages GROUP BY partition)
SELECT ends.partition, end_offset, coalesce(pos.p, 0) AS committed_offset, end_offset - coalesce(pos.p, 0) AS lag
FROM ends LEFT JOIN pos ON ends.partition = pos.partition
"""


def topic_partition_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: end offset, committed position and lag."""
    envelope, offsets = load(spark, root, "topic_messages", "consumer_offsets")
    return audits.topic_partition_lag(envelope, offsets)


CONSUMER_BATCH_REPORT_SQL = """
SELECT batch_id, count(*) AS partitions, sum(end_offset - start_offset) AS messages,
       max(committed_at) IS NOT NULL AS committed,
       epoch_us(max(committed_at) - min(planned_at)) / 1e6 AS duration_seconds
FROM consumer_offsets GROUP BY batch_id
"""


def consumer_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch: messages read, whether it committed, how long it took."""
    (offsets,) = load(spark, root, "consumer_offsets")
    return audits.consumer_batch_report(offsets)


CONSUMER_DOWNTIME_SQL = """
WITH b AS (SELECT batch_id, min(planned_at) AS planned_at, max(committed_at) AS done_at
           FROM consumer_offsets GROUP BY batch_id),
p AS (SELECT batch_id, planned_at,
             lag(coalesce(done_at, planned_at)) OVER (ORDER BY batch_id) AS stopped_at FROM b)
SELECT batch_id, stopped_at, planned_at AS resumed_at, epoch_us(planned_at - stopped_at) / 1e6 AS down_seconds
FROM p WHERE planned_at - stopped_at > INTERVAL 1 HOUR
"""


def consumer_downtime(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Periods when the consumer was not running."""
    (offsets,) = load(spark, root, "consumer_offsets")
    return audits.consumer_downtime(offsets, gap)


def latency_report(spark: SparkSession, root: str, limit_seconds: float = 20.0) -> DataFrame:
    """Insert-to-lake delay of matched orders against a limit, with exact percentiles.

    Counts and the maximum are one aggregate; p50 and p95 come from a
    range-partitioned ranking, so no task ever holds all latencies.
    """
    source, lake = load(spark, root, "source_orders", "lake_orders")
    ensure_checkpoint_dir(spark)
    lat = audits.order_latencies(source, lake).checkpoint(eager=True)
    stats = lat.agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("latency") <= F.lit(float(limit_seconds))).alias("within_limit"),
        F.max("latency").alias("max_seconds"),
    ).first()
    _, (p50, p95) = audits.exact_percentiles(lat, "latency", [0.5, 0.95])
    row = [(stats["matched"], stats["within_limit"], p50, p95, stats["max_seconds"])]
    return spark.createDataFrame(
        row, "matched bigint, within_limit bigint, p50_seconds double, p95_seconds double, max_seconds double"
    )


LATENCY_REPORT_SQL = """
WITH arr AS (SELECT order_id, min(file_time) AS t FROM lake_orders GROUP BY order_id),
lat AS (SELECT epoch_us(arr.t - s.created_at) / 1e6 AS v FROM source_orders s JOIN arr ON s.order_id = arr.order_id
        WHERE s.created_at IS NOT NULL)
SELECT count(*) AS matched, count(*) FILTER (WHERE v <= 20) AS within_limit,
       quantile_cont(v, 0.5) AS p50_seconds, quantile_cont(v, 0.95) AS p95_seconds, max(v) AS max_seconds FROM lat
"""


def approx_latency_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency with mergeable quantile sketches (rank error 1/accuracy)."""
    source, lake = load(spark, root, "source_orders", "lake_orders")
    lat = audits.order_latencies(source, lake)
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return lat.agg(F.count(F.lit(1)).alias("matched"), q.alias("_q")).select(
        "matched",
        F.col("_q")[0].cast("double").alias("p50_seconds"),
        F.col("_q")[1].cast("double").alias("p95_seconds"),
        F.col("_q")[2].cast("double").alias("p99_seconds"),
    )


def ingest_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: orders inserted, published, stored and rejected."""
    source, envelope, lake = load(spark, root, "source_orders", "topic_messages", "lake_orders")
    return audits.ingest_rate_hourly(source, envelope, lake)


STALE_STATUS_ROWS_SQL = """
SELECT l.order_id, l.order_status AS lake_status, s.order_status AS source_status, l.date
FROM lake_orders l JOIN source_orders s ON l.order_id = s.order_id
WHERE l.order_status IS DISTINCT FROM s.order_status
"""


def stale_status_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows whose status no longer matches the source."""
    source, lake = load(spark, root, "source_orders", "lake_orders")
    return audits.stale_status_rows(source, lake)


LAKE_SOURCE_FIELD_DRIFT_SQL = """
WITH j AS (SELECT l.*, s.customer_name AS s_customer_name, s.restaurant_name AS s_restaurant_name,
                  s.item AS s_item, s.amount AS s_amount, s.created_at AS s_created_at
           FROM lake_orders l JOIN source_orders s ON l.order_id = s.order_id)
SELECT order_id, 'customer_name' AS kind, file_path FROM j WHERE customer_name IS DISTINCT FROM s_customer_name
UNION ALL SELECT order_id, 'restaurant_name', file_path FROM j WHERE restaurant_name IS DISTINCT FROM s_restaurant_name
UNION ALL SELECT order_id, 'item', file_path FROM j WHERE item IS DISTINCT FROM s_item
UNION ALL SELECT order_id, 'amount', file_path FROM j WHERE amount IS DISTINCT FROM s_amount
UNION ALL SELECT order_id,
       CASE WHEN created_at IS NOT DISTINCT FROM date_trunc('millisecond', s_created_at)
            THEN 'created_at_precision' ELSE 'created_at' END, file_path
FROM j WHERE created_at IS DISTINCT FROM s_created_at
"""


def lake_source_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows whose values differ from the source row of the same key, by kind."""
    source, lake = load(spark, root, "source_orders", "lake_orders")
    return audits.field_drift(source, lake)




def order_journey(spark: SparkSession, root: str) -> DataFrame:
    """Every order's way through capture, topic, stream and lake, and where it stopped."""
    return audits.order_journey(*load(spark, root, "source_orders", "topic_messages", "consumer_offsets", "lake_orders"))
