"""Streaming jobs run to completion over the topic (``availableNow``), for backfills and checks.

Each job streams the topic folder with the declared envelope schema into a
fresh lake and checkpoint below the work root, waits until every available
message is committed, and returns the lake as written. In production the
same functions run with a processing-time trigger (5 seconds by default)
against a broker subscription.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.operators.audits import committed_positions
from inflow.plans.capture_jobs import publish_increment
from inflow.schemas import ENVELOPE_SCHEMA
from inflow.session import pin_utc, run_dir
from inflow.sources.lake import if_written, read_lake
from inflow.sources.ledger import CursorLedger
from inflow.sources.tables import read_table, table_glob
from inflow.sources.topics import file_target, file_topic_stream
from inflow.streaming import ingest
from inflow.streaming.sales import read_sales, start_restaurant_sales


def _topic(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    pin_utc(spark)
    return file_topic_stream(spark, table_glob(root, "topic_messages"), max_files=max_files)


def stream_ingest_lake(
    spark: SparkSession,
    root: str,
    lake: str | None = None,
    checkpoint: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the whole topic from the earliest offset into a date-partitioned lake.

    ``max_files_per_batch`` splits a large backfill into several committed
    micro-batches, so a failure redoes one batch instead of the whole topic.
    """
    work = run_dir(spark, "ingest")
    lake = lake or f"{work}/lake"
    topic = _topic(spark, root, max_files_per_batch)
    q = ingest.start_ingest(topic, lake, checkpoint or f"{work}/checkpoint", available_now=True)
    q.awaitTermination()
    return read_lake(spark, lake)


def resume_after_stop(spark: SparkSession, root: str, lake: str | None = None, offset_log: str | None = None) -> DataFrame:
    """Restart ingest from the recorded consumer positions and append only uncommitted messages.

    Positions are the end offsets of the last committed batch (one value per
    topic partition reaches the driver); a batch that was planned but not
    committed lies after them and is redone. New batches are recorded in an
    offset log next to the lake.
    """
    offsets = read_table(spark, root, "consumer_offsets")
    positions = {r["partition"]: r["committed_offset"] for r in committed_positions(offsets).collect()}
    work = run_dir(spark, "resume")
    lake = lake or f"{work}/lake"
    stream = ingest.from_positions(_topic(spark, root), positions)
    q = ingest.start_logged_ingest(stream, lake, f"{work}/checkpoint", offset_log or f"{work}/offset_log", available_now=True)
    q.awaitTermination()
    return ingest.read_batched_lake(spark, lake)


def exactly_once_ingest(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Stream ingest that keeps one lake row per order key."""
    work = run_dir(spark, "exactly-once")
    lake = lake or f"{work}/lake"
    q = ingest.start_exactly_once(_topic(spark, root), lake, f"{work}/checkpoint", available_now=True)
    q.awaitTermination()
    return ingest.read_batched_lake(spark, lake)


def multi_sink_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream ingest into the lake and an archive under one checkpoint; both sinks read back."""
    work = run_dir(spark, "multi-sink")
    sinks = {"lake": f"{work}/lake", "archive": f"{work}/archive"}
    q = ingest.start_multi_sink(_topic(spark, root), sinks, f"{work}/checkpoint", available_now=True)
    q.awaitTermination()
    parts = [ingest.read_batched_lake(spark, path).select(F.lit(name).alias("sink"), "*") for name, path in sinks.items()]
    return parts[0].unionByName(parts[1])


def dedup_within_watermark(spark: SparkSession, root: str, delay: str = "1 day") -> DataFrame:
    """Opt-in ingest that drops repeated keys within a broker-time watermark."""
    work = run_dir(spark, "watermark")
    lake = f"{work}/lake"
    q = ingest.start_watermark_dedup(_topic(spark, root), lake, f"{work}/checkpoint", delay=delay, available_now=True)
    q.awaitTermination()
    return read_lake(spark, lake)


def live_restaurant_sales(spark: SparkSession, root: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Running order counts and sales per restaurant and hour, each order counted once, over the whole topic."""
    work = run_dir(spark, "sales")
    topic = _topic(spark, root, max_files_per_batch)
    start_restaurant_sales(topic, f"{work}/lake", f"{work}/totals", f"{work}/checkpoint", available_now=True).awaitTermination()
    return read_sales(spark, f"{work}/totals")


#: When the later loads of the walkthrough begin.
CUTS = (dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 4, 16, tzinfo=dt.timezone.utc))


def capture_cycle_scenario(spark: SparkSession, root: str, cuts: Sequence[dt.datetime] = CUTS) -> DataFrame:
    """Load the source in steps and run capture and stream after each: counts, cursor and sums per step.

    Everything starts empty. The first step inserts the rows before the first
    cut and those without a time, each cut starts another, and the last
    inserts nothing. The stream stops after every step and resumes from its
    checkpoint.
    """
    pin_utc(spark)
    table, work = read_table(spark, root, "source_orders"), run_dir(spark, "scenario")
    ledger, steps = CursorLedger(spark, f"{work}/ledger"), []
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(f"{work}/topic")
    time, bounds = F.col("created_at"), [F.lit(c) for c in cuts]
    loads = [time.isNull() | (time < bounds[0]) if bounds else F.lit(True)]
    loads += [(time >= low) & (time < high) for low, high in zip(bounds, bounds[1:])] + [time >= low for low in bounds[-1:]]
    for step, load in enumerate([*loads, F.lit(False)], 1):
        table.where(load).write.mode("append").parquet(f"{work}/source")
        source = spark.read.schema(table.schema).parquet(f"{work}/source")
        published = publish_increment(source, ledger, file_target(f"{work}/topic"), f"{work}/stage-{step}").count()
        topic = file_topic_stream(spark, f"{work}/topic")
        ingest.start_ingest(topic, f"{work}/lake", f"{work}/checkpoint", available_now=True).awaitTermination()
        lake = if_written(lambda: read_lake(spark, f"{work}/lake"))
        rows, total = (0, None) if lake is None else lake.agg(F.count(F.lit(1)), F.sum("amount")).first()
        steps.append((step, source.count(), published, ledger.cursor(), rows, total or decimal.Decimal(0)))
    return spark.createDataFrame(steps, "step int, source_rows long, published long, cursor timestamp, lake_rows long, lake_sum decimal(20,2)")
