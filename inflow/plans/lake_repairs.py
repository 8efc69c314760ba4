"""Jobs that correct what a lake holds: lost, repeated and misdated orders, and outdated statuses."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.functions.dates import utc_date
from inflow.functions.mending import mended
from inflow.functions.messages import message_keys, payload_text
from inflow.operators.audits import with_consumed_flag
from inflow.operators.cleaning import add_partition_date, first_per_key, ingest_rows
from inflow.operators.validation import classify_messages
from inflow.plans._io import load
from inflow.plans.lake_jobs import DEDUP_ORDER, with_settled
from inflow.schemas import LAKE_COLUMNS, LAKE_SCHEMA, ORDER_FIELDS
from inflow.session import run_dir
from inflow.sources.key_index import ARRIVAL
from inflow.sources.lake import if_written, read_lake, write_lake
from inflow.sources.versions import VersionedLake, on_dates


def repaired_orders(stored: DataFrame, consumed: DataFrame) -> DataFrame:
    """One row per order under the UTC date of its time.

    An order keeps its first stored row; one that the lake lost comes back
    from its earliest consumed message. Stored rows rank before messages, so
    both choices are one partial aggregation by key.
    """
    rows = stored.select(*ORDER_FIELDS, "file_time", "file_path", F.lit(0).alias("_rank"))
    found = ingest_rows(consumed, keep=ARRIVAL).select(*ORDER_FIELDS, *ARRIVAL, F.lit(1).alias("_rank"))
    both = rows.unionByName(found, allowMissingColumns=True)
    order = ["_rank", *DEDUP_ORDER[:2], *ARRIVAL, *DEDUP_ORDER[2:]]
    return add_partition_date(first_per_key(both, "order_id", order)).select(*LAKE_COLUMNS)


def repair_lake(spark: SparkSession, root: str, table: str | None = None, appended: str | None = None) -> DataFrame:
    """Repair the lake after lost files, double restores and misdated partitions, and publish it as ``table``.

    Orders that the stream had consumed but the lake lacks are restored from
    the topic; later messages are left to the stream. ``appended`` is the
    folder that a running stream writes its batches to: finished ones are
    repaired too, newer ones stay visible beside the repaired version.
    """
    stored, envelope, offsets = load(spark, root, "lake_orders", "topic_messages", "consumer_offsets")
    lake = VersionedLake(spark, table or f"lake_repaired_{uuid.uuid4().hex[:12]}", appended)
    stored, taken = with_settled(stored, lake)
    consumed = with_consumed_flag(envelope, offsets).where("consumed").drop("consumed")
    path = f"{run_dir(spark, 'repair')}/lake"
    write_lake(repaired_orders(stored, consumed), path)
    return lake.publish(path, taken)


def refresh_lake_status(spark: SparkSession, root: str, table: str | None = None, appended: str | None = None) -> DataFrame:
    """Bring the lake's order statuses up to date with the source, and publish the lake as ``table``.

    The first run writes the whole lake. Later runs with the same ``table``
    find the dates that hold an outdated status and rewrite only those; the
    files of all other dates stay. ``appended``: see ``repair_lake``.
    """
    stored, source = load(spark, root, "lake_orders", "source_orders")
    lake = VersionedLake(spark, table or f"lake_status_{uuid.uuid4().hex[:12]}", appended)
    now = source.select("order_id", F.col("order_status").alias("_now"), F.lit(True).alias("_found"))
    version, (new, taken) = lake.version(), lake.settled_batches()
    rows, dates = (stored if version is None else version).select(*LAKE_COLUMNS), None
    if version is not None:
        outdated = rows.join(now, "order_id").where(~F.col("order_status").eqNullSafe(F.col("_now"))).select("date")
        dates = {r["date"] for r in (outdated if new is None else outdated.union(new.select("date"))).distinct().collect()}
        if not dates:
            return lake.read()
        rows = rows.where(on_dates(dates))
    if new is not None:
        rows = rows.unionByName(new.select(*LAKE_COLUMNS))
    current = F.when(F.col("_found"), F.col("_now")).otherwise(F.col("order_status"))
    path = f"{run_dir(spark, 'status')}/lake"
    write_lake(rows.join(now, "order_id", "left").withColumn("order_status", current), path)
    return lake.publish(path, taken, dates)


RESTAURANT_DAILY_SALES_SQL = """
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY file_time NULLS FIRST, file_path NULLS FIRST, created_at NULLS FIRST, amount NULLS FIRST,
               customer_name NULLS FIRST, restaurant_name NULLS FIRST, item NULLS FIRST, order_status NULLS FIRST) AS rn
    FROM lake_orders) WHERE rn = 1)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, restaurant_name, order_status,
       count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS sales
FROM first GROUP BY ALL
"""


def restaurant_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amount per UTC day, restaurant and status; an order stored several times counts once."""
    (stored,) = load(spark, root, "lake_orders")
    orders = first_per_key(stored, "order_id", DEDUP_ORDER)
    groups = orders.groupBy(utc_date("created_at").alias("day"), "restaurant_name", "order_status")
    return groups.agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("sales"))


def mendable_orders(envelope: DataFrame) -> DataFrame:
    """Lake rows, with their arrival, of rejected messages that decode once field names and a quoted key are mended."""
    text = payload_text("value")
    rejected = classify_messages(envelope, reasons_only=True).where("NOT kept").where(message_keys(text).isNotNull())
    return ingest_rows(rejected.select(*ARRIVAL, mended(text).cast("binary").alias("value")), keep=ARRIVAL)


def recover_rejected_messages(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Append the orders that only misspelt messages hold to the folder ``lake``, and return the appended rows.

    Orders that the stored lake, the folder or any valid message already has
    are left alone, so a second run on the same folder adds nothing.
    """
    envelope, stored = load(spark, root, "topic_messages", "lake_orders")
    work = run_dir(spark, "recovered")
    path = lake or f"{work}/lake"
    known = stored.select("order_id").union(classify_messages(envelope, reasons_only=True).where("kept").select("order_id"))
    earlier = if_written(lambda: read_lake(spark, path))
    if earlier is not None:
        known = known.union(earlier.select("order_id"))
    lost = mendable_orders(envelope).join(known, "order_id", "left_anti")
    first_per_key(lost, "order_id", ARRIVAL).select(*LAKE_COLUMNS).write.parquet(f"{work}/rows")
    rows = spark.read.schema(LAKE_SCHEMA).parquet(f"{work}/rows")
    write_lake(rows, path)
    return rows.select(*LAKE_COLUMNS)
