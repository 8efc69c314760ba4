"""Jobs over the source table: scans, listings, constraints, ties and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inflow.functions.dates import local_date
from inflow.operators import audits, reports
from inflow.operators.capture import cursor_ties, project_columns
from inflow.plans._io import load

SOURCE_SCAN_SQL = """
SELECT order_id, customer_name, restaurant_name, item, amount, order_status, created_at FROM source_orders
"""


def source_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole source table, in parallel, with its seven columns in the fixed order."""
    (source,) = load(spark, root, "source_orders")
    return project_columns(source)


ORDERS_OLDEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY created_at ASC NULLS LAST, order_id ASC) AS position, order_id, created_at
FROM source_orders
"""


def orders_oldest_first(spark: SparkSession, root: str) -> DataFrame:
    """Place of every source order, oldest first."""
    (source,) = load(spark, root, "source_orders")
    return reports.oldest_first(source)


ORDERS_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, order_id DESC) AS position, order_id, created_at
FROM source_orders
"""


def orders_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Place of every source order, newest first."""
    (source,) = load(spark, root, "source_orders")
    return reports.newest_first(source)


LATEST_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, order_id DESC) AS INTEGER) AS position,
       order_id, customer_name, restaurant_name, item, amount, order_status, created_at
FROM source_orders
ORDER BY created_at DESC NULLS FIRST, order_id DESC
LIMIT 10
"""


def latest_orders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest n source orders with their position."""
    (source,) = load(spark, root, "source_orders")
    return reports.latest_n(source, n)


NEGATIVE_AMOUNT_ROWS_SQL = """
SELECT s.order_id, s.customer_name, s.restaurant_name, s.item, s.amount, s.order_status, s.created_at,
       EXISTS (SELECT 1 FROM lake_orders l WHERE l.order_id = s.order_id) AS in_lake
FROM source_orders s WHERE s.amount < 0
"""


def negative_amount_rows(spark: SparkSession, root: str) -> DataFrame:
    """Source orders with a negative amount and whether the lake (wrongly) holds them."""
    source, lake = load(spark, root, "source_orders", "lake_orders")
    return reports.negative_with_lake_flag(source, lake)


CONSTRAINT_REPORT_SQL = """
WITH flags AS (
  SELECT
    count(*) FILTER (WHERE customer_name IS NULL) AS null_customer_name,
    count(*) FILTER (WHERE restaurant_name IS NULL) AS null_restaurant_name,
    count(*) FILTER (WHERE item IS NULL) AS null_item,
    count(*) FILTER (WHERE amount IS NULL) AS null_amount,
    count(*) FILTER (WHERE order_status IS NULL) AS null_order_status,
    count(*) FILTER (WHERE length(customer_name) > 255 OR length(restaurant_name) > 255
                        OR length(item) > 255 OR length(order_status) > 50) AS too_long,
    count(*) FILTER (WHERE abs(amount) >= 100000000) AS amount_out_of_range,
    count(*) FILTER (WHERE order_status IS NULL
                        OR order_status NOT IN ('PLACED', 'PREPARING', 'DELIVERED', 'CANCELLED')) AS status_domain
  FROM source_orders)
SELECT 'duplicate_key' AS rule,
       (SELECT count(*) FROM (SELECT order_id FROM source_orders GROUP BY order_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'null_customer_name', null_customer_name FROM flags
UNION ALL SELECT 'null_restaurant_name', null_restaurant_name FROM flags
UNION ALL SELECT 'null_item', null_item FROM flags
UNION ALL SELECT 'null_amount', null_amount FROM flags
UNION ALL SELECT 'null_order_status', null_order_status FROM flags
UNION ALL SELECT 'too_long', too_long FROM flags
UNION ALL SELECT 'amount_out_of_range', amount_out_of_range FROM flags
UNION ALL SELECT 'status_domain', status_domain FROM flags
"""


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the source table's constraints and status convention, one count per rule."""
    (source,) = load(spark, root, "source_orders")
    return audits.constraint_report(source)


CURSOR_TIE_REPORT_SQL = """
SELECT created_at, count(*) AS rows, min(order_id) AS min_order_id, max(order_id) AS max_order_id
FROM source_orders WHERE created_at IS NOT NULL GROUP BY created_at HAVING count(*) >= 2
"""


def cursor_tie_report(spark: SparkSession, root: str) -> DataFrame:
    """Timestamps shared by several orders, which a strict cursor can split."""
    (source,) = load(spark, root, "source_orders")
    return cursor_ties(source)


PARTITION_DATE_IN_ZONE_SQL = """
SELECT order_id, created_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS local_date FROM source_orders
"""


def partition_date_in_zone(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Calendar date of each order in a chosen IANA zone."""
    (source,) = load(spark, root, "source_orders")
    return source.select("order_id", "created_at", local_date("created_at", zone).alias("local_date"))

