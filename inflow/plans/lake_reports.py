"""Reader jobs over the lake table: counts, keys, listings, partitions and files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.operators import audits, reports
from inflow.plans._io import load
from inflow.schemas import LAKE_COLUMNS

LAKE_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM lake_orders"


def lake_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Total rows in the lake, every repeated row counted."""
    (lake,) = load(spark, root, "lake_orders")
    return reports.row_count(lake)


LAKE_DAILY_COUNTS_SQL = "SELECT date, count(*) AS rows FROM lake_orders GROUP BY date"


def lake_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored partition date, NULL date as its own group."""
    (lake,) = load(spark, root, "lake_orders")
    return reports.count_by_date(lake)


DUPLICATE_KEYS_SQL = """
SELECT order_id, count(*) AS occurrences FROM lake_orders
GROUP BY order_id HAVING count(*) >= 2
"""


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order keys stored more than once in the lake."""
    (lake,) = load(spark, root, "lake_orders")
    return reports.duplicate_keys(lake)


DISTINCT_KEY_COUNT_SQL = """
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id FROM lake_orders)) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM lake_orders)) AS duplicate_rows
FROM lake_orders
"""


def distinct_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct keys against total rows."""
    (lake,) = load(spark, root, "lake_orders")
    return reports.distinct_key_count(lake)


def _default_customer(lake: DataFrame) -> str | None:
    """The name on the lake row with the smallest key (the smallest name among that key's rows)."""
    named = lake.where(F.col("customer_name").isNotNull())
    row = named.agg(F.min(F.struct("order_id", "customer_name")).alias("first")).first()
    return row["first"]["customer_name"] if row and row["first"] is not None else None


_LAKE_COLUMN_LIST = "order_id, customer_name, restaurant_name, item, amount, order_status, created_at, date"

CUSTOMER_LOOKUP_SQL = f"""
SELECT {_LAKE_COLUMN_LIST} FROM lake_orders
WHERE customer_name = (SELECT customer_name FROM lake_orders WHERE customer_name IS NOT NULL
                       ORDER BY order_id, customer_name LIMIT 1)
"""


def customer_lookup(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """A customer's lake rows by exact name (defaults to the customer of the smallest stored key)."""
    (lake,) = load(spark, root, "lake_orders")
    if name is None:
        name = _default_customer(lake)
    return reports.lookup_rows(lake, "customer_name", name).select(*LAKE_COLUMNS)


def lake_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Any n lake rows."""
    (lake,) = load(spark, root, "lake_orders")
    return reports.preview(lake, n)


LAKE_SCAN_DATE_RANGE_SQL = f"SELECT {_LAKE_COLUMN_LIST} FROM lake_orders"


def lake_scan_date_range(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Lake rows whose stored date lies in an inclusive range."""
    (lake,) = load(spark, root, "lake_orders")
    return reports.date_range(lake, first, last)


PARTITION_AUDIT_SQL = """
SELECT date, count(*) AS rows, count(DISTINCT file_path) AS files,
       count(*) FILTER (WHERE date IS DISTINCT FROM CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS mismatched,
       min(file_time) AS first_arrival, max(file_time) AS last_arrival
FROM lake_orders GROUP BY date
"""


def partition_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per stored date: rows, files, misdated rows and arrival range."""
    (lake,) = load(spark, root, "lake_orders")
    return audits.partition_audit(lake)


DATE_MISMATCH_ROWS_SQL = """
SELECT order_id, created_at, date, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS expected_date,
       CAST(date - CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS shift_days, file_path
FROM lake_orders
WHERE created_at IS NOT NULL
  AND (date IS NULL OR date <> CAST(created_at AT TIME ZONE 'UTC' AS DATE))
"""


def date_mismatch_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows stored under the wrong date partition."""
    (lake,) = load(spark, root, "lake_orders")
    return audits.date_mismatch_rows(lake)


LAKE_FILE_INVENTORY_SQL = """
SELECT file_path, max(date) AS date, count(*) AS rows, max(file_time) AS file_time,
       min(created_at) AS min_created_at, max(created_at) AS max_created_at
FROM lake_orders GROUP BY file_path
"""


def lake_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per data file: date, rows, write time and created_at range."""
    (lake,) = load(spark, root, "lake_orders")
    return audits.file_inventory(lake)


LAKE_SMALL_FILES_SQL = """
WITH f AS (SELECT date, file_path, count(*) AS n FROM lake_orders GROUP BY date, file_path)
SELECT date, count(*) AS files, sum(n) AS rows, sum(n) / count(*) AS rows_per_file,
       CAST(ceil(sum(n) / 1000000) AS BIGINT) AS compacted_files,
       count(*) > ceil(sum(n) / 1000000) AS needs_compaction
FROM f GROUP BY date
"""


def lake_small_files(spark: SparkSession, root: str, target_rows: int = 1_000_000) -> DataFrame:
    """Per date: files and rows, and whether compaction to ``target_rows`` per file would reduce the files."""
    (lake,) = load(spark, root, "lake_orders")
    return audits.small_files(lake, target_rows)


def approx_distinct_keys_by_date(spark: SparkSession, root: str, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct keys per date for duplicate monitoring, exact for small dates."""
    (lake,) = load(spark, root, "lake_orders")
    return reports.approx_keys_by_date(lake, rsd, exact_below)
