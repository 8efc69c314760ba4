"""Physical plans: filters and columns reach the scan, JSON is parsed once, no Python in the hot path."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from inflow.operators.capture import after_cursor
from inflow.operators.cleaning import ingest_rows
from inflow.plans import lake_reports, source_reports
from inflow.sources.lake import read_lake, write_lake
from inflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_is_pushed_into_the_parquet_scan(spark, small):
    source = read_table(spark, small, "source_orders")
    plan = _plan(after_cursor(source, dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in plan


def test_reports_read_only_the_columns_they_need(spark, small):
    plan = _plan(lake_reports.lake_daily_counts(spark, small))
    assert "ReadSchema: struct<date:date>" in plan
    plan = _plan(source_reports.cursor_tie_report(spark, small))
    assert "ReadSchema: struct<order_id:bigint,created_at:timestamp>" in plan


def test_date_range_prunes_lake_partitions(spark, small):
    path = f"{tempfile.mkdtemp(prefix='inflow-test-')}/lake"
    write_lake(read_table(spark, small, "lake_orders"), path)
    first = dt.date(2026, 3, 10)
    df = read_lake(spark, path, first=first, last=first)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(date" in plan
    assert df.where(F.col("date") != F.lit(first)).count() == 0


def test_ingest_parses_each_message_once(spark, small):
    envelope = read_table(spark, small, "topic_messages")
    plan = _plan(ingest_rows(envelope).groupBy("date").count())
    assert plan.count("from_json(") == 1
