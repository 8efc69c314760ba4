"""Writers that run again on what they wrote before."""

import os

from inflow.plans import lake_jobs
from inflow.schemas import SOURCE_SCHEMA


def test_publishing_again_shows_only_the_new_version(spark, data_root):
    for folder in ("sf0.01", "sf0.001"):
        path = os.path.join(data_root, folder)
        got = lake_jobs.dedup_lake(spark, path, table="published_twice")
        keys = spark.read.parquet(f"{path}/lake_orders.parquet").select("order_id").distinct().count()
        assert got.count() == spark.table("published_twice").count() == keys


def test_two_appends_share_no_key(spark, small, tmp_path):
    target = str(tmp_path / "orders")
    first, second = ([r.order_id for r in lake_jobs.append_new_orders(spark, small, target).collect()] for _ in range(2))
    assert len(first) == len(second) and max(first) < min(second)
    assert spark.read.schema(SOURCE_SCHEMA).parquet(target).select("order_id").distinct().count() == 2 * len(first)


def test_merging_twice_inserts_nothing_new(spark, small, tmp_path):
    first, second = (lake_jobs.append_new_without_duplicates(spark, small, str(tmp_path / "lake")).count() for _ in range(2))
    assert first == second
