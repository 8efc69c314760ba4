"""The index of stored keys, and exactly-once ingest that relies on it."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inflow.plans import lake_jobs
from inflow.schemas import ENVELOPE_SCHEMA, LAKE_COLUMNS
from inflow.sources.key_index import KeyIndex, key_bucket
from inflow.sources.tables import read_table
from inflow.sources.topics import file_topic_stream
from inflow.streaming import ingest
from tests import brute


def _pairs(df):
    return sorted((r["order_id"], r["bucket"]) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_an_index_that_grew_equals_one_built_anew(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    lake = read_table(spark, folder, "lake_orders")
    grown = KeyIndex(spark, f"{tmp_path}/grown")
    for part in range(3):
        grown.extend(lake.where(F.pmod(F.hash("file_path", "created_at"), F.lit(3)) == part))
    anew = lake_jobs.lake_key_index(spark, folder)
    assert _pairs(grown.keys()) == _pairs(anew)
    assert [k for k, _ in _pairs(anew)] == sorted({r["order_id"] for r in brute.load(folder, "lake_orders")})
    files = grown.entries().inputFiles()
    grown.extend(lake)  # nothing new
    assert set(files) <= set(grown.entries().inputFiles()) and grown.entries().count() == anew.count()


def test_buckets_are_even(spark):
    sizes = [r["count"] for r in spark.range(10_000).select(key_bucket(64, "id").alias("b")).groupBy("b").count().collect()]
    assert len(sizes) == 64 and max(sizes) <= 2 * 10_000 / 64


def test_a_lookup_reads_only_the_buckets_of_its_keys(spark, tmp_path):
    index = KeyIndex(spark, f"{tmp_path}/keys")
    index.extend(spark.range(5_000).select(F.col("id").cast("int").alias("order_id")))
    few = spark.range(17, 19).select(F.col("id").cast("int").alias("order_id"))
    found = index.lookup(few)
    assert sorted(r["order_id"] for r in found.collect()) == [17, 18]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan
    assert "GreaterThanOrEqual(order_id,17)" in plan


@pytest.mark.parametrize("seed", [1, 2])
def test_any_cut_into_batches_stores_the_earliest_copies(spark, small, tmp_path, seed):
    """Messages arrive in random batches, late copies before early ones, with a restart after each."""
    table = pq.read_table(os.path.join(small, "topic_messages.parquet"))
    order, rnd = list(range(table.num_rows)), random.Random(seed)
    rnd.shuffle(order)
    cuts = [0, *sorted(rnd.sample(range(1, len(order)), 3)), len(order)]
    os.makedirs(f"{tmp_path}/topic")
    for n, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(table.take(order[start:stop]), f"{tmp_path}/topic/{n}.parquet")
        topic = file_topic_stream(spark, f"{tmp_path}/topic", max_files=1)
        ingest.start_exactly_once(topic, f"{tmp_path}/lake", f"{tmp_path}/cp", available_now=True, buckets=4).awaitTermination()
    best = brute.first_per_key(brute.kept_rows(brute.load(small, "topic_messages")), lambda r: (r["timestamp"], r["partition"], r["offset"]))
    stored = ingest.read_batched_lake(spark, f"{tmp_path}/lake")
    assert sorted((tuple(r[c] for c in LAKE_COLUMNS) for r in stored.collect()), key=repr) == brute.as_lake(best.values())


def test_a_redone_batch_changes_nothing(spark, small, tmp_path):
    """The batch's writes are there, its commit is not: the restart handles it again."""
    read_table(spark, small, "topic_messages").select(*ENVELOPE_SCHEMA.fieldNames()).write.parquet(f"{tmp_path}/topic")
    topic, lake = file_topic_stream(spark, f"{tmp_path}/topic"), f"{tmp_path}/lake"
    rows = []
    for _ in range(2):
        ingest.start_exactly_once(topic, lake, f"{tmp_path}/cp", available_now=True, buckets=4).awaitTermination()
        rows.append(sorted(map(repr, ingest.read_batched_lake(spark, lake).collect())))
        for name in ("0", ".0.crc"):
            if os.path.exists(f"{tmp_path}/cp/commits/{name}"):
                os.remove(f"{tmp_path}/cp/commits/{name}")
    assert rows[0] == rows[1]
