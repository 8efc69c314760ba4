"""A key holding a third of all messages is reduced before the shuffle and still gives exact results."""

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from inflow.functions.messages import encode_json
from inflow.operators.cleaning import first_per_key, ingest_rows
from inflow.operators.reports import duplicate_keys
from inflow.schemas import ORDER_FIELDS, SOURCE_SCHEMA
from inflow.sources.topics import file_target, file_topic_read, file_topic_stream
from inflow.streaming import ingest


def _messages(spark, n=3000):
    # Made-up orders: key 1 is republished in every third message with a different status.
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        key = 1 if i % 3 == 0 else i + 10
        rows.append((key, f"c{key}", "r", "i", 1 + i % 7, f"S{i % 5}", base + dt.timedelta(minutes=i)))
    src = spark.createDataFrame(rows, "order_id long, customer_name string, restaurant_name string, item string, amount int, order_status string, created_at timestamp")
    src = src.withColumn("amount", F.col("amount").cast("decimal(10,2)")).select(*[F.col(f.name).cast(f.dataType) for f in SOURCE_SCHEMA.fields])
    return src.select(encode_json(*ORDER_FIELDS).alias("value"), F.row_number().over(Window.orderBy("created_at")).alias("position")), rows


def test_hot_key_keeps_earliest_copy(spark):
    messages, rows = _messages(spark)
    work = tempfile.mkdtemp(prefix="inflow-test-")
    topic = f"{work}/topic"
    file_target(topic, partitions=4)(messages.repartition(6))
    envelope = file_topic_read(spark, topic)
    hot = envelope.where(F.col("value").cast("string").contains('"order_id":1,')).count()
    assert hot == len(rows) // 3

    q = ingest.start_exactly_once(file_topic_stream(spark, topic), f"{work}/lake", f"{work}/cp", available_now=True)
    q.awaitTermination()
    stored = ingest.read_batched_lake(spark, f"{work}/lake")
    assert stored.count() == stored.select("order_id").distinct().count() == len({r[0] for r in rows})
    first = envelope.where(F.col("value").cast("string").contains('"order_id":1,')).orderBy("timestamp", "partition", "offset").first()
    kept = stored.where(F.col("order_id") == 1).first()
    assert f'"order_status":"{kept["order_status"]}"' in bytes(first["value"]).decode()


def test_hot_key_is_combined_map_side(spark):
    messages, _ = _messages(spark)
    work = tempfile.mkdtemp(prefix="inflow-test-")
    file_target(f"{work}/topic")(messages)
    rows = ingest_rows(file_topic_read(spark, f"{work}/topic"), keep=("timestamp", "partition", "offset"))
    for df in (first_per_key(rows, "order_id", ["timestamp", "partition", "offset"]), duplicate_keys(rows)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan, plan
