"""Message topics: Kafka through Spark's connector, or folders of envelope files.

A file-backed topic holds Parquet files with the Kafka source columns (key,
value, topic, partition, offset, timestamp, timestampType). Jobs read both
kinds the same way, so a stream that works on one works on the other; the
file form also lets tests and backfills run without a broker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflow.functions.messages import encode_json
from inflow.schemas import ENVELOPE_SCHEMA, ORDER_FIELDS


#: Sends messages (``position`` long, ``value`` text) to a topic; raises when not all of them got there.
Send = Callable[[DataFrame], None]


def in_topic_order(messages: DataFrame, partitions: int) -> DataFrame:
    """Messages dealt evenly to topic partitions, each partition in one task and in ascending position."""
    dealt = messages.withColumn("partition", F.pmod(F.col("position") - 1, F.lit(partitions)).cast("int"))
    return dealt.repartition("partition").sortWithinPartitions("partition", "position")


def kafka_target(brokers: str, topic: str, partitions: int = 8, options: dict[str, str] | None = None) -> Send:
    """A broker's topic with ``partitions`` partitions; ``options`` go to Spark's Kafka writer.

    The write returns once the broker has every message. A task that is
    retried may send its messages again; exactly-once ingest keeps one copy.
    """

    def send(messages: DataFrame) -> None:
        writer = in_topic_order(messages, partitions).select("value", "partition").write.format("kafka")
        writer.options(**(options or {})).option("kafka.bootstrap.servers", brokers).option("topic", topic).save()

    return send


def file_target(path: str, topic: str = "orders", partitions: int = 8) -> Send:
    """A folder of Parquet files with the Kafka columns, which streams read like a topic.

    Files have no broker offsets: ``offset`` is the message's position among those sent with it.
    """

    def send(messages: DataFrame) -> None:
        in_topic_order(messages, partitions).select(
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(topic).alias("topic"),
            "partition",
            F.col("position").cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        ).write.mode("append").parquet(path)

    return send


def kafka_stream(spark: SparkSession, brokers: str, topic: str, starting: str = "earliest", max_offsets: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as a stream; ``starting`` is 'earliest' or per-partition offsets JSON."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    return reader.load()


def kafka_peek(spark: SparkSession, brokers: str, topic: str, n: int) -> DataFrame:
    """The first n messages of a Kafka topic, read as a batch."""
    rows = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return first_messages(rows, n)


def file_topic_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream a file-backed topic (a folder or glob of envelope files) with the declared envelope schema."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def file_topic_read(spark: SparkSession, path: str) -> DataFrame:
    """Read a file-backed topic as a batch."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def first_messages(envelope: DataFrame, n: int = 10) -> DataFrame:
    """The first n messages by partition then offset, with value as text and a 1-based position."""
    order = [F.col("partition").asc(), F.col("offset").asc()]
    top = envelope.select("partition", "offset", "timestamp", "value").orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(
        position.alias("position"), "partition", "offset", "timestamp", F.col("value").cast("string").alias("text")
    )


def keyed_messages(source: DataFrame, partitions: int = 8) -> DataFrame:
    """Messages keyed by order id, with the partition the key maps to.

    The key is the decimal text of order_id as UTF-8; the partition is a
    murmur3 hash of the key bytes modulo the partition count, so all messages
    of one order land in one partition.
    """
    key = F.col("order_id").cast("string").cast("binary")
    return source.select(
        key.alias("key"),
        encode_json(*ORDER_FIELDS).alias("value"),
        F.pmod(F.hash(key), F.lit(partitions)).cast("int").alias("partition"),
    )
