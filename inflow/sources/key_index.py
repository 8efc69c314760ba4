"""An index of the order keys that a lake holds, stored in buckets by key.

Ingest asks it which of a batch's orders are stored already, whatever their
dates. The bucket follows from the key and the number of buckets alone, so a
batch reads only the folders of its own buckets, and there only row groups
that can hold its keys. New keys are appended; entries are never rewritten.

An entry also says when the stored copy reached the topic and which batch
stored it, so that an earlier copy that turns up later can take its place.
Keys indexed from a finished lake have no such time and always keep their
row. An index keeps the number of buckets it was made with. Every batch
writes one file per bucket it touches: many small batches want few buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.schemas import KEY_INDEX_SCHEMA
from inflow.sources.lake import if_written

BUCKETS = 64
#: What orders the copies of one order: broker time, then place in the topic.
ARRIVAL = ("timestamp", "partition", "offset")


def key_bucket(buckets: int, key: str = "order_id") -> Column:
    """Bucket of a key, from 0 to ``buckets`` - 1."""
    return F.pmod(F.hash(F.col(key).cast("int")), F.lit(buckets))


class KeyIndex:
    """The index in one folder; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets

    def entries(self) -> DataFrame | None:
        """Everything stored, or None before the first write. A key whose row was replaced has several entries."""
        return if_written(lambda: self.spark.read.schema(KEY_INDEX_SCHEMA).parquet(self.path))

    def keys(self) -> DataFrame:
        """One row per indexed key with its bucket."""
        entries = self.entries()
        if entries is None:
            return self.spark.createDataFrame([], "order_id int, bucket int")
        return entries.select("order_id", "bucket").distinct()

    def lookup(self, rows: DataFrame, stream: str | None = None, batch_id: int | None = None) -> DataFrame | None:
        """(order_id, stored) for the keys of ``rows`` that are indexed: ``stored`` is the entry of the earliest copy.

        Entries of the given batch are left out, so a batch that is redone sees what it saw at first.
        """
        entries = self.entries()
        if entries is None:
            return None
        touched = rows.agg(F.collect_set(key_bucket(self.buckets)), F.min("order_id"), F.max("order_id")).first()
        near = entries.where(F.col("bucket").isin(touched[0]) & F.col("order_id").between(touched[1], touched[2]))
        if stream is not None:
            near = near.where((F.col("stream") != stream) | (F.col("batch_id") != batch_id))
        return near.groupBy("order_id").agg(F.min(F.struct(*ARRIVAL, "stream", "batch_id")).alias("stored"))

    def add(self, rows: DataFrame, stream: str, batch_id: int) -> None:
        """Append an entry for every row (order_id and the arrival columns) of one stored batch."""
        made = rows.select(
            F.col("order_id").cast("int").alias("order_id"),
            *ARRIVAL,
            F.lit(stream).alias("stream"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            key_bucket(self.buckets).alias("bucket"),
        )
        made.repartition("bucket").sortWithinPartitions("bucket", "order_id").write.mode("append").partitionBy("bucket").parquet(self.path)

    def extend(self, stored: DataFrame, stream: str = "lake", batch_id: int = 0) -> None:
        """Index the keys of stored lake rows that have no entry yet; NULL keys have none."""
        keys = stored.where(F.col("order_id").isNotNull()).select("order_id").distinct()
        known = self.entries()
        if known is not None:
            keys = keys.join(known.select("order_id"), "order_id", "left_anti")
        fields = {f.name: f.dataType for f in KEY_INDEX_SCHEMA.fields}
        self.add(keys.select("order_id", *(F.lit(None).cast(fields[c]).alias(c) for c in ARRIVAL)), stream, batch_id)
