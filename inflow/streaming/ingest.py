"""Stream ingest: topic -> decode -> clean -> date-partitioned lake.

Two sink styles:

- ``start_ingest`` uses Spark's file sink. Each message is written once per
  checkpoint (the sink's commit log), output is append-only, files land in
  ``date=YYYY-MM-DD`` directories and late rows go to their own old date.
  The plan is narrow: one stage per micro-batch, no shuffle.
- The ``foreachBatch`` jobs (exactly-once by key, several sinks, offset
  log) write every micro-batch into ``date=D/stream=ID/batch_id=N``
  directories with dynamic partition overwrite, so a batch that is redone
  after a failure replaces its own files instead of adding a second copy.
  ID is the streaming query's id, which lives in its checkpoint: a new
  checkpoint counts batches from 0 again but never touches older files.

Never point the two styles at one folder: a folder holding the file sink's
``_spark_metadata`` log hides files written by anything else.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inflow.operators.cleaning import clean_orders, decode_messages, first_per_key, ingest_rows
from inflow.schemas import BATCHED_LAKE_SCHEMA, LAKE_COLUMNS, OFFSET_LOG_SCHEMA, REPLACES_FIELDS
from inflow.sources.key_index import ARRIVAL, BUCKETS, KeyIndex
from inflow.sources.lake import format_options, if_written
from inflow.sources.topics import kafka_stream

DEFAULT_TRIGGER = "5 seconds"
# Name of the observed per-batch metrics of the ingest stream.
METRICS = "ingest"


def _trigger(writer, interval: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or DEFAULT_TRIGGER)


def from_positions(stream: DataFrame, positions: Mapping[int, int]) -> DataFrame:
    """Skip messages before a partition's committed position (partitions not listed start at their first message).

    For a broker topic pass the positions as ``startingOffsets`` instead;
    this filter serves file-backed topics and replays of a saved log.
    """
    if not positions:
        return stream
    pairs = []
    for part, off in sorted(positions.items()):
        pairs += [F.lit(int(part)), F.lit(int(off))]
    start = F.element_at(F.create_map(*pairs), F.col("partition"))
    return stream.where(start.isNull() | (F.col("offset") >= start))


def kafka_starting_offsets(topic: str, positions: Mapping[int, int], partitions: Sequence[int]) -> str:
    """``startingOffsets`` JSON: committed positions, earliest (-2) for partitions without one."""
    return json.dumps({topic: {str(p): int(positions.get(p, -2)) for p in partitions}})


def resume_kafka_ingest(
    spark: SparkSession,
    brokers: str,
    topic: str,
    positions: Mapping[int, int],
    partitions: Sequence[int],
    lake: str,
    checkpoint: str,
    offset_log: str,
    interval: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Resume ingest from a broker topic at recorded positions, with a fresh checkpoint and an offset log."""
    start = kafka_starting_offsets(topic, positions, partitions)
    return start_logged_ingest(kafka_stream(spark, brokers, topic, starting=start), lake, checkpoint, offset_log, interval)


def start_ingest(
    messages: DataFrame,
    lake: str,
    checkpoint: str,
    fmt: str = "parquet",
    interval: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    max_records_per_file: int | None = None,
) -> StreamingQuery:
    """Start the stateless ingest stream into a file-sink lake.

    ``messages`` is a streaming frame with the Kafka envelope columns (a
    broker subscription or a file-backed topic). ``transform`` is an optional
    user step applied to the cleaned rows before they are written.
    Restarting with the same checkpoint resumes after the last committed
    batch and redoes an uncommitted one.
    """
    decoded = decode_messages(messages, keep=())
    kept = F.col("order_id").isNotNull() & (F.col("amount") > 0)
    # Per-batch counts reported in the query progress: messages read and kept.
    decoded = decoded.observe(METRICS, F.count(F.lit(1)).alias("messages"), F.count_if(kept).alias("kept"))
    rows = clean_orders(decoded).select(*LAKE_COLUMNS)
    if transform is not None:
        rows = rows.transform(transform)
    writer = (
        rows.writeStream.format(fmt)
        .options(**format_options(fmt))
        .outputMode("append")
        .option("path", lake)
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    return _trigger(writer, interval, available_now).start()


def _stream_id(spark: SparkSession) -> str:
    """Id of the streaming query whose micro-batch is being handled; a restart from its checkpoint keeps it."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def write_batch(rows: DataFrame, path: str, stream: str, batch_id: int) -> None:
    """Write one micro-batch's lake rows so that a redo replaces them: (date, stream, batch_id) partitions."""
    replaces = [c.name for c in REPLACES_FIELDS if c.name in rows.columns]
    (
        rows.select(*LAKE_COLUMNS, *replaces)
        .withColumn("stream", F.lit(stream))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "stream", "batch_id")
        .parquet(path)
    )


def read_batched_lake_with_batch(spark: SparkSession, path: str) -> DataFrame:
    """A micro-batch lake with its ``stream`` and ``batch_id`` partition columns."""
    return spark.read.schema(BATCHED_LAKE_SCHEMA).parquet(path)


#: Most replaced rows that are broadcast when a lake is read.
REPLACED_BROADCAST = 1_000_000


def without_replaced(rows: DataFrame) -> DataFrame:
    """Rows of a micro-batch lake less those whose place an earlier copy from a later batch has taken.

    Such copies are rare and column statistics find them without reading the
    lake, so most reads need no join.
    """
    replaced = rows.where(F.col("replaces_stream").isNotNull()).select(
        "order_id", F.col("replaces_stream").alias("stream"), F.col("replaces_batch").alias("batch_id")
    )
    found = replaced.count()
    if not found:
        return rows
    return rows.join(F.broadcast(replaced) if found <= REPLACED_BROADCAST else replaced, ["order_id", "stream", "batch_id"], "left_anti")


def read_batched_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake written by micro-batch writers, as the eight lake columns."""
    return without_replaced(read_batched_lake_with_batch(spark, path)).select(*LAKE_COLUMNS)


def _offset_log_rows(batch: DataFrame, number: int, planned_at: dt.datetime) -> DataFrame:
    """Per-partition offset range of one micro-batch, in the offset-log layout."""
    committed = dt.datetime.now(dt.timezone.utc)
    return batch.groupBy("partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset")
    ).select(
        F.lit(number).cast("long").alias("batch_id"),
        "partition",
        "start_offset",
        "end_offset",
        F.lit(planned_at).alias("planned_at"),
        F.lit(committed).alias("committed_at"),
    )


def _log_number(spark: SparkSession, offset_log: str, stream: str, batch_id: int) -> int:
    """Number of a micro-batch in the log: its own when it is redone, else one after the greatest."""
    log = if_written(lambda: _read_log(spark, offset_log))
    if log is None:
        return 0
    own = (F.col("stream") == stream) & (F.col("stream_batch") == batch_id)
    found = log.agg(F.max(F.when(own, F.col("batch_id"))).alias("own"), F.max("batch_id").alias("last")).first()
    return found["own"] if found["own"] is not None else (-1 if found["last"] is None else found["last"]) + 1


def start_logged_ingest(
    messages: DataFrame,
    lake: str,
    checkpoint: str,
    offset_log: str,
    interval: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Ingest that also appends each committed batch's offset ranges to an offset log table.

    Batch numbers in the log go on from those already there, also with a new checkpoint.
    """
    spark = messages.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream = _stream_id(spark)
        planned = dt.datetime.now(dt.timezone.utc)
        batch = batch.persist()
        try:
            write_batch(ingest_rows(batch), lake, stream, batch_id)
            log = _offset_log_rows(batch, _log_number(spark, offset_log, stream, batch_id), planned)
            # The log row of a redone batch is rewritten, not repeated.
            (
                log.withColumns({"stream": F.lit(stream), "stream_batch": F.lit(batch_id).cast("long")})
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("stream", "stream_batch")
                .parquet(offset_log)
            )
        finally:
            batch.unpersist()

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval, available_now).start()


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{OFFSET_LOG_SCHEMA.toDDL()}, stream string, stream_batch long").parquet(path)


def read_offset_log(spark: SparkSession, path: str) -> DataFrame:
    """The offset log written by ``start_logged_ingest``, one row per batch and partition."""
    return _read_log(spark, path).select(*OFFSET_LOG_SCHEMA.fieldNames())


def first_copies(batch: DataFrame) -> DataFrame:
    """The lake row of each order's earliest message in a batch, with its arrival columns."""
    return first_per_key(ingest_rows(batch, keep=ARRIVAL), "order_id", ARRIVAL)


def unseen_or_earlier(firsts: DataFrame, index: KeyIndex, stream: str, batch_id: int) -> DataFrame:
    """Rows whose order is not indexed, or only with a copy that arrived later; ``stored`` is that copy's entry."""
    known = index.lookup(firsts, stream, batch_id)
    if known is None:
        return firsts.withColumn("stored", F.lit(None).cast("struct<stream: string, batch_id: bigint>"))
    earlier = F.struct(*ARRIVAL) < F.struct(*(F.col(f"stored.{c}").alias(c) for c in ARRIVAL))
    # Without an arrival time a stored copy is never replaced.
    replaceable = F.col("stored.timestamp").isNotNull() & earlier
    return firsts.join(known, "order_id", "left").where(F.col("stored").isNull() | replaceable)


def _lake_changes(fresh: DataFrame, lake: DataFrame) -> DataFrame:
    """The rows a batch adds to the lake (``change`` 1) and those they replace (-1)."""
    added = fresh.select(*LAKE_COLUMNS, F.lit(1).alias("change"))
    replaced = fresh.where(F.col("stored").isNotNull()).select("order_id", "stored.stream", "stored.batch_id")
    found = replaced.agg(F.count(F.lit(1)), F.min("order_id"), F.max("order_id")).first()
    if not found[0]:
        return added
    near = lake.where(F.col("order_id").between(found[1], found[2]))
    gone = near.join(replaced, ["order_id", "stream", "batch_id"], "left_semi")
    return added.unionByName(gone.select(*LAKE_COLUMNS, F.lit(-1).alias("change")))


def start_exactly_once(
    messages: DataFrame,
    lake: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    buckets: int = BUCKETS,
    on_change: Callable[[DataFrame, str, int], None] | None = None,
) -> StreamingQuery:
    """Ingest that stores one row per order key despite republished and repeated messages.

    The earliest message of a key wins (broker time, then partition, then
    offset), however the topic is cut into batches. Within a batch that is a
    partial aggregation, which also copes with a key repeated millions of
    times. Across batches an index of stored keys below the lake
    (``_keys``, hidden from readers) tells which orders earlier batches
    stored, under whatever date and from whatever checkpoint. A copy that
    arrived earlier than the stored one is written with a note that replaces
    it; ``read_batched_lake`` leaves the replaced row out. State never grows
    in memory and late rows are kept. One such stream writes to a lake at a
    time. A lake without an index gets one first.

    ``on_change`` gets every batch's changes to the lake (rows with ``change``
    1, replaced ones with -1), the stream's id and the batch id. A batch that
    is redone hands on the same changes again.
    """
    spark = messages.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream, index = _stream_id(spark), KeyIndex(spark, f"{lake}/_keys", buckets)
        if index.entries() is None and (stored := if_written(lambda: read_batched_lake_with_batch(spark, lake))) is not None:
            index.extend(stored.where((F.col("stream") != stream) | (F.col("batch_id") != batch_id)))
        firsts = first_copies(batch).persist()
        fresh = unseen_or_earlier(firsts, index, stream, batch_id).persist()
        try:
            replaces = {"replaces_stream": F.col("stored.stream"), "replaces_batch": F.col("stored.batch_id")}
            write_batch(fresh.withColumns(replaces), lake, stream, batch_id)
            index.add(fresh, stream, batch_id)
            if on_change is not None:
                on_change(_lake_changes(fresh, read_batched_lake_with_batch(spark, lake)), stream, batch_id)
        finally:
            fresh.unpersist()
            firsts.unpersist()

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval, available_now).start()


def start_multi_sink(
    messages: DataFrame,
    sinks: Mapping[str, str],
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Write every micro-batch to several lakes under one checkpoint, idempotently per batch id.

    The batch is decoded once and cached for the duration of the batch; each
    sink replaces its own partitions, so a redone batch leaves exactly one
    copy in every sink.
    """
    spark = messages.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, stream = ingest_rows(batch).persist(), _stream_id(spark)
        try:
            for path in sinks.values():
                write_batch(rows, path, stream, batch_id)
        finally:
            rows.unpersist()

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval, available_now).start()


def start_watermark_dedup(
    messages: DataFrame,
    lake: str,
    checkpoint: str,
    delay: str = "1 day",
    interval: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Opt-in ingest that drops repeated keys seen within an event-time watermark on broker time.

    State is bounded by the watermark delay, but a message arriving later
    than the watermark is discarded, which the default ingest never does.
    """
    rows = ingest_rows(messages, keep=("timestamp",))
    deduped = rows.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["order_id"])
    writer = (
        deduped.select(*LAKE_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", lake)
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
    )
    return _trigger(writer, interval, available_now).start()


def batch_metrics(query: StreamingQuery) -> list[dict]:
    """Messages read and kept per recent micro-batch, with its batch id and input rate."""
    out = []
    for p in query.recentProgress:
        m = (p.get("observedMetrics") or {}).get(METRICS)
        if m is not None:
            out.append({"batch_id": p["batchId"], "messages": m["messages"], "kept": m["kept"], "rows_per_second": p.get("processedRowsPerSecond")})
    return out


def source_lag(query: StreamingQuery) -> dict[str, dict]:
    """Per source and topic partition, the newest offset known against the last one processed.

    For a broker source both come from the query's own progress; a file
    source reports its file-log positions instead.
    """
    progress = query.lastProgress or {}
    out = {}
    for src in progress.get("sources", []):
        out[src.get("description", "source")] = {"processed": src.get("endOffset"), "latest": src.get("latestOffset")}
    return out
