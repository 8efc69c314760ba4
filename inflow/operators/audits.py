"""Audits of every stage: constraints, reconciliation, partitions, lag and latency.

Stage comparisons avoid pairwise joins of big tables: each stage contributes
one flagged row per record to a union that is grouped once by order key, so
every audit is one shuffle with map-side combining. Small derived tables
(one row per topic partition, per chunk or per rule) are the only ones that
get broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inflow.functions.dates import utc_date, utc_hour
from inflow.operators.cleaning import decode_messages, ingest_rows
from inflow.operators.sequence import running_max_before, with_position, with_previous
from inflow.operators.validation import classify_messages
from inflow.schemas import AMOUNT_LIMIT, STATUS_DOMAIN, TEXT_LIMITS


def _seconds(later: Column, earlier: Column) -> Column:
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)).cast("double")


def _stack(df: DataFrame, label: str, value: str, names: list[str]) -> DataFrame:
    """One-row frame with one column per name -> one row per name."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as ({label}, {value})")


# ---------------------------------------------------------------- constraints

ROW_RULES = (
    "null_customer_name",
    "null_restaurant_name",
    "null_item",
    "null_amount",
    "null_order_status",
    "too_long",
    "amount_out_of_range",
    "status_domain",
)


def row_rule_flags(df: DataFrame) -> dict[str, Column]:
    """Per-row constraint checks of the source table definition and status convention."""
    too_long = None
    for col, limit in TEXT_LIMITS.items():
        cond = F.coalesce(F.length(col) > limit, F.lit(False))
        too_long = cond if too_long is None else (too_long | cond)
    return {
        "null_customer_name": F.col("customer_name").isNull(),
        "null_restaurant_name": F.col("restaurant_name").isNull(),
        "null_item": F.col("item").isNull(),
        "null_amount": F.col("amount").isNull(),
        "null_order_status": F.col("order_status").isNull(),
        "too_long": too_long,
        "amount_out_of_range": F.coalesce(F.abs("amount") >= F.lit(AMOUNT_LIMIT), F.lit(False)),
        "status_domain": ~F.coalesce(F.col("order_status").isin(*STATUS_DOMAIN), F.lit(False)),
    }


def constraint_report(source: DataFrame) -> DataFrame:
    """Violations per rule, always all nine rules: one scan for row rules, one grouping for keys."""
    flags = row_rule_flags(source)
    counts = source.agg(*[F.count_if(cond).alias(name) for name, cond in flags.items()])
    per_rule = _stack(counts, "rule", "violations", list(flags))
    dup = (
        source.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("duplicate_key").alias("rule"), "violations")
    )
    return dup.unionByName(per_rule.select("rule", F.col("violations").cast("long")))


# ---------------------------------------------------------------- consumer positions


def committed_positions(offsets: DataFrame) -> DataFrame:
    """Per topic partition, the end offset of the last committed micro-batch.

    The last committed batch is a one-row aggregate; partitions it does not
    list have no position (the consumer starts at their first message). The
    result has one row per topic partition.
    """
    last = offsets.where(F.col("committed_at").isNotNull()).agg(F.max("batch_id").alias("_last"))
    rows = offsets.join(F.broadcast(last), F.col("batch_id") == F.col("_last"))
    return rows.groupBy("partition").agg(F.max("end_offset").alias("committed_offset"))


def with_consumed_flag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``consumed``: the message lies before its partition's committed position.

    Positions are one row per topic partition, so they are broadcast and the
    messages are not shuffled on that key of few values.
    """
    joined = messages.join(F.broadcast(committed_positions(offsets)), "partition", "left")
    consumed = F.coalesce(F.col("offset") < F.col("committed_offset"), F.lit(False))
    return joined.withColumn("consumed", consumed).drop("committed_offset")


def pending_messages(envelope: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages at or beyond their partition's committed position: what a restart must process."""
    return with_consumed_flag(envelope, offsets).where(~F.col("consumed")).drop("consumed")


def topic_partition_lag(envelope: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per partition: end offset, committed position (0 when none) and the lag between them."""
    ends = envelope.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    joined = ends.join(committed_positions(offsets), "partition", "left")
    committed = F.coalesce(F.col("committed_offset"), F.lit(0)).cast("long")
    return joined.select(
        "partition", "end_offset", committed.alias("committed_offset"), (F.col("end_offset") - committed).alias("lag")
    )


def consumer_batch_report(offsets: DataFrame) -> DataFrame:
    """Per micro-batch: partitions, messages, whether it committed and its duration."""
    per_batch = offsets.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum(F.col("end_offset") - F.col("start_offset")).alias("messages"),
        F.max("committed_at").alias("_done"),
        F.min("planned_at").alias("_planned"),
    )
    return per_batch.select(
        "batch_id",
        "partitions",
        "messages",
        F.col("_done").isNotNull().alias("committed"),
        _seconds(F.col("_done"), F.col("_planned")).alias("duration_seconds"),
    )


def consumer_downtime(offsets: DataFrame, gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Gaps between consecutive micro-batches longer than ``gap``."""
    per_batch = offsets.groupBy("batch_id").agg(
        F.min("planned_at").alias("planned_at"), F.max("committed_at").alias("done_at")
    )
    ranked = with_position(per_batch, [F.col("batch_id").asc()], "_pos")
    paired = with_previous(ranked, "_pos", ["planned_at", "done_at"])
    stopped = F.coalesce(F.col("prev_done_at"), F.col("prev_planned_at"))
    gap_us = int(gap.total_seconds() * 1_000_000)
    down = F.unix_micros("planned_at") - F.unix_micros(stopped)
    return paired.where(F.col("_pos") > 1).where(down > F.lit(gap_us)).select(
        "batch_id",
        stopped.alias("stopped_at"),
        F.col("planned_at").alias("resumed_at"),
        (down / F.lit(1e6)).cast("double").alias("down_seconds"),
    )


# ---------------------------------------------------------------- reconciliation


def _key(c: str = "order_id") -> Column:
    return F.col(c).cast("long").alias("k")


def reconcile_stages(source: DataFrame, envelope: DataFrame, lake: DataFrame) -> DataFrame:
    """Rows, distinct keys, missing and unexpected keys for the source, topic and lake."""
    src = source.select(
        _key(),
        F.lit(1).alias("s"),
        F.col("created_at").isNotNull().cast("int").alias("s_ts"),
        (F.col("created_at").isNotNull() & (F.col("amount") > 0)).cast("int").alias("s_clean"),
    )
    top = decode_messages(envelope, keep=(), fields=("order_id",)).select(_key(), F.lit(1).alias("t"))
    lk = lake.select(_key(), F.lit(1).alias("l"))
    union = src.unionByName(top, allowMissingColumns=True).unionByName(lk, allowMissingColumns=True)
    per_key = union.groupBy("k").agg(
        F.coalesce(F.sum("s"), F.lit(0)).alias("s"),
        F.coalesce(F.sum("t"), F.lit(0)).alias("t"),
        F.coalesce(F.sum("l"), F.lit(0)).alias("l"),
        F.coalesce(F.max("s_ts"), F.lit(0)).alias("s_ts"),
        F.coalesce(F.max("s_clean"), F.lit(0)).alias("s_clean"),
    )
    has_key = F.col("k").isNotNull()
    in_src, in_top, in_lake = F.col("s") > 0, F.col("t") > 0, F.col("l") > 0
    totals = per_key.agg(
        F.sum("s").alias("source_rows"),
        F.count_if(has_key & in_src).alias("source_keys"),
        F.sum("t").alias("topic_rows"),
        F.count_if(has_key & in_top).alias("topic_keys"),
        F.count_if(in_src & (F.col("s_ts") > 0) & ~in_top).alias("topic_missing"),
        F.count_if(has_key & in_top & ~in_src).alias("topic_unexpected"),
        F.sum("l").alias("lake_rows"),
        F.count_if(has_key & in_lake).alias("lake_keys"),
        F.count_if(in_src & (F.col("s_clean") > 0) & ~in_lake).alias("lake_missing"),
        F.count_if(has_key & in_lake & ~in_src).alias("lake_unexpected"),
    )
    return totals.selectExpr(
        "stack(3,"
        " 'source', source_rows, source_keys, 0L, 0L,"
        " 'topic', topic_rows, topic_keys, topic_missing, topic_unexpected,"
        " 'lake', lake_rows, lake_keys, lake_missing, lake_unexpected)"
        " as (stage, rows, distinct_keys, missing_keys, unexpected_keys)"
    ).select(
        "stage",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "distinct_keys", "missing_keys", "unexpected_keys")],
    )


def missing_in_lake(source: DataFrame, envelope: DataFrame, offsets: DataFrame, lake: DataFrame) -> DataFrame:
    """Clean source orders absent from the lake, with the stage where each was lost."""
    cand = source.where((F.col("amount") > 0) & F.col("created_at").isNotNull()).select(
        _key(), F.col("created_at"), F.lit(1).alias("cand")
    )
    msgs = with_consumed_flag(decode_messages(envelope, keep=("partition", "offset"), fields=("order_id",)), offsets)
    top = msgs.where(F.col("order_id").isNotNull()).select(
        _key(), F.lit(1).alias("pub"), F.col("consumed").cast("int").alias("consumed")
    )
    lk = lake.where(F.col("order_id").isNotNull()).select(_key(), F.lit(1).alias("in_lake"))
    union = cand.unionByName(top, allowMissingColumns=True).unionByName(lk, allowMissingColumns=True)
    per_key = union.groupBy("k").agg(
        F.max("cand").alias("cand"),
        F.max("created_at").alias("created_at"),
        F.max("pub").alias("pub"),
        F.max("consumed").alias("consumed"),
        F.max("in_lake").alias("in_lake"),
    )
    stage = (
        F.when(F.col("pub").isNull(), F.lit("not_published"))
        .when(F.col("consumed") == 0, F.lit("not_consumed"))
        .otherwise(F.lit("lost"))
    )
    return per_key.where((F.col("cand") == 1) & F.col("in_lake").isNull()).select(
        F.col("k").alias("order_id"), "created_at", stage.alias("stage")
    )


def unexpected_in_lake(lake: DataFrame, source: DataFrame) -> DataFrame:
    """Lake keys the source never had, with their rows and first arrival.

    The lake side is aggregated per key before the anti join, so each key
    crosses the shuffle once per map task.
    """
    per_key = (
        lake.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("file_time").alias("first_arrival"))
    )
    keys = source.select(F.col("order_id").alias("_src"))
    return per_key.join(keys, per_key["order_id"].cast("long") == keys["_src"], "left_anti")


def lake_vs_source_daily(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Per UTC day of clean source orders: how many there are and how many the lake holds."""
    clean = source.where((F.col("amount") > 0) & F.col("created_at").isNotNull()).select(
        _key(), utc_date("created_at").alias("day"), F.lit(1).alias("src")
    )
    lk = lake.where(F.col("order_id").isNotNull()).select(_key(), F.lit(1).alias("in_lake"))
    per_key = clean.unionByName(lk, allowMissingColumns=True).groupBy("k").agg(
        F.max("day").alias("day"), F.max("src").alias("src"), F.max("in_lake").alias("in_lake")
    )
    daily = per_key.where(F.col("src") == 1).groupBy("day").agg(
        F.count(F.lit(1)).alias("source_orders"), F.count_if(F.col("in_lake") == 1).alias("in_lake")
    )
    return daily.withColumn("missing", F.col("source_orders") - F.col("in_lake"))


# ---------------------------------------------------------------- lake partitions and files


def partition_audit(lake: DataFrame) -> DataFrame:
    """Per stored date: rows, files, rows dated unlike their created_at, first and last arrival."""
    agrees = F.col("date").eqNullSafe(utc_date("created_at"))
    return lake.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_path").alias("files"),
        F.count_if(~agrees).alias("mismatched"),
        F.min("file_time").alias("first_arrival"),
        F.max("file_time").alias("last_arrival"),
    )


def date_mismatch_rows(lake: DataFrame) -> DataFrame:
    """Rows stored under a date other than the UTC date of their created_at."""
    expected = utc_date("created_at")
    wrong = F.col("created_at").isNotNull() & (F.col("date").isNull() | (F.col("date") != expected))
    return lake.where(wrong).select(
        "order_id",
        "created_at",
        "date",
        expected.alias("expected_date"),
        F.datediff(F.col("date"), expected).cast("int").alias("shift_days"),
        "file_path",
    )


def file_inventory(lake: DataFrame) -> DataFrame:
    """Per data file: its date, rows, write time and created_at range."""
    return lake.groupBy("file_path").agg(
        F.max("date").alias("date"),
        F.count(F.lit(1)).alias("rows"),
        F.max("file_time").alias("file_time"),
        F.min("created_at").alias("min_created_at"),
        F.max("created_at").alias("max_created_at"),
    )


def late_arrivals_by_date(envelope: DataFrame) -> DataFrame:
    """Per partition date of kept messages: rows, rows arriving a day or more late, and the worst delay."""
    rows = ingest_rows(envelope, keep=("timestamp",)).where(F.col("date").isNotNull())
    delay = F.datediff(utc_date("timestamp"), F.col("date"))
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay >= 1).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


# ---------------------------------------------------------------- topic checks


def topic_offset_gaps(envelope: DataFrame) -> DataFrame:
    """Per partition: offset range, messages, offsets missing inside the range and repeated offsets.

    Distinct offsets are counted with a two-level aggregation (partition and
    offset first), so a partition holding most messages still spreads out.
    """
    per_offset = envelope.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    per_part = per_offset.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum("_n").alias("messages"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return per_part.select(
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing"),
        (F.col("messages") - F.col("_distinct")).alias("repeated"),
    )


def topic_order_violations(envelope: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Messages whose created_at is earlier than that of some earlier offset in the same partition."""
    decoded = decode_messages(envelope, keep=("partition", "offset"), fields=("order_id", "created_at")).where(
        F.col("order_id").isNotNull() & F.col("created_at").isNotNull()
    )
    slim = decoded.select("partition", "offset", "order_id", "created_at")
    scanned = running_max_before(slim, ["partition"], "offset", "created_at", "prior_max", chunk=chunk)
    return scanned.where(F.col("prior_max") > F.col("created_at")).select(
        "partition", "offset", "order_id", "created_at", "prior_max"
    )


def partition_skew(envelope: DataFrame) -> DataFrame:
    """Messages per topic partition, their share of the topic and their ratio to the mean partition."""
    per = envelope.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"))
    total = per.agg(F.sum("messages").alias("_total"), F.count(F.lit(1)).alias("_parts"))
    # One aggregate row, joined on a constant key.
    joined = per.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return joined.select(
        "partition",
        "messages",
        (F.col("messages") / F.col("_total")).alias("share"),
        (F.col("messages") * F.col("_parts") / F.col("_total")).alias("ratio_to_mean"),
    )


def small_files(lake: DataFrame, target_rows: int = 1_000_000) -> DataFrame:
    """Per stored date: files, rows, rows per file and how many files compaction would leave."""
    per_file = lake.groupBy("date", "file_path").agg(F.count(F.lit(1)).alias("_rows"))
    per_date = per_file.groupBy("date").agg(F.count(F.lit(1)).alias("files"), F.sum("_rows").alias("rows"))
    needed = F.ceil(F.col("rows") / F.lit(target_rows)).cast("long")
    return per_date.select(
        "date",
        "files",
        "rows",
        (F.col("rows") / F.col("files")).alias("rows_per_file"),
        needed.alias("compacted_files"),
        (F.col("files") > needed).alias("needs_compaction"),
    )


def republished_messages(envelope: DataFrame) -> DataFrame:
    """Keys decoded from two or more messages, when they were seen, and whether the copies differ."""
    decoded = decode_messages(envelope, keep=("timestamp",)).where(F.col("order_id").isNotNull())
    fields = F.struct("customer_name", "restaurant_name", "item", "amount", "order_status", "created_at")
    per_key = decoded.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min(fields).alias("_lo"),
        F.max(fields).alias("_hi"),
    )
    return per_key.where(F.col("messages") >= 2).select(
        "order_id", "messages", "first_seen", "last_seen", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing")
    )


# ---------------------------------------------------------------- lag, latency, rates


def ingest_lag(source: DataFrame, cursor: dt.datetime, envelope: DataFrame, offsets: DataFrame) -> DataFrame:
    """Backlog, oldest pending time and lag for the capture and consume stages."""
    pending_src = F.col("created_at") > F.lit(cursor)
    capture = source.agg(
        F.count_if(pending_src).alias("backlog"),
        F.min(F.when(pending_src, F.col("created_at"))).alias("oldest_pending"),
        F.max("created_at").alias("_newest"),
    ).select(F.lit("capture").alias("stage"), "*")
    msgs = with_consumed_flag(envelope.select("partition", "offset", "timestamp"), offsets)
    consume = msgs.agg(
        F.count_if(~F.col("consumed")).alias("backlog"),
        F.min(F.when(~F.col("consumed"), F.col("timestamp"))).alias("oldest_pending"),
        F.max("timestamp").alias("_newest"),
    ).select(F.lit("consume").alias("stage"), "*")
    both = capture.unionByName(consume)
    lag = F.when(F.col("backlog") > 0, _seconds(F.col("_newest"), F.col("oldest_pending"))).otherwise(F.lit(0.0))
    return both.select("stage", "backlog", "oldest_pending", lag.cast("double").alias("lag_seconds"))


def order_latencies(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Seconds from insert to the first lake file holding each matched order."""
    arrivals = (
        lake.where(F.col("order_id").isNotNull())
        .groupBy(F.col("order_id").cast("long").alias("order_id"))
        .agg(F.min("file_time").alias("_arrived"))
    )
    inserted = source.where(F.col("created_at").isNotNull()).select("order_id", "created_at")
    return inserted.join(arrivals, "order_id").select(
        "order_id", _seconds(F.col("_arrived"), F.col("created_at")).alias("latency")
    )


def exact_percentiles(values: DataFrame, col: str, fractions: list[float]) -> tuple[int, list[float | None]]:
    """Exact linear-interpolated percentiles ``v[(n-1)p]`` without gathering the values.

    The values are ranked by a range-partitioned position; only the two
    neighbours of each target position reach the driver.
    """
    n = values.count()
    if n == 0:
        return 0, [None for _ in fractions]
    spots = []
    for p in fractions:
        h = (n - 1) * p
        lo = int(h)
        spots.append((h, lo, min(lo + 1, n - 1)))
    wanted = sorted({i + 1 for _, lo, hi in spots for i in (lo, hi)})
    ranked = with_position(values.select(col), [F.col(col).asc()], "_pos", known_rows=n)
    picked = {r["_pos"]: r[col] for r in ranked.where(F.col("_pos").isin(wanted)).collect()}
    out = []
    for h, lo, hi in spots:
        a, b = picked[lo + 1], picked[hi + 1]
        out.append(a + (h - lo) * (b - a))
    return n, out


def ingest_rate_hourly(source: DataFrame, envelope: DataFrame, lake: DataFrame) -> DataFrame:
    """Per UTC hour: orders inserted, messages published, rows stored and messages rejected."""
    zero = F.lit(0)
    ins = source.where(F.col("created_at").isNotNull()).select(
        utc_hour("created_at").alias("hour"), F.lit(1).alias("inserted"), zero.alias("published"), zero.alias("stored"), zero.alias("rejected")
    )
    top = classify_messages(envelope, reasons_only=True).select(
        utc_hour("timestamp").alias("hour"),
        zero.alias("inserted"),
        F.lit(1).alias("published"),
        zero.alias("stored"),
        F.col("reason").isNotNull().cast("int").alias("rejected"),
    )
    sto = lake.select(
        utc_hour("file_time").alias("hour"), zero.alias("inserted"), zero.alias("published"), F.lit(1).alias("stored"), zero.alias("rejected")
    )
    hourly = ins.unionByName(top).unionByName(sto).groupBy("hour").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("inserted", "published", "stored", "rejected")]
    )
    return hourly.where((F.col("inserted") + F.col("published") + F.col("stored") + F.col("rejected")) > 0)


def ingest_rate(df: DataFrame, ts: str = "created_at", width: str = "1 hour") -> DataFrame:
    """Rows per tumbling event-time window of ``width`` (NULL times left out); works on streams too."""
    rows = df.where(F.col(ts).isNotNull()).groupBy(F.window(ts, width).alias("w")).agg(F.count(F.lit(1)).alias("rows"))
    return rows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows")


# ---------------------------------------------------------------- lake against source


def stale_status_rows(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Lake rows whose status differs from the source's current status."""
    src = source.select(F.col("order_id").alias("_src_id"), F.col("order_status").alias("source_status"))
    joined = lake.join(src, lake["order_id"].cast("long") == F.col("_src_id"))
    return joined.where(~F.col("order_status").eqNullSafe(F.col("source_status"))).select(
        "order_id", F.col("order_status").alias("lake_status"), "source_status", "date"
    )


DRIFT_COLUMNS = ("customer_name", "restaurant_name", "item", "amount", "created_at")


def field_drift(source: DataFrame, lake: DataFrame) -> DataFrame:
    """One row per lake row and column whose value differs from the source row of the same key."""
    src = source.select(F.col("order_id").alias("_src_id"), *[F.col(c).alias(f"src_{c}") for c in DRIFT_COLUMNS])
    joined = lake.join(src, lake["order_id"].cast("long") == F.col("_src_id"))
    kinds = []
    for c in DRIFT_COLUMNS:
        differs = ~F.col(c).eqNullSafe(F.col(f"src_{c}"))
        label = F.lit(c)
        if c == "created_at":
            truncated = F.col(c).eqNullSafe(F.date_trunc("millisecond", F.col(f"src_{c}")))
            label = F.when(truncated, F.lit("created_at_precision")).otherwise(F.lit(c))
        kinds.append(F.when(differs, label))
    found = F.filter(F.array(*kinds), lambda k: k.isNotNull())
    return joined.select("order_id", "file_path", F.explode(found).alias("kind")).select("order_id", "kind", "file_path")


def order_journey(source: DataFrame, envelope: DataFrame, offsets: DataFrame, lake: DataFrame, block: int = 10_000) -> DataFrame:
    """Per source row: when its order was published, consumed and stored, and where it stopped if it is not stored.

    Committed offset ranges are cut into blocks of ``block`` offsets, so
    messages meet the ranges that cover them in an ordinary join whose keys
    hold at most a block of messages each.
    """
    of = lambda offset: F.floor(F.col(offset) / block)
    messages = decode_messages(envelope, ("partition", "offset", "timestamp"), ("order_id", "amount")).where("order_id IS NOT NULL")
    ranges = offsets.where("committed_at IS NOT NULL AND end_offset > start_offset").select(
        "partition", "start_offset", "end_offset", "committed_at", F.explode(F.sequence(of("start_offset"), F.floor((F.col("end_offset") - 1) / block))).alias("block")
    )
    followed = (
        messages.withColumn("block", of("offset"))
        .alias("m")
        .join(ranges.alias("r"), F.expr("m.partition = r.partition AND m.block = r.block AND m.offset >= r.start_offset AND m.offset < r.end_offset"), "left")
        .select("order_id", "timestamp", "committed_at", F.lit(True).alias("published"), (F.col("committed_at").isNotNull() & (F.col("amount") > 0)).alias("usable"))
    )
    stages = followed.unionByName(lake.select("order_id", "file_time"), allowMissingColumns=True).groupBy(_key().alias("_key")).agg(
        F.min("timestamp").alias("published_at"), F.min("committed_at").alias("consumed_at"), F.min("file_time").alias("stored_at"), F.max("published").alias("_published"), F.max("usable").alias("_usable")
    )
    outcome = (
        F.when(F.col("stored_at").isNotNull(), "stored")
        .when(F.col("_published").isNull(), "not_published")
        .when(F.col("consumed_at").isNull(), "not_consumed")
        .when(~F.coalesce("_usable", F.lit(False)), "filtered")
        .otherwise("lost")
    )
    joined = source.select("order_id", "created_at").join(stages, F.col("order_id") == F.col("_key"), "left")
    return joined.select("order_id", "created_at", "published_at", "consumed_at", "stored_at", outcome.alias("outcome"))
