"""Insert-only change capture: cursors, increments and catch-up polls.

A capture reads the source rows after a cursor, publishes them and moves the
cursor to the greatest captured time. A strict timestamp cursor misses ties
that commit later, back-dated rows and NULL times; the composite
``(created_at, order_id)`` cursor and the lookback window recover what can
be recovered, and the audits report the rest.

Cursor values are scalars: they are passed as literals so that the filter
reaches the scan (``PushedFilters`` on Parquet and JDBC).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inflow.functions.dates import EPOCH
from inflow.operators.sequence import running_max_before, with_position, with_previous
from inflow.schemas import ORDER_FIELDS


def project_columns(df: DataFrame) -> DataFrame:
    """The seven order columns in their fixed order."""
    return df.select(*ORDER_FIELDS)


def after_cursor(df: DataFrame, cursor: dt.datetime, col: str = "created_at") -> DataFrame:
    """Rows strictly after the cursor; NULL times never pass."""
    return df.where(F.col(col) > F.lit(cursor))


def after_composite_cursor(df: DataFrame, cursor_ts: dt.datetime, cursor_key: int) -> DataFrame:
    """Rows after a ``(created_at, order_id)`` cursor, so later ties with a higher key pass."""
    ts, key = F.col("created_at"), F.col("order_id")
    return df.where((ts > F.lit(cursor_ts)) | ((ts == F.lit(cursor_ts)) & (key > F.lit(cursor_key))))


def high_water_mark(increment: DataFrame, cursor: dt.datetime) -> DataFrame:
    """The next cursor: the greatest created_at of the increment (the cursor when empty) and its size."""
    return increment.agg(
        F.coalesce(F.max("created_at"), F.lit(cursor)).alias("next_cursor"),
        F.count(F.lit(1)).alias("rows"),
    )


def with_next_composite(increment: DataFrame) -> DataFrame:
    """Add ``next_ts`` and ``next_key``: the greatest (created_at, order_id) of the increment.

    The maximum is a one-row aggregate joined back on a constant key, so the
    plan broadcasts a single row.
    """
    top = increment.agg(F.max(F.struct("created_at", "order_id")).alias("_top")).select(
        F.col("_top.created_at").alias("next_ts"), F.col("_top.order_id").alias("next_key"), F.lit(1).alias("_one")
    )
    return increment.withColumn("_one", F.lit(1)).join(F.broadcast(top), "_one").drop("_one")


def ledger_cursor(ledger: DataFrame) -> DataFrame:
    """One row: the greatest saved cursor (epoch when none), the first run that saved it, and how many runs saved one."""
    saved = ledger.where(F.col("cursor_to").isNotNull())
    # The maximum of (cursor_to, -run_id) is the greatest cursor and, among its runs, the smallest run_id.
    top = saved.agg(
        F.max(F.struct("cursor_to", (-F.col("run_id")).alias("neg_run"))).alias("_top"),
        F.count(F.lit(1)).alias("saved_runs"),
    )
    return top.select(
        F.coalesce(F.col("_top.cursor_to"), F.lit(EPOCH)).alias("cursor"),
        (-F.col("_top.neg_run")).alias("run_id"),
        "saved_runs",
    )


def cursor_value(ledger: DataFrame) -> dt.datetime:
    """The current cursor as a driver-side scalar, for literal (pushed-down) filters."""
    row = ledger.agg(F.max("cursor_to").alias("c")).first()
    value = row["c"] if row is not None else None
    return value if value is not None else EPOCH


def catch_up_polls(source: DataFrame, start: dt.datetime, limit: int) -> DataFrame:
    """Each row after ``start`` with the 1-based poll that would take it.

    Polls take the ``limit`` smallest rows by (created_at, order_id) after
    the cursor, so the poll number is ``(rank - 1) div limit + 1``. The rank
    comes from a range-partitioned position, not a one-task window.
    """
    rows = after_cursor(source.select("order_id", "created_at"), start)
    ranked = with_position(rows, [F.col("created_at").asc(), F.col("order_id").asc()], "_rank")
    poll = (F.floor((F.col("_rank") - 1) / F.lit(limit)) + 1).cast("int")
    return ranked.select("order_id", "created_at", poll.alias("poll"))


def recapture_candidates(source: DataFrame, cursor: dt.datetime, lookback: dt.timedelta) -> DataFrame:
    """Source rows newer than the cursor minus the lookback window."""
    return after_cursor(project_columns(source), cursor - lookback)


def missed_reasons(unpublished: DataFrame, source: DataFrame, cursor: dt.datetime) -> DataFrame:
    """Why rows never reached the topic although they are not after the cursor.

    ``back_dated`` means some row with a smaller key has a later time; that
    is a running maximum of created_at in key order, computed in chunks.
    """
    stale = unpublished.where(F.col("created_at").isNull() | (F.col("created_at") <= F.lit(cursor)))
    prior = running_max_before(
        source.select("order_id", "created_at").withColumn("_g", F.lit(0)), ["_g"], "order_id", "created_at", "_later"
    ).select("order_id", "_later")
    flagged = stale.join(prior, "order_id", "left")
    reason = (
        F.when(F.col("created_at").isNull(), F.lit("null_created_at"))
        .when(F.col("created_at") <= F.lit(EPOCH), F.lit("not_after_epoch"))
        .when(F.col("_later") > F.col("created_at"), F.lit("back_dated"))
        .otherwise(F.lit("unexplained"))
    )
    return flagged.select("order_id", "created_at", reason.alias("reason"))


def ledger_overlaps(ledger: DataFrame) -> DataFrame:
    """Runs that re-read an already captured range, or follow a run that published without saving."""
    runs = ledger.select("run_id", "status", "cursor_from", "cursor_to").withColumn("_g", F.lit(0))
    prior = running_max_before(runs, ["_g"], "run_id", "cursor_to", "prior_cursor")
    ranked = with_position(prior, [F.col("run_id").asc()], "_pos")
    paired = with_previous(ranked, "_pos", ["cursor_to", "status"])
    after_unsaved = (F.col("_pos") > 1) & F.col("prev_cursor_to").isNull() & (F.col("prev_status") != "read_failed")
    overlap = F.when(
        F.col("prior_cursor") > F.col("cursor_from"),
        F.unix_micros("prior_cursor") - F.unix_micros("cursor_from"),
    ).otherwise(F.lit(0)) / F.lit(1e6)
    return paired.where((F.col("cursor_from") < F.col("prior_cursor")) | after_unsaved).select(
        "run_id", "status", "cursor_from", "prior_cursor", overlap.cast("double").alias("overlap_seconds")
    )


def cursor_ties(source: DataFrame) -> DataFrame:
    """Non-NULL created_at values held by two or more rows."""
    return (
        source.where(F.col("created_at").isNotNull())
        .groupBy("created_at")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("order_id").alias("min_order_id"),
            F.max("order_id").alias("max_order_id"),
        )
        .where(F.col("rows") >= 2)
    )


def assign_serial_keys(rows: DataFrame, first_key: int, order: list[str]) -> DataFrame:
    """Consecutive keys from ``first_key`` in the given order (a range-partitioned position)."""
    ranked = with_position(rows, [F.col(c).asc() for c in order], "_pos")
    return ranked.withColumn("order_id", (F.col("_pos") - 1 + F.lit(first_key)).cast("long")).drop("_pos")


def default_timestamp(
    rows: DataFrame, fallback: str | None = None, col: str = "created_at", now: dt.datetime | None = None
) -> DataFrame:
    """Stamp rows inserted without an insert time, as the table default does.

    A NULL time takes the row's ``fallback`` column (the load's transaction
    time) when given. Rows without the column at all get ``now``, or the
    query's ``current_timestamp()``, which is one value for the whole insert.
    """
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    if col not in rows.columns:
        return rows.withColumn(col, stamp)
    return rows.withColumn(col, F.coalesce(F.col(col), F.col(fallback) if fallback else stamp))



# Status of runs that published nothing; all others published what they read.
READ_FAILED = "read_failed"

_MINUTE_US = 60_000_000


def covered_rows(ledger: DataFrame, source: DataFrame) -> DataFrame:
    """The source rows that each capture run's range covers: run_id, status, started_at, order_id, created_at.

    A run read the rows with cursor_from < created_at <= its end: cursor_to,
    or for a run that saved no cursor, the time it started (it cannot have
    seen later rows). Runs that failed to read published nothing and are
    left out. The range join is an equi-join on minute buckets: each run
    expands into the minutes it spans (starting no earlier than the first
    source time), each row falls into one minute, and the exact bounds are
    checked after the join. The bucket count depends on the time span, not
    on the number of rows.
    """
    first = source.where(F.col("created_at") > F.lit(EPOCH)).agg(F.min("created_at").alias("t")).first()["t"]
    if first is None:
        return source.limit(0).select(
            F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("timestamp").alias("started_at"), "order_id", "created_at",
        )
    runs = ledger.where(F.col("status") != READ_FAILED).select(
        "run_id", "status", "started_at", "cursor_from", F.coalesce("cursor_to", "started_at").alias("range_end")
    )
    lo = F.greatest(F.unix_micros("cursor_from"), F.unix_micros(F.lit(first)) - 1)
    buckets = F.sequence(F.floor(lo / F.lit(_MINUTE_US)), F.floor(F.unix_micros("range_end") / F.lit(_MINUTE_US)))
    spans = runs.where(F.col("range_end") > F.col("cursor_from")).withColumn("_minute", F.explode(buckets))
    rows = source.where(F.col("created_at").isNotNull()).select(
        "order_id", "created_at", F.floor(F.unix_micros("created_at") / F.lit(_MINUTE_US)).alias("_minute")
    )
    inside = (F.col("created_at") > F.col("cursor_from")) & (F.col("created_at") <= F.col("range_end"))
    return spans.join(rows, "_minute").where(inside).select("run_id", "status", "started_at", "order_id", "created_at")


def replay_runs(ledger: DataFrame, source: DataFrame, published_keys: DataFrame) -> DataFrame:
    """The rows that each capture run covers and whether each row ever reached the topic."""
    covered = covered_rows(ledger, source)
    keys = published_keys.select("order_id", F.lit(True).alias("_pub"))
    return covered.join(keys, "order_id", "left").select(
        "run_id", "status", "order_id", "created_at", F.coalesce("_pub", F.lit(False)).alias("published")
    )


def published_by_run(covered: DataFrame, messages: DataFrame) -> DataFrame:
    """``covered`` (see ``covered_rows``) with ``published``: whether a message of the row belongs to that run.

    A message (order_id, timestamp) belongs to the latest run that covers its
    row and began no later than the message. Runs and messages of an order
    are put in one order of time; the greatest run number so far is then the
    run of each message, so no message is compared with every run.
    """
    runs = covered.select("order_id", F.col("started_at").alias("at"), "run_id")
    # Messages of one order at one time belong to one run.
    sent = messages.groupBy("order_id", F.col("timestamp").alias("at")).agg(F.lit(None).cast("long").alias("run_id"))
    so_far = Window.partitionBy("order_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    owners = runs.unionByName(sent).withColumn("_run", F.max("run_id").over(so_far)).where(F.col("run_id").isNull() & F.col("_run").isNotNull())
    hits = owners.select("order_id", F.col("_run").alias("run_id"), F.lit(True).alias("_hit")).distinct()
    return covered.join(hits, ["run_id", "order_id"], "left").select(
        "run_id", "status", "order_id", "created_at", F.coalesce("_hit", F.lit(False)).alias("published")
    )


def run_summary(ledger: DataFrame, covered: DataFrame) -> DataFrame:
    """Per capture run: the source rows its range covered, how many reached the topic, how many it skipped.

    ``covered`` is the output of ``replay_runs``; runs that covered nothing
    (or failed to read) are listed with zero counts.
    """
    counts = covered.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("covered_rows"), F.count_if(F.col("published")).alias("published_rows")
    )
    runs = ledger.select("run_id", "status", "cursor_from", "cursor_to")
    joined = runs.join(counts, "run_id", "left")
    covered_rows = F.coalesce(F.col("covered_rows"), F.lit(0))
    published = F.coalesce(F.col("published_rows"), F.lit(0))
    return joined.select(
        "run_id",
        "status",
        "cursor_from",
        "cursor_to",
        covered_rows.alias("covered_rows"),
        published.alias("published_rows"),
        (covered_rows - published).alias("skipped_rows"),
    )
