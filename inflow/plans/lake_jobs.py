"""Jobs that write: source appends, lake rebuilds, rewrites, compaction and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.functions.dates import EPOCH
from inflow.functions.messages import encode_json
from inflow.operators import audits
from inflow.operators.capture import assign_serial_keys, default_timestamp
from inflow.operators.cleaning import first_per_key, ingest_rows
from inflow.operators.sequence import with_position
from inflow.plans._io import load
from inflow.schemas import LAKE_COLUMNS, ORDER_FIELDS, SOURCE_SCHEMA
from inflow.session import run_dir
from inflow.sources.key_index import BUCKETS, KeyIndex
from inflow.sources.lake import if_written, lake_file_counts, read_lake, write_lake
from inflow.sources.versions import VersionedLake

APPEND_NEW_ORDERS_SQL = """
SELECT CAST((SELECT max(order_id) FROM source_orders)
            + row_number() OVER (ORDER BY load_id, line_no) AS BIGINT) AS order_id,
       customer_name, restaurant_name, item, amount, order_status, coalesce(created_at, loaded_at) AS created_at
FROM new_orders
"""


def append_new_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Insert keyless rows into a file-backed source table with serial keys and default times.

    Keys continue after the greatest key of the source and the target, in
    (load_id, line_no) order, and only the inserted rows are returned; a client retry's repeated rows are inserted too, each with its own
    key. The key numbering is a range-partitioned position, so no single task
    numbers every row. (A database target assigns keys itself: use
    ``sources.jdbc.jdbc_append`` without the key column.)
    """
    new_rows, source = load(spark, root, "new_orders", "source_orders")
    path = target or f"{run_dir(spark, 'source-append')}/source_orders"
    stored = if_written(lambda: spark.read.schema(SOURCE_SCHEMA).parquet(path))
    keys = source.select("order_id") if stored is None else source.select("order_id").union(stored.select("order_id"))
    top = keys.agg(F.max("order_id").alias("m")).first()["m"] or 0
    keyed = assign_serial_keys(default_timestamp(new_rows, "loaded_at"), top + 1, ["load_id", "line_no"])
    keyed.select(*ORDER_FIELDS).write.mode("append").parquet(path)
    return spark.read.schema(SOURCE_SCHEMA).parquet(path).where(F.col("order_id") > top)


REBUILD_LAKE_FROM_SOURCE_SQL = """
SELECT CAST(order_id AS INTEGER) AS order_id, customer_name, restaurant_name, item, amount, order_status,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, created_at
FROM source_orders
WHERE created_at > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND amount > 0
"""


def rebuild_lake_from_source(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Backfill: source rows -> encoded messages -> decoded, cleaned lake rows, written by date.

    Going through the message text checks that encoding and decoding agree;
    the lake it writes can be compared with the streamed one.
    """
    (source,) = load(spark, root, "source_orders")
    rows = source.where(F.col("created_at") > F.lit(EPOCH))
    messages = rows.select(encode_json(*ORDER_FIELDS).cast("binary").alias("value"))
    path = lake or f"{run_dir(spark, 'rebuild')}/lake"
    write_lake(ingest_rows(messages), path)
    return read_lake(spark, path).select(
        "order_id", "customer_name", "restaurant_name", "item", "amount", "order_status", "date", "created_at"
    )


# Upper bound on compaction write tasks; each task then writes several files.
MAX_WRITE_TASKS = 100_000

DEDUP_ORDER = ["file_time", "file_path", "created_at", "amount", "customer_name", "restaurant_name", "item", "order_status"]


DEDUP_LAKE_SQL = """
SELECT order_id, customer_name, restaurant_name, item, amount, order_status, created_at, date
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY file_time NULLS FIRST, file_path NULLS FIRST, created_at NULLS FIRST, amount NULLS FIRST,
                 customer_name NULLS FIRST, restaurant_name NULLS FIRST, item NULLS FIRST, order_status NULLS FIRST) AS rn
      FROM lake_orders)
WHERE rn = 1
"""


def with_settled(stored: DataFrame, lake: VersionedLake) -> tuple[DataFrame, dict[str, int]]:
    """Stored rows with their files and the finished batches that a stream appended, and which batches those are.

    Batches of earlier rewrites are among them: these jobs start from the stored table each time.
    """
    new, taken = lake.settled_batches(since_version=False)
    return (stored if new is None else stored.unionByName(new)), taken


def dedup_lake(
    spark: SparkSession, root: str, table: str = "lake_orders_dedup", lake: str | None = None, appended: str | None = None
) -> DataFrame:
    """Rewrite the lake with one row per key (the first copy that arrived) and swap it in.

    The first copy is a per-key minimum over (file_time, file_path, then the
    row's values, NULLs first), aggregated partially before the shuffle. The
    new version is written to its own folder and published by replacing a view,
    so readers see the old lake or the new one. Batches that a stream writes to
    the folder ``appended`` meanwhile stay visible.
    """
    (stored,) = load(spark, root, "lake_orders")
    published = VersionedLake(spark, table, appended)
    stored, taken = with_settled(stored, published)
    best = first_per_key(stored, "order_id", DEDUP_ORDER, ["date"])
    path = lake or f"{run_dir(spark, 'dedup')}/lake"
    write_lake(best, path, mode="overwrite")
    return published.publish(path, taken)


# The compacted lake holds exactly the stored rows (new_files is checked separately).
LAKE_COMPACTION_SQL = """
SELECT order_id, customer_name, restaurant_name, item, amount, order_status, created_at, date FROM lake_orders
"""


def lake_compaction(
    spark: SparkSession,
    root: str,
    max_rows_per_file: int = 1_000_000,
    table: str = "lake_orders_compacted",
    lake: str | None = None,
    appended: str | None = None,
) -> DataFrame:
    """Rewrite each date's files into at most ceil(rows / max_rows_per_file) files and swap them in.

    Rows are numbered within their date by a range-partitioned position and
    cut into slots of ``max_rows_per_file``; each slot is written by its own
    task, so a date holding most of the lake is still spread over many
    tasks. The compacted version goes to a new folder that the catalog
    table then points to: readers never see old and new files together, and
    the source files are left as they are. Finished batches of a stream that
    writes to the folder ``appended`` are compacted too; newer ones stay
    visible in the published table.
    """
    (stored,) = load(spark, root, "lake_orders")
    published = VersionedLake(spark, table, appended)
    stored, taken = with_settled(stored, published)
    rows = stored.select(*LAKE_COLUMNS)
    total = rows.count()
    ranked = with_position(rows, [F.col("date").asc_nulls_first(), F.col("order_id").asc()], "_pos", known_rows=total)
    firsts = ranked.groupBy("date").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    slots = firsts.agg(F.sum(F.ceil(F.col("_rows") / F.lit(max_rows_per_file)))).first()[0] or 1
    # One row per date: a small, bounded table.
    slotted = ranked.join(F.broadcast(firsts), ranked["date"].eqNullSafe(firsts["date"])).drop(firsts["date"])
    slotted = slotted.withColumn("_slot", F.floor((F.col("_pos") - F.col("_first")) / F.lit(max_rows_per_file)))
    path = lake or f"{run_dir(spark, 'compact')}/lake"
    # A task may hold several slots; maxRecordsPerFile keeps every file within the limit.
    spread = slotted.repartition(int(min(slots, MAX_WRITE_TASKS)), "date", "_slot").select(*LAKE_COLUMNS)
    write_lake(spread, path, mode="overwrite", max_records_per_file=max_rows_per_file)
    published.publish(path, taken)
    written = read_lake(spark, path)
    files = lake_file_counts(spark, path)
    joined = written.join(F.broadcast(files), written["date"].eqNullSafe(files["_date"]), "left")
    return joined.select(*LAKE_COLUMNS, F.col("new_files").cast("int").alias("new_files"))


LAKE_WRITE_FORMAT_SQL = """
SELECT order_id, customer_name, restaurant_name, item, amount, order_status, created_at, date FROM lake_orders
"""


def lake_write_format(spark: SparkSession, root: str, format: str = "parquet") -> DataFrame:
    """Write the lake in parquet, orc, json or csv and read it back without loss."""
    (stored,) = load(spark, root, "lake_orders")
    path = f"{run_dir(spark, 'format')}/lake"
    write_lake(stored.select(*LAKE_COLUMNS), path, fmt=format, mode="overwrite")
    return read_lake(spark, path, fmt=format)


NEW_ROW_RULES = (*audits.ROW_RULES, "repeated_row", "non_positive_amount")

NEW_ORDERS_CONSTRAINT_REPORT_SQL = """
WITH r AS (
  SELECT 'null_customer_name' AS rule, count(*) FILTER (WHERE customer_name IS NULL) AS violations FROM new_orders
  UNION ALL SELECT 'null_restaurant_name', count(*) FILTER (WHERE restaurant_name IS NULL) FROM new_orders
  UNION ALL SELECT 'null_item', count(*) FILTER (WHERE item IS NULL) FROM new_orders
  UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM new_orders
  UNION ALL SELECT 'null_order_status', count(*) FILTER (WHERE order_status IS NULL) FROM new_orders
  UNION ALL SELECT 'too_long', count(*) FILTER (WHERE length(customer_name) > 255 OR length(restaurant_name) > 255
                                                   OR length(item) > 255 OR length(order_status) > 50) FROM new_orders
  UNION ALL SELECT 'amount_out_of_range', count(*) FILTER (WHERE abs(amount) >= 100000000) FROM new_orders
  UNION ALL SELECT 'status_domain', count(*) FILTER (WHERE order_status IS NULL
                 OR order_status NOT IN ('PLACED', 'PREPARING', 'DELIVERED', 'CANCELLED')) FROM new_orders
  UNION ALL SELECT 'repeated_row', coalesce(sum(n - 1), 0) FROM (
      SELECT count(*) AS n FROM new_orders
      GROUP BY load_id, line_no, customer_name, restaurant_name, item, amount, order_status, created_at, loaded_at)
  UNION ALL SELECT 'non_positive_amount', count(*) FILTER (WHERE amount <= 0) FROM new_orders)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM r
"""


def new_orders_constraint_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Validate keyless rows before insertion: counts per rule, offending rows quarantined.

    Row rules are one pass; repeated rows are found by grouping on every
    column, and each repeated row is quarantined once with the number of
    extra copies, so a row repeated a million times is not expanded. The
    counts are then taken from the quarantine table itself.
    """
    (new_rows,) = load(spark, root, "new_orders")
    cols = new_rows.columns
    flags = audits.row_rule_flags(new_rows)
    flags["non_positive_amount"] = F.coalesce(F.col("amount") <= 0, F.lit(False))
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]), lambda r: r.isNotNull())
    per_row = new_rows.select(*cols, F.explode(rules).alias("rule"), F.lit(1).cast("long").alias("copies"))
    repeated = (
        new_rows.groupBy(*cols)
        .agg((F.count(F.lit(1)) - 1).alias("copies"))
        .where(F.col("copies") > 0)
        .select(*cols, F.lit("repeated_row").alias("rule"), "copies")
    )
    path = quarantine or f"{run_dir(spark, 'quarantine')}/new_orders"
    per_row.unionByName(repeated).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    zero = spark.createDataFrame([(r, 0) for r in NEW_ROW_RULES], "rule string, copies long")
    counts = stored.select("rule", "copies").unionByName(zero).groupBy("rule")
    return counts.agg(F.sum("copies").cast("long").alias("violations"))


def append_new_without_duplicates(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Merge the not-yet-committed messages into the lake, inserting only keys the lake lacks.

    Existing lake files are never touched: the insert set is written as new
    files. Keys already stored are removed with an anti join against the
    lake's keys (aggregated per key first), then the earliest message per
    remaining key wins.
    """
    envelope, offsets, stored = load(spark, root, "topic_messages", "consumer_offsets", "lake_orders")
    pending = audits.pending_messages(envelope, offsets)
    rows = ingest_rows(pending, keep=("timestamp", "partition", "offset"))
    path = lake or f"{run_dir(spark, 'merge')}/lake"
    merged = if_written(lambda: read_lake(spark, path))
    if merged is not None:
        stored = stored.select("order_id").union(merged.select("order_id"))
    keys = stored.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.lit(1).alias("_stored"))
    absent = rows.join(keys, "order_id", "left_anti")
    firsts = first_per_key(absent, "order_id", ["timestamp", "partition", "offset"])
    write_lake(firsts, path)
    return read_lake(spark, path)



def lake_key_index(spark: SparkSession, root: str, buckets: int = BUCKETS, index: str | None = None) -> DataFrame:
    """Index the lake's order keys in buckets, adding only those that the index does not have yet."""
    (stored,) = load(spark, root, "lake_orders")
    keys = KeyIndex(spark, index or f"{run_dir(spark, 'key-index')}/keys", buckets)
    keys.extend(stored)
    return keys.keys()
