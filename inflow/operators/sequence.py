"""Positions and running values over a total order, without one-task windows.

A window without ``partitionBy`` (or with a key that holds most rows) sorts
everything in a single task. These helpers spread the work instead:

- ``with_position`` range-partitions on the order, numbers rows inside each
  partition and adds the row counts of all earlier partitions. Only one row
  per partition ever meets in one place.
- ``running_max_before`` splits each group's ordered rows into fixed-size
  chunks: chunk maxima are combined over a table with one row per chunk, and
  the exact running value is finished inside each chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inflow.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


# Row count up to which one task numbers the rows (a window over a single partition).
SMALL_ROWS = 1_000_000
# Rows per range partition when the input size is known.
ROWS_PER_RANGE = 4_000_000


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
    known_rows: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key). The rows
    are counted first (pass ``known_rows`` when the count is already
    known). Up to ``SMALL_ROWS`` rows, one task numbers them with a window,
    which saves the sampling and checkpoint jobs. Larger inputs are
    range-partitioned into ranges of about ``ROWS_PER_RANGE`` rows (at
    least ``spark.sql.shuffle.partitions``), numbered within each range and
    offset by the sizes of the earlier ranges; the ranged rows are
    checkpointed to shared storage once, so positions stay stable if a task
    is retried or an executor is lost.
    """
    if known_rows is None and partitions is None:
        known_rows = df.count()
    if known_rows is not None and known_rows <= SMALL_ROWS:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if partitions is None and known_rows is not None:
        n = max(n, -(-known_rows // ROWS_PER_RANGE))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: its size is bounded by the partition count.
    bases = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    within = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        tagged.join(F.broadcast(bases), part == F.col("_part"))
        .withColumn(name, F.col("_base") + within + F.lit(1))
        .drop("_row_id", "_part", "_base")
    )


def running_max_before(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    value: str,
    name: str,
    chunk: int = 1_000_000,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of the same group with a smaller ``order``.

    ``order`` is an integer that is unique within a group (a topic offset,
    a run id or a position). NULL values are ignored; the result is NULL
    when no earlier row has a value.
    """
    gcols = [F.col(g) for g in groups]
    bucket = F.floor(F.col(order) / F.lit(chunk)).cast("long")
    keyed = df.withColumn("_chunk", bucket)
    maxima = keyed.groupBy(*groups, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier_chunks = Window.partitionBy(*gcols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select(*groups, "_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_prefix"))
    earlier_rows = Window.partitionBy(*gcols, F.col("_chunk")).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = keyed.withColumn("_inside", F.max(value).over(earlier_rows))
    joined = inside.join(prefix, [*groups, "_chunk"], "left")
    return joined.withColumn(name, F.greatest("_prefix", "_inside")).drop("_chunk", "_prefix", "_inside")


def with_previous(df: DataFrame, position: str, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach the named columns of the row at ``position - 1`` (NULL for the first row).

    An equi-join on the position, so it shuffles by position instead of
    sorting all rows in one task.
    """
    prev = df.select((F.col(position) + 1).alias("_next"), *[F.col(c).alias(prefix + c) for c in cols])
    return df.join(prev, F.col(position) == F.col("_next"), "left").drop("_next")
