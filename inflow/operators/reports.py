"""Reader reports over the lake and the source: counts, keys, listings, lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inflow.operators.sequence import with_position
from inflow.schemas import LAKE_COLUMNS, ORDER_FIELDS


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows, every repeated row counted."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by_date(df: DataFrame, col: str = "date", name: str = "rows") -> DataFrame:
    """Rows per stored date, NULL as a group of its own."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys stored in two or more rows, with their number of occurrences."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= 2)


def distinct_key_count(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Total rows, distinct keys (NULL counts as one value) and their difference.

    Grouping by the key (partially aggregated before the shuffle) counts NULL
    as one group, which ``count(DISTINCT key)`` would skip.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    return totals.withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_keys"))


def oldest_first(source: DataFrame) -> DataFrame:
    """Every source row's place when ordered by created_at ascending (NULLs last), ties by key."""
    order = [F.col("created_at").asc_nulls_last(), F.col("order_id").asc()]
    ranked = with_position(source.select("order_id", "created_at"), order)
    return ranked.select("position", "order_id", "created_at")


def newest_first(source: DataFrame) -> DataFrame:
    """Every source row's place when ordered by created_at descending (NULLs first), ties by higher key."""
    order = [F.col("created_at").desc_nulls_first(), F.col("order_id").desc()]
    ranked = with_position(source.select("order_id", "created_at"), order)
    return ranked.select("position", "order_id", "created_at")


def latest_n(source: DataFrame, n: int = 10) -> DataFrame:
    """The newest n rows (NULL times first, then newest, ties by higher key) with their position.

    ``orderBy(...).limit(n)`` plans as a top-n per task; only n rows meet.
    """
    order = [F.col("created_at").desc_nulls_first(), F.col("order_id").desc()]
    top = source.select(*ORDER_FIELDS).orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(position.alias("position"), *ORDER_FIELDS)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any n rows."""
    return df.select(*LAKE_COLUMNS).limit(n)


def lookup_rows(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose column equals the value exactly (case, spaces and Unicode form all count)."""
    return df.where(F.col(col) == F.lit(value))


def find_negative(df: DataFrame, col: str = "amount") -> DataFrame:
    """Rows with a negative amount; zero is not negative."""
    return df.where(F.col(col) < 0)


def negative_with_lake_flag(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Negative source rows and whether the lake holds their key (it never should)."""
    negative = find_negative(source.select(*ORDER_FIELDS))
    lake_keys = lake.select(F.col("order_id").cast("long").alias("order_id")).where(F.col("order_id").isNotNull())
    present = lake_keys.groupBy("order_id").agg(F.lit(True).alias("in_lake"))
    joined = negative.join(present, "order_id", "left")
    return joined.select(*ORDER_FIELDS, F.coalesce(F.col("in_lake"), F.lit(False)).alias("in_lake"))


def date_range(lake: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Lake rows whose stored date lies in [first, last]; NULL dates only when both bounds are absent.

    On a partitioned lake the bounds become partition filters, so only the
    named date directories are listed and read.
    """
    rows = lake
    if first is not None:
        rows = rows.where(F.col("date") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("date") <= F.lit(last))
    return rows.select(*LAKE_COLUMNS)


def approx_keys_by_date(lake: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Rows and approximate distinct non-NULL keys per stored date, exact for small groups.

    HyperLogLog sketches (``approx_count_distinct``) merge map-side, so the
    estimate costs one pass and a tiny shuffle. Dates whose estimate is
    below ``exact_below`` are recounted exactly; the list of those dates is
    the only thing that reaches the driver.
    """
    approx = lake.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("order_id", rsd).alias("approx_keys"),
    )
    small = [r["date"] for r in approx.where(F.col("approx_keys") < exact_below).select("date").collect()]
    if not small:
        return approx
    in_small = F.col("date").isin([d for d in small if d is not None])
    if None in small:
        in_small = in_small | F.col("date").isNull()
    exact = lake.where(in_small).groupBy(F.col("date").alias("_date")).agg(F.count_distinct("order_id").alias("_exact"))
    joined = approx.join(exact, approx["date"].eqNullSafe(exact["_date"]), "left")
    return joined.select("date", "rows", F.coalesce(F.col("_exact"), F.col("approx_keys")).cast("long").alias("approx_keys"))
