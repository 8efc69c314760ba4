"""Running order counts and sales per restaurant and hour, kept up to date while messages arrive.

The totals follow an exactly-once lake: every batch stores what its changes to
the lake add to each hour and restaurant, in a folder of its own that a redo
replaces. Every ``WHOLE_EVERY``-th batch stores the complete totals instead, so
a reader adds up at most that many small files. A late order changes its own
old hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inflow.functions.dates import utc_hour
from inflow.sources.lake import if_written
from inflow.streaming.ingest import DEFAULT_TRIGGER, start_exactly_once

WHOLE_EVERY = 100
SCHEMA = "hour timestamp, restaurant_name string, orders long, sales decimal(20,2), whole boolean, stream string, batch_id long"


def _added_up(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy("hour", "restaurant_name").agg(F.sum("orders").alias("orders"), F.sum("sales").cast("decimal(20,2)").alias("sales"))
    return sums.where("orders != 0 OR sales != 0")


def _since_last_whole(stored: DataFrame) -> DataFrame:
    """Per stream, its last complete totals and the changes after them; one value per stream reaches the driver."""
    last = {r["stream"]: r["b"] for r in stored.where("whole").groupBy("stream").agg(F.max("batch_id").alias("b")).collect()}
    needed = ~F.col("stream").isin(list(last))
    for stream, batch_id in last.items():
        needed |= (F.col("stream") == stream) & ((F.col("batch_id") > batch_id) | ((F.col("batch_id") == batch_id) & F.col("whole")))
    return stored.where(needed)


def read_sales(spark: SparkSession, totals: str) -> DataFrame:
    """hour, restaurant_name, orders and sales as of the last batch."""
    return _added_up(_since_last_whole(spark.read.schema(SCHEMA).parquet(totals)))


def start_restaurant_sales(
    messages: DataFrame,
    lake: str,
    totals: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    **settings: int,
) -> StreamingQuery:
    """Ingest every order once into ``lake`` and keep its hour's and restaurant's totals in ``totals``."""
    spark = messages.sparkSession

    def update(changes: DataFrame, stream: str, batch_id: int) -> None:
        signed = changes.select(
            utc_hour("created_at").alias("hour"), "restaurant_name", F.col("change").alias("orders"), (F.col("amount") * F.col("change")).alias("sales")
        )
        new, whole = _added_up(signed), (batch_id + 1) % WHOLE_EVERY == 0
        if whole and (stored := if_written(lambda: spark.read.schema(SCHEMA).parquet(totals))) is not None:
            earlier = stored.where((F.col("stream") == stream) & (F.col("batch_id") < batch_id))
            new = _added_up(_since_last_whole(earlier).select(new.columns).unionByName(new))
        (
            new.withColumns({"whole": F.lit(whole), "stream": F.lit(stream), "batch_id": F.lit(batch_id).cast("long")})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("whole", "stream", "batch_id")
            .parquet(totals)
        )

    return start_exactly_once(messages, lake, checkpoint, interval, available_now, on_change=update, **settings)
