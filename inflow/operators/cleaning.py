"""Decoding, cleaning and keyed deduplication of order messages.

``ingest_rows`` is the consumer's whole transformation: payload to text,
typed decode, drop NULL keys, keep positive amounts, add the UTC partition
date. It is narrow (no shuffle), so a streaming micro-batch is one stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inflow.functions.dates import utc_date
from inflow.functions.messages import END, OBJECT, decode_json, payload_text, read_amount, read_text, read_time
from inflow.schemas import LAKE_COLUMNS, ORDER_FIELDS, TEXT_FIELDS


def decode_messages(
    envelope: DataFrame, keep: Sequence[str] = ("partition", "offset"), fields: Sequence[str] | None = None
) -> DataFrame:
    """Decode each message into the typed fields (all seven, or ``fields``), one row per message.

    The struct is expanded with ``inline`` so that filters placed later do
    not make the optimizer parse the JSON again for each filtered field.
    """
    # The text is cast once in a projection; the parse then reads the column.
    texts = envelope.select(*keep, payload_text("value").alias("_text"))
    return typed_fields(texts, keep, fields)


def typed_fields(texts: DataFrame, keep: Sequence[str], fields: Sequence[str] | None = None) -> DataFrame:
    """``keep`` and the typed fields of the message in ``_text``, parsed once per row."""
    parsed = texts.select(*keep, F.col("_text").alias("_message"), F.inline(F.array(decode_json(F.col("_text"), fields))))
    message, typed = F.col("_message"), []
    parsed = parsed.select(*keep, message, F.when(F.col(f"`{END}`") == 1, F.col(OBJECT)).alias("_fields")).select(*keep, message, "_fields.*")
    for name in ORDER_FIELDS if fields is None else [f for f in ORDER_FIELDS if f in fields]:
        if name == "amount":
            typed.append(read_amount(F.col(name)).alias(name))
        elif name == "created_at":
            typed.append(read_time(F.col(name), message).alias(name))
        elif name in TEXT_FIELDS:
            typed.append(read_text(F.col(name), message, name).alias(name))
        else:
            typed.append(F.col(name))
    return parsed.select(*keep, *typed)


def drop_null_key(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Remove rows without a key, which also removes unparseable messages."""
    return df.where(F.col(key).isNotNull())


def keep_positive(df: DataFrame, col: str = "amount") -> DataFrame:
    """Keep rows whose amount is greater than zero; zero, negative and NULL are dropped."""
    return df.where(F.col(col) > 0)


def add_partition_date(df: DataFrame, ts: str = "created_at", name: str = "date") -> DataFrame:
    """Add the UTC calendar date of the timestamp, NULL when it is NULL."""
    return df.withColumn(name, utc_date(ts))


def clean_orders(decoded: DataFrame, required: Sequence[str] = ("order_id",)) -> DataFrame:
    """Drop rows missing a required column (the key by default), keep positive amounts, add the date."""
    rows = decoded
    for col in required:
        rows = drop_null_key(rows, col)
    return add_partition_date(keep_positive(rows))


def ingest_rows(envelope: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Messages to lake rows: decode, clean, add the date; one row per kept message."""
    rows = clean_orders(decode_messages(envelope, keep))
    return rows.select(*keep, *LAKE_COLUMNS)


def first_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that is smallest by ``order`` then ``payload`` (NULLs first).

    Implemented as ``min`` over a struct, which aggregates partially before
    the shuffle: a key with millions of copies reaches its reducer as one
    row per map task instead of every copy.
    """
    payload = [c for c in (payload or df.columns) if c != key and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in [*order, *payload]])



# Cleaning outcome of a typed order row, first rule that applies.
CLEANING_OUTCOMES = ("null_key", "null_amount", "zero", "negative", "kept")


def cleaning_outcome(df: DataFrame) -> Column:
    """Why the cleaning rules drop a typed row: null_key, null_amount, zero, negative, else kept."""
    amount = F.col("amount")
    return (
        F.when(F.col("order_id").isNull(), F.lit("null_key"))
        .when(amount.isNull(), F.lit("null_amount"))
        .when(amount == 0, F.lit("zero"))
        .when(amount < 0, F.lit("negative"))
        .otherwise(F.lit("kept"))
    )


def outcome_summary(df: DataFrame) -> DataFrame:
    """Rows per cleaning outcome, with the amount sum of the kept rows as decimal(20,2)."""
    labelled = df.withColumn("outcome", cleaning_outcome(df))
    kept_sum = F.sum(F.when(F.col("outcome") == "kept", F.col("amount")))
    return labelled.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.col("outcome") == "kept", kept_sum).cast("decimal(20,2)").alias("amount_sum"),
    )
