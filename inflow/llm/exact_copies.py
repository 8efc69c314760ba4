"""Exact duplicates: frequent texts are settled map-side, the rest by an ordinary shuffle.

A mergeable frequent-items sketch (the Misra-Gries family) finds the digests
that may hold a large share of all rows. Their exact groups, at most
``FREQUENT`` rows, are counted with map-side combining and broadcast, so a
text copied onto a third of all rows never meets in one task. Every other
digest goes through a plain grouping.

Texts are equal when they are identical; NULL counts as the empty text. Of
equal texts the row with the largest id stays, ids that are NULL come last.
Rows repeating one id and text are one document and share its decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflow.llm.frames import free_name, staged

#: Most digests that are broadcast, and the counters the sketch keeps to find them.
FREQUENT, COUNTERS = 1_000, 16_384


def _digest(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)


def frequent_groups(digests: DataFrame) -> DataFrame:
    """Exact (digest, keep_id, group_size) of at most ``FREQUENT`` digests, among them every very frequent one."""
    found = digests.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})").alias("top")).select(F.inline("top")).select(F.col("item").alias("digest"))
    return digests.join(F.broadcast(found), "digest", "left_semi").groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def copy_decisions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: doc_id, keep_id (the id that stays), group_size, kept, text_sha256.

    An empty table gives no rows; in a group whose ids are all NULL keep_id is NULL and every row is kept.
    """
    digests = staged(docs.select(F.col(id_col).alias("doc_id"), _digest(text_col).alias("digest")), "text-digests")
    frequent = staged(frequent_groups(digests), "frequent-texts")
    others = digests.join(F.broadcast(frequent), "digest", "left_anti")
    groups = others.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    settled = digests.join(F.broadcast(frequent), "digest").unionByName(others.join(groups, "digest"))
    return settled.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row per distinct text, all columns as they were.

    Losers of frequent texts are removed map-side; what remains is ranked
    within its digest, so rows that repeat an id and text leave one row too.
    """
    digest, keep, size, place = (free_name(docs, n) for n in ("digest", "keep_id", "group_size", "place"))
    frequent = staged(frequent_groups(docs.select(F.col(id_col).alias("doc_id"), _digest(text_col).alias("digest"))), "frequent-texts")
    frequent = frequent.toDF(digest, keep, size)
    rows = docs.withColumn(digest, _digest(text_col)).join(F.broadcast(frequent), digest, "left")
    rows = rows.where(F.col(size).isNull() | F.col(id_col).eqNullSafe(F.col(keep)))
    first = Window.partitionBy(digest).orderBy(F.col(id_col).desc_nulls_last())
    return rows.withColumn(place, F.row_number().over(first)).where(F.col(place) == 1).select(*(F.col(f"`{c}`") for c in docs.columns))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which copy stays."""
    return copy_decisions(spark.read.parquet(f"{data_dir}/documents.parquet"))
