"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.llm.exact_copies import drop_exact_copies
from inflow.llm.frames import free_name, staged
from inflow.llm.ngram_join import similar_texts
from inflow.llm.packing import pack_documents
from inflow.llm.quality_grades import fit_grades, grade_texts, label_grades
from inflow.llm.secret_scan import mask_secrets


def columns_of(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, whatever their names."""
    return [F.col(f"`{name}`") for name in docs.columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on the folder's labels, rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    kept = free_name(docs, "kept")
    return grade_texts(docs, fit_grades(docs, label_grades(labels))).where(F.col(kept)).select(*columns_of(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every distinct text."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of similar texts; rows without an id stay.

    A row goes by its id and text, so another text under the same id stays.
    """
    copy, text = (free_name(docs, n) for n in ("copy_id", "copy_text"))
    others = similar_texts(docs).where("doc_id != component_id").select(F.col("doc_id").alias(copy), F.col("digest").alias(text)).distinct()
    same = (F.col("doc_id") == F.col(copy)) & (F.xxhash64(F.col("text").cast("string")) == F.col(text))
    return docs.join(others, same, "left_anti").select(*columns_of(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; n_chars follows the new text."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of at most 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
