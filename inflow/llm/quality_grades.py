"""Quality classifier: ordinal cumulative-link regression on graded ratings over hashed text.

A text is the frequencies of its byte trigrams, hashed into ``BUCKETS``
columns, and one column that says how varied they are for its length, which
gives away texts that repeat themselves. One weight vector is shared by all grades; ordered thresholds cut its
score into grades, so P(grade > k) = sigmoid(score - threshold k). That gives
an expected grade and the probability of reaching a wanted grade, by which
documents are selected.

The model is fitted on at most ``RATED_ROWS`` rated texts, those with the
smallest hashed ids. NULL and empty texts have no trigrams and are scored by the
thresholds alone. Without any rating every document is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from inflow.llm.frames import free_name, map_rows

BUCKETS, RATED_ROWS, ROUNDS, PENALTY = 1 << 15, 6_000, 150, 1e-4
#: Bytes read at a time, so that a very long text needs little memory.
BLOCK_BYTES = 1 << 20
#: Least probability of at least the wanted grade for a document to be kept.
LEAST_TAIL, WANTED_GRADE = 0.35, 1


@dataclass(frozen=True)
class GradeModel:
    """Shared weights and ascending thresholds; no thresholds: nothing was rated."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score and threshold."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -30, 30)))


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's byte trigrams with their square-rooted shares, then the bucket of its variety."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(raw):
        return np.empty(0, np.int32), np.empty(0, np.float32)
    counts = np.zeros(BUCKETS, np.int64)
    raw = np.concatenate((np.array([10, 10], np.uint8), raw))
    for at in range(0, len(raw) - 2, BLOCK_BYTES):
        x = raw[at : at + BLOCK_BYTES + 2].astype(np.uint32)
        code = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> np.uint32(32 - 15), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    shares = counts[at] / counts.sum()
    varied = int(np.log2(counts.sum())) * 64 + int(-2 * np.log2(np.square(shares).sum()))
    return np.append(at, varied % BUCKETS).astype(np.int32), np.append(np.sqrt(shares), 0.5).astype(np.float32)


def fit_ordinal(columns: np.ndarray, values: np.ndarray, sizes: np.ndarray, grades: np.ndarray, rounds: int = ROUNDS) -> GradeModel:
    """Fit by Adam on the whole sample; rows are given one after the other with their sizes."""
    levels = np.unique(grades)
    if len(levels) < 2:
        return GradeModel(np.zeros(BUCKETS), np.empty(0))
    cuts = np.arange(int(grades.max()))
    above = (grades[:, None] > cuts).astype(float)
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    row = np.repeat(np.arange(len(sizes)), sizes)
    # Thresholds are a first value and positive steps, so they stay in order.
    start = -np.log(share / (1 - share))
    free = np.concatenate((start[:1], np.log(np.maximum(np.diff(start), 1e-2))))
    theta, first, second = np.concatenate((np.zeros(BUCKETS), free)), 0.0, 0.0
    for t in range(1, rounds + 1):
        weights, free = theta[:BUCKETS], theta[BUCKETS:]
        steps = np.exp(free[1:])
        thresholds = free[0] + np.concatenate(([0.0], np.cumsum(steps)))
        score = np.bincount(row, weights[columns] * values, len(sizes))
        tail = np.pad(GradeModel(weights, thresholds).tails(score), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        at = np.arange(len(grades))
        upper, lower = tail[at, grades], tail[at, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = (up - low) / len(grades)
        by_cut = np.zeros(len(cuts) + 2)
        np.add.at(by_cut, grades, -up / len(grades))
        np.add.at(by_cut, grades + 1, low / len(grades))
        by_cut = by_cut[1:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate((np.bincount(columns, by_score[row] * values, BUCKETS) - PENALTY * weights, later[:1], later[1:] * steps))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + 0.3 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8) * min(1.0, 2 * (1 - t / (rounds + 1)))
    free = theta[BUCKETS:]
    return GradeModel(theta[:BUCKETS], free[0] + np.concatenate(([0.0], np.cumsum(np.exp(free[1:])))))


def fit_grades(docs: DataFrame, ratings: DataFrame, most: int = RATED_ROWS) -> GradeModel:
    """Fit on at most ``most`` rows of ``ratings`` (doc_id, grade from 0 up); rows without an id or grade are left out."""
    chosen = ratings.where(F.col("grade").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("grade").cast("int")).dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def rows(batch):
        found = [trigrams(t.as_py()) for t in batch.column(0)]
        yield {"grade": batch.column(1), "at": [a.astype("<i4").tobytes() for a, _ in found], "value": [v.astype("<f4").tobytes() for _, v in found]}

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "grade")
    rated = map_rows(texts, rows, "grade int, at binary, value binary").toArrow().to_pydict()
    sizes = np.array([len(a) // 4 for a in rated["at"]], np.int64)
    return fit_ordinal(np.frombuffer(b"".join(rated["at"]), "<i4"), np.frombuffer(b"".join(rated["value"]), "<f4"), sizes, np.array(rated["grade"], np.int64))


def grade_texts(docs: DataFrame, model: GradeModel, wanted: int = WANTED_GRADE, least: float = LEAST_TAIL) -> DataFrame:
    """``docs`` with expected_grade, tail_probability (of at least ``wanted``) and kept; existing columns of those names are kept under theirs."""
    names, at = docs.columns, docs.columns.index("text")
    made = [free_name(docs, n) for n in ("expected_grade", "tail_probability", "kept")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch):
        model = shared.value
        scores = np.array([float(model.weights[a] @ v) for a, v in (trigrams(t.as_py()) for t in batch.column(at))])
        tails = model.tails(scores)
        tail = tails[:, wanted - 1] if len(model.thresholds) >= wanted else np.ones(len(scores))
        yield {n: batch.column(i) for i, n in enumerate(names)} | dict(zip(made, (tails.sum(1), tail, tail >= least), strict=True))

    kinds = (DoubleType(), DoubleType(), BooleanType())
    return map_rows(docs, rows, StructType([*docs.schema.fields, *map(StructField, made, kinds)]))


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from two judgements: 0 poor, 1 good but toxic, 2 good and clean."""
    good, toxic = F.col("quality") == 1, F.coalesce(F.col("toxic"), F.lit(0)) == 1
    return labels.select("doc_id", F.when(F.col("quality").isNull(), None).when(~good, 0).when(toxic, 1).otherwise(2).alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document and say which ones are good enough to keep."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return grade_texts(docs.select("doc_id", "text"), fit_grades(docs, label_grades(labels))).drop("text")
