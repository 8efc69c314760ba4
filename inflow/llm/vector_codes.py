"""Compresses vectors to short codes with one small codebook per part, fitted by ball k-means.

Components become whole numbers, so every result is exact and the same on any
cluster. A vector is cut into equal parts; the members of a codebook entry
form a ball around it. An entry can win a member only if it lies within twice
the member's distance from its own entry. So a ball's radius names the
neighbours that matter to it, members nearer than half the way to the nearest
neighbour stay without any comparison, and the others are compared only with
the neighbours inside their ring, nearest first.

Vectors travel in blocks of bounded size, with the entries they belong to
and the sums of each entry's members; a round reads the last round's blocks
and sends one sum per entry and component to the driver.

Rows whose vector is NULL or holds NULL, NaN or infinite components are
dropped, as are vectors of another length than the first kept one. Rows with
equal ids are all kept. Components are clipped where their squares could
exceed 64 bits, far beyond 100,000. With fewer vectors than entries the
codebooks are smaller; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.llm.frames import map_rows, staged, with_group_total

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Most components in one block.
BLOCK_VALUES = 1 << 20
BLOCK = "ids array<long>, labels array<long>, vectors binary, codes binary, sums array<long>"


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has only finite components."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(vector_col, finite))


def whole_numbers(values: np.ndarray, length: int) -> np.ndarray:
    """Components on the whole-number grid, clipped so that summed squares fit 64 bits."""
    most = math.isqrt(2**62 // (16 * length))
    return np.floor(values.astype(np.float64) * SCALE).clip(-most, most).astype(np.int64)


def nearest_entries(part: np.ndarray, entries: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row (ties: the lower index) and its squared distance, starting from the ``home`` entries.

    Any ``home`` gives the same result; the nearer it is, the fewer comparisons are made.
    """
    between = ((entries[:, None] - entries) ** 2).sum(2)
    order = np.argsort(between, axis=1, kind="stable")
    near = np.take_along_axis(between, order, 1)
    best, code = ((part - entries[home]) ** 2).sum(1), home.copy()
    reach = 4 * best
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, home, reach)
    # An entry's own place in its order is among the first, at distance 0, as are equal entries.
    neighbours = (near <= radius[:, None]).sum(1)
    active = np.flatnonzero(near[home, min(1, len(entries) - 1)] <= reach)
    for ring in range(int(neighbours.max(initial=0))):
        active = active[near[home[active], ring] <= reach[active]]
        if not len(active):
            break
        other = order[home[active], ring]
        distance = ((part[active] - entries[other]) ** 2).sum(1)
        better = (distance < best[active]) | ((distance == best[active]) & (other < code[active]))
        won = active[better]
        best[won], code[won] = distance[better], other[better]
    return code, best


def _assign(vectors: np.ndarray, codebooks: np.ndarray, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances of all parts; ``codebooks`` has the shape (parts, entries, components)."""
    found = [nearest_entries(vectors[:, p], codebooks[p], homes[:, p]) for p in range(len(codebooks))]
    return np.stack([code for code, _ in found], 1), np.stack([best for _, best in found], 1)


def _sums(vectors: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """Per part and entry: the members' component sums, then their number."""
    parts = vectors.shape[1]
    total = np.zeros((parts, entries, vectors.shape[2] + 1), np.int64)
    for p in range(parts):
        np.add.at(total[p, :, :-1], codes[:, p], vectors[:, p])
        total[p, :, -1] = np.bincount(codes[:, p], minlength=entries)
    return total


def _blocks(kept: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Blocks of vectors, each part in the ball of its nearest first entry."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitting = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch.column(2)), parts * width))
            size = max(BLOCK_VALUES // (parts * width), 1)
            for block in (fitting.slice(at, size) for at in range(0, len(fitting), size)):
                vectors = whole_numbers(block.column(2).flatten().to_numpy(zero_copy_only=False), parts * width).reshape(-1, parts, width)
                yield _block(block.column(0).to_pylist(), block.column(1).to_pylist(), vectors, codebooks, np.zeros((len(vectors), parts), np.int64))

    return kept.mapInArrow(run, BLOCK)


def _block(ids: list, labels: list, vectors: np.ndarray, codebooks: np.ndarray, homes: np.ndarray) -> pa.RecordBatch:
    codes, _ = _assign(vectors, codebooks, homes)
    small = vectors.astype(np.int16 if np.abs(vectors).max() < 2**15 else np.int64)
    values = [ids, labels, small.tobytes(), codes.astype(np.uint8).tobytes(), _sums(vectors, codes, codebooks.shape[1]).ravel()]
    longs = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, (longs, longs, pa.binary(), pa.binary(), longs), strict=True)], ["ids", "labels", "vectors", "codes", "sums"])


def _open(row: dict, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    parts, _, width = shape
    n = len(row["ids"])
    kind = np.int16 if len(row["vectors"]) == 2 * n * parts * width else np.int64
    return np.frombuffer(row["vectors"], kind).reshape(n, parts, width).astype(np.int64), np.frombuffer(row["codes"], np.uint8).reshape(n, parts).astype(np.int64)


def _next_round(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors, codes = _open(row, codebooks.shape)
                yield _block(row["ids"], row["labels"], vectors, codebooks, codes)

    return blocks.mapInArrow(run, BLOCK)


def _means(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the floored mean of its members; entries without members stay."""
    parts, entries, width = codebooks.shape
    sums = np.zeros(parts * entries * (width + 1), object)
    for row in blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect():
        sums[row.pos] = int(row.total)
    sums = sums.reshape(parts, entries, width + 1)
    moved = codebooks.copy()
    for p, e in zip(*np.nonzero(sums[:, :, -1]), strict=True):
        moved[p, e] = [total // sums[p, e, -1] for total in sums[p, e, :-1]]
    return moved


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[np.ndarray, DataFrame]:
    """The fitted codebooks (parts, entries, components), and the vectors in blocks beside their last balls.

    The first entries are the vectors with the smallest ids.
    """
    kept = usable(vectors, vector_col).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"))
    length = kept.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    if length is None:
        return np.zeros((parts, 0, 0), np.int64), kept.limit(0)
    if length[0] % parts:
        raise ValueError(f"vectors of {length[0]} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == length[0])
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    start = whole_numbers(np.array([r.vector for r in first]), length[0])
    codebooks = np.ascontiguousarray(start.reshape(len(first), parts, -1).swapaxes(0, 1))
    # Kept on executors' disks; a lost block is made again from the table.
    blocks = _blocks(kept, codebooks).persist(StorageLevel.DISK_ONLY)
    for step in range(rounds):
        moved = _means(blocks, codebooks)
        if np.array_equal(moved, codebooks):
            break
        codebooks = moved
        if step < rounds - 1:
            last, blocks = blocks, _next_round(blocks, codebooks).persist(StorageLevel.DISK_ONLY)
            blocks.select(F.size("sums")).agg(F.count(F.lit(1))).collect()
            last.unpersist()
    return codebooks, blocks


def encode_vectors(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, the code (two hex digits a part) and the squared error of every vector."""

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for row in batch.to_pylist():
            vectors, homes = _open(row, codebooks.shape)
            codes, best = _assign(vectors, codebooks, homes)
            yield {"vec_id": row["ids"], "label": row["labels"], "code": [c.tobytes().hex() for c in codes.astype(np.uint8)], "error": best.sum(1)}

    return map_rows(blocks, rows, "vec_id long, label long, code string, error long")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal text joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(vectors: DataFrame, **settings: int | str) -> DataFrame:
    """Per kept vector: vec_id, code, error, label_error (the errors of its label together) and the codebooks' digest."""
    codebooks, blocks = fit_codebooks(vectors, **settings)
    if not codebooks.shape[1]:
        return blocks.select(F.col("id").alias("vec_id"), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    codes = staged(encode_vectors(blocks, codebooks), "vector-codes")
    blocks.unpersist()
    total = with_group_total(codes, "label", F.sum("error"), "label_error")
    return total.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all embeddings to eight small numbers each and say what that loses, also by label."""
    return vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
