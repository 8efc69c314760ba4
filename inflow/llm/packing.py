"""Best-fit packing of tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths decides how sequences are filled, so the
plan is made from at most ``capacity`` counts however large the corpus is.
The plan is a list of patterns ("512 + 300 + 212, 40,000 times"): for each
length it looks up a single length, then a pair, then a triple that fills the
gap exactly, and uses the combination as often as the counts allow; a gap
without an exact complement gets the best fit, the combination that leaves
least of it open. Pieces take
their places by rank within their length, which needs no sort.

NULL texts count as empty; an empty text is the end token alone. An empty
table gives no rows. Rows that repeat are packed each on its own.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflow.llm.byte_bpe import RANKS_FILE, encode, encoding
from inflow.llm.frames import map_rows, staged

CAPACITY, END_ID = 1024, 2


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document, number, start, length and checksum, with a rank within its task and length.

    Documents longer than ``capacity`` are cut into full pieces; the first takes the remainder.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ("doc_id", "piece", "start", "length", "ids_crc32", "task", "place")

    def rows(batch):
        bpe, task = encoding(ranks_path), TaskContext.get().partitionId()
        seen = _places(TaskContext.get().taskAttemptId())
        made = {n: [] for n in names}
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = memoryview(np.array(encode(text.as_py(), bpe), "<u4").tobytes() + end)
            total = len(ids) // 4
            cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                length = stop - start
                for name, value in zip(names, (doc, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), task, seen[length]), strict=True):
                    made[name].append(value)
                seen[length] += 1
        yield made

    return map_rows(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), rows, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long")


@lru_cache(maxsize=1)
def _places(attempt: int) -> Counter:
    """Pieces met so far by one task attempt, by length."""
    return Counter()


def _exact_fill(have: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """A single, pair or triple of available lengths that sums to ``gap``, with the longest first."""
    if have[gap]:
        return (gap,)
    if pair := _pair(have, gap):
        return pair
    for a in np.flatnonzero(have[: max(gap - 1, 0)])[::-1]:
        if 3 * a < gap:
            break
        have[a] -= 1
        pair = _pair(have, gap - int(a))
        have[a] += 1
        if pair:
            return (int(a), *pair)
    return None


def _pair(have: np.ndarray, total: int) -> tuple[int, int] | None:
    small = np.arange(1, total // 2 + 1)
    found = small[(have[small] > 0) & (have[total - small] > (small == total - small))]
    return (total - int(found[0]), int(found[0])) if len(found) else None


def _fill(have: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """The exact complement of ``gap``, or of the largest smaller gap that has one."""
    if exact := _exact_fill(have, gap):
        return exact
    # Bit s of a mask says that one, two or three available lengths sum to s, if there are enough of each.
    lengths, mask = np.flatnonzero(have[:gap]).tolist(), (1 << gap) - 1
    singles, pairs, triples = sum(1 << n for n in lengths), 0, 0
    for n in lengths:
        pairs |= singles << n & mask
    for n in lengths:
        triples |= pairs << n & mask
    sums = singles | pairs | triples
    while sums:
        nearest = sums.bit_length() - 1
        if fill := _exact_fill(have, nearest):
            return fill
        sums ^= 1 << nearest
    return None


Patterns = list[tuple[tuple[int, ...], int]]


def plan_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> Patterns:
    """Patterns of lengths that fit one sequence, each with its number of sequences; together they use every piece once.

    Exact complements need the fewest sequences where pieces are short or
    many, plain best-fit does with some sets of long ones. Both plans are made
    from the counts, and the shorter one is taken.
    """
    return min(exact_patterns(counts, capacity), best_fit_patterns(counts, capacity), key=lambda plan: sum(times for _, times in plan))


def best_fit_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> Patterns:
    """Longest pieces first, each into the fullest sequence that still takes it; equal pieces are placed together."""
    open_: dict[int, Counter] = defaultdict(Counter)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            gap = min((g for g, found in open_.items() if g >= length and found), default=capacity)
            inside, times = next(iter(open_[gap].items())) if open_[gap] else ((), left)
            # A sequence goes on being the fullest until no further piece fits.
            each = min(gap // length, left)
            times = min(times, left // each)
            if inside:
                open_[gap][inside] -= times
                if not open_[gap][inside]:
                    del open_[gap][inside]
            open_[gap - each * length][inside + (length,) * each] += times
            left -= each * times
    return [(inside, times) for found in open_.values() for inside, times in found.items()]


def exact_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> Patterns:
    """Each sequence starts with the longest piece left and is filled until nothing that is left fits."""
    have = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        have[length] = n
    patterns: list[tuple[tuple[int, ...], int]] = []
    for longest in range(capacity, 0, -1):
        while have[longest]:
            inside, gap = [longest], capacity - longest
            have[longest] -= 1
            while gap and (fill := _fill(have, gap)):
                np.subtract.at(have, list(fill), 1)
                inside += fill
                gap -= sum(fill)
            used = Counter(inside)
            more = min(int(have[length]) // n for length, n in used.items())
            for length, n in used.items():
                have[length] -= n * more
            patterns.append((tuple(inside), 1 + more))
    return patterns


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece of ``token_pieces`` its sequence and its offset there."""
    spark = pieces.sparkSession
    counts = staged(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, ranks, sequence = [], Counter(), 0
    for lengths, times in plan_patterns(totals, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, ranks[length], ranks[length] + times, sequence - ranks[length], offset))
            ranks[length] += times
            offset += length
        sequence += times
    slots = spark.createDataFrame(slots, "length long, low long, high long, shift long, offset long")
    rank = F.col("before") + F.col("place")
    return (
        pieces.join(first, ["length", "task"])
        .withColumn("rank", rank)
        .join(F.broadcast(slots), "length")
        .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs`` and pack them: one row per piece with its place."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack(staged(token_pieces(docs, path, capacity, end_id), "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
