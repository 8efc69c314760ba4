"""Passages that several documents share, found with sparse suffix arrays.

A suffix is kept only at minimiser positions: those whose hashed run of
``GRAM`` words is the smallest among ``MIN_WORDS - GRAM + 1`` neighbours. The
choice depends on the words alone, so any passage of ``MIN_WORDS`` words keeps
the same position in every document that holds it. Runs that occur once are
dropped. The other suffixes are sorted by their following words, and again by
their preceding words, over range partitions, so that no passage, however
common, has to fit one task. Sorted neighbours of different documents are
extended to both sides, up to ``MIN_WORDS`` words each way; longer passages
keep further positions and their pieces join.

A run that recurs in varying surroundings can have its longest match far away
in both orders. So every window of ``MIN_WORDS`` words around a repeated run is
also counted by its hash: one that two documents hold is always reported.

Documents without an id, NULL and short texts report nothing. Repetition
inside one document is not a shared passage. Words are compared by 16-bit
hashes once their runs agree by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflow.llm.frames import map_rows, staged
from inflow.llm.shingles import mix, word_hashes

MIN_WORDS, GRAM = 50, 8
_SUFFIX = "key long, doc_id long, at int, after binary, before binary"
#: Suffixes at a partition's border: of its first document, of its last one, and the few that show what lies beyond.
_SEED, _HEAD, _TAIL = 0, 1, 2


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def _runs(words: np.ndarray, gram: int) -> np.ndarray:
    """One hash per run of ``gram`` consecutive words."""
    runs = np.zeros(len(words) - gram + 1, np.uint64)
    for k in range(gram):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(runs)]
    return mix(runs)


def minimisers(words: np.ndarray, length: int = MIN_WORDS, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Kept positions and the hashes of the runs that begin there."""
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs = _runs(words, gram)
    width = length - gram + 1
    least = np.pad(_slide(runs, width, np.minimum), width - 1)
    kept = _slide(least, width, np.maximum) == runs
    # Of a stretch of equal runs, as one repeated word makes, its two ends are enough.
    kept[1:-1] &= (runs[1:-1] != runs[:-2]) | (runs[1:-1] != runs[2:])
    at = np.flatnonzero(kept)
    return at, runs[at]


def _windows(words: np.ndarray, keys: np.ndarray, length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows of ``length`` words whose smallest run is one of ``keys``."""
    runs = _runs(words, gram)
    at = np.flatnonzero(np.isin(_slide(runs, length - gram + 1, np.minimum), keys))
    hashes = np.zeros(len(at), np.uint64)
    for k in (*range(0, length - gram, gram), length - gram):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + runs[at + k])
    return at, hashes


def _contexts(words: np.ndarray, at: np.ndarray, length: int) -> tuple[list[bytes], list[bytes]]:
    """The ``length`` words from each position on, and those before it backwards, as 16-bit hashes; 0 is the text's end."""
    small = np.pad((words >> np.uint64(48)).astype(">u2") | 1, length)
    after = np.lib.stride_tricks.sliding_window_view(small, length)[at + length]
    before = np.lib.stride_tricks.sliding_window_view(small, length)[at][:, ::-1]
    return [x.tobytes() for x in after], [x.tobytes() for x in before]


def _common(words: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Length of the common beginning of rows ``i`` and ``j``."""
    differs = (words[i] != words[j]) | (words[i] == 0)
    return np.where(differs.any(1), differs.argmax(1), words.shape[1])


def _matches(key: np.ndarray, doc: np.ndarray, at: np.ndarray, after: np.ndarray, before: np.ndarray, length: int) -> list[np.ndarray]:
    """Passages (doc, start, end, other doc) that sorted suffixes share with the nearest suffix of another document on each side."""
    if len(key) < 2:
        return [np.empty(0, np.int64)] * 4
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])])
    run = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(key)]))
    found = []
    for near in (starts[run] - 1, np.r_[starts, len(key)][run + 1]):
        i = np.flatnonzero((near >= 0) & (near < len(key)))
        i = i[key[i] == key[near[i]]]
        j = near[i]
        right, left = _common(after, i, j), _common(before, i, j)
        long = right + left >= length
        i, j, right, left = i[long], j[long], right[long], left[long]
        found.append((doc[i], at[i] - left, at[i] + right, doc[j]))
        found.append((doc[j], at[j] - left, at[j] + right, doc[i]))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def _columns(batch: pa.RecordBatch, length: int) -> list[np.ndarray]:
    words = [np.frombuffer(b"".join(batch.column(c).to_pylist()), ">u2").reshape(-1, length) for c in (3, 4)]
    return [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().astype(np.int64), *words]


def _beyond(seeds: list[np.ndarray], parts: np.ndarray) -> dict[tuple[int, int], list[np.ndarray]]:
    """Per (partition, side) the nearest suffix of another document across the border, if it has the same run.

    ``seeds`` are the suffixes at the ends of each partition's first and last document, in order.
    """
    key, doc = seeds[:2]
    near = {}
    for part in np.unique(parts):
        inside = np.flatnonzero(parts == part)
        for side, at, step in ((_HEAD, inside[0], -1), (_TAIL, inside[-1], 1)):
            to = at + step
            while 0 <= to < len(key) and key[to] == key[at] and doc[to] == doc[at]:
                to += step
            if 0 <= to < len(key) and key[to] == key[at]:
                near[int(part), side] = [x[to : to + 1] for x in seeds]
    return near


def _compare_sorted(suffixes: DataFrame, order: tuple[str, ...], length: int, partitions: int) -> DataFrame:
    """Shared passages of neighbours in the given order, wherever batches and partitions end.

    Suffixes of one document that follow each other have the same neighbours.
    They are held until the next document comes; those at a partition's ends
    are written out and compared with the nearest suffix beyond the border.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, headed = TaskContext.get().partitionId(), [], False

        def matched(columns: list[np.ndarray]) -> pa.RecordBatch:
            found = _matches(*columns, length)
            return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in found), *(pa.nulls(len(found[0]), t) for t in kinds)], names)

        def at_border(columns: list[np.ndarray], side: int, rank: int = 0) -> pa.RecordBatch:
            key, doc, at, after, before = columns
            marks = (np.full(len(key), x) for x in (part, rank, side))
            return pa.RecordBatch.from_arrays([pa.array(doc), *map(pa.array, marks), pa.array(key), pa.array(at, pa.int32()), *(pa.array([x.tobytes() for x in c], pa.binary()) for c in (after, before))], names)

        for batch in batches:
            if not batch.num_rows:
                continue
            now = _columns(batch, length)
            if held and all((x == y[-1]).all() for x, y in zip(now[:2], held[-1][:2], strict=True)):
                held.append(now)
                continue
            now = [np.concatenate(x) for x in zip(*held, now, strict=True)]
            yield matched(now)
            changes = np.flatnonzero((now[0][1:] != now[0][:-1]) | (now[1][1:] != now[1][:-1])) + 1
            if len(changes) and not headed:
                headed = True
                yield at_border([x[: changes[0]] for x in now], _HEAD)
                for rank, at in enumerate((0, changes[0])):
                    yield at_border([x[at : at + 1] for x in now], _SEED, rank)
            # The last document's suffixes may go on in the next batch; the one before them is their neighbour.
            held = [[x[changes[-1] - 1 :] for x in now]] if len(changes) else [now]
        if held:
            last = [np.concatenate(x) for x in zip(*held, strict=True)]
            if headed:
                yield matched(last)
                yield at_border([x[:1] for x in last], _SEED, 2)
                last = [x[1:] for x in last]
            else:
                yield at_border(last, _HEAD)
            yield at_border([x[-1:] for x in last], _SEED, 3)
            yield at_border(last, _TAIL)

    names, kinds = ["doc_id", "start", "end", "other", "key", "at", "after", "before"], (pa.int64(), pa.int32(), pa.binary(), pa.binary())
    ordered = suffixes.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    found = staged(ordered.mapInArrow(run, "doc_id long, start long, end long, other long, key long, at int, after binary, before binary"), "passages")
    passages = found.where("key IS NULL").select("doc_id", "start", "end", "other")
    border = found.where("key IS NOT NULL").select("key", "doc_id", "at", "after", "before", F.col("start").alias("part"), F.col("end").alias("rank"), F.col("other").alias("side"))
    # At most four suffixes per partition reach the driver.
    seeds = border.where(F.col("side") == _SEED).orderBy("part", "rank").toArrow().combine_chunks().to_batches()
    near = _beyond(_columns(seeds[0], length), seeds[0].column(5).to_numpy()) if seeds else {}
    if not near:
        return passages

    def compare(batch):
        columns, parts, sides = _columns(batch, length), batch.column(5).to_numpy(), batch.column(7).to_numpy()
        for (part, side), other in near.items():
            here = (parts == part) & (sides == side)
            if here.any():
                matches = _matches(*(np.concatenate([x[here], y]) for x, y in zip(columns, other, strict=True)), length)
                yield dict(zip(("doc_id", "start", "end", "other"), matches, strict=True))

    return passages.unionByName(map_rows(border.where(F.col("side") != _SEED), compare, passages.schema))


def _held_twice(windows: DataFrame, length: int) -> DataFrame:
    """Stretches of windows (key, doc_id, at) that another document holds too, as passages (doc_id, start, end, other)."""
    # Written first, so that the join's sides are plain shuffles and a frequent window can be split over tasks.
    shared = staged(windows.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high"), "shared-windows")
    held = windows.join(shared, "key").select("doc_id", F.col("at").cast("long").alias("start"), F.when(F.col("low") != F.col("doc_id"), F.col("low")).otherwise(F.col("high")).alias("other"))
    stretch = F.col("start") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("other", "start"))
    return held.withColumn("stretch", stretch).groupBy("doc_id", "other", "stretch").agg(F.min("start").alias("start"), (F.max("start") + length).alias("end")).select("doc_id", "start", "end", "other")


def shared_passages(docs: DataFrame, length: int = MIN_WORDS) -> DataFrame:
    """doc_id, start_word, end_word, n_words and a document that shares the longest part, per passage of ``length`` words or more."""
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def positions(batch):
        found = [minimisers(word_hashes(t.as_py()), length) for t in batch.column(1)]
        sizes = [len(at) for at, _ in found]
        if sum(sizes):
            yield {"key": np.concatenate([k for _, k in found]).astype(np.int64), "doc_id": np.repeat(batch.column(0).to_numpy(), sizes), "at": np.concatenate([at for at, _ in found])}

    kept = map_rows(texts, positions, "key long, doc_id long, at int").repartition("key")
    repeated = kept.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high").select("key")
    places = staged(kept.join(repeated, "key", "left_semi").groupBy("doc_id").agg(F.collect_set("at").alias("at")), "repeated-runs")

    def contexts(batch):
        for doc, text, at in zip(*batch.columns, strict=True):
            words, at = word_hashes(text.as_py()), np.sort(np.array(at.as_py()))
            kept, keys = minimisers(words, length)
            here = np.isin(kept, at)
            after, before = _contexts(words, kept[here], length)
            yield {"key": keys[here].astype(np.int64), "doc_id": [doc.as_py()] * len(after), "at": kept[here], "after": after, "before": before}
            if len(after):
                starts, hashes = _windows(words, keys[here], length)
                none = pa.nulls(len(starts), pa.binary())
                yield {"key": hashes.astype(np.int64), "doc_id": np.full(len(starts), doc.as_py()), "at": starts, "after": none, "before": none}

    # Suffixes with their contexts, and windows, which have none.
    made = staged(map_rows(texts.join(places, "doc_id").select("doc_id", "text", "at"), contexts, _SUFFIX), "suffixes")
    suffixes, windows = made.where("after IS NOT NULL"), made.where("after IS NULL").select("key", "doc_id", "at")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = [_compare_sorted(suffixes, order, length, partitions) for order in (("key", "after", "doc_id", "at"), ("key", "before", "doc_id", "at"))]
    spans = found[0].unionByName(found[1]).unionByName(_held_twice(windows, length)).groupBy("doc_id", "start", "end").agg(F.min("other").alias("other"))
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    pieces = spans.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("long")).withColumn("passage", F.sum("new").over(by_start))
    joined = pieces.groupBy("doc_id", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.max(F.struct(F.col("end") - F.col("start"), -F.col("other"), "other"))["other"].alias("shared_with"))
    return joined.select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "shared_with")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that occur in several documents."""
    return shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
