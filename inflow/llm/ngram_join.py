"""N-gram Jaccard join: which texts share at least 75% of their word shingles, and the classes they form.

Texts and shingles form a sparse incidence matrix; a link is a large enough
entry of its product with its transpose. The join computes that product in
blocks and discards pairs by bounds that follow from the set sizes alone:

1. Texts with equal sets become one node, so copies cost nothing later. The
   same pass counts the shingles that several texts hold, in a table of fixed size.
2. The n - ceil(0.75 n) + 1 rarest of n shingles by that table are all that is
   needed to meet any partner. Columns of these that hold one node are
   dropped; what is left is small.
   Columns that the same nodes hold become one column with a weight.
   Each text sends a few columns more than it needs. Once it is known how many
   nodes hold each column, a text leaves out that many of its most frequent
   ones, so that phrases which occur everywhere do not tie unlike texts together.
3. Nodes are gathered around the node that covers most of their columns, and
   clusters that meet in a column too often become one. Texts that only quote
   the same passages can make such a cluster large, so large ones are first
   cut into classes by small sketches, which bound how much two sets differ.
   Each cluster is then multiplied exactly, in blocks of bounded size, and
   gives a spanning set of its links.
4. Pairs across clusters count their common columns; the count and both sizes
   bound the true overlap, and only pairs that can still link are compared.

No link is lost: steps 3 and 4 together cover every pair that step 2 lets meet,
and the order of columns affects speed only. Texts without words have an
empty set and link with nothing; rows without an id get no component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflow.llm.components import connected
from inflow.llm.frames import map_rows, staged
from inflow.llm.shingles import mix, shingle_set

WIDTH, SIMILARITY = 5, 75
#: Shingles of a task that are compared with each other to find those that several texts hold.
WAITING = 1 << 23
#: The count table has 2 ** CELL_BITS cells, sent in parts of PART_CELLS.
CELL_BITS, PART_CELLS = 21, 1 << 15
#: The table that tells which texts have to be read again has 2 ** WANTED_BITS bits.
WANTED_BITS = 27
#: Most nodes and most shingles of a cluster that are multiplied with each other at once. A larger cluster is sent in parts, each as often as
#: there are parts, so few large parts cost least.
BLOCK_NODES, BLOCK_SHINGLES = 5_000, 1 << 22
#: Shingles of a block that are matched at a time, and columns per dense product.
SLICE_SHINGLES, BLOCK_COLUMNS = 1 << 20, 4_096
#: A column that more than this share of a block's nodes hold is cheaper in a dense product than pair by pair.
DENSE_SHARE = 1 / 16
#: Pairs across clusters that a column may give for each of its nodes before its clusters are made one.
MEETINGS = 4
#: One in SPARE of the shingles that a text must share with a partner is sent besides those it needs; columns of more than FREQUENT_COLUMN
#: nodes are left out in return.
SPARE, FREQUENT_COLUMN = 8, 4
#: Nodes of a column that are held at once; a longer column streams by and keeps its own number.
LONG_COLUMN = 1 << 20
#: Clusters of more nodes than this are cut by sketches of SKETCH_BITS bits before whole sets are read.
LARGE_CLUSTER, SKETCH_BITS = 1_000, 2_048


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=1)
def _met(attempt: int) -> set[int]:
    """What one task attempt has sent on already, so that copies within a task cost nothing later."""
    return set()


def sketch(shingles: np.ndarray) -> bytes:
    """The set's size (8 bytes) and, for each of ``SKETCH_BITS`` cells, whether an odd number of shingles falls into it.

    Common shingles cancel out, so two sketches differ in no more bits than the sets have shingles that only one of them holds.
    """
    cells = (shingles % np.uint64(SKETCH_BITS)).astype(np.int64)
    return len(shingles).to_bytes(8, "little") + np.packbits(np.bincount(cells, minlength=SKETCH_BITS) & 1).tobytes()


def _sizes_and_counts(docs: DataFrame, width: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, digest) its set's size, node and (once a task) sketch; per task the shingle counts of its rows in parts (rows with a part)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, held = np.zeros(1 << CELL_BITS, np.uint32), [], 0

        def count() -> None:
            # Shingles that only one text holds would hide the frequent ones in a table of fixed size.
            found = np.concatenate(waiting)
            waiting.clear()
            found.sort()
            same = np.zeros(len(found) + 1, bool)
            np.equal(found[1:], found[:-1], out=same[1:-1])
            cells = (found[same[1:] | same[:-1]] >> np.uint64(64 - CELL_BITS)).astype(np.int64)
            np.add(counts, np.bincount(cells, minlength=len(counts)).astype(np.uint32), out=counts)

        met = _met(TaskContext.get().taskAttemptId())
        for batch in batches:
            sizes, nodes, sketches = [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), width)
                sizes.append(len(found))
                nodes.append(_node(found) if len(found) else None)
                sketches.append(None)
                if len(found) and nodes[-1] not in met:
                    met.add(nodes[-1])
                    sketches[-1] = sketch(found)
                    waiting.append(found)
                    held += len(found)
                if held > WAITING:
                    count()
                    held = 0
            empty = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary()), empty.cast(pa.int32()), empty.cast(pa.binary())], names)
        if waiting:
            count()
        parts = [(i, p.tobytes()) for i, p in enumerate(counts.reshape(-1, PART_CELLS)) if p.any()]
        empty = pa.nulls(len(parts), pa.int64())
        yield pa.RecordBatch.from_arrays([empty, empty, empty, empty, pa.nulls(len(parts), pa.binary()), pa.array([i for i, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.binary())], names)

    names = ["doc_id", "digest", "n_shingles", "node", "sketch", "part", "counts"]
    return docs.mapInArrow(run, "doc_id long, digest long, n_shingles long, node long, sketch binary, part int, counts binary")


def _rarity(counts: DataFrame) -> np.ndarray:
    """One class per cell, the logarithm of its count over the corpus; 2 MB however large the corpus is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(cells.as_py(), np.uint32).astype(np.uint64)
        levels = [np.log2(t + 1.0).clip(0, 31).astype(np.uint8).tobytes() for t in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    levels = np.zeros(1 << CELL_BITS, np.uint8)
    for row in counts.repartition("part").mapInArrow(run, "part int, levels binary").collect():
        levels[row.part * PART_CELLS : (row.part + 1) * PART_CELLS] = np.frombuffer(row.levels, np.uint8)
    return levels


def columns_of(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The shingles as column numbers, rare ones first when sorted."""
    level = levels[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)].astype(np.int64)
    return np.sort(level << 58 | (shingles >> np.uint64(6)).astype(np.int64))


def sent_columns(n: int, similarity: int) -> int:
    """How many of its n columns a text sends: two similar texts have at least one more of these in common than either may leave out."""
    return n + (-similarity * n // 100) + 1 + similarity * n // (100 * SPARE)


def _incidence(docs: DataFrame, levels, width: int, similarity: int) -> DataFrame:
    """(gram, node, size) for the rarest columns of every text; size packs n with where its columns end."""

    def rows(batch):
        grams, nodes, sizes, lengths = [], [], [], []
        met = _met(TaskContext.get().taskAttemptId())
        for text in batch.column(0):
            found = shingle_set(text.as_py(), width)
            n = len(found)
            if n and (node := _node(found)) not in met:
                met.add(node)
                columns = columns_of(found, levels.value)[: sent_columns(n, similarity)]
                grams.append(columns)
                nodes.append(node)
                sizes.append(int(columns[-1]) >> 28 << 28 | min(n, (1 << 28) - 1))
                lengths.append(len(columns))
        if grams:
            yield {"gram": np.concatenate(grams), "node": np.repeat(np.array(nodes), lengths), "size": np.repeat(np.array(sizes), lengths)}

    return map_rows(docs.select("text"), rows, "gram long, node long, size long")


def _shared(rows: np.ndarray, similarity: int) -> np.ndarray:
    """Of whole columns (gram, node, size; by gram, number of shingles, node) those that nodes of similar size share, numbered by their nodes."""
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(0)
    rows = rows[:, new]
    n = rows[2] & ((1 << 28) - 1)
    # Sets on the two sides of a gap in size cannot link, so they do not share the column.
    first = np.flatnonzero(np.concatenate([[True], (rows[0, 1:] != rows[0, :-1]) | (100 * n[:-1] < similarity * n[1:])])[: len(n)])
    if not len(first):
        return rows
    length = np.diff(np.append(first, len(n)))
    number = mix(np.add.reduceat(mix(rows[1].view(np.uint64)), first)).view(np.int64)
    return np.stack([np.repeat(number, length), rows[1], rows[2]])[:, np.repeat(length > 1, length)]


def _repeated(incidence: DataFrame, similarity: int) -> DataFrame:
    """(gram, node, size, weight): the columns that several nodes of similar size hold; most columns hold one and go no further.

    Near copies have many columns in common. Columns with the same nodes become one, whose ``weight`` is their number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in rows], names)

        rows, long = np.empty((3, 0), np.int64), None
        for batch in batches:
            rows = np.concatenate([rows, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], 1)
            if long is not None:
                end = np.searchsorted(rows[0], long, "right")
                yield batch_of(rows[:, :end])
                rows = rows[:, end:]
            # The last column may go on in the next batch.
            end = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            yield batch_of(_shared(rows[:, :end], similarity))
            rows = rows[:, end:]
            if rows.shape[1] > LONG_COLUMN:
                long = rows[0, 0]
                yield batch_of(rows)
                rows = rows[:, :0]
        yield batch_of(_shared(rows, similarity))

    names = ["gram", "node", "size"]
    shared = incidence.repartition("gram").sortWithinPartitions("gram", F.col("size").bitwiseAND((1 << 28) - 1), "node").mapInArrow(run, "gram long, node long, size long")
    return shared.groupBy("gram", "node").agg(F.first("size").alias("size"), F.count(F.lit(1)).alias("weight"))


def _without_frequent(incidence: DataFrame, similarity: int) -> DataFrame:
    """``incidence`` without the most frequent columns of every node, as many as it can spare.

    All nodes rank columns alike, so of the columns that two nodes share no more get lost than the larger one can spare.
    """
    held = incidence.groupBy("gram").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > FREQUENT_COLUMN)
    ranked = Window.partitionBy("node").orderBy(F.desc_nulls_last("holders"), "gram").rowsBetween(Window.unboundedPreceding, 0)
    placed = incidence.join(held, "gram", "left").withColumn("rank", F.sum("weight").over(ranked))
    return placed.where(F.col("holders").isNull() | (F.col("rank") > _spare(F.col("size").bitwiseAND((1 << 28) - 1), similarity))).select(*incidence.columns)


def _wanted(sizes: DataFrame, clusters: DataFrame, pairs: DataFrame) -> DataFrame:
    """The nodes whose whole sets are compared: node, digest (of one of its texts), cluster, parts (of that cluster), paired (with nodes of others).

    A cluster above the block size is split into parts. ``parts`` is NULL for a node that is alone in its cluster.
    """
    nodes = sizes.where("node IS NOT NULL").groupBy("node").agg(F.min("digest").alias("digest"), F.first("n_shingles").alias("n"))
    paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("paired", F.lit(True))
    placed = nodes.join(clusters.join(paired, "node", "full"), "node")
    size = placed.where("cluster IS NOT NULL").groupBy("cluster").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles")).where("members > 1")
    share = F.greatest(F.col("members") / BLOCK_NODES, F.col("shingles") / BLOCK_SHINGLES)
    parts = F.when(share <= 1, 1).when(share > 1, F.ceil(2 * share)).cast("long").alias("parts")
    return placed.join(size, "cluster", "left").select("node", "digest", "cluster", parts, "paired").where("parts IS NOT NULL OR paired")


def _sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``wanted`` with the whole set of every node as ``grams``, read from one of its texts.

    A bit table of fixed size tells which texts may be wanted, so the others
    are not shuffled. With more wanted texts than it has bits it lets all pass.
    """
    cell = F.pmod("digest", F.lit(1 << WANTED_BITS)) + 1  # bitmaps count from 1
    bits = wanted.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    table = np.zeros((1 << WANTED_BITS) // 8, np.uint8)
    for row in bits.collect():
        table[(row.part - 1) * len(row.bits) : row.part * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    table = texts.sparkSession.sparkContext.broadcast(table)

    def rows(batch):
        digests = batch.column(1).to_numpy()
        cells, met = digests % (1 << WANTED_BITS), _met(TaskContext.get().taskAttemptId())
        found = []
        for i in np.flatnonzero(table.value[cells >> 3] >> (cells & 7) & 1).tolist():
            if (digest := int(digests[i])) not in met:
                met.add(digest)
                found.append((digest, shingle_set(batch.column(0)[i].as_py(), width).tobytes()))
        yield {"digest": [d for d, _ in found], "grams": [g for _, g in found]}

    read = map_rows(texts.select("text", "digest"), rows, "digest long, grams binary")
    # Each task sends a text once; what several tasks sent becomes one row before the join, which needs no further shuffle.
    return read.groupBy("digest").agg(F.first("grams").alias("grams")).join(wanted, "digest").drop("digest")


def _prefix(n: Column, similarity: int) -> Column:
    """``sent_columns`` of a column."""
    return n - F.ceil(n * similarity / 100) + 1 + F.floor(n * similarity / (100 * SPARE))


def _spare(n: Column, similarity: int) -> Column:
    """How many columns a node of n shingles may leave out; its smallest partner sends as many besides those it needs."""
    return F.floor(n * similarity**2 / (10_000 * SPARE))


def _gather(incidence: DataFrame, similarity: int) -> DataFrame:
    """(node, cluster): nodes around the node that covers most of their columns."""
    cover = incidence.groupBy("node").agg((F.sum("weight") / _prefix(F.first("size").bitwiseAND((1 << 28) - 1), similarity)).alias("cover"))
    covered = incidence.join(cover, "node")
    centres = covered.groupBy("gram").agg(F.max(F.struct("cover", "node"))["node"].alias("centre"))
    common = incidence.join(centres, "gram").where("node != centre").groupBy("node", "centre").agg(F.sum("weight").alias("common"), F.first("size").bitwiseAND((1 << 28) - 1).alias("n"))
    best = common.where("common >= 0.06 * n").groupBy("node").agg(F.max(F.struct("common", "centre"))["centre"].alias("centre"))
    return connected(best.select(F.col("node").alias("a"), F.col("centre").alias("b"))).select(F.col("id").alias("node"), F.col("root").alias("cluster"))


def _merge(incidence: DataFrame, clusters: DataFrame) -> DataFrame:
    """``clusters``, with those made one between which a column would give more than ``MEETINGS`` pairs a node.

    Afterwards the pairs across clusters grow with the nodes, not with their square.
    """
    placed = incidence.join(clusters.withColumn("placed", F.lit(True)), "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    held = placed.groupBy("gram", "cluster").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = (F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2
    busy = held.groupBy("gram").agg(F.min("cluster").alias("least"), pairs.alias("pairs"), F.sum("n").alias("nodes")).where(F.col("pairs") > MEETINGS * F.col("nodes"))
    roots = connected(held.join(busy, "gram").select(F.col("cluster").alias("a"), F.col("least").alias("b"))).withColumnRenamed("id", "cluster")
    nodes = placed.select("node", "cluster", "placed").distinct().join(roots, "cluster", "left")
    return nodes.where("placed OR root IS NOT NULL").select("node", F.coalesce("root", "cluster").alias("cluster"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two different sorted sets: the incidence matrix times its transpose, one range of shingles at a time."""
    total = np.zeros((len(sets), len(sets)), np.float32)
    slices = sum(map(len, sets)) // SLICE_SHINGLES + 1
    borders = np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)
    ends = [[0, *np.searchsorted(s, borders).tolist(), len(s)] for s in sets]
    for i in range(slices):
        _add_overlaps(total, [s[e[i] : e[i + 1]] for s, e in zip(sets, ends, strict=True)])
    return total


def _add_overlaps(total: np.ndarray, sets: list[np.ndarray]) -> None:
    """Add the intersections of ``sets``: rare columns pair by pair, frequent ones as dense products."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, held = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), times[column]
    order = np.lexsort((column, held))
    order = order[np.searchsorted(held[order], 2) :]
    row, column, held = row[order], column[order], held[order]
    dense = np.searchsorted(held, int(len(sets) * DENSE_SHARE), "right")
    for n in np.unique(held[:dense]).tolist():
        holders = row[np.searchsorted(held, n) : np.searchsorted(held, n, "right")].reshape(-1, n)
        step = max((1 << 20) // n**2, 1)
        for start in range(0, len(holders), step):
            some = holders[start : start + step]
            np.add.at(total.reshape(-1), (some[:, :, None] * len(sets) + some[:, None, :]).reshape(-1), np.float32(1))
    row, place = row[dense:], np.cumsum(np.diff(column[dense:], prepend=-1) != 0) - 1
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, BLOCK_COLUMNS):
        low, high = np.searchsorted(place, (start, start + BLOCK_COLUMNS))
        block = np.zeros((len(sets), int(place[high - 1]) - start + 1), np.float32)
        block[row[low:high], place[low:high] - start] = 1
        for top in range(0, len(sets), 500):
            total[top : top + 500] += block[top : top + 500] @ block.T


def overlap_bounds(sketches: list[bytes]) -> np.ndarray:
    """For every two sketched sets a size that their intersection cannot exceed."""
    sizes = np.array([int.from_bytes(s[:8], "little") for s in sketches], np.float32)
    bits = np.frombuffer(b"".join(s[8:] for s in sketches), np.uint8).reshape(len(sketches), -1)
    signs = np.unpackbits(bits, axis=1).astype(np.float32) * 2 - 1
    # The product is the number of equal cells less that of different ones; the intersection is at most (a + b - different) / 2.
    bounds = signs @ signs.T
    bounds -= signs.shape[1]
    bounds /= 4
    bounds += sizes[:, None] / 2
    bounds += sizes / 2
    np.minimum(bounds, sizes, out=bounds)
    return np.minimum(bounds, sizes[:, None], out=bounds)


def _spanning(nodes: np.ndarray, sizes: np.ndarray, common: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links that connect each component of the block, each node to one that was reached before it."""
    found, left = [], np.ones(len(nodes), bool)
    for start in range(len(nodes)):
        reach = [start] if left[start] else []
        left[start] = False
        while reach:
            x = reach.pop()
            shared = common[x].astype(np.float64)
            new = np.flatnonzero((100 * shared >= similarity * (sizes[x] + sizes - shared)) & left)
            left[new] = False
            found += [(int(nodes[x]), int(nodes[y])) for y in new]
            reach += new.tolist()
    return found


def _block_links(members: DataFrame, links_of: Callable[[np.ndarray, list[bytes]], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) that ``links_of`` finds among ``members`` (node, cluster, parts, data); every two parts of a cluster meet in one block."""
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct(F.least(p, part).alias("i"), F.greatest(p, part).alias("j")))
    blocks = members.select("cluster", "node", "data", F.inline(others))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            found = links_of(np.array(nodes), data) if len(nodes) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        key, nodes, data = None, [], []
        for batch in batches:
            for cluster, i, j, node, value in zip(*(batch.column(c) for c in ("cluster", "i", "j", "node", "data")), strict=True):
                if (now := (cluster.as_py(), i.as_py(), j.as_py())) != key:
                    yield links()
                    key, nodes, data = now, [], []
                nodes.append(node.as_py())
                data.append(value.as_py())
        yield links()

    return blocks.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j").mapInArrow(run, "a long, b long")


def _cluster_links(sets: DataFrame, similarity: int) -> DataFrame:
    """Spanning links (a, b) inside every cluster of ``sets`` (node, cluster, parts, grams)."""

    def links_of(nodes: np.ndarray, data: list[bytes]) -> list[tuple[int, int]]:
        found = [np.frombuffer(d, np.uint64) for d in data]
        return _spanning(nodes, np.array([len(s) for s in found]), overlaps(found), similarity)

    return _block_links(sets.where("parts IS NOT NULL").withColumnRenamed("grams", "data"), links_of)


def _cut_large(clusters: DataFrame, sketches: DataFrame, similarity: int) -> DataFrame:
    """``clusters``, the large ones cut into classes between which the ``sketches`` (node, data) rule out every link."""
    large = staged(clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > LARGE_CLUSTER), "large-clusters")
    if large.isEmpty():
        return clusters

    def links_of(nodes: np.ndarray, data: list[bytes]) -> list[tuple[int, int]]:
        sizes = np.array([int.from_bytes(d[:8], "little") for d in data])
        return _spanning(nodes, sizes, overlap_bounds(data), similarity)

    share = F.col("members") / BLOCK_NODES
    members = clusters.join(large, "cluster").withColumn("parts", F.when(share <= 1, 1).otherwise(F.ceil(2 * share)).cast("long"))
    classes = connected(_block_links(members.join(sketches, "node").dropDuplicates(["node"]), links_of)).withColumnRenamed("id", "node")
    placed = clusters.join(large, "cluster", "left").join(classes, "node", "left")
    return placed.select("node", F.when(F.col("members").isNull(), F.col("cluster")).otherwise(F.coalesce("root", "node")).alias("cluster"))


def _candidates(incidence: DataFrame, clusters: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) of different clusters whose common columns and sizes still allow a link."""
    placed = incidence.join(clusters, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    mixed = placed.groupBy("gram").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low != high").select("gram")
    placed = placed.join(mixed, "gram", "left_semi").withColumn("n", F.col("size").bitwiseAND((1 << 28) - 1)).withColumn("ends", F.shiftright("size", 28))
    left, right = (placed.select("gram", "weight", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "cluster", "n", "ends"))) for s in "ab")
    met = left.join(right.drop("weight"), "gram").where(f"cluster_a < cluster_b AND 100 * least(n_a, n_b) >= {similarity} * greatest(n_a, n_b)")
    pairs = met.groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b")).agg(F.sum("weight").alias("common"), *(F.first(c).alias(c) for c in ("n_a", "n_b", "ends_a", "ends_b")))
    rest_a, rest_b = (F.col(f"n_{s}") - _prefix(F.col(f"n_{s}"), similarity) for s in "ab")
    # Beyond the columns that end first, all common shingles lie in the rest of that text; before, some may have been left out.
    rest = F.when(F.col("ends_a") < F.col("ends_b"), rest_a).when(F.col("ends_a") > F.col("ends_b"), rest_b).otherwise(F.greatest(rest_a, rest_b))
    left_out = _spare(F.greatest("n_a", "n_b"), similarity)
    return pairs.where((F.col("common") + left_out + rest) * (100 + similarity) >= similarity * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _compare(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose sets really are similar enough."""

    def rows(batch):
        linked = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * common >= similarity * (len(x) + len(y) - common))
        yield {"a": batch.column(0), "b": batch.column(1), "linked": linked}

    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a").join(sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b")
    return map_rows(both.select("a", "b", "x", "y"), rows, "a long, b long, linked boolean").where("linked").select("a", "b")


def similar_texts(docs: DataFrame, similarity: int = SIMILARITY, width: int = WIDTH) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id that links reach), digest.

    ``digest`` is the text's xxhash64, which tells rows apart that share an id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("digest", F.xxhash64("text"))
    first = staged(_sizes_and_counts(texts, width), "shingle-sizes")
    sizes = first.where("part IS NULL").select("doc_id", "digest", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node"))
    levels = spark.sparkContext.broadcast(_rarity(first.where("part IS NOT NULL").select("part", "counts")))
    texts = texts.where("doc_id IS NOT NULL")
    repeated = staged(_repeated(_incidence(texts, levels, width, similarity), similarity), "shared-shingles")
    incidence = staged(_without_frequent(repeated, similarity), "telling-shingles")
    clusters = staged(_merge(incidence, staged(_gather(incidence, similarity), "gathered")), "clusters")
    pairs = staged(_candidates(incidence, clusters, similarity), "candidates")
    classes = staged(_cut_large(clusters, first.where("sketch IS NOT NULL").select("node", F.col("sketch").alias("data")), similarity), "cluster-classes")
    sets = staged(_sets(texts, staged(_wanted(sizes, classes, pairs), "wanted-texts"), width), "shingle-sets")
    links = _cluster_links(sets, similarity).unionByName(_compare(pairs, sets.where("paired"), similarity))
    classes = connected(links)
    named = sizes.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least")).join(classes.withColumnRenamed("id", "node"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return sizes.join(named.join(least, "root").select("node", "component_id"), "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "digest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    return similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
