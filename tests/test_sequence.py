"""Distributed positions and running maxima against sorted Python lists."""

import random

from pyspark.sql import functions as F

from inflow.operators import sequence
from inflow.operators.sequence import running_max_before, with_position, with_previous


def test_positions_follow_the_total_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1, 2, 3, 5, 8])) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v int").repartition(6)
    got = with_position(df, [F.col("v").desc_nulls_first(), F.col("k").asc()], partitions=5).collect()
    want = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))
    assert sorted((r["position"], r["k"]) for r in got) == [(i + 1, k) for i, (k, _) in enumerate(want)]


def test_running_max_crosses_chunk_boundaries(spark):
    rnd = random.Random(11)
    rows = [(g, o, rnd.choice([None, rnd.randint(0, 100)])) for g in range(3) for o in rnd.sample(range(100), 40)]
    df = spark.createDataFrame(rows, "g int, o long, v int")
    got = {(r["g"], r["o"]): r["m"] for r in running_max_before(df, ["g"], "o", "v", "m", chunk=7).collect()}
    for g, o, _ in rows:
        earlier = [v for gg, oo, v in rows if gg == g and oo < o and v is not None]
        assert got[(g, o)] == (max(earlier) if earlier else None)


def test_previous_row(spark):
    df = with_position(spark.createDataFrame([(k,) for k in (5, 3, 9, 1)], "k int"), [F.col("k").asc()], "p")
    got = {r["k"]: r["prev_k"] for r in with_previous(df, "p", ["k"]).collect()}
    assert got == {1: None, 3: 1, 5: 3, 9: 5}


def test_small_and_sized_paths_agree(spark, monkeypatch):
    rows = [(i, (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, v int")
    order = [F.col("v").asc(), F.col("k").desc()]
    small = {r["k"]: r["position"] for r in with_position(df, order, known_rows=len(rows)).collect()}
    monkeypatch.setattr(sequence, "SMALL_ROWS", 10)
    monkeypatch.setattr(sequence, "ROWS_PER_RANGE", 50)
    sized = {r["k"]: r["position"] for r in with_position(df, order, known_rows=len(rows)).collect()}
    assert small == sized
    assert sorted(small.values()) == list(range(1, len(rows) + 1))
