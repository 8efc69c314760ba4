import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from inflow.llm.vector_codes import nearest_entries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, Code string, error string"


def plain_codes(rows):
    """The same codes by comparing every part with every entry in plain Python."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // 8
    cut = [[v[p * width : (p + 1) * width] for p in range(8)] for _, v, _ in kept]
    books = [[cut[i][p] for i in range(min(16, len(kept)))] for p in range(8)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(6):
        for p in range(8):
            members = defaultdict(list)
            for parts in cut:
                members[nearest(p, parts[p])[1]].append(parts[p])
            for e, found in members.items():
                books[p][e] = [sum(c) // len(found) for c in zip(*found)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    codes, lost = [], defaultdict(int)
    for (i, _, label), parts in zip(kept, cut):
        best = [nearest(p, part) for p, part in enumerate(parts)]
        codes.append((i, "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), label))
        lost[label] += codes[-1][2]
    return sorted((i, code, error, lost[label], digest) for i, code, error, label in codes)


def test_codes_equal_comparing_every_entry(spark):
    rnd = random.Random(13)
    rows = [(i, [float(np.float32(rnd.choice([rnd.gauss(0, 0.1), 0.0, -0.25]))) for _ in range(32)], rnd.choice([0, 0, 0, 1, 2, None])) for i in range(700)]
    rows += [(800 + i, rows[0][1], 7) for i in range(300)]  # one frequent vector
    odd = [(-5, None, 1), (-4, [0.1] * 31 + [float("nan")], 1), (-3, [float("inf")] * 32, 1), (-2, [None] * 32, 1), (-1, [], 1), (2000, [-3000.5] * 32, None)]
    rows += odd
    got = vector_codes(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect())) == plain_codes(rows)


def test_few_and_equal_vectors(spark):
    rows = [(i, [0.5, -0.5] * 4, None) for i in range(3)] + [(9, [0.25] * 8, 1)]
    got = vector_codes(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA))
    assert sorted(map(tuple, got.collect())) == plain_codes(rows)


def test_no_vectors_give_no_codes(spark):
    assert vector_codes(spark.createDataFrame([(1, None, 1, "x", "y")], SCHEMA)).collect() == []


def test_parts_must_be_equal(spark):
    with pytest.raises(ValueError):
        vector_codes(spark.createDataFrame([(1, [0.5] * 9, 1, "x", "y")], SCHEMA))


def test_any_home_entry_leads_to_the_nearest():
    rnd = np.random.default_rng(3)
    part, entries = rnd.integers(-4, 5, (500, 3)), rnd.integers(-4, 5, (16, 3))
    distance = ((part[:, None] - entries) ** 2).sum(2)
    for home in (rnd.integers(0, 16, 500), distance.argmin(1)):
        code, best = nearest_entries(part, entries, home)
        assert (code == distance.argmin(1)).all() and (best == distance.min(1)).all()
