import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from inflow.llm import ngram_join
from inflow.llm.exact_copies import copy_decisions, drop_exact_copies
from inflow.llm.frames import staged
from inflow.llm.ngram_join import similar_texts
from tests.llm.conftest import ODD, invented


def test_exact_copies_match_plain_grouping(make_docs):
    rows = [(i, f"text {i % 7}") for i in range(60)] + [(100 + i, "very frequent") for i in range(200)] + ODD
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(map(tuple, copy_decisions(make_docs(rows)).collect()), key=repr) == sorted(expected, key=repr)


def test_dropping_copies_keeps_one_whole_row_per_text(make_docs):
    docs = make_docs([(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (5, "b")])
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5]
    assert drop_exact_copies(make_docs([])).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def classes(rows):
    """component_id by id, comparing every pair of texts."""
    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize(
    ("meetings", "large", "long"),
    [(ngram_join.MEETINGS, ngram_join.LARGE_CLUSTER, ngram_join.LONG_COLUMN), (0, ngram_join.LARGE_CLUSTER, ngram_join.LONG_COLUMN), (0, 1, 1)],
    ids=["usual clusters", "every meeting cluster made one", "clusters cut by sketches, long columns"],
)
def test_similar_texts_match_all_pairs(make_docs, monkeypatch, meetings, large, long):
    monkeypatch.setattr(ngram_join, "MEETINGS", meetings)
    monkeypatch.setattr(ngram_join, "LARGE_CLUSTER", large)
    monkeypatch.setattr(ngram_join, "LONG_COLUMN", long)
    rows = list(ODD)
    for k in range(12):
        words = invented(40 + 20 * k, 50 + k).split()
        for step in range(6):  # a chain: each text is near its neighbours, less so the ends
            changed = list(words)
            for j in range(step * (1 + k % 3)):
                changed[(7 * j) % len(words)] = f"new{j}"
            rows.append((10 * k + step, " ".join(changed)))
    rows += [(700, "Two WORDS"), (701, rows[-1][1].upper())]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(make_docs(rows)).collect()}
    assert got.pop(None) == (1, None)
    assert got == classes(rows)


def test_texts_that_share_an_id_keep_their_own_links(make_docs):
    words = [invented(60, seed) for seed in (1, 2)]
    near = words[1].rsplit(" ", 1)[0] + " other"
    rows = [(5, words[0]), (5, words[1]), (9, near), (3, invented(60, 3))]
    got = sorted((r.doc_id, r.component_id) for r in similar_texts(make_docs(rows)).collect())
    assert got == [(3, 3), (5, 5), (5, 5), (9, 5)]


def test_similar_texts_of_an_empty_table(make_docs):
    assert similar_texts(make_docs([])).collect() == []


@pytest.mark.parametrize(("nodes", "slice_shingles"), [(1, 100), (40, 50), (120, 1 << 20)])
def test_block_products_match_plain_intersections(monkeypatch, nodes, slice_shingles):
    monkeypatch.setattr(ngram_join, "SLICE_SHINGLES", slice_shingles)
    rnd = np.random.default_rng(nodes)
    pool = rnd.integers(0, 2**64, 200, dtype=np.uint64)
    # Every set holds two common shingles and some of few or many holders; the last set is empty.
    sets = [np.unique(np.concatenate([pool[:2], rnd.choice(pool[:60], 20), rnd.choice(pool, 5)])) for _ in range(nodes)] + [pool[:0]]
    got = ngram_join.overlaps(sets)
    assert all(got[i, j] == len(np.intersect1d(a, b)) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j)
    bounds = ngram_join.overlap_bounds([ngram_join.sketch(s) for s in sets])
    assert all(bounds[i, j] >= len(np.intersect1d(a, b)) for i, a in enumerate(sets) for j, b in enumerate(sets))


def test_texts_that_only_quote_the_same_passage_are_not_compared_whole(make_docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "LARGE_CLUSTER", 20)
    read = {}
    monkeypatch.setattr(ngram_join, "staged", lambda df, name: read.setdefault(name, staged(df, name)) if name == "shingle-sets" else staged(df, name))
    passage = invented(60, 1)
    rows = [(i, f"{passage} {invented(100, 10 + i)}") for i in range(60)]
    rows += [(100 + i, f"{text} more") for i, text in rows[:3]]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(make_docs(rows)).collect()}
    assert got == classes(rows)
    assert read["shingle-sets"].count() == 6


def test_phrases_that_occur_everywhere_do_not_tie_unlike_texts_together(make_docs, monkeypatch):
    # Phrases that are rare within each task count as rare, however many texts hold them.
    monkeypatch.setattr(ngram_join, "_rarity", lambda counts: np.zeros(1 << ngram_join.CELL_BITS, np.uint8))
    read = {}
    monkeypatch.setattr(ngram_join, "staged", lambda df, name: read.setdefault(name, staged(df, name)) if name == "shingle-sets" else staged(df, name))
    phrases = [invented(5, 4000 + k) for k in range(12)]
    rows = [(i, " ".join(f"{invented(15, 100 * i + k)} {phrases[(i * (k + 1) + k) % 12]}" for k in range(8))) for i in range(120)]
    rows += [(200 + i, f"{text} more") for i, text in rows[:3]]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(make_docs(rows)).collect()}
    assert got == classes(rows)
    assert read["shingle-sets"].count() == 6


def test_columns_with_the_same_nodes_become_one(spark):
    rows = [(gram, node, 40) for gram in range(30) for node in (1, 2)] + [(50, 1, 40), (50, 3, 20), (51, 4, 40)]
    got = ngram_join._repeated(spark.createDataFrame(rows, "gram long, node long, size long"), 75).collect()
    assert sorted((r.node, r.size, r.weight) for r in got) == [(1, 40, 30), (2, 40, 30)]
