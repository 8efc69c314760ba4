"""Toxic passages: maximum-scoring segments over word log-odds, calibrated by extreme-value statistics.

Training compares word use in toxic and other labelled documents: log-odds
with an informative Dirichlet prior taken from both classes together, so rare
words need strong evidence. Word beginnings are counted too, which covers
inflected forms that the training texts lack. Words whose log-odds are
significant score above zero, every other word costs ``DRIFT``. One linear scan then finds all maximal
segments of a text. By Karlin-Altschul theory the best segment of n neutral
words exceeds x with probability 1 - exp(-K n exp(-lambda x)); segments that
are unlikely by chance are the toxic passages, and a text's score maps the
evidence of its passages to a probability fitted on the training texts.

NULL and empty texts have no passages and the lowest score. Rows without a
label are scored, never learnt from. Without any toxic label every score is 0.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.llm.frames import map_rows, staged

#: Most labelled rows to learn from (those with the smallest hashed ids).
LABELLED_ROWS = 20_000
#: Weight of the prior as a share of all counts, least z-score of a scoring word, cost of any other word.
PRIOR_SHARE, LEAST_Z, DRIFT = 0.1, 3.0, 0.05
#: Toxic texts that must use a word before it can score.
LEAST_TEXTS = 3
#: Lengths of the word beginnings that are counted beside whole words.
STEMS = (5, 6, 7)
#: Passages less likely than this to arise by chance in their text are reported.
SIGNIFICANCE = 0.01
_EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


@dataclass(frozen=True)
class PassageModel:
    """Word scores, the tail parameters of chance segments, and the line from evidence to log-odds of a label."""

    words: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    shift: float = -20.0


def text_words(text: str | None) -> list[str]:
    """Lower-case words without the ASCII punctuation around them."""
    return [w.strip(_EDGES) for w in (text or "").lower().split()]


def word_forms(word: str) -> list[str]:
    """The word and its beginnings, longest first; beginnings carry a trailing hyphen."""
    return [word, *(word[:n] + "-" for n in reversed(STEMS) if len(word) > n)]


def _gain(word: str, scores: dict[str, float]) -> float | None:
    gain = scores.get(word)
    for n in STEMS:
        if len(word) <= n:
            break
        stem = scores.get(word[:n] + "-")
        if stem is not None and (gain is None or stem > gain):
            gain = stem
    return gain


def segments(words: list[str], scores: dict[str, float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, end word, score), left to right.

    Only scoring words are kept on the stack; the words between two of them
    cost ``DRIFT`` each. Each candidate knows the nearest one below it that
    starts lower. Where there is none, everything below is final and leaves
    the stack, so the scan is linear in the text.
    """
    final: list[tuple[int, int, float]] = []
    # Cumulative score before and after, first and end word, place of the nearest candidate that starts lower.
    found: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, 0
    for at, word in enumerate(words):
        gain = _gain(word, scores)
        if gain is None:
            continue
        total -= DRIFT * (at - last)
        left, right, first = total, total + gain, at
        total, last = right, at + 1
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][0] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= right:
                break
            merged = lower
            left, _, first, _, lower = found[merged]
            del found[merged:]
        if lower < 0:
            final += [(a, b, high - low) for low, high, a, b, _ in found]
            found.clear()
        found.append((left, right, first, at + 1, lower))
    return final + [(a, b, high - low) for low, high, a, b, _ in found]


def evidence(words: list[str], model: PassageModel) -> tuple[float, list[tuple[int, int, float]]]:
    """Surprise of the best segment (-log of its chance) and the significant segments."""
    found = segments(words, model.words)
    size = model.scale * max(len(words), 1)
    chance = [-math.expm1(-size * math.exp(-model.decay * s)) for _, _, s in found]
    return max((-math.log(max(p, 1e-300)) for p in chance), default=0.0), [x for x, p in zip(found, chance, strict=True) if p <= SIGNIFICANCE]


def _labelled(docs: DataFrame, labels: DataFrame, usable: Column, most: int) -> DataFrame:
    """Texts with labels of at most ``most`` usable rows, chosen by hashed id."""
    chosen = labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic").dropDuplicates()


def _word_scores(counts: DataFrame) -> dict[str, float]:
    """Log-odds of all words that toxic texts use significantly more often.

    ``counts`` has the toxic and other texts of each word; only the words
    that score reach the driver.
    """
    sums = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).first()
    if not sums.toxic:
        return {}
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("other"))
    whole = PRIOR_SHARE * (sums.toxic + sums.other)
    # Half a text stands in for the other words of a class that has none.
    odds = lambda name: F.log((F.col(name) + prior) / F.greatest(F.lit(sums[name] + whole) - F.col(name) - prior, F.lit(0.5)))
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("other") + prior))
    scored = counts.where(F.col("toxic") >= LEAST_TEXTS).select("word", (odds("toxic") - odds("other")).alias("gain"), error.alias("error"))
    return {r.word: r.gain for r in scored.where((F.col("gain") >= LEAST_Z * F.col("error")) & (F.col("gain") > DRIFT)).orderBy("word").collect()}


def _decay(rates: np.ndarray, gains: np.ndarray) -> float:
    """The positive root of E[exp(root * score)] = 1 for words drawn as in texts that are not toxic."""
    low, high = 0.0, 1.0
    mean = lambda x: float((rates * np.exp(np.minimum(x * gains, 700))).sum() + (1 - rates.sum()) * math.exp(-x * DRIFT))
    while mean(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return max(high, 1e-3)


def fit_passages(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = LABELLED_ROWS) -> PassageModel:
    """Learn word scores and calibration from at most ``most`` labelled rows for which ``usable`` holds."""
    texts = _labelled(docs, labels, F.lit(True) if usable is None else usable, most)

    def count(batch):
        seen = Counter()
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            seen.update((form, toxic) for form in {f for w in set(text_words(text.as_py())) for f in word_forms(w)})
        yield {"word": [w for w, _ in seen], "toxic": [n if t else 0 for (_, t), n in seen.items()], "other": [0 if t else n for (_, t), n in seen.items()]}

    counted = map_rows(texts, count, "word string, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    scores = _word_scores(staged(counted, "word-counts"))
    if not scores:
        return PassageModel({})

    def best(batch):
        made = {"toxic": batch.column(1).to_pylist(), "n": [], "best": []}
        hits = Counter()
        for text, toxic in zip(batch.column(0), made["toxic"], strict=True):
            words = text_words(text.as_py())
            made["n"].append(len(words))
            made["best"].append(max((s for _, _, s in segments(words, scores)), default=0.0))
            if not toxic:
                hits.update(f for w in words for f in word_forms(w) if f in scores)
        yield made | dict.fromkeys(("word", "hits"), [None] * len(made["n"]))
        yield dict.fromkeys(made, [None] * len(hits)) | {"word": list(hits), "hits": list(hits.values())}

    measured = staged(map_rows(texts, best, "toxic int, n long, best double, word string, hits long"), "best-segments")
    rows = measured.where("word IS NULL").select("toxic", "n", "best").collect()
    hits = {r.word: r.hits for r in measured.where("word IS NOT NULL").groupBy("word").agg(F.sum("hits").alias("hits")).collect()}
    clean = [r for r in rows if not r.toxic]
    size = max(sum(r.n for r in clean), 1)
    rates = np.array([(hits.get(w, 0) + 0.5) / (size + 1) for w in scores])
    decay = _decay(rates, np.array(list(scores.values())))
    above = sum(r.best > 0 for r in clean) + 0.5
    least = float(np.median([r.best for r in clean if r.best > 0] or [min(scores.values())]))
    model = PassageModel(scores, decay, above / 2 / size * math.exp(decay * least))
    x = np.array([-math.log(max(-math.expm1(-model.scale * max(r.n, 1) * math.exp(-decay * r.best)), 1e-300)) if r.best > 0 else 0.0 for r in rows])
    slope, shift = _logistic(np.log1p(x), np.array([r.toxic for r in rows], float))
    return PassageModel(scores, decay, model.scale, slope, shift)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic regression, by Newton's method."""
    design, weights = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * weights)
        weights += np.clip(step, -5, 5)
    return float(weights[0]), float(weights[1])


def score_texts(docs: DataFrame, model: PassageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, score, predicted, and the significant passages as word ranges with their scores."""

    def rows(batch):
        made = {"doc_id": batch.column(0), "score": [], "passages": []}
        for text in batch.column(1):
            surprise, found = evidence(text_words(text.as_py()), model)
            made["score"].append(1 / (1 + math.exp(-max(min(model.slope * math.log1p(surprise) + model.shift, 30), -30))))
            made["passages"].append([{"first_word": a, "end_word": b, "score": s} for a, b, s in found])
        yield made

    scored = map_rows(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), rows, "doc_id long, score double, passages array<struct<first_word:int,end_word:int,score:double>>")
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning only from labels outside the held-out fifth of ids."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_passages(docs, labels, ~held_out)
    return score_texts(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "passages")
