"""Quality rules with risk-controlled thresholds, in DataFrame functions only.

Each text gets plain statistics: words, symbols, repeated lines, words in
repeated 8-word windows. Texts that are too short or mostly repetition fail
outright. For the softer rules (share of symbols, of repeated lines, of
repeated words, of capitals) a threshold is chosen from labelled good
documents: the strictest cutoff for which an exact binomial bound guarantees,
with ``CONFIDENCE`` over all cutoffs, rules and strata tested together
(Bonferroni), that at most ``RISK`` of a stratum's good documents is rejected.
Strata with too few labelled rows for any guarantee get no threshold.

NULL texts count as empty: no words, so they fail. A NULL stratum is a stratum
of its own. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.llm.frames import staged

WINDOW, LEAST_WORDS, MOST_REPEATED = 8, 20, 30
#: Share of good documents that one rule may reject, and the certainty of that.
RISK, CONFIDENCE = 0.005, 0.95
#: Rules that reject high values, and the cutoffs that are tried.
RULES = ("symbols", "lines", "repeats", "capitals")
CUTOFFS = [0.005, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.5]
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more, from an array of words.

    Sorting (hash, position) pairs brings equal windows together; the sorted
    positions of repeated windows then each add the words not covered by the next.
    """
    size = F.size(words)
    windows = F.transform(F.sequence(F.lit(1), size - (WINDOW - 1)), lambda i: F.struct(F.xxhash64(F.slice(words, i, WINDOW)).alias("h"), i.alias("i")))
    return F.when(size > WINDOW, F.array_sort(windows)).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))


def _pairs(ordered: Column, join) -> Column:
    """``join`` applied to each element and its successor; the last one's successor is NULL."""
    return F.zip_with(ordered, F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1))), join)


def text_statistics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per row: doc_id, stratum, and the counts that the rules use."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = docs.select(F.col("doc_id"), F.col(stratum).alias("stratum"), text.alias("text"))
    # inline() keeps each array a column of its own, so later expressions do not compute it again.
    split = base.select("*", F.inline(F.array(F.struct(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"), F.filter(F.split("text", "\n"), lambda x: F.trim(_without(x, "\t\x0b\x0c\r")) != "").alias("lines")))))
    windows = split.select("*", F.inline(F.array(F.struct(_repeated_words(F.col("words")).alias("windows")))))
    twice = F.flatten(_pairs(F.col("windows"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
    covered = windows.select("*", F.inline(F.array(F.struct(F.array_sort(F.array_distinct(twice)).alias("repeated")))))
    steps = _pairs(F.col("repeated"), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)).cast("long"))
    dense = _without(F.col("text"), _SPACES)
    return covered.select(
        "doc_id",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.length(dense).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), _SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: (F.upper(w) == w) & (F.lower(w) != w) & (F.length(w) > 1))).cast("long").alias("n_capitals"),
    )


def _values() -> Column:
    """The rules' values of a row, as (rule, value) structs."""
    shares = (("n_symbols", "word_chars"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"), ("n_capitals", "n_words"))
    return F.array(*(F.struct(F.lit(rule).alias("rule"), F.coalesce(F.try_divide(*map(F.col, share)), F.lit(0.0)).alias("value")) for rule, share in zip(RULES, shares, strict=True)))


def binomial_tail(rejected: Column, trials: Column, risk: float) -> Column:
    """P(X <= rejected) for X ~ Binomial(trials, risk): the certainty that is missing when the true rate were ``risk``.

    Keeps the logarithm of the latest exact term and the sum as a multiple of
    that term, since the first terms of many trials are too small for a double.
    Beyond the mean the answer cannot be small, so 1 is returned without summing.
    """
    start = F.struct((trials * F.log1p(F.lit(-risk))).alias("log_term"), F.lit(1.0).alias("multiple"))

    def add(state: Column, i: Column) -> Column:
        growth = (trials - i + 1) / i * (risk / (1 - risk))
        return F.struct((state["log_term"] + F.log(growth)).alias("log_term"), (state["multiple"] / growth + 1).alias("multiple"))

    ranks = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.when(rejected >= trials * risk, F.lit(1.0)).otherwise(F.aggregate(ranks, start, add, lambda state: F.exp(state["log_term"]) * state["multiple"]))


def fit_cutoffs(statistics: DataFrame, good: DataFrame, risk: float = RISK, confidence: float = CONFIDENCE) -> DataFrame:
    """Per stratum the strictest safe cutoff of each rule, as a map; ``good`` holds the doc_ids of good documents."""
    rows = statistics.join(good.where(F.col("doc_id").isNotNull()).select("doc_id").distinct(), "doc_id", "left_semi").where(~base_failed())
    values = rows.select("stratum", F.inline(_values()))
    counts = values.groupBy("stratum", "rule").agg(F.count(F.lit(1)).alias("trials"), *(F.count_if(F.col("value") > c).alias(f"above_{i}") for i, c in enumerate(CUTOFFS)))
    above = F.array(*(F.col(f"above_{i}") for i in range(len(CUTOFFS))))
    tried = counts.select("stratum", "rule", "trials", F.posexplode(above).alias("place", "rejected")).withColumn("cutoff", F.element_at(F.array(*map(F.lit, CUTOFFS)), F.col("place") + 1))
    tests = counts.agg((F.count(F.lit(1)) * len(CUTOFFS)).alias("tests"))
    safe = tried.join(F.broadcast(tests)).where(binomial_tail(F.col("rejected"), F.col("trials"), risk) <= (1 - confidence) / F.col("tests"))
    return safe.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def apply_rules(statistics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The statistics with base_failed, the rules that reject the row, and kept."""
    cutoffs = cutoffs.select(F.col("stratum").alias("of"), "cutoffs")
    broken = F.transform(F.filter(_values(), lambda v: v["value"] > F.element_at("cutoffs", v["rule"])), lambda v: v["rule"])
    joined = statistics.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").drop("of")
    judged = joined.withColumn("base_failed", base_failed()).withColumn("broken_rules", F.coalesce(broken, F.array().cast("array<string>")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)).drop("cutoffs", "n_lines", "n_capitals")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules to every document, with thresholds from the labelled good ones, by language."""
    statistics = staged(text_statistics(spark.read.parquet(f"{data_dir}/documents.parquet")), "text-statistics")
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return apply_rules(statistics, fit_cutoffs(statistics, good))
