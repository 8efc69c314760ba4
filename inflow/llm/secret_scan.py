"""Secrets in texts, judged by how widely each value is copied.

Every text is scanned for three kinds of credentials (``assign``, ``access``,
``hex``) and for opaque tokens: long strings that mix digits with both cases.
The values' hashes are counted over the whole corpus by distinct repository
(by default the document) and distinct owner (by default its source), where
exact copies of a text count once: a mirrored document does not make its
credentials examples. A value is a copied example if no single owner has all
the texts that hold it, or if it is in ``EXAMPLE_REPOS`` repositories with
different texts; any other looks live. Opaque tokens that look live are reported as a fourth kind,
``opaque``; credentials of the three kinds are always reported.

NULL texts count as empty and have no spans. A NULL owner or repository is
one owner or repository of its own. Spans are in code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.llm.frames import free_name, map_rows, staged

KINDS = ("assign", "access", "hex", "opaque")
#: Repositories from which on a value counts as a copied example, even of a single owner.
EXAMPLE_REPOS = 10
MASK = "[SECRET]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_OPAQUE = re.compile(r"[A-Za-z0-9_+-]{20,}")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])")

Span = tuple[int, int, int, str]


def find_spans(text: str) -> list[Span]:
    """All candidates as (start, number of the kind, end, value), in order; opaque ones never touch the others."""
    spans: list[Span] = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    opaque = [(m.start(), 3, m.end(), m[0]) for m in _OPAQUE.finditer(text) if _MIXED.match(m[0])]
    spans.sort()
    if not opaque:
        return spans
    base, reach, at, kept = spans, 0, 0, []
    for x in opaque:
        while at < len(base) and base[at][0] < x[2]:
            reach = max(reach, base[at][2])
            at += 1
        if reach <= x[0]:
            kept.append(x)
    return sorted(base + kept)


def _value_hash(value: str) -> str:
    return hashlib.sha256(value.encode("utf-8", "surrogatepass")).hexdigest()[:32]


def scan_texts(docs: DataFrame, owner_col: str = "source", repo_col: str = "doc_id", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: counts of the three kinds, their digest, all candidates with hashed values, and the text's hash if it has any."""

    def rows(batch):
        made = {n: [] for n in ("copy", "n_assign", "n_access", "n_hex", "base_sha256", "found")}
        for text in batch.column(1):
            spans = find_spans(text.as_py() or "")
            base = [s for s in spans if s[1] < 3]
            made["copy"].append(_value_hash(text.as_py()) if spans else None)
            for kind, name in enumerate(("n_assign", "n_access", "n_hex")):
                made[name].append(sum(s[1] == kind for s in base))
            made["base_sha256"].append(hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in base).encode()).hexdigest())
            made["found"].append([{"start": a, "kind": k, "end": b, "value": _value_hash(v)} for a, k, b, v in spans])
        yield made | {"doc_id": batch.column(0), "owner": batch.column(2), "repo": batch.column(3)}

    columns = [F.col(id_col).cast("long"), F.col(text_col).cast("string"), F.coalesce(F.col(owner_col).cast("string"), F.lit("\0")), F.coalesce(F.col(repo_col).cast("string"), F.lit("\0"))]
    schema = "doc_id long, owner string, repo string, copy string, n_assign long, n_access long, n_hex long, base_sha256 string, found array<struct<start:int,kind:int,end:int,value:string>>"
    named = docs.select(*(c.alias(n) for c, n in zip(columns, ("doc_id", "text", "owner", "repo"), strict=True)))
    return map_rows(named, rows, schema)


def copied_values(scanned: DataFrame) -> DataFrame:
    """Per candidate value: whether it is a copied example."""
    values = scanned.select("owner", "repo", "copy", F.explode("found.value").alias("value"))
    spread = values.groupBy("value").agg(F.countDistinct("copy").alias("texts"), F.countDistinct("repo").alias("repos"))
    owned = values.groupBy("value", "owner").agg(F.countDistinct("copy").alias("owned")).groupBy("value").agg(F.max("owned").alias("owned"))
    several_owners, many_repos = F.col("owned") < F.col("texts"), F.least("repos", "texts") >= EXAMPLE_REPOS
    return spread.join(owned, "value").select("value", (several_owners | many_repos).alias("copied"))


def find_secrets(docs: DataFrame, owner_col: str = "source", repo_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: counts, the digest of the base spans, all reported spans, and how many look live or copied."""
    scanned = staged(scan_texts(docs, owner_col, repo_col).withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    spans = scanned.select("row", F.inline("found")).join(copied_values(scanned), "value")
    live = ~F.col("copied")
    reported = (
        spans.where(live | (F.col("kind") < 3))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"), F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"))
    )
    names = F.array(*map(F.lit, KINDS))
    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    zero = F.lit(0).cast("long")
    return scanned.join(reported, "row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.coalesce(text, F.lit("")).alias("spans"), F.coalesce("n_live", zero).alias("n_live"), F.coalesce("n_copied", zero).alias("n_copied")
    )


def mask_secrets(docs: DataFrame, owner_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every reported secret replaced by ``MASK``; other text and columns stay as they are.

    Opaque tokens that look live are looked up by document, so only their hashes travel.
    """
    scanned = staged(scan_texts(docs, owner_col, id_col, id_col, text_col), "secret-candidates")
    opaque = scanned.select("doc_id", F.inline("found")).where("kind = 3")
    live = opaque.join(copied_values(scanned).where("NOT copied"), "value")
    values, key = free_name(docs, "live_values"), free_name(docs, "live_id")
    live = live.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("value").alias(values))
    joined = docs.join(live, F.col(id_col).cast("long").eqNullSafe(F.col(key)), "left").drop(key)
    names, at = docs.columns, docs.columns.index(text_col)

    def rows(batch):
        texts = [mask(t, set(v or ())) for t, v in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist(), strict=True)]
        columns = {name: batch.column(i) for i, name in enumerate(names)}
        yield columns | {text_col: texts}

    return map_rows(joined, rows, docs.schema)


def mask(text: str | None, live: set[str]) -> str | None:
    """The text with its credentials and the opaque tokens whose hash is in ``live`` masked; overlapping spans give one mask."""
    parts, at = [], 0
    for start, kind, end, value in find_spans(text or ""):
        if kind == 3 and _value_hash(value) not in live:
            continue
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with live-looking and copied values told apart."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
