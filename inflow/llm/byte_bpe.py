"""Byte-level BPE: encode texts with a local rank file and decode ids to raw bytes.

Long texts are cut before encoding at places no token can span: in front of
a run of white space that follows something else. Every match of the split
pattern starts at or after such a run, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.llm.frames import map_rows

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters per encoded part of a long text.
PART_CHARS = 100_000
_CUT = regex.compile(r"(?<=\S)(?=\s)")


@lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file that this machine can open."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut only where no token can span."""
    at = 0
    while len(text) - at > size:
        cut = _CUT.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(text: str | None, bpe: tiktoken.Encoding) -> list[int]:
    """Token ids of the whole text; no special tokens; NULL and empty texts have none."""
    if not text:
        return []
    if len(text) <= PART_CHARS:
        return bpe.encode_ordinary(text)
    return [i for part in parts(text) for i in bpe.encode_ordinary(part)]


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the token ids of every text."""

    def rows(batch):
        bpe = encoding(ranks_path)
        yield {"doc_id": batch.column(0), "ids": [encode(t, bpe) for t in batch.column(1).to_pylist()]}

    return map_rows(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), rows, "doc_id long, ids array<int>")


def decode_ids(ids: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and the raw bytes that its ids stand for; bytes need not be valid UTF-8 for parts of a text."""

    def rows(batch):
        bpe = encoding(ranks_path)
        yield {"doc_id": batch.column(0), "bytes": [bpe.decode_bytes(i or []) for i in batch.column(1).to_pylist()]}

    return map_rows(ids.select("doc_id", "ids"), rows, "doc_id long, bytes binary")


def token_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: token count, SHA-256 of the ids as decimal text, SHA-256 of the decoded bytes.

    Encodes and decodes each text in one pass, holding the ids of one text at a time.
    """

    def rows(batch):
        bpe = encoding(ranks_path)
        names = _decimals(bpe.n_vocab)
        made = {"doc_id": batch.column(0), "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for text in batch.column(1):
            ids = encode(text.as_py(), bpe)
            made["n_tokens"].append(len(ids))
            made["ids_sha256"].append(hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest())
            made["decoded_sha256"].append(hashlib.sha256(bpe.decode_bytes(ids)).hexdigest())
        yield made

    return map_rows(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


@lru_cache(maxsize=4)
def _decimals(size: int) -> list[str]:
    return [str(i) for i in range(size)]


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return counts and digests of both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
