"""WARC archives: write pages as gzip members, read them back by byte range.

Writing goes through Spark's text sink, so output is committed like any other
Spark table and works on every file system Spark can write. Each record is
one gzip member; the sink ends a row with a zero byte, which is either the
member's own last byte or padding that gzip readers skip.

Reading splits archives into byte ranges. A task looks for the gzip magic
from its range's start, takes a candidate as a member only if it decodes to a
WARC header, and then follows member after member; it owns the records that
start inside its range and reads past the end for the last one. A record that
begins as WARC but is damaged or cut off raises an error.

Of pages with equal payloads the one with the greatest id is written as a
``response``; the others become ``revisit`` records that refer to it and carry
the payload's digest and length but not the payload. NULL payloads count as
empty. A page without an id is a ``response`` without a reference.

Length and digest of a payload are measured when it is read, and a digest
that differs from the header's raises an error. Archives of other writers can
be read too: ids that are not pages' are NULL, HTTP headers are no part of the
payload, and a revisit without a stated length has none.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.llm.frames import map_rows, with_group_total
from inflow.session import run_dir

#: Bytes of an archive that one reading task owns, and bytes read at a time.
SPLIT_BYTES, READ_BYTES = 32 << 20, 4 << 20
MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_PAGE = "urn:page:"
#: What the format calls a revisit that was recognised by its payload's digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """One record as a gzip member without its final byte if that is zero; ``written`` is its date."""
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": written}
    fields |= {"WARC-Record-ID": f"<{uuid.uuid4().urn}>" if page is None else f"<{_PAGE}{page}>", "WARC-Target-URI": " ".join((url or "").split())}
    fields |= {"Content-Type": "text/html", "WARC-Payload-Digest": f"sha1:{_digest(payload)}"}
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{_PAGE}{refers_to}>", "Payload-Length": str(len(payload))}
    body = payload if refers_to is None else b""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    packer = zlib.compressobj(6, wbits=31)
    member = packer.compress(f"WARC/1.1\r\n{head}Content-Length: {len(body)}\r\n\r\n".encode("utf-8", "surrogatepass") + body + b"\r\n\r\n") + packer.flush()
    return member.removesuffix(b"\0")


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields, by lower-case name, and the body of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    size = int(fields["content-length"])
    if len(rest) < size:
        raise ValueError(f"record {fields.get('warc-record-id')} is shorter than its header says")
    return fields, rest[:size]


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number.removeprefix("-").isdecimal() else None


def read_record(record: bytes) -> dict:
    """One row of ``read_archives``; a payload that does not match its digest raises an error."""
    fields, payload = decode_record(record)
    kind, http = fields["warc-type"], b""
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size, digest = len(payload), _digest(payload)
    if kind == "revisit":
        size, digest = (int(fields["payload-length"]) if "payload-length" in fields else None), stated
    elif kind == "response" and stated and len(stated) == len(digest) and stated.upper() != digest and b"transfer-encoding" not in http.lower():
        raise ValueError(f"the payload of record {fields.get('warc-record-id')} does not match its digest")
    ids = {"page_id": _page_id(fields.get("warc-record-id")), "refers_to": _page_id(fields.get("warc-refers-to"))}
    return ids | {"payload_bytes": size, "payload_digest": digest, "record_type": kind, "url": fields.get("warc-target-uri") or None, "payload": payload}


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives below ``path``."""
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"), F.sha1(html).alias("sha1"))
    # A payload that very many pages share is looked up by broadcast, so its pages do not meet in one task.
    latest = with_group_total(rows, "sha1", F.max("page_id"), "latest")
    linked = latest.select("page_id", "url", "html", F.when(F.col("page_id") != F.col("latest"), F.col("latest")).alias("refers_to"))
    written = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batch):
        yield {"record": [encode_record(page.as_py(), url.as_py(), html.as_py(), refers.as_py(), written) for page, url, html, refers in zip(*batch.columns, strict=True)]}

    members = map_rows(linked, records, "record binary")
    members.select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def _open(path: str):
    from pyarrow import fs

    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def _member(file, start: int, size: int, held: bytes) -> tuple[bytes, int, bytes] | None:
    """The decoded member at ``start``, where it ends, and the bytes held from there; None where no WARC record begins."""
    unpacker, made, at = zlib.decompressobj(wbits=31), [], start + len(held)
    checked = False
    while True:
        try:
            made.append(unpacker.decompress(held))
        except zlib.error as error:
            if checked:
                raise ValueError(f"the record at byte {start} is damaged") from error
            return None
        if not checked and (found := b"".join(made))[: len(_VERSION)]:
            if not _VERSION.startswith(found[: len(_VERSION)]):
                return None
            checked = len(found) >= len(_VERSION)
        if unpacker.eof:
            return (b"".join(made), at - len(unpacker.unused_data), unpacker.unused_data) if checked else None
        if at >= size:
            if checked:
                raise ValueError(f"the record at byte {start} is cut off")
            return None
        held = file.read_at(min(READ_BYTES, size - at), at)
        at += len(held)


def records_in_range(path: str, start: int, end: int) -> Iterator[bytes]:
    """All records that start in bytes ``start`` to ``end`` (exclusive) of an archive."""
    with _open(path) as file:
        size, at, held = file.size(), start, b""
        while at < end:
            if len(held) < len(MAGIC):
                held += file.read_at(min(READ_BYTES, size - at - len(held)), at + len(held))
            skip = held.find(MAGIC)
            if skip < 0:
                if at + len(held) >= size:
                    return
                keep = min(len(MAGIC) - 1, len(held))
                at, held = at + len(held) - keep, held[len(held) - keep :]
                held += file.read_at(min(READ_BYTES, size - at - len(held)), at + len(held))
                continue
            at, held = at + skip, held[skip:]
            if at >= end:
                return
            found = _member(file, at, size, held)
            if found is None:
                at, held = at + 1, held[1:]
                continue
            record, at, held = found
            yield record


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of all archives below ``path``: page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    starts = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    ranges = starts.select("path", "start", F.least(F.col("start") + split_bytes, "length").alias("end"))
    names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload")

    def rows(batch):
        for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            made, held = {n: [] for n in names}, 0
            for record in records_in_range(path, start, end):
                row = read_record(record)
                for name in names:
                    made[name].append(row[name])
                held += len(row["payload"])
                if held > READ_BYTES:
                    yield made
                    made, held = {n: [] for n in names}, 0
            yield made

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    # With a given number of partitions Spark does not merge the small table of ranges into one task.
    return map_rows(ranges.repartition(max(ranges.count(), 1), "path", "start"), rows, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and return what reading them back gives, without the payloads."""
    path = run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path).drop("url", "payload")
