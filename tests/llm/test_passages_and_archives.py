import base64
import gzip
import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from inflow.llm.repeated_passages import _compare_sorted, shared_passages
from inflow.llm.warc import decode_record, read_archives, write_archives
from tests.llm.conftest import ODD, invented


def test_planted_passages_are_found_whole(make_docs):
    passage, long = invented(55, 77), invented(400, 78)
    rows = [(i, f"{invented(80 + i, 1000 + i)} {passage} {invented(60, 2000 + i)}") for i in range(12)]
    rows += [(50, f"{long} {invented(70, 3)}"), (51, f"{invented(90, 4)} {long}"), *((100 + i, invented(300, 5000 + i)) for i in range(20)), *ODD]
    got = {r.doc_id: (r.start_word, r.end_word) for r in shared_passages(make_docs(rows)).collect()}
    assert got == {i: (80 + i, 135 + i) for i in range(12)} | {50: (0, 400), 51: (90, 490)}


def test_passages_around_a_frequent_run_are_all_found(make_docs):
    rnd, line = random.Random(5), invented(10, 1).split()
    left, right = ([invented(45, 10 * side + i).split() for i in range(3)] for side in (1, 2))
    rows = []
    for i in range(150):
        # Each text follows one of three surroundings for some words on either side of the line, then goes its own way.
        before, after = rnd.choice(left)[rnd.randint(0, 45) :], rnd.choice(right)[: rnd.randint(0, 45)]
        rows.append((i, " ".join([*invented(60, 1000 + i).split(), *before, *line, *after, *invented(60, 2000 + i).split()])))
    holders = defaultdict(set)
    for i, text in rows:
        words = text.split()
        for at in range(len(words) - 49):
            holders[tuple(words[at : at + 50])].add((i, at))
    expected = {}
    for places in holders.values():
        for i, at in places if len({i for i, _ in places}) > 1 else ():
            start, end = expected.get(i, (at, at + 50))
            expected[i] = min(start, at), max(end, at + 50)
    assert {r.doc_id: (r.start_word, r.end_word) for r in shared_passages(make_docs(rows)).collect()} == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_borders_hide_no_neighbour(spark, partitions):
    def suffix(doc, at, last):
        return 7, doc, at, np.array([5, 5, 5, last], ">u2").tobytes(), np.array([6, 6, last, last], ">u2").tobytes()

    # Document 1 repeats a run 40 times before and 40 times after the suffixes of document 2.
    rows = [suffix(1, 100 * i, i if i < 41 else i + 9) for i in range(1, 81)] + [suffix(2, 10, 45), suffix(2, 30, 46)]
    suffixes = spark.createDataFrame(rows, "key long, doc_id long, at int, after binary, before binary")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = {(r.doc_id, r.start, r.end, r.other) for r in _compare_sorted(suffixes, ("key", "after", "doc_id", "at"), 4, partitions).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {x[1] for x in found if x[0] == 1} == {100 * i - 2 for i in range(1, 81)}
    assert {x[3] for x in found if x[0] == 1} == {2} and {x[3] for x in found if x[0] == 2} == {1}


def test_passages_of_an_empty_table(make_docs):
    assert shared_passages(make_docs([])).collect() == []


def test_archives_round_trip_over_small_splits(spark, tmp_path):
    rows = [(i, f"http://host/{i}\nx", f"<p>{invented(200, i % 9)}</p>") for i in range(60)] + [(100, None, None), (101, "u", ""), (None, "u", "no id"), (102, "u", "é" * 50_000)]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").withColumnRenamed("url", "url").repartition(3), path)
    latest = {}
    for page, _, html in rows:
        latest[html or ""] = max(latest.get(html or "", -1), -1 if page is None else page)
    expected = set()
    for page, _, html in rows:
        body = (html or "").encode()
        target = latest[html or ""]
        revisit = page is not None and page != target
        expected.add((page, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "revisit" if revisit else "response", target if revisit else None, b"" if revisit else body))
    for split in (777, 32 << 20):
        got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in read_archives(spark, path, split).collect()]
        assert len(got) == len(rows) and set(got) == expected


def test_a_cut_archive_raises_and_ranges_go_to_many_tasks(spark, tmp_path):
    path = tmp_path / "archives"
    write_archives(spark.createDataFrame([(1, "u", invented(20_000, 1))], "page_id long, url string, html string"), str(path))
    assert read_archives(spark, str(path), 1_000).rdd.getNumPartitions() > 10
    # The archive is cut on purpose, in the middle of its only record.
    file = next(f for f in path.glob("part-*") if f.stat().st_size)
    file.write_bytes(file.read_bytes()[: file.stat().st_size // 2])
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, str(path)).collect()


def test_records_carry_the_headers_that_the_format_requires(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (None, None, "x")], "page_id long, url string, html string"), str(tmp_path / "archives"))
    records = [r for f in (tmp_path / "archives").glob("part-*") if f.stat().st_size for r in gzip.decompress(f.read_bytes()).split(b"WARC/1.1\r\n")[1:]]
    heads = [decode_record(b"WARC/1.1\r\n" + r)[0] for r in records]
    assert len(heads) == 3 and all({"warc-type", "warc-date", "warc-record-id", "content-length"} <= h.keys() for h in heads)
    assert [h["warc-refers-to"] for h in heads if "warc-profile" in h] == ["<urn:page:2>"]


def _foreign(kind, body, **fields):
    # A made-up record as other writers lay it out.
    head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:7>\r\n{head}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n")


def test_archives_of_other_writers_and_wrong_digests(spark, tmp_path):
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hello</p>"
    digest = base64.b32encode(hashlib.sha1(b"<p>hello</p>").digest()).decode()
    good = [_foreign("warcinfo", b"software: x"), _foreign("response", page, Content_Type="application/http; msgtype=response", WARC_Payload_Digest=f"sha1:{digest}"), _foreign("revisit", b"", WARC_Payload_Digest=f"sha1:{digest}")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(good))
    got = {r.record_type: (r.page_id, r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in read_archives(spark, str(tmp_path / "a.warc.gz")).collect()}
    assert got["response"] == (None, 12, digest, b"<p>hello</p>") and got["revisit"] == (None, None, digest, b"") and "warcinfo" in got
    (tmp_path / "b.warc.gz").write_bytes(_foreign("response", b"changed", WARC_Payload_Digest=f"sha1:{digest}"))
    with pytest.raises(Exception, match="does not match its digest"):
        read_archives(spark, str(tmp_path / "b.warc.gz")).collect()
