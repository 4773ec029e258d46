"""Web archives: exact round trips, at any split of the files. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest

from blotter.llm import queries, warc
from blotter.session import Stages, new_workspace


def _file(payloads, extra=b""):
    members = [warc.record(f"urn:page:{i}", None, None, p, "2024-01-01T00:00:00Z") for i, p in enumerate(payloads)]
    return members, b"".join(members) + extra


def _read(data, split):
    ranges = [(at, min(at + split, len(data))) for at in range(0, len(data), split)]
    return [row for start, end in ranges for row in warc.records(io.BytesIO(data), start, end)]


@pytest.mark.parametrize("split", [1, 2, 37, 500, 10**7])
def test_every_record_belongs_to_one_range(monkeypatch, split):
    monkeypatch.setattr(warc, "CHUNK", 64)
    monkeypatch.setattr(warc, "STEP", 16)
    draw = random.Random(1)
    payloads = [draw.randbytes(draw.randint(0, 300)) for _ in range(12)] + [b"", warc.MAGIC * 20, b"\r\n\r\n", b"WARC/1.1\r\n\r\n"]
    members, data = _file(payloads)
    assert [(r["record_id"], r["payload"], r["complete"]) for r in _read(data, split)] == [(f"urn:page:{i}", p, True) for i, p in enumerate(payloads)]
    assert gzip.decompress(data).count(b"WARC-Type: response") == len(payloads)


def test_an_archive_stored_in_a_record_is_no_record():
    _, inner = _file([random.Random(2).randbytes(40_000)])
    _, data = _file([b"first", inner, b"last"])
    for split in (1000, 10**7):
        assert [r["payload"] for r in _read(data, split)] == [b"first", inner, b"last"]


def test_goes_on_behind_damage():
    members, data = _file([random.Random(k).randbytes(5000) for k in range(4)])
    at = len(members[0]) + 2500
    broken = data[:at] + bytes(200) + data[at + 200 : -30]
    found = _read(broken, 1000)
    assert [(r["record_id"][-1], r["complete"]) for r in found] == [("0", True), ("1", False), ("2", True), ("3", False)]
    assert found[1]["payload"] is None and found[1]["payload_bytes"] == 5000


def test_reads_files_of_other_programs():
    """Several records in one member, digests in base 16, header names in other case."""
    digest = hashlib.sha1(b"ab").hexdigest()
    one = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:a>\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: 2\r\n\r\nab\r\n\r\n".encode()
    two = f"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:a>\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: 0\r\n\r\n\r\n\r\n".encode()
    first, second = _read(gzip.compress(b"") + gzip.compress(one + two), 10**6)
    assert (first["record_type"], first["payload"], first["payload_digest"]) == ("resource", b"ab", digest)
    assert (second["record_id"], second["refers_to"], second["payload_digest"], second["payload_bytes"]) == (None, "urn:a", digest, None)


def _expected(pages):
    last = {}
    for name, payload in pages:
        if len(payload) >= 1000:
            last[payload] = max(last.get(payload, name), name)
    kept = lambda name, payload: last.get(payload, name) == name
    return sorted(
        (name, len(p), hashlib.sha1(p).hexdigest(), "response" if kept(name, p) else "revisit", None if kept(name, p) else last[p]) for name, p in pages
    )


def test_copies_refer_to_the_last_page(spark):
    long = "é" * 500
    pages = [(5, "http://a.example/x y\r\n", long), (9, None, long), (7, "u", long), (1, "u", long[1:]), (2, "u", long[1:]), (3, "u", None), (4, "u", ""), (-6, "u", "x" * 90_000)]
    table = spark.createDataFrame([(*p, "other") for p in pages], "page_id long, url string, html string, key string")
    folder = new_workspace(spark, "test")
    warc.write_pages(table.repartition(3), folder, 1000, Stages(spark, "test"))
    assert sorted(tuple(r) for r in warc.read_pages(spark, folder).collect()) == _expected([(i, (h or "").encode()) for i, _, h in pages])
    whole = spark.read.format("warc").option("splitSize", 100).load(folder)
    assert {r["record_id"]: r["payload"] for r in whole.where("record_type = 'response'").collect()}["urn:page:9"] == long.encode()
    assert whole.where("refers_to is not null and payload is null").count() == 2 and whole.where("target_uri like '%x%20y%'").count() == 1


def test_repeated_rows_pages_without_id_and_empty_tables(spark):
    kind = "page_id long, url string, html string"
    write = lambda rows, folder: warc.write_pages(spark.createDataFrame(rows, kind), folder, 1000, Stages(spark, "test"))
    folder = new_workspace(spark, "test")
    write([(1, "u", "a" * 1000)] * 2 + [(None, "u", "a" * 1000), (None, None, None)], folder)
    assert sorted(((r[0], r[3], r[4]) for r in warc.read_pages(spark, folder).collect()), key=str) == [
        (1, "response", None), (1, "response", None), (None, "response", None), (None, "revisit", 1),
    ]
    folder = new_workspace(spark, "test")
    write([], folder)
    assert warc.read_pages(spark, folder).count() == 0


def test_archives_all_pages(spark, odd_dir):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()]
    assert sorted(tuple(r) for r in queries.archived_pages(spark, odd_dir).collect()) == _expected(pages)
