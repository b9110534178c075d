"""Conversion of small ARC archives, made up for the tests, to WARC files and back."""

from __future__ import annotations

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest

from flowgap.llm import web_archives

HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
FIELDS = {1: b"", 2: b" 200 - - 0 some.arc"}


def record(version: int, url: str, date: str, block: bytes, missing: int = 0) -> bytes:
    line = f"{url} 192.0.2.7 {date} text/html".encode() + FIELDS[version]
    return line + b" %d\n" % len(block) + block[: len(block) - missing] + b"\n"


def archive(version: int, *records: bytes) -> bytes:
    names = b"URL IP-address Archive-date Content-type Archive-length\n"
    block = b"%d 0 somebody\n" % version + names
    return b"filedesc://some.arc 0.0.0.0 20050101000000 text/plain" + FIELDS[version] + b" %d\n" % len(block) + block + b"\n" + b"".join(records)


# Payloads that look like the borders of records, are not text, or are empty.
TRICKY = b"a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\n\nhttp://x 1.1.1.1 20050101000000 text/html 5\nhello"
BYTES = bytes(range(256))


@pytest.fixture(scope="module")
def archives(spark):
    first = archive(
        1, record(1, "http://a.example/with space", "20050102030405", HEAD + TRICKY), record(1, "http://b.example/", "2005010203", HEAD + BYTES),
        b"no header at all\n", record(1, "dns:a.example", "20050102030405", b"a.example 192.0.2.7"), record(1, "http://c.example/", "20050102030405", HEAD))
    second = archive(
        2, record(2, "http://d.example/", "20040102030405", HEAD + TRICKY), record(2, "http://e.example/", "20060102030405", HEAD),
        record(2, "http://f.example/", "20060102030405", HEAD + b"cut off here", missing=5)[:-1])
    rows = [("1.arc.gz", gzip.compress(first[:300]) + gzip.compress(first[300:])), ("2.arc", second), ("3.arc", b""), ("4.arc", None)]
    return spark.createDataFrame(rows, "path string, content binary")


def test_archives_survive_the_conversion(spark, archives, tmp_path):
    web_archives.write_warc(web_archives.as_warc(web_archives.read_arc(archives)), f"{tmp_path}/warc")
    found = {r.url or r.record_id: r for r in web_archives.read_warc(spark, f"{tmp_path}/warc").collect()}
    assert sorted(r.record_type for r in found.values()) == ["resource", *["response"] * 4, *["revisit"] * 2, "warcinfo", "warcinfo"]
    payloads = {
        "http://a.example/with space": TRICKY, "http://b.example/": BYTES, "http://c.example/": b"", "http://d.example/": TRICKY,
        "http://e.example/": b"", "http://f.example/": b"cut off", "dns:a.example": b"a.example 192.0.2.7",
    }
    for url, payload in payloads.items():
        assert (found[url].payload_bytes, found[url].payload_digest) == (len(payload), b32encode(sha1(payload).digest()).decode()), url
        assert found[url].payload == (None if found[url].record_type == "revisit" else payload)
        assert (bytes(found[url].http_head) if found[url].http_head else None) == (None if url.startswith("dns") else HEAD)
    # The earliest capture of a payload is the response.
    assert {url: r.refers_to_url for url, r in found.items() if r.record_type == "revisit"} == {
        "http://a.example/with space": "http://d.example/", "http://e.example/": "http://c.example/"}
    assert found["http://e.example/"].refers_to == found["http://c.example/"].record_id
    assert found["http://b.example/"].captured == "2005-01-02T03:00:00Z"
    assert len({r.record_id for r in found.values()}) == len(found)


def test_written_files_follow_the_format(archives, tmp_path):
    web_archives.write_warc(web_archives.as_warc(web_archives.read_arc(archives)).repartition(1), f"{tmp_path}/warc")
    (file,) = tmp_path.glob("warc/part-*")
    data, count = gzip.decompress(file.read_bytes()), 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: ")
        fields = dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])
        block, data = rest[: int(fields[b"Content-Length"])], rest[int(fields[b"Content-Length"]) :]
        assert fields[b"WARC-Block-Digest"] == b"sha1:" + b32encode(sha1(block).digest())
        assert data.startswith(b"\r\n\r\n")
        data, count = data[4:], count + 1
    assert count == 9


def test_no_archives(spark, archives, tmp_path):
    web_archives.write_warc(web_archives.as_warc(web_archives.read_arc(archives.limit(0))), f"{tmp_path}/warc")
    assert web_archives.read_warc(spark, f"{tmp_path}/warc").count() == 0


def test_damaged_compression_keeps_what_came_before():
    records = archive(1, record(1, "http://a.example/", "20050102030405", HEAD + b"whole"))
    damaged = gzip.compress(records) + gzip.compress(record(1, "http://b.example/", "20050102030405", HEAD))[:-12]
    assert [x[0] for x in web_archives.arc_records(damaged)][:2] == ["filedesc://some.arc", "http://a.example/"]
