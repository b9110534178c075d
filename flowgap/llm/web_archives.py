"""Convert legacy ARC web archives to WARC, with duplicates stored once, and read WARC files.

An ARC file names its version in its first record; the version decides which fields the header line of every other
record has. The last field is the length of the block that follows. Blocks are taken by that length and never
searched for borders, so a page may contain anything, header lines included. From a header line and
a block follow the fields that WARC asks for: a stable record id, the type, the date in its new form, and the
digests of block and payload. Of the responses with one payload, the first stays a response; the others
become revisits, which name it and leave the payload out.

Archives come as Spark's ``binaryFile`` source reads them, plain or compressed: one value each, so none above 2 GB.
WARC files are written by Spark's text sink, record by record, and committed like any other output.

Rows and edge cases: an archive without records, or a null one, gives no records. An empty payload is a payload
like any other. A record that ends before its declared length keeps what there is and is marked as truncated.
Lines where a header should stand but cannot be read are skipped up to the next header. Archives
stored twice give their records twice; these then are revisits of themselves only if ``order`` tells them apart.
An empty table gives an empty result. Other columns of the input are not used.
"""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.llm.storage import store

# Header lines of ARC records, by version of the file.
ARC_HEADERS = {
    b"1": re.compile(rb"(\S.*) (\S+) (\d{8,17}) (.*) (\d+)"),
    b"2": re.compile(rb"(\S.*) (\S+) (\d{8,17}) (.*) \S+ \S+ \S+ \S+ \S+ (\d+)"),
}
GZIP_START = b"\x1f\x8b"
WARC_VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"
# Bytes of blocks in one output batch.
BATCH_BYTES = 8 << 20
ARC_SCHEMA = ("archive string, place bigint, url string, ip string, captured string, media_type string, "
              "http_head binary, payload binary, truncated boolean")
WARC_SCHEMA = ("archive string, record_id string, record_type string, url string, captured string, payload_bytes bigint, "
               "payload_digest string, refers_to string, refers_to_url string, http_head binary, payload binary")


def _opened(content: bytes) -> BinaryIO:
    return gzip.GzipFile(fileobj=BytesIO(content)) if content.startswith(GZIP_START) else BytesIO(content)


def split_block(block: bytes) -> tuple[bytes | None, bytes]:
    """The head of an HTTP message, its blank line included, and the payload; no head for other blocks."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def arc_records(content: bytes) -> Iterator[tuple]:
    """Records of one ARC file, its version block first, with the columns of ``ARC_SCHEMA`` after ``place``."""
    file, header = _opened(content), None
    try:
        while line := file.readline():
            line = line.rstrip(b"\r\n")
            if header is None:
                # The version block is described by the last field of its header line in every version.
                size = line.rpartition(b" ")[2]
                block = file.read(int(size)) if line.startswith(b"filedesc:") and size.isdigit() else b""
                header = ARC_HEADERS.get(block.split(b" ", 1)[0], ARC_HEADERS[b"1"])
                if block:
                    found = ARC_HEADERS[b"1"].fullmatch(line)
                    url, ip, date = (found or re.match(rb"(\S*) ?(\S*) ?(\d*)", line)).groups()[:3]
                    yield *(x.decode("utf-8", "replace") for x in (url, ip, date)), "text/plain", None, block, False
                    continue
            found = header.fullmatch(line)
            if found:
                *fields, size = found.groups()
                block = file.read(int(size))
                yield *(x.decode("utf-8", "replace") for x in fields), *split_block(block), len(block) < int(size)
    except (EOFError, OSError, zlib.error):  # a damaged compressed file: what came before the damage stands
        return


def warc_records(content: bytes) -> Iterator[tuple]:
    """Records of one WARC file with the columns of ``WARC_SCHEMA`` after ``archive``."""
    file = _opened(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = file.read(int(fields.get("content-length", 0)))
        is_http = fields.get("content-type", "").startswith("application/http")
        head, payload = split_block(block) if is_http else (None, block)
        kind = fields.get("warc-type")
        if kind == "revisit":  # the payload is that of the record it refers to
            size, digest, payload = int(fields.get("x-payload-length", 0)), fields.get("warc-payload-digest", "").removeprefix("sha1:"), None
        else:
            size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
        yield (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-date"), size, digest,
               fields.get("warc-refers-to"), fields.get("warc-refers-to-target-uri"), head, payload)


def _records_of(read: Callable[[bytes], Iterator[tuple]], types: list[pa.Field], numbered: bool):
    schema = pa.schema(types)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for place, record in enumerate(read(content.as_py() or b"")):
                    rows.append((path, place, *record) if numbered else (path, *record))
                    size += sum(len(x) for x in record if isinstance(x, bytes)) + 1000
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return split


def _arrow_fields(schema: str) -> list[pa.Field]:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    return [pa.field(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))]


def read_arc(archives: DataFrame) -> DataFrame:
    """Records of ARC files (path, content), with the columns of ``ARC_SCHEMA``; the version block is a record too."""
    return archives.select("path", "content").mapInArrow(_records_of(arc_records, _arrow_fields(ARC_SCHEMA), True), ARC_SCHEMA)


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC digests are written."""
    text = F.sha1(data)
    # Each of four groups of 40 bits makes eight digits; base 32 counts from A, not from 0.
    digits = F.concat(*(F.lpad(F.conv(F.substring(text, 1 + i * 10, 10), 16, 32), 8, "0") for i in range(4)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def as_warc(records: DataFrame, order: Column | None = None) -> DataFrame:
    """The WARC fields of ARC ``records``: record_id, record_type, date, digests and, for revisits, what they refer to.

    Of responses with equal payloads, those with the least ``order`` stay responses: by default the earliest
    capture, then archive and place. Only digests and ids are grouped; each payload moves at most once.
    """
    order = F.struct("captured", "archive", "place") if order is None else order
    name = F.sha1(F.concat_ws(" ", "archive", "place", "url", "captured"))
    uuid = F.regexp_replace(name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>")
    date = F.regexp_replace(F.rpad("captured", 14, "0"), "^(.{4})(..)(..)(..)(..)(..).*", "$1-$2-$3T$4:$5:$6Z")
    kind = F.when(F.col("url").startswith("filedesc:"), "warcinfo").when(F.col("http_head").isNotNull(), "response").otherwise("resource")
    named = records.select(
        "*", uuid.alias("record_id"), kind.alias("kind"), date.alias("date"), base32_sha1(F.col("payload")).alias("payload_digest"),
        order.alias("order"))
    named = store(named, "archive-records")
    responses = named.filter("kind = 'response'").select("payload_digest", "order", "record_id", "url", "date")
    firsts = responses.groupBy(F.col("payload_digest").alias("of")).agg(
        F.min(F.struct("order", "record_id", "url", "date")).alias("first"), F.count("*").alias("count"))
    firsts = store(firsts.filter("count > 1").select("of", "first"), "archive-repeats")
    again = (F.col("kind") == "response") & (F.col("order") > F.col("first.order"))
    found = named.join(firsts, F.col("payload_digest") == F.col("of"), "left").withColumn("again", F.coalesce(again, F.lit(False)))
    return found.select(
        "record_id", F.when(F.col("again"), "revisit").otherwise(F.col("kind")).alias("record_type"), "url", "ip", "date", "media_type",
        "payload_digest", F.octet_length("payload").alias("payload_bytes"),
        *(F.when(F.col("again"), F.col(f"first.{x}")).alias(f"refers_to_{x}") for x in ("record_id", "url", "date")),
        "http_head", F.when(~F.col("again"), F.col("payload")).alias("payload"), "truncated")


def write_warc(records: DataFrame, path: str) -> None:
    """Write the result of ``as_warc`` as compressed WARC files into the new folder ``path``."""

    def line(name: str, value: Column | str) -> Column:
        """A header line, or nothing where the value is null."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.col(value) if isinstance(value, str) else value, F.lit("\r\n")), F.lit(""))

    nothing = F.lit("").cast("binary")
    block = F.concat(F.coalesce("http_head", nothing), F.coalesce("payload", nothing))
    is_http = F.col("http_head").isNotNull()
    media = F.when(is_http, "application/http; msgtype=response").otherwise(F.col("media_type"))
    revisit = F.when(F.col("record_type") == "revisit", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = F.concat(
        F.lit(f"{WARC_VERSION}\r\n"), line("WARC-Type", "record_type"), line("WARC-Record-ID", "record_id"), line("WARC-Date", "date"),
        line("WARC-Target-URI", F.when(F.col("record_type") != "warcinfo", F.col("url"))), line("WARC-IP-Address", "ip"),
        line("WARC-Profile", revisit), line("WARC-Refers-To", "refers_to_record_id"),
        line("WARC-Refers-To-Target-URI", "refers_to_url"), line("WARC-Refers-To-Date", "refers_to_date"),
        line("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("X-Payload-Length", F.when(revisit.isNotNull(), F.col("payload_bytes").cast("string"))),
        line("WARC-Block-Digest", F.concat(F.lit("sha1:"), base32_sha1(block))), line("Content-Type", media),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # The text sink writes bytes as they are and ends every record with two line ends, as WARC asks.
    whole = F.concat(head.cast("binary"), block).cast("string").alias("value")
    records.select(whole).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in ``path``. Sizes and digests are taken from the payload itself, except for revisits."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_records_of(warc_records, _arrow_fields(WARC_SCHEMA), False), WARC_SCHEMA)
