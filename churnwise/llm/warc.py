"""Write web pages to WARC archives compressed with a shared dictionary, and read them back.

A Zstandard dictionary is built from a sample of records. Every archive opens
with a skippable frame that holds it, and each record follows as a frame of its
own, so a reader needs nothing but the archive and can start at any record.

Archives are written by Spark's own file writer, on any storage and with its
commit protocol. That writer ends each value with a line feed; values end with
the header of a one-byte skippable frame, which the line feed completes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.shipping import map_batches
from churnwise.session import run_dir

#: Records that the dictionary is built from, about, and its size in bytes.
SAMPLED_RECORDS = 1_000
DICTIONARY_BYTES = 1 << 16
#: Payloads below this size are stored again rather than referred to.
SMALLEST_REVISIT = 0
CRAWL_DATE = "2024-01-01T00:00:00Z"

_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_LINE_FEED_FRAME = struct.pack("<II", 0x184D2A50, 1)
_ID = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, "
           "payload binary")


def write_archives(pages: DataFrame, path: str, date: str = CRAWL_DATE) -> None:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads, the one with the
    smallest id is a response, and the others are revisits that refer to it. Each task writes one
    archive; an empty table gives none.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (digested.where(F.length("payload") >= SMALLEST_REVISIT).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where(F.col("n") > 1).drop("n"))
    records = digested.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", "first_id")
    archive = map_batches(records, _archiver(_build_dictionary(digested, date), date), "value binary")
    # Only a task's first record carries the dictionary, so its archive must stay one file
    archive.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 0).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``, one row each.

    ``payload_digest`` (SHA-1 in base32) and ``payload_bytes`` describe the full payload, also of a
    revisit, whose ``payload`` is null and whose ``refers_to`` is the page that holds it. Digests of
    responses are computed from what was read. ``payloads=False`` leaves payloads null.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return map_batches(files, _reader(payloads), _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and report each page's record."""
    path = run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the response's headers and leaves out the payload."""
    revisit = first_id is not None and first_id != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{_ID}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{_base32(bytes.fromhex(digest))}"),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20]", "%20", url)))
    if revisit:
        headers += [("WARC-Refers-To", f"<{_ID}{first_id}>"), ("WARC-Profile", _REVISIT_PROFILE)]
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in headers), "\r\n"]).encode() + block + b"\r\n\r\n"


def _build_dictionary(digested: DataFrame, date: str) -> bytes:
    """A dictionary from about ``SAMPLED_RECORDS`` records, or none where they are too few to train on."""
    every = max(1, digested.count() // SAMPLED_RECORDS)
    sample = digested.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).orderBy("page_id").toArrow().to_pylist()
    records = [_record(r["page_id"], r["url"], r["payload"], r["digest"], None, date) for r in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def _archiver(dictionary: bytes, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        opening = struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        for batch in batches:
            values = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                values.append(opening + compressor.compress(_record(*row, date)) + _LINE_FEED_FRAME)
                opening = b""
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["value"])

    return archive


def _frames(archive: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Magic number and bytes of each frame; of a skippable frame, only its content."""
    at = 0
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at) if at + 8 <= len(archive) else (0, 0)
        if magic in _SKIPPABLE:
            yield magic, archive[at + 8:at + 8 + size]
            at += 8 + size
            continue
        head = archive[at:at + 18]
        end, last = at + zstandard.frame_header_size(head), False
        while not last:
            block = int.from_bytes(archive[end:end + 3], "little")
            last, run = bool(block & 1), (block >> 1) & 3 == 1
            end += 3 + (1 if run else block >> 3)
        end += 4 * zstandard.get_frame_parameters(head).has_checksum
        yield magic, archive[at:end]
        at = end


def _reader(payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [field.split()[0] for field in _RECORD.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]] for f in _RECORD.split(", ")]

    def page(reference: str | None) -> int | None:
        number = reference[len(_ID) + 1:-1] if reference else ""
        return int(number) if number else None

    def parse(record: bytes) -> tuple:
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
        digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload)
        if fields["WARC-Type"] == "revisit":
            payload, size = None, int(re.search(rb"Content-Length: (\d+)", http)[1])
        else:
            digest = _base32(hashlib.sha1(payload).digest())
        return (page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], digest, size,
                page(fields.get("WARC-Refers-To")), payload if payloads else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                decompressor, rows = zstandard.ZstdDecompressor(), []
                for magic, frame in _frames(memoryview(content.as_buffer())):
                    if magic == _DICTIONARY_FRAME:
                        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(frame)))
                    elif magic not in _SKIPPABLE:
                        rows.append(parse(decompressor.decompress(frame)))
                    if len(rows) == 1_000:
                        yield _batch(rows, names, kinds)
                        rows = []
                yield _batch(rows, names, kinds)

    return read


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)
