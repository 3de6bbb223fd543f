"""Read and write WARC 1.1 archives, deduplicating identical payloads as revisit records.

Each record is a separate gzip member, so a reader can seek to any record's offset. The page id is
stored in the extension field ``Page-ID``.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.tasks import Batches, OutputBatches, map_batches
from podium.operators.joins import SaltedRows, broadcast_if_small
from podium.sources.files import Folder
from podium.sources.scratch import Workspace, workspace

RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, page_id bigint, url string,"
    " fetched_at string, payload_bytes bigint, payload_digest string, refers_to bigint,"
    " payload binary"
)

# Constants defined by the WARC 1.1 specification.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORDS_PER_BATCH = 500


def write_archives(
    pages: DataFrame,
    path: str,
    crawled_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 100,
    records_per_file: int = 5_000,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response, and the others as revisits that refer to it. The record
    date is ``fetched_at``, falling back to ``crawled_at`` if that column is missing or null.

    Payloads are never truncated, and null html becomes an empty payload. A null URL becomes
    ``about:blank``, and whitespace in URLs is percent-encoded. Null ids sort last. Duplicate rows
    produce duplicate records, extra columns are ignored, and empty input produces no records.
    """
    has_fetched_at = "fetched_at" in (name.lower() for name in pages.columns)
    fetch_time = (
        F.coalesce(F.col("fetched_at"), F.lit(crawled_at))
        if has_fetched_at
        else F.lit(crawled_at)
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    capture = F.struct(
        F.isnull("page_id").alias("unnumbered"),
        F.col("page_id").cast("bigint").alias("page_id"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.convert_timezone(None, F.lit("UTC"), fetch_time).cast("string").alias("date"),
        F.sha2(payload, 256).alias("digest"),
    )
    records = pages.select(capture.alias("capture"), payload.alias("payload"))

    def serialize_batches(batches: Batches) -> OutputBatches:
        for batch in batches:
            for start in range(0, len(batch), _RECORDS_PER_BATCH):
                chunk = batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
                yield {
                    "line": [
                        _compress_as_line(_serialize_record(**row)) for row in chunk
                    ]
                }

    with workspace(pages.sparkSession, "warc") as scratch:
        revisits = _find_revisits(
            records.filter(F.length("payload") >= min_revisit_bytes), scratch
        )
        joined = records.join(
            broadcast_if_small(revisits, revisits.count()), "capture", "left"
        )
        lines = map_batches(joined, serialize_batches, "line binary").select(
            F.col("line").cast("string")
        )
        lines.write.option("maxRecordsPerFile", records_per_file).text(
            path, "none", lineSep="\0"
        )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.move(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from a directory of ``.warc.gz`` files, one task per file.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit. For a
    response they are computed from the stored bytes, and a SHA-256 mismatch or truncated record
    fails the read. ``payload`` is null for revisits, and for all records if ``payloads`` is false.
    """

    def parse_batches(batches: Batches) -> OutputBatches:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = _parse_records(
                    file_path, memoryview(content.as_buffer()), payloads
                )
                for chunk in batched(records, _RECORDS_PER_BATCH):
                    yield {
                        name: [record[name] for record in chunk] for name in chunk[0]
                    }

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    records = map_batches(files.select("path", "content"), parse_batches, RECORD_SCHEMA)
    return records.withColumn("fetched_at", F.col("fetched_at").try_cast("timestamp"))


def _find_revisits(records: DataFrame, scratch: Workspace) -> DataFrame:
    captures = scratch.stage(records.select("capture")).select(
        "capture", "capture.digest"
    )
    originals = captures.groupBy("digest").agg(
        F.expr("min(capture) original"), F.expr("count(*) n")
    )
    duplicates = SaltedRows(captures, "digest").join(
        scratch.stage(originals.filter("n > 1"))
    )
    return scratch.stage(
        duplicates.filter("capture != original")
        .select("capture", "original")
        .distinct()
    )


def _serialize_record(capture: dict, payload: bytes, original: dict | None) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d%b%b" % (
        len(payload),
        _BLANK_LINE,
        b"" if original else payload,
    )
    header_names = ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "Page-ID")
    headers = {"WARC-Type": "revisit" if original else "response"}
    headers.update(zip(header_names, _record_identifiers(capture)))
    if original:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        headers.update(
            zip((*header_names, "Refers-To-Page-ID"), _record_identifiers(original))
        )
        headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Payload-Digest"] = f"sha256:{capture['digest']}"
    headers.update({"Content-Type": _HTTP_RESPONSE, "Content-Length": len(block)})
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _record_identifiers(capture: dict) -> tuple[str, str, str, int | None]:
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, "{url} {date} {page_id} {digest}".format(**capture)
    )
    url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), capture["url"])
    return (
        f"<{record_id.urn}>",
        url,
        f"{capture['date'].replace(' ', 'T')}Z",
        capture["page_id"],
    )


def _compress_as_line(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer restores as the line separator.

    This lets Spark's text writer produce the archives, reusing its commit protocol and file system
    support. A gzip member ends with the most significant byte of the uncompressed size. If that
    byte is nonzero, an empty member is appended so that the output still ends in zero.
    """
    member = zlib.compress(record, 3, _GZIP_WBITS)
    return (member + zlib.compress(b"", 3, _GZIP_WBITS) if member[-1] else member)[:-1]


def _iter_gzip_members(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    start = 0
    while start < len(content):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        end = start
        while not decompressor.eof:
            if not (chunk := content[end : end + 2**13]):
                raise ValueError(
                    f"the archive ends inside the record at offset {start}"
                )
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)
        start = end


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def _parse_records(
    file_path: str, content: memoryview, payloads: bool
) -> Iterator[dict]:
    for offset, length, record in _iter_gzip_members(content):
        warc_headers, body = _split_headers_and_body(record)
        if warc_headers.get("warc-type") not in ("response", "revisit"):
            continue
        http_headers, payload = _split_headers_and_body(
            body[: int(warc_headers["content-length"])]
        )
        algorithm, _, digest = warc_headers.get("warc-payload-digest", "").partition(
            ":"
        )
        size = _parse_int(http_headers.get("content-length"))
        is_response = warc_headers["warc-type"] == "response"
        if is_response:
            expected_digest = digest
            digest = hashlib.sha256(payload).hexdigest()
            size = len(payload)
            if (
                algorithm == "sha256"
                and len(expected_digest) == len(digest)
                and expected_digest.lower() != digest
            ):
                raise ValueError(
                    f"the payload at offset {offset} of {file_path} is damaged"
                )
        yield {
            "file": file_path,
            "offset": offset,
            "length": length,
            "record_type": warc_headers["warc-type"],
            "page_id": _parse_int(warc_headers.get("page-id")),
            "url": warc_headers.get("warc-target-uri"),
            "fetched_at": warc_headers.get("warc-date"),
            "payload_bytes": size,
            "payload_digest": digest if is_response or algorithm == "sha256" else None,
            "refers_to": _parse_int(warc_headers.get("refers-to-page-id")),
            "payload": payload if is_response and payloads else None,
        }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
