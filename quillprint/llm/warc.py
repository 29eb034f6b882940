"""Read and write Zstandard-compressed WARC archives on any filesystem that Spark supports."""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.llm.support.copies import id_sort_key
from quillprint.llm.support.frames import salted_join
from quillprint.llm.support.scratch import ScratchSpace
from quillprint.llm.support.texts import ddl_to_arrow_schema, slice_batches
from quillprint.llm.warc_format import (
    BLANK_LINE,
    SKIPPABLE_MAGIC,
    Record,
    WarcError,
    check_digest,
    format_archive,
    format_record,
    read_archive,
    skippable_header,
)
from quillprint.runtime import filesystem

Item = TypeVar("Item")

# Extension header fields for a record's page id and the id of the page that a revisit refers to.
PAGE_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

# Standard WARC profile for a revisit whose payload is identical to that of an earlier response.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, target_uri string, "
    "fields map<string, string>, payload binary, payload_bytes long, payload_digest string, "
    "error string"
)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read archives from a file, directory or glob pattern, returning one row per record.

    Each row has ``archive, offset, record_type, record_id, target_uri``, all header ``fields``
    keyed by lowercase name, and the raw ``payload`` without HTTP headers. ``payload_bytes`` and
    ``payload_digest`` (SHA-256) describe the full payload. For a revisit, the payload is null and
    those two columns are taken from its headers when available.

    The version, required fields, Content-Length, terminator and digests are validated. An invalid
    record fails the job if ``strict``; otherwise it produces a row with only ``archive``,
    ``offset`` and ``error``. An empty file or directory produces no rows. Each task loads one whole
    compressed file at a time, so files must be under 2 GiB.
    """
    schema = ddl_to_arrow_schema(_RECORD_SCHEMA)

    def parse_archive(name: str, data: bytes) -> Iterator[dict]:
        for offset, record_or_error in read_archive(data, max_record_bytes):
            row = _record_to_row(record_or_error)
            if strict and "error" in row:
                raise WarcError(f"{name}, at byte {offset}: {row['error']}")
            yield {"archive": name, "offset": offset, **row}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (pair for batch in batches for pair in zip(*batch.columns, strict=True))
        rows = (
            row
            for name, data in files
            for row in parse_archive(name.as_py(), data.as_py())
        )
        for chunk in _batch_by_size(
            rows, lambda row: 1024 + len(row.get("payload", "")), _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(read_partition, _RECORD_SCHEMA)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one record per ``page_id, url, html`` row to archives in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response and the rest as revisits of it. Rows that tie on that id
    are all responses. Null html becomes an empty payload, a null url becomes ``about:blank``, and
    null ids sort last. Other columns are ignored. Each archive holds about ``archive_bytes`` of
    uncompressed records.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    # Spark's text writer commits files safely on any filesystem, but appends a newline to each.
    # Ending with the header of a one-byte skippable frame makes that newline valid archive data.
    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for records in _batch_by_size(
            (_format_page_record(row, timestamp) for row in rows), len, archive_bytes
        ):
            archive = format_archive(records) + skippable_header(SKIPPABLE_MAGIC, 1)
            yield pa.record_batch({"archive": [archive]})

    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct(id_sort_key("page_id").alias("order"), "page_id", "url")
    hashed = pages.select(page, payload, F.sha2(payload, 256)).toDF(
        "page", "payload", "digest"
    )
    by_digest = hashed.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    canonical_pages = by_digest.agg(
        F.min("page").alias("first"), F.count("*").alias("n_copies")
    )
    with ScratchSpace(spark) as scratch:
        duplicate_groups = scratch.write(canonical_pages.filter(F.col("n_copies") > 1))
        joined = salted_join(
            hashed, duplicate_groups, "digest", "n_copies", F.col("page"), "left"
        )
        archives = joined.mapInArrow(build_archives, "archive binary").select(
            F.col("archive").cast("string")
        )
        archives.write.option("maxRecordsPerFile", 1).text(folder, "none", lineSep="\n")

    for name in filesystem.list_names(spark, folder):
        if name.endswith(".txt"):
            stem = f"{folder}/{name.removesuffix('.txt')}"
            filesystem.rename(spark, f"{stem}.txt", f"{stem}.warc.zst")


def _record_to_row(record_or_error: Record | WarcError) -> dict:
    if isinstance(record_or_error, WarcError):
        return {"error": str(record_or_error)}
    fields, payload = record_or_error
    http_headers = b""
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_headers, payload = (*re.split(rb"\r?\n\r?\n", payload, maxsplit=1), b"")[
            :2
        ]
    row = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "fields": fields,
    }

    declared_digest = fields.get("warc-payload-digest", "")
    if fields["warc-type"] == "revisit":
        size = re.search(rb"(?im)^content-length:[ \t]*(\d{1,18})\s*$", http_headers)
        digest = re.fullmatch(r"sha-?256:([0-9a-f]{64})", declared_digest.lower())
        row["payload_bytes"], row["payload_digest"] = (
            size and int(size[1]),
            digest and digest[1],
        )
        return row

    # Skip validation for truncated, segmented or chunked payloads: their digest covers different
    # bytes than the record stores.
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if not is_partial and not re.search(rb"(?im)^transfer-encoding:", http_headers):
        try:
            check_digest(declared_digest, payload, "payload")
        except WarcError as error:
            return {"error": str(error)}
    digest = hashlib.sha256(payload).hexdigest()
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _format_page_record(row: dict, timestamp: str) -> bytes:
    page, canonical, payload, digest = (
        row[name] for name in ("page", "first", "payload", "digest")
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest, timestamp),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page["page_id"],
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_headers = http_headers % len(payload) + BLANK_LINE
    if canonical is None or canonical["order"] == page["order"]:
        return format_record(fields, http_headers + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(canonical, digest, timestamp),
        "WARC-Refers-To-Target-URI": _target_uri(canonical),
        "WARC-Refers-To-Date": timestamp,
        REFERS_TO_PAGE_FIELD: canonical["page_id"],
    }
    return format_record(fields, http_headers)


def _record_id(page: dict, digest: str, timestamp: str) -> str:
    """Derive a deterministic id from the record so that task retries produce the same one."""
    name = f"{page['page_id']} {page['url']} {digest} {timestamp}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[list]:
    """Group items into batches, flushing each once its total size reaches ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        if (size := size + get_size(item)) >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
