"""WARC reader and writer tests. All pages and corrupt archives are synthetic."""

import base64
import hashlib
import random
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from quillprint.llm.warc import read_archives, write_archives
from quillprint.llm.warc_format import (
    DICTIONARY_MAGIC,
    Record,
    format_archive,
    format_record,
    read_archive,
    skippable_header,
)
from quillprint.sources.literal import literal_table
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2020-01-01",
}
VALID_RECORD = format_record(HEADER_FIELDS, b"hello")


def parse_blocks_and_errors(data: bytes, max_record_bytes: int = 1 << 20) -> list:
    items = (item for _, item in read_archive(data, max_record_bytes))
    return [item.block if isinstance(item, Record) else str(item) for item in items]


def test_round_trip_stores_duplicate_pages_as_revisit_records(spark, tmp_path):
    rng = random.Random(7)
    bodies = [generate_text(rng, 150) for _ in range(300)] + [
        generate_text(rng, 300_000),
        VALID_RECORD.decode(),
    ]
    bodies += [bodies[0]] * 200 + [
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(bodies)
    rows = [(i, f"https://example.org/{i}", body) for i, body in enumerate(bodies)]
    rows += [
        rows[0],
        (None, None, "é" * 50),
        (-1, "https://example.org/a b\r\nWARC-Type: x", ""),
    ]
    pages_df = with_conflicting_columns(
        literal_table(spark, rows, PAGES_SCHEMA), "payload"
    )
    write_archives(pages_df, str(tmp_path / "out"), archive_bytes=200_000)

    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        first_id = min(
            i
            for i, _, other_html in rows
            if (other_html or "") == (html or "") and i is not None
        )
        refers_to_id = (
            str(first_id) if len(payload) >= 100 and first_id != page_id else None
        )
        type_and_payload = ("revisit", None) if refers_to_id else ("response", payload)
        return (
            str(page_id),
            *type_and_payload,
            refers_to_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )

    records = read_archives(spark, str(tmp_path / "out")).collect()
    assert Counter(
        build_expected_record(page_id, html) for page_id, _, html in rows
    ) == Counter(
        (
            str(r.fields.get("page-id")),
            r.record_type,
            r.payload,
            r.fields.get("refers-to-page-id"),
        )
        + (r.payload_bytes, r.payload_digest)
        for r in records
    )
    response_digests = {
        r.record_id: r.payload_digest for r in records if r.record_type == "response"
    }
    revisits = [r for r in records if r.record_type == "revisit"]
    assert all(
        response_digests[r.fields["warc-refers-to"]] == r.payload_digest
        for r in revisits
    )

    # A standard Zstandard decoder can also read a whole archive, given the dictionary in its first frame.
    archives = [file.read_bytes() for file in (tmp_path / "out").glob("*.warc.zst")]
    data = next(
        archive
        for archive in archives
        if archive[:4] == DICTIONARY_MAGIC.to_bytes(4, "little")
    )
    dictionary_bytes = zstandard.decompress(
        data[8 : 8 + int.from_bytes(data[4:8], "little")]
    )
    decoder = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary_bytes)
    )
    decompressed = decoder.stream_reader(data, read_across_frames=True).read()
    assert (
        len(archives) > 2
        and decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.endswith(b"\r\n\r\n")
    )


def test_handles_empty_input(spark, tmp_path):
    write_archives(literal_table(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).collect() == []


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9"), "WARC header"),
        (VALID_RECORD.replace(b"WARC-Date", b"Other"), "lacks warc-date"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC Type"), "malformed"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: five"), "Content-Length"),
        (VALID_RECORD[:-4], "Content-Length"),
        (VALID_RECORD + VALID_RECORD, "Content-Length"),
        (VALID_RECORD.replace(b"hello", b"jello"), "digest"),
        (bytes(2 << 20), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "record",
)
def test_reports_invalid_record_and_reads_adjacent_records(record, complaint):
    before, error, after = parse_blocks_and_errors(
        format_archive([VALID_RECORD, record, VALID_RECORD])
    )
    assert before == after == b"hello" and complaint in error


def test_reports_corrupt_and_truncated_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    first, error, last = parse_blocks_and_errors(
        frame + frame[:-1] + bytes([frame[-1] ^ 1]) + frame
    )
    assert first == last == b"hello" and "cannot be decoded" in error
    assert parse_blocks_and_errors(frame + frame[:20]) == [
        b"hello",
        "The file ends within a frame.",
    ]
    assert (
        "dictionary"
        in parse_blocks_and_errors(skippable_header(DICTIONARY_MAGIC, 999) + frame)[0]
    )
    assert parse_blocks_and_errors(b"") == []


def test_uncompressed_dictionary_is_loaded_and_required_for_decoding():
    rng = random.Random(8)
    samples = [
        format_record(HEADER_FIELDS, generate_text(rng, 50).encode())
        for _ in range(200)
    ]
    dictionary = zstandard.train_dictionary(2_000, samples)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(VALID_RECORD)
    dictionary_frame = (
        skippable_header(DICTIONARY_MAGIC, len(dictionary)) + dictionary.as_bytes()
    )
    assert parse_blocks_and_errors(dictionary_frame + frame) == [b"hello"]
    assert "cannot be decoded" in parse_blocks_and_errors(frame)[0]


def test_payload_digest_mismatch_raises_if_strict_else_returns_error_row(
    spark, tmp_path
):
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    fields = HEADER_FIELDS | {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": digest,
    }
    records = [
        format_record(fields, b"HTTP/1.0 200 OK\r\n\r\n" + body)
        for body in (b"body", b"bogy")
    ]
    (tmp_path / "a.warc.zst").write_bytes(format_archive(records))
    actual = (
        read_archives(spark, str(tmp_path), strict=False)
        .select("payload", "error")
        .collect()
    )
    assert actual == [(b"body", None), (None, "The payload does not match its digest.")]
    with pytest.raises(PythonException, match="a.warc.zst, at byte"):
        read_archives(spark, str(tmp_path)).collect()
