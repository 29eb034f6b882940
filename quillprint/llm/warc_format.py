"""The Zstandard WARC binary format: a dictionary frame followed by one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, the first of the 16 skippable frame types, and the skippable
# frame that holds a WARC file's dictionary.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

# Required of every record by the WARC specification.
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"

MAX_DICTIONARY_BYTES = 8 << 20

_SKIPPABLE_HEADER_BYTES = 8
_DECOMPRESS_CHUNK_BYTES = 2048
_DICTIONARY_BYTES = 32 << 10
_TRAINING_RECORDS = 256


class WarcError(ValueError):
    """Raised when an archive is malformed."""


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def read_archive(
    data: bytes, max_record_bytes: int
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield each frame's offset with its parsed record, or with an error if it is invalid.

    If a frame cannot be decoded, reading resumes at the next frame's magic number.
    """
    try:
        decompressor, offset = _open(data)
    except (WarcError, zstandard.ZstdError) as error:
        yield 0, WarcError(f"Bad dictionary frame: {error}")
        return
    while 0 <= offset < len(data):
        start = offset
        try:
            if _is_skippable(data, start):
                offset = _skippable_end(data, start)
            else:
                content, offset = _decode_frame(
                    decompressor, data, start, max_record_bytes
                )
                yield start, parse_record(content)
        except WarcError as error:
            yield start, error
            if offset == start:
                offset = data.find(FRAME_MAGIC, start + 1)


def parse_record(content: bytes) -> Record:
    """Parse ``content``, validating that it is exactly one complete record."""
    header, separator, body = content.partition(BLANK_LINE)
    version, _, lines = header.decode(errors="replace").partition("\r\n")
    if version not in VERSIONS or not separator:
        raise WarcError("The frame does not start with a WARC header.")
    fields = parse_fields(lines)
    if missing := [name for name in REQUIRED_FIELDS if not fields.get(name)]:
        raise WarcError(f"The header lacks {', '.join(missing)}.")

    declared_length = fields["content-length"]
    block = body.removesuffix(BLANK_LINE)
    if not re.fullmatch(f"0*{len(block)}", declared_length) or len(block) == len(body):
        raise WarcError(
            f"Content-Length {declared_length} does not lead to the end of the record."
        )
    check_digest(fields.get("warc-block-digest"), block, "block")
    return Record(fields, block)


def parse_fields(lines: str) -> dict[str, str]:
    """Parse header lines, unfolding continuation lines and joining repeated fields' values."""
    fields: dict[str, str] = {}
    for line in filter(None, re.sub(r"\r\n[ \t]+", " ", lines).split("\r\n")):
        if not (match := re.fullmatch(r"(?s)([!-9;-~]+):(.*)", line)):
            raise WarcError(f"A header line is malformed: {line[:60]!r}.")
        name = match[1].lower()
        value = match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def check_digest(
    labelled_digest: str | None, content: bytes, content_name: str
) -> None:
    """Verify a hex or base32 digest, skipping it if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (labelled_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (digest.hex(), base32_digest):
            raise WarcError(f"The {content_name} does not match its digest.")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields whose value is ``None``."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join((VERSIONS[-1], *lines)).encode() + BLANK_LINE + block + BLANK_LINE
    )


def format_archive(records: Sequence[bytes]) -> bytes:
    """Compress records with a dictionary trained on them, or without one if there are too few."""
    samples = [
        record[:8192] for record in records[:: len(records) // _TRAINING_RECORDS + 1]
    ]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
        compressed = zstandard.compress(dictionary.as_bytes())
        dictionary_frame = (
            skippable_header(DICTIONARY_MAGIC, len(compressed)) + compressed
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join((dictionary_frame, *map(compressor.compress, records)))


def skippable_header(magic: int, size: int) -> bytes:
    return struct.pack("<II", magic, size)


def _open(data: bytes) -> tuple[zstandard.ZstdDecompressor, int]:
    """Return a decompressor and the records' start offset.

    The decompressor uses the leading dictionary, raw or compressed, if there is one.
    """
    default_decompressor = zstandard.ZstdDecompressor()
    if int.from_bytes(data[:4], "little") != DICTIONARY_MAGIC:
        return default_decompressor, 0
    end = _skippable_end(data, 0)
    dictionary_bytes = data[_SKIPPABLE_HEADER_BYTES:end]
    if dictionary_bytes.startswith(FRAME_MAGIC):
        dictionary_bytes, _ = _decode_frame(
            default_decompressor, dictionary_bytes, 0, MAX_DICTIONARY_BYTES
        )
    return (
        zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary_bytes)),
        end,
    )


def _is_skippable(data: bytes, offset: int) -> bool:
    return int.from_bytes(data[offset : offset + 4], "little") & ~0xF == SKIPPABLE_MAGIC


def _skippable_end(data: bytes, offset: int) -> int:
    size = int.from_bytes(data[offset + 4 : offset + 8], "little")
    if (end := offset + _SKIPPABLE_HEADER_BYTES + size) > len(data):
        raise WarcError("The file ends within a skippable frame.")
    return end


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, data: bytes, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress one frame and return its content and end offset.

    Input is read in small chunks so that a decompression bomb cannot exhaust memory.
    """
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        if not (chunk := data[offset : offset + _DECOMPRESS_CHUNK_BYTES]):
            raise WarcError("The file ends within a frame.")
        try:
            content += stream.decompress(chunk)
        except zstandard.ZstdError as error:
            raise WarcError(f"The frame cannot be decoded: {error}.") from error
        if len(content) > max_bytes:
            raise WarcError(f"The frame holds more than {max_bytes:,} bytes.")
        offset += len(chunk)
    return bytes(content), offset - len(stream.unused_data)
