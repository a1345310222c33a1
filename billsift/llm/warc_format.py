"""Encode and parse WARC records (ISO 28500).

Each record is written as a separate gzip member whose header stores the member's length in the
"skip length" field that other crawlers also write. This lets a reader skip a record after
decompressing only its header. Archives that lack the field or are uncompressed can also be read.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
_GZIP_MAGIC = b"\x1f\x8b"
_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_START, _MEMBER_END = "<4s6x6sII", "<II"
_START_BYTES, _END_BYTES = map(struct.calcsize, (_MEMBER_START, _MEMBER_END))
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_HEADER_READ_SIZE = 512
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")

Record = tuple[dict[str, str], Callable[[], bytes]]


class CorruptArchive(ValueError):
    """Raised when a file contains malformed or truncated WARC records."""


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a gzipped record, omitting null fields and percent-encoding control characters."""
    lines = (
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    )
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    compressed = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    length = _START_BYTES + len(compressed) + _END_BYTES
    gzip_header = struct.pack(
        _MEMBER_START, _WITH_EXTRA, _SKIP_FIELD, length, len(record)
    )
    return (
        gzip_header
        + compressed
        + struct.pack(_MEMBER_END, zlib.crc32(record), len(record))
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield each record's fields, keyed by lower-case name, and a function that reads its block.

    The function is only valid until the iterator advances. Unread blocks are skipped.
    """
    position = stream.tell()
    while prefix := stream.read(_START_BYTES):
        stream.seek(position)
        magic, extra, length, _ = struct.unpack(
            _MEMBER_START, prefix.ljust(_START_BYTES)
        )
        if (magic, extra) != (_WITH_EXTRA, _SKIP_FIELD) or length <= _START_BYTES:
            is_gzip = prefix.startswith(_GZIP_MAGIC)
            yield from _read_sequential_records(
                gzip.GzipFile(fileobj=stream) if is_gzip else stream
            )
            return
        yield _read_gzip_member(stream, length)
        position += length
        stream.seek(position - 1)
        _read_exactly(stream, 1)


def split_http(fields: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP head (``None`` if not an HTTP message) and raw payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return None, block
    head, _, payload = block.partition(_BLANK_LINE)
    return head.decode("latin-1"), payload


def join_http(head: str | None, payload: bytes | None) -> bytes:
    """Join an HTTP head and payload into a block. Inverse of ``split_http``."""
    return (b"" if head is None else head.encode("latin-1") + _BLANK_LINE) + (
        payload or b""
    )


def _read_gzip_member(stream: BinaryIO, length: int) -> Record:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = b""
    while _BLANK_LINE not in content and length:
        chunk_size = min(_HEADER_READ_SIZE, length)
        content += decompressor.decompress(_read_exactly(stream, chunk_size))
        length -= chunk_size
    header, _, block_prefix = content.partition(_BLANK_LINE)
    fields = _parse_header(header)

    def read_block() -> bytes:
        remainder = decompressor.decompress(_read_exactly(stream, length))
        return _read_exactly(
            io.BytesIO(block_prefix + remainder), int(fields["content-length"])
        )

    return fields, read_block


def _read_sequential_records(stream: BinaryIO) -> Iterator[Record]:
    while header := stream.readline():
        if not header.strip():
            continue
        while (line := stream.readline()).strip():
            header += line
        fields = _parse_header(header)
        length = int(fields["content-length"])
        end = stream.tell() + length
        yield fields, lambda: _read_exactly(stream, length)
        stream.seek(end)
        _read_exactly(stream, 1)


def _parse_header(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    entries = (line.partition(":") for line in unfolded.split("\n")[1:])
    fields = {name.lower(): value.strip(" \t\r") for name, _, value in entries}
    if not (
        header.startswith(b"WARC/") and fields.get("content-length", "").isdecimal()
    ):
        raise CorruptArchive(f"not a WARC header: {header[:60]!r}")
    return fields


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) < length:
        raise CorruptArchive("a record is cut short")
    return data
