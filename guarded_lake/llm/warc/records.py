"""Parse and serialize WARC records (ISO 28500): a version line, header fields, a length-delimited block, two CRLFs."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

END_OF_RECORD = b"\r\n\r\n"
GZIP_WBITS = zlib.MAX_WBITS | 16

_CHUNK_BYTES = 1 << 20
_VERSION_LINE_BYTES = 32

# HTTP/1.1 framing (RFC 9112). Some servers use bare LF line endings.
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;.*)?\r?\n")


class CorruptArchiveError(Exception):
    """Raised when an archive contains a malformed or truncated record."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            END_OF_RECORD,
        ]
    )


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lower-case name, or None at end of stream."""
    while (version := stream.readline(_VERSION_LINE_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise CorruptArchiveError("a record doesn't start with a version line")
    lines, fields, name = [version], {}, ""
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise CorruptArchiveError("the archive ends within a header")
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no valid Content-Length")
    return b"".join([*lines, line]), fields


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the block after a header in bounded chunks. It is length-delimited, so it may contain record-like data."""
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("the archive ends within a block")
        remaining -= len(chunk)
        yield chunk


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the body of an HTTP block with any chunked transfer encoding removed. Return other blocks unchanged."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return block
    headers, body = _HTTP_HEADER_END_PATTERN.split(block, maxsplit=1)
    return (
        _decode_chunked_body(body)
        if _CHUNKED_ENCODING_PATTERN.search(headers)
        else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    Some crawlers decode the body but keep the header, so a body without complete chunk framing is returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return body
