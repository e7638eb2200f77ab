"""Executor-side helpers for a stored CSV file: read the header, track quote state, and read a split.

The quoting rules match those of `functions.csv_text`, which parses the splits.
"""

from __future__ import annotations

import codecs
import io
import re
import sys
from typing import BinaryIO, NamedTuple

from pyspark import cloudpickle

from guarded_lake.sources.file_io import open_seekable

# Each record is parsed as a single value, and Spark can't hold a larger string.
MAX_RECORD_BYTES = 1 << 29

_QUOTED_CONTENT = rb'(?:[^"]++|"")*+'
_QUOTED_FIELD_TAIL = rb'%s"(?=,|\r?\n|\Z)' % _QUOTED_CONTENT
# Matches a complete quoted field, a mid-field quote, or the opening quote of an improperly closed field.
_QUOTE = rb'(?<![^,\n])"%s|(?<=[^,\n])"|"(?=%s")' % (
    _QUOTED_FIELD_TAIL,
    _QUOTED_CONTENT,
)
_OUTSIDE_QUOTES_RE = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTE)
_QUOTED_CONTENT_RE = re.compile(_QUOTED_CONTENT)
_QUOTED_FIELD_TAIL_RE = re.compile(_QUOTED_FIELD_TAIL)
_RECORD_RE = re.compile(rb'(?:[^"\n]++|%s)*+' % _QUOTE)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RangeScan(NamedTuple):
    """Scan result for the lines that start in a byte range, for both initial states: inside and outside quotes.

    Attributes:
        line_start: byte offset of the first line.
        closes_well: whether a previously opened quoted field is closed properly, None if these lines don't close it.
        plain_ends_quoted: 1 if the lines end inside a quoted field when starting outside one.
        quoted_ends_quoted: 1 if the lines end inside a quoted field when starting inside one.
        quoted_record_end: end offset of the open record when starting inside quotes, None if it doesn't end here.
    """

    line_start: int | None
    is_utf8: bool = True
    closes_well: bool | None = None
    plain_ends_quoted: int = 0
    quoted_ends_quoted: int = 1
    quoted_record_end: int | None = None


def size_and_header(uri: str) -> tuple[int, str]:
    """Return the file size and the full header record (empty if there is none). A bare CR stops the search."""
    with open_seekable(uri) as file:
        header = _header(file)
        return file.seek(0, io.SEEK_END), header.decode(errors="replace")


def scan_range(uri: str, offset: int, length: int) -> RangeScan:
    with open_seekable(uri) as file:
        if offset:
            file.seek(offset - 1)
            if not file.readline(length).endswith(b"\n"):
                return RangeScan(None)
        start = file.tell()
        lines = file.read(offset + length - 1 - start) + file.readline(MAX_RECORD_BYTES)
    if not offset:
        lines = lines.removeprefix(codecs.BOM_UTF8)
    plain_ends_quoted = int(_OUTSIDE_QUOTES_RE.match(lines).end() < len(lines))
    scan = RangeScan(start, _is_utf8(lines), plain_ends_quoted=plain_ends_quoted)
    if _QUOTED_CONTENT_RE.match(lines).end() == len(lines):
        return scan
    if not (tail_match := _QUOTED_FIELD_TAIL_RE.match(lines)):
        return scan._replace(closes_well=False, quoted_ends_quoted=plain_ends_quoted)
    record_end = _RECORD_RE.match(lines, tail_match.end()).end()
    return scan._replace(
        closes_well=True,
        quoted_ends_quoted=int(
            _OUTSIDE_QUOTES_RE.match(lines, record_end).end() < len(lines)
        ),
        quoted_record_end=(
            start + record_end + 1 if lines.startswith(b"\n", record_end) else None
        ),
    )


def read_split(uri: str, start: int, end: int) -> bytes:
    """Read a record-aligned byte range as a standalone CSV file, with the header prepended."""
    with open_seekable(uri) as file:
        header = _header(file)
        start = file.seek(max(start, file.tell()))
        return header + b"\n" + file.read(max(end - start, 0))


def _header(file: BinaryIO) -> bytes:
    """Read the first record and leave the file positioned after it."""
    if file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        file.seek(0)
    while (line := _read_next_line(file)) in (b"\n", b"\r\n"):
        pass
    line_end, record = file.tell(), line
    while record.startswith(b'"', end := _RECORD_RE.match(record).end()):
        next_lines = b"".join(file.readlines(len(record)))
        if not next_lines or len(record) > MAX_RECORD_BYTES:
            end = len(line.removesuffix(b"\n"))
            break
        record += next_lines
    file.seek(line_end - len(line) + min(end + 1, len(record)))
    return record[:end].removesuffix(b"\r")


def _read_next_line(file: BinaryIO) -> bytes:
    """Read the next line, stopping early on a bare CR so a file with CR line endings isn't read as one line."""
    chunks = [file.readline(1 << 16)]
    while (
        chunks[-1] and not chunks[-1].endswith(b"\n") and b"\r" not in chunks[-1][:-1]
    ):
        chunks.append(file.readline(1 << 16))
    return b"".join(chunks)


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True
