"""Executor-side file I/O for the few operations that Spark's readers and writers don't support.

Spark skips empty files and names that start with an underscore, can't hold a file over 2 GB in a single value, and
can't write bytes to a specific file name. These helpers stream files, so they work at any size.
"""

from __future__ import annotations

import codecs
import hashlib
import io
import posixpath
import re
import sys
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import accumulate

from pyarrow import NativeFile, fs
from pyspark import cloudpickle

CHUNK_BYTES = 8 << 20

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_entries(folder: str, recursive: bool) -> list[tuple[str, bool]]:
    """List the entries under a folder as (relative path, is_file) tuples."""
    file_system, path = _resolve(folder)
    entries = file_system.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return [(posixpath.relpath(entry.path, path), entry.is_file) for entry in entries]


def read_if_present(uri: str) -> bytes | None:
    try:
        return b"".join(read_chunks(uri))
    except FileNotFoundError:
        return None


def read_chunks(uri: str, chunk_size: int = CHUNK_BYTES) -> Iterator[bytes]:
    file_system, path = _resolve(uri)
    with file_system.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(chunk_size):
            yield chunk


class ByteStreamStats:
    """Tracks a byte stream's UTF-8 validity, line count (excluding the header) and MD5 checksum."""

    def __init__(self) -> None:
        self._digest = hashlib.md5(usedforsecurity=False)
        self._decoder = codecs.getincrementaldecoder("utf-8")()
        self._line_ends, self._last_byte = 0, b"\n"
        self.readable = True

    def add(self, chunk: bytes) -> None:
        self._digest.update(chunk)
        self.readable = self.readable and _can_decode(self._decoder, chunk)
        self._line_ends += (
            chunk.count(b"\n")
            + chunk.count(b"\r")
            - (self._last_byte + chunk).count(b"\r\n")
        )
        self._last_byte = chunk[-1:] or self._last_byte

    def result(self) -> tuple[bool, int, str]:
        line_count = self._line_ends + (self._last_byte not in b"\r\n")
        return (
            self.readable and not self._decoder.getstate()[0],
            line_count - 1,
            self._digest.hexdigest(),
        )


def measure(chunks: Iterable[bytes]) -> tuple[bool, int, str]:
    stats = ByteStreamStats()
    for chunk in chunks:
        stats.add(chunk)
    return stats.result()


def copy_if_utf8(
    uri: str, chunks: Iterable[bytes]
) -> tuple[bool, int | None, str | None]:
    """Write the chunks and compute their stats in one pass. Leaves no file if they aren't valid UTF-8."""
    stats, chunks = ByteStreamStats(), iter(chunks)
    stats.add(first_chunk := next(chunks, b""))
    with suppress(UnicodeError):
        if stats.readable:
            with new_file(uri) as stream:
                stream.write(first_chunk)
                for chunk in chunks:
                    stats.add(chunk)
                    stream.write(chunk)
                if not stats.result()[0]:
                    raise UnicodeError
            return stats.result()
    return False, None, None


def open_seekable(uri: str) -> io.BufferedReader:
    """Open a file for random access. A folder of segments is read as one file, concatenated in name order."""
    file_system, path = _resolve(uri)
    is_folder = file_system.get_file_info(path).type == fs.FileType.Directory
    return io.BufferedReader(
        (
            _SegmentedFileReader(file_system, path)
            if is_folder
            else file_system.open_input_file(path)
        ),
        1 << 16,
    )


class _SegmentedFileReader(io.RawIOBase):
    """Reads a folder of segments as one file. Unlike a single file, segments can be written by parallel tasks."""

    def __init__(self, file_system: fs.FileSystem, folder: str):
        entries = file_system.get_file_info(fs.FileSelector(folder))
        segments = sorted(
            (entry.path, entry.size)
            for entry in entries
            if not entry.base_name.startswith(".")
        )
        self._file_system = file_system
        self._paths = [path for path, _ in segments]
        self._starts = [0, *accumulate(size for _, size in segments)]
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._starts[-1])[whence]
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._starts[-1]:
            return 0
        segment_index = bisect_right(self._starts, self._position) - 1
        with self._file_system.open_input_file(self._paths[segment_index]) as file:
            content = file.read_at(
                len(buffer), self._position - self._starts[segment_index]
            )
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


@contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """Write to a hidden temporary file, then rename it, so a failed or retried task never leaves a partial file."""
    file_system, path = _resolve(uri)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.pending"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    )
    try:
        with stream:
            yield stream
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def write_chunks(uri: str, chunks: Iterable[bytes]) -> None:
    with new_file(uri) as stream:
        for chunk in chunks:
            stream.write(chunk)


def _can_decode(
    decoder: codecs.IncrementalDecoder, chunk: bytes, final: bool = False
) -> bool:
    try:
        decoder.decode(chunk, final)
    except UnicodeDecodeError:
        return False
    return True


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a file system and path, treating '%' as a literal character."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    file_system, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, base_path.rstrip("/") + path
