"""Convert single-stream gzip archives into seekable archives, and read them by index.

A gzip stream can only be decompressed from the start, so each archive is processed by one task, in constant memory.
The task decompresses the stream once, writes each record as a separate gzip member, and stores each member's offset
in a JSON Lines sidecar. Any number of tasks can then read an archive in parallel, with one seek per record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from guarded_lake.llm.batches import RUN_BYTES
from guarded_lake.llm.warc.records import (
    END_OF_RECORD,
    GZIP_WBITS,
    CorruptArchiveError,
    extract_payload,
    read_block,
    read_header,
)
from guarded_lake.session import create_local_df, materialize
from guarded_lake.sources.file_io import new_file, open_seekable
from guarded_lake.sources.folders import Folder, without_wildcards

SIDECAR_SUFFIX = ".idx.jsonl"

_GZIP_MAGIC = b"\x1f\x8b"
_RANGE_BYTES = 1 << 20
_TASK_BYTES = 32 << 20
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, target_uri string"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "fault": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def normalise_archives(archives: DataFrame, target: str, level: int = 3) -> DataFrame:
    """Rewrite the files whose URIs are in the `path` column into the folder `target`, each with an index sidecar.

    A file may be single-member gzip, multi-member gzip or uncompressed. Returns each `source` with its new `archive`,
    its number of `records` and its error message in `fault`, if any. A corrupt file keeps the records before the
    corruption and doesn't affect other files. Null paths are skipped, paths are deduplicated, and other columns are
    ignored. Task retries are idempotent.
    """
    folder = Folder(archives.sparkSession, target).qualified().path

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(source, folder, level)
                for source in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    paths = materialize(archives.select("path").dropna().distinct())
    return materialize(
        paths.repartition(max(paths.count(), 1)).mapInArrow(
            normalise_partition, from_arrow_schema(_REPORT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's sidecars as `archive`, `offset`, `length`, `record_type`, `record_id` and `target_uri`."""
    folder = Folder(spark, path).qualified()
    if not folder.exists():
        return create_local_df(spark, [], _INDEX_SCHEMA)
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{SIDECAR_SUFFIX}", mode="FAILFAST"
    )
    entries = reader.json(without_wildcards(folder.path))
    return entries.withColumn("archive", concat(lit(f"{folder.path}/"), "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records listed in `index` as `archive`, `offset`, `fields` (keyed by lower-case name) and `payload`."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        for archive, archive_entries in groupby(entries, itemgetter(0)):
            with open_seekable(archive) as file:
                for _, offset, length in archive_entries:
                    file.seek(offset)
                    member = io.BytesIO(zlib.decompress(file.read(length), GZIP_WBITS))
                    _, fields = read_header(member)
                    payload = extract_payload(
                        fields, b"".join(read_block(member, fields))
                    )
                    records.append(
                        {
                            "archive": archive,
                            "offset": offset,
                            "fields": fields,
                            "payload": payload,
                        }
                    )
                    if (batch_bytes := batch_bytes + member.tell()) >= RUN_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    entries = materialize(index.select("archive", "offset", "length"))
    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )
    ranges = entries.repartition(
        num_partitions, "archive", expr(f"offset div {_RANGE_BYTES}")
    )
    return ranges.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    """Rewrite one archive and return its report. The sidecar is committed last, so it never points to a missing file."""
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    report = {
        "source": source,
        "archive": f"{folder}/{name}",
        "records": 0,
        "fault": None,
    }
    with (
        open_seekable(source) as raw_file,
        new_file(report["archive"] + SIDECAR_SUFFIX) as sidecar,
        new_file(report["archive"]) as archive,
    ):
        stream = (
            gzip.GzipFile(fileobj=raw_file, mode="rb")
            if raw_file.peek(2).startswith(_GZIP_MAGIC)
            else raw_file
        )
        try:
            for entry in _write_gzip_members(stream, archive, level):
                sidecar.write(json.dumps({"archive": name, **entry}).encode() + b"\n")
                report["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["fault"] = str(error)
    return report


def _write_gzip_members(
    stream: BinaryIO, archive: pa.NativeFile, level: int
) -> Iterator[dict]:
    """Write each record as a gzip member and yield its index entry. A truncated record is written but not indexed."""
    while record := read_header(stream):
        header, fields = record
        offset = archive.tell()
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        try:
            archive.write(compressor.compress(header))
            for chunk in read_block(stream, fields):
                archive.write(compressor.compress(chunk))
            archive.write(compressor.compress(END_OF_RECORD))
        finally:
            archive.write(compressor.flush())
        yield {
            "offset": offset,
            "length": archive.tell() - offset,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"),
        }
