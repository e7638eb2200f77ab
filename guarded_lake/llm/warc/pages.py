"""Store crawled pages as WARC records with deduplicated payloads."""

from __future__ import annotations

import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    expr,
    length,
    lpad,
    make_valid_utf8,
    sha2,
    transform,
    translate,
    unhex,
)

from guarded_lake.llm.batches import iter_text_slices
from guarded_lake.llm.corpus import null_to_empty, read_pages
from guarded_lake.llm.frames import NarrowTable, join_narrow_table
from guarded_lake.llm.warc.normalise import normalise_archives, read_index, read_records
from guarded_lake.llm.warc.records import (
    GZIP_WBITS,
    CorruptArchiveError,
    serialize_record,
)
from guarded_lake.operators.joins import join_dimension
from guarded_lake.session import materialize, new_scratch_folder, union_all
from guarded_lake.sources.file_io import new_file
from guarded_lake.sources.folders import Folder

ARCHIVE_BYTES = 1 << 30

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The standard WARC profile URI for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_pages(
    pages: DataFrame,
    target: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html` to single-stream gzip archives.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest id is written as a
    response and the others as revisits of it. Null html becomes an empty payload, and a null url becomes 'about:blank'.
    A page without an id is always a response, duplicate rows are each written, and other columns are ignored.

    Returns the `path` of each archive. Use these instead of listing the folder: a failed task may leave an orphan file.
    """
    folder = Folder(pages.sparkSession, target).qualified().path
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = null_to_empty("html").cast("binary")
    hashed = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("sha256"),
    )
    duplicates = NarrowTable.store(
        hashed.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    records = join_narrow_table(hashed, duplicates, "sha256", "left").select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        "payload",
        sha1_base32(col("payload")).alias("digest"),
        expr("IF(page_id > first_id, first_id, NULL) AS refers_to"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in iter_text_slices(batch["payload"])
            for row in batch[part].to_pylist()
        )
        for first_row in rows:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
            with new_file(path) as file:
                for row in chain([first_row], rows):
                    file.write(compressor.compress(_build_page_record(date, **row)))
                    if file.tell() >= archive_bytes:
                        break
                file.write(compressor.flush())
            yield pa.record_batch({"path": [path]})

    return materialize(records.mapInArrow(write_partition, "path string"))


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` for `write_pages` records.

    Size and digest are computed from the stored payload. A revisit uses the payload of the response it references.
    """
    fields = col("fields")
    metadata = materialize(
        records.select(
            fields["warc-page-id"].try_cast("bigint").alias("page_id"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response_id"
            ),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1_base32(col("payload")).alias("payload_digest"),
        )
    )
    responses = metadata.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "response_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = metadata.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    resolved = union_all(
        [
            responses,
            join_dimension(revisits, originals.distinct(), "response_id", "left"),
        ]
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def archive_pages(
    pages: DataFrame, target: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write pages to `target` as seekable archives with sidecars, then read them back and return their inventory."""
    spark = pages.sparkSession
    staged_archives = write_pages(
        pages, new_scratch_folder(spark).path, min_revisit_bytes
    )
    if (
        failure := normalise_archives(staged_archives, target)
        .filter("fault IS NOT NULL")
        .first()
    ):
        raise CorruptArchiveError(f"{failure.source}: {failure.fault}")
    return build_page_inventory(read_records(read_index(spark, target)))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inventory of all pages after writing them to gzip, normalising, and reading them back by offset."""
    return archive_pages(read_pages(spark, sf_dir), new_scratch_folder(spark).path)


def sha1_base32(content: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC files. Ten hex digits map to eight Base32 digits."""

    def hex_to_base32(sha1: Column) -> Column:
        digits = concat(
            *[
                lpad(conv(sha1.substr(start, 10), 16, 32), 8, "0")
                for start in range(1, 40, 10)
            ]
        )
        return translate(
            digits,
            (string.digits + string.ascii_uppercase)[:32],
            string.ascii_uppercase + "234567",
        )

    return transform(array(F.sha1(content)), hex_to_base32)[0]


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    is_revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, digest),
        }
    return serialize_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"
