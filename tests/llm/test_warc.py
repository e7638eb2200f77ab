from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from guarded_lake.llm.warc.normalise import normalise_archives, read_index, read_records
from guarded_lake.llm.warc.pages import archive_pages, archived_pages, write_pages
from guarded_lake.llm.warc.records import GZIP_WBITS, extract_payload
from tests.llm.support import generate_text, table
from tests.support import to_multiset, deliver, table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\u00e9"
ROWS = [
    *[
        (page_id, f"http://a.test/{page_id}", "<p>the same</p>")
        for page_id in range(30, 10, -1)
    ],
    (1, None, None),
    (2, "", ""),
    (3, "http://a.test/\r\nWARC-Type: revisit \u4e16", WARC_LIKE_PAYLOAD),
    (-4, "http://a.test/long", generate_text(1, 300_000)),
    (5, "http://a.test/twice", "twice"),
    (5, "http://a.test/twice", "twice"),
    (6, "http://a.test/thrice", "twice"),
    (None, "http://a.test/", "<p>the same</p>"),
]


def expected(rows: list[tuple], revisit_from_bytes: int = 0) -> list[tuple]:
    result = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, text in rows
            if other_id is not None and (text or "") == (html or "")
        )
        is_revisit = (
            page_id not in (None, original_id) and len(payload) >= revisit_from_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        result.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", original_id) if is_revisit else ("response", None)),
            )
        )
    return result


def build_external_record(record_id: int) -> bytes:
    block = (generate_text(record_id, 300) + WARC_LIKE_PAYLOAD).encode()
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\ncontent-length:{len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def stored(uri: str) -> bytes:
    return Path(uri.removeprefix("file:")).read_bytes()


@pytest.mark.parametrize(
    ("rows", "revisit_from_bytes"), [(ROWS, 0), (ROWS, 6), ([], 0)]
)
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, rows, revisit_from_bytes
):
    inventory_df = archive_pages(
        table(spark, rows, PAGES_SCHEMA), str(tmp_path / "out"), revisit_from_bytes
    )
    assert to_multiset(inventory_df) == to_multiset(expected(rows, revisit_from_bytes))


@pytest.mark.parametrize(
    ("after_status", "payload"),
    [
        (
            b"Transfer-Encoding: chunked\r\n\r\n3\r\n0\r\n\r\nA;x=y\r\n0123456789\r\n0\r\n\r\n",
            b"0\r\n0123456789",
        ),
        (b"transfer-encoding:Chunked\nA: b\n\n2\nab\n0\n\n", b"ab"),
        (
            b"Transfer-Encoding: chunked\r\n\r\nface\r\nwas joined already",
            b"face\r\nwas joined already",
        ),
        (b"X-Was-Transfer-Encoding: chunked\r\n\r\n0\r\n\r\n", b"0\r\n\r\n"),
        (b"A: b\r\n\r\n\r\n\nbody", b"\r\n\nbody"),
        (b"A: the head is cut", b""),
    ],
)
def test_extract_payload_strips_http_headers_and_chunked_encoding(
    after_status, payload
):
    assert (
        extract_payload(
            {"content-type": "application/http"}, b"HTTP/1.1 200 OK\r\n" + after_status
        )
        == payload
    )


def test_pages_are_written_as_size_limited_single_member_gzip_files(spark, tmp_path):
    rows = [
        (page_id, "http://a.test/", generate_text(page_id, 30_000))
        for page_id in range(9)
    ]
    paths = write_pages(
        table(spark, rows, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        archive_bytes=100_000,
    ).collect()
    first_members = [
        zlib.decompressobj(GZIP_WBITS).decompress(stored(path)) for (path,) in paths
    ]
    assert (
        1 < len(paths) < 9
        and b"".join(first_members).count(b"WARC-Type: response") == 9
    )


def test_normalise_writes_one_gzip_member_per_record_and_reports_corruption(
    spark, tmp_path
):
    records = [build_external_record(record_id) for record_id in range(8)]
    single_member_gzip = gzip.compress(b"".join(records))
    # The last two files are corrupted on purpose.
    files = {
        "one/a.warc.gz": single_member_gzip,
        "two/a.warc.gz": b"".join(map(gzip.compress, records)),
        "plain.warc": b"".join(records),
        "empty.warc": b"",
        "torn.warc.gz": single_member_gzip[: len(single_member_gzip) * 7 // 16],
        "other.gz": gzip.compress(b"no archive\n"),
    }
    input_dir = deliver(tmp_path / "in", files)
    paths_df = table(
        spark,
        [(f"file:{input_dir}/{name}",) for name in [*files, "plain.warc"]] + [(None,)],
        "path string",
    )
    reports_df = normalise_archives(paths_df, str(tmp_path / "out"))
    reports = {row.source.partition("/in/")[2]: row for row in reports_df.collect()}
    outcomes = [
        (reports[name].records, reports[name].fault is not None) for name in files
    ]
    assert outcomes == [
        (8, False),
        (8, False),
        (8, False),
        (0, False),
        (3, True),
        (0, True),
    ]

    index_df = read_index(spark, str(tmp_path / "out"))
    entries = index_df.collect()
    assert len(entries) == 27
    for entry in entries:
        member = stored(entry.archive)[entry.offset : entry.offset + entry.length]
        assert gzip.decompress(member) == records[int(entry.record_id.strip("<urn:>"))]
    fetched = read_records(index_df.filter("record_id = '<urn:7>'")).collect()
    assert [bytes(row.payload).decode() for row in fetched] == [
        generate_text(7, 300) + WARC_LIKE_PAYLOAD
    ] * 3


def test_corpus_round_trip(spark, corpus):
    rows = [tuple(row.values()) for row in table_rows(corpus, "pages")]
    assert to_multiset(archived_pages(spark, corpus)) == to_multiset(expected(rows))
