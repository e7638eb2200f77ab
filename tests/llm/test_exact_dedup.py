from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from guarded_lake.llm.exact_dedup import (
    EXACT_COPIES_SQL,
    build_index,
    drop_exact_duplicates,
    exact_copies,
)
from tests.llm.support import generate_text, table
from tests.support import to_multiset, run_sql

LONG_TEXT = generate_text(1, 60_000)
ROWS = [
    *[(doc_id, generate_text(doc_id, 12)) for doc_id in range(100, 160)],
    *[(doc_id, "a third of all rows") for doc_id in range(200, 240)],
    (1, None),
    (2, ""),
    (3, " "),
    (4, "Text"),
    (5, "text"),
    (6, "caf\u00e9"),
    (7, "cafe\u0301"),
    (8, LONG_TEXT),
    (-9, LONG_TEXT),
    (10, LONG_TEXT + "!"),
    (11, "sent twice"),
    (11, "sent twice"),
    (None, "text"),
    (None, "no id"),
]


def expected(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    result = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return result


@pytest.fixture(scope="module")
def index(spark):
    return build_index(table(spark, ROWS), bucket_bytes=1000)


def test_duplicate_groups_match_reference_implementation(index):
    assert to_multiset(index.copies()) == to_multiset(expected(ROWS))


def test_only_oversized_buckets_are_split_and_slots_cover_key_space(index):
    slots = index.directory.collect()
    global_depth = len(slots).bit_length() - 1
    assert sorted(row.slot for row in slots) == list(range(2**global_depth))
    assert len({row.local_depth for row in slots}) > 1
    for (bucket, local_depth), count in to_multiset(
        (row.bucket, row.local_depth) for row in slots
    ).items():
        assert count == 2 ** (global_depth - local_depth) and bucket % count == 0


def test_large_duplicate_group_is_spread_across_overflow_pages(index):
    page_sizes = to_multiset(index.entries.filter("doc_id >= 200"), "bucket", "page")
    assert len(page_sizes) > 2 and max(page_sizes.values()) < 25


@pytest.mark.parametrize("doc_id", [7, None])
def test_identical_rows_are_spread_across_pages_and_deduplicated(spark, doc_id):
    columns = lit(doc_id).cast("bigint").alias("doc_id"), lit("again").alias("text")
    duplicate_index = build_index(
        spark.range(0, 400, numPartitions=16).select(*columns), bucket_bytes=4000
    )
    assert max(to_multiset(duplicate_index.entries, "page").values()) < 200
    assert to_multiset(duplicate_index.copies()) == to_multiset(
        expected([(doc_id, "again")] * 400)
    )


def test_hash_collisions_are_chained_and_not_merged(spark):
    collision_index = build_index(
        table(spark, ROWS), bucket_bytes=400_000, hasher=lambda text: xxhash64(text) % 2
    )
    assert to_multiset(collision_index.copies()) == to_multiset(expected(ROWS))
    assert collision_index.entries.agg(F.max("link")).first()[0] > 3


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = table(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id", "key") == to_multiset(
        (row[0], "extra") for row in expected(ROWS) if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert build_index(table(spark, [])).copies().collect() == []


def test_corpus_duplicates_match_reference_sql(spark, corpus):
    assert to_multiset(exact_copies(spark, corpus)) == to_multiset(
        run_sql(corpus, EXACT_COPIES_SQL)
    )
