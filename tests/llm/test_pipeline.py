from __future__ import annotations

import hashlib

import pytest

from corpus_pipeline import STAGES, run
from guarded_lake.session import materialize
from tests.llm.support import replace_random_words, generate_text, table
from tests.support import to_multiset, write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(80)} | {
        80: generate_text(80, 30_000)
    }
    # Synthetic spam.
    spam = {
        doc_id: generate_text(doc_id, 99).upper().replace(" ", "!!! ")
        for doc_id in range(100, 130)
    }
    duplicates = {
        200: clean[1],
        201: replace_random_words(clean[2], 1, 2),
        202: replace_random_words(clean[1], 2, 2),
        203: None,
        204: "",
    }
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in clean)}
        for doc_id in [*clean, *spam]
    ]
    write_parquet(tmp_path / "labels.parquet", labels, LABELS_SCHEMA)
    texts = clean | spam | duplicates
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    docs_df = table(
        spark,
        [*rows, rows[5], (None, generate_text(999, 200), None, "a", None)],
        DOCUMENTS_SCHEMA,
    )

    results = [docs_df]
    for _, stage in STAGES:
        assert results[-1].columns == docs_df.columns
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    quality_filtered, exact_deduped, near_deduped, mixed, tokenized = (
        result.collect() for result in results[1:]
    )

    def get_doc_ids(stage_rows: list) -> object:
        return to_multiset((row.doc_id,) for row in stage_rows)

    def count_words(stage_rows: list) -> int:
        return sum(len((row.text or "").split()) for row in stage_rows)

    assert get_doc_ids(quality_filtered) == to_multiset(
        zip([*clean, *duplicates, 5, None])
    )
    assert get_doc_ids(quality_filtered) - get_doc_ids(exact_deduped) == to_multiset(
        zip([1, 5, 203])
    )
    assert get_doc_ids(exact_deduped) - get_doc_ids(near_deduped) == to_multiset(
        zip([201, 202])
    )
    assert (
        count_words(mixed) == pytest.approx(count_words(near_deduped), abs=2)
        and get_doc_ids(mixed)[(4,)] == 3
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    decoded_hashes = to_multiset((row.doc_id, row.decoded_sha256) for row in tokenized)
    assert decoded_hashes == to_multiset(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    write_parquet(tmp_path / "labels.parquet", [], LABELS_SCHEMA)
    assert run(spark, str(tmp_path)).collect() == []
