from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from guarded_lake.llm import frames
from guarded_lake.llm.jaccard import contest, screen
from guarded_lake.llm.jaccard.divide_skip import InvertedIndex
from guarded_lake.llm.jaccard.join import (
    NEAR_COPY_CLASSES_SQL,
    count_similar_documents,
    near_copy_classes,
    find_similar_pairs,
    cluster_by_similarity,
)
from guarded_lake.llm.jaccard.parcels import MARK, NUMBER, Exchange
from guarded_lake.llm.jaccard.shingles import Similarity, compute_shingle_sets
from tests.llm.support import replace_random_words, generate_text, table
from tests.support import to_multiset, run_sql


def numbered(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


BASE = generate_text(1, 120)
PASSAGE = generate_text(2, 100)
LONG = generate_text(3, 30_000)
ROWS = [
    *[(100 + i, replace_random_words(BASE, i, 1 + i % 5)) for i in range(70)],
    *[(200 + i, numbered("chain", 9 * i, 9 * i + 80)) for i in range(12)],
    *[(300 + i, f"{PASSAGE} {generate_text(300 + i, 5 + 2 * i)}") for i in range(25)],
    *[(400 + i, replace_random_words(BASE, 1, 2)) for i in range(20)],
    *[(500 + i, generate_text(500 + i, 40)) for i in range(10)],
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two Words"),
    (5, " two\x0bwords "),
    (6, "two words more"),
    (7, "\u00c9 a"),
    (8, "\u00e9 a"),
    (9, "two\u00a0words"),
    (10, numbered("edge", 0, 104)),
    (11, numbered("edge", 0, 79)),
    (12, numbered("edge", 26, 104)),
    (13, "again " * 50),
    (14, "again " * 5),
    (15, LONG),
    (-(2**63), replace_random_words(LONG, 1, 500)),
    (2**63 - 1, replace_random_words(LONG, 2, 2000)),
]


def reference_shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similar_pairs(
    shingles: dict[int, frozenset], threshold_pct: int = 75
) -> list[tuple]:
    pairs = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    candidates = (
        (a, b, overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    )
    return [
        (a, b, overlap, union)
        for a, b, overlap, union in candidates
        if 100 * overlap >= threshold_pct * union
    ]


def reference_components(rows: list[tuple]) -> list[tuple]:
    shingles = {doc_id: reference_shingles(text) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b, *_ in reference_similar_pairs(shingles):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    ]


def test_exchange_routes_typed_arrays_across_many_destinations():
    exchange = Exchange(5000, {"seen": [MARK, NUMBER], "other": [NUMBER]})
    marks = np.array([2**32 - 1, 7, 0], MARK)
    numbers = np.array([-(2**63), 1, 2**63 - 1])
    sent = exchange.send("seen", np.array([4999, 3, 4999]), marks, numbers)
    assert sent.select(["address", "marks", "numbers_0"]).to_pydict() == {
        "address": [3, 4999],
        "marks": [[7], [-1, 0]],
        "numbers_0": [[1], [-(2**63), 2**63 - 1]],
    }
    received = [column.tolist() for column in exchange.receive(sent[1:], "seen")]
    assert received == [[2**32 - 1, 0], [-(2**63), 2**63 - 1]]
    assert [column.tolist() for column in exchange.receive(sent, "other")] == [[]]


def test_clusters_match_brute_force_with_small_shards_many_buckets_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(screen, "_MIN_BUCKETS", 2100)
    monkeypatch.setattr(contest, "_MIN_BLOCKS", 2100)
    duplicate_or_null_id_rows = [
        (4, "Two Words"),
        (6, "an earlier text under this id"),
        (None, BASE),
    ]
    clusters_df = cluster_by_similarity(
        table(spark, ROWS + duplicate_or_null_id_rows), shard_shingles=6000
    )
    expected = reference_components(ROWS)
    assert {(10, 100, 10), (11, 75, 10), (12, 74, 12)} <= set(expected)
    assert to_multiset(clusters_df) == to_multiset(expected)


def test_finds_all_similar_pairs_among_distinct_shingle_sets(spark):
    pairs_df, members_df = find_similar_pairs(
        table(spark, ROWS), Similarity(words=3, percent=70), shard_shingles=26_000
    )
    shingles = {doc_id: reference_shingles(text, 3) for doc_id, text in ROWS}
    min_id_by_set = {
        shingles[doc_id]: doc_id
        for doc_id in sorted(shingles, reverse=True)
        if shingles[doc_id]
    }
    representatives = {
        doc_id: min_id_by_set.get(shingle_set, doc_id)
        for doc_id, shingle_set in shingles.items()
    }
    assert to_multiset(members_df, "doc_id", "representative") == to_multiset(
        representatives.items()
    )
    assert to_multiset(pairs_df) == to_multiset(
        reference_similar_pairs(
            {doc_id: shingles[doc_id] for doc_id in representatives.values()}, 70
        )
    )


def test_counts_exact_and_near_duplicates_per_document(spark):
    degrees = Counter(
        node
        for pair in reference_similar_pairs(
            {doc_id: reference_shingles(text) for doc_id, text in ROWS}
        )
        for node in pair[:2]
    )
    actual = to_multiset(
        count_similar_documents(table(spark, ROWS + ROWS[:2])),
        "doc_id",
        "n_shingles",
        "component_id",
        "n_links",
    )
    assert actual == to_multiset(
        (*row, degrees[row[0]]) for row in reference_components(ROWS)
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_similarity(table(spark, [])).collect() == []


def test_corpus_clusters_match_reference_sql(spark, corpus):
    assert to_multiset(near_copy_classes(spark, corpus)) == to_multiset(
        run_sql(corpus, NEAR_COPY_CLASSES_SQL)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAb\u00c9 \n\x1c", max_size=30), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = compute_shingle_sets(pa.array(texts), width)
    reference = [reference_shingles(text, width) for text in texts]
    assert [len(np.intersect1d(a, b)) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(1, 25)), min_size=2, max_size=14),
    st.integers(1, 12),
    st.integers(1, 3),
)
def test_index_search_returns_exactly_the_candidates_meeting_overlap_threshold(
    token_sets, threshold, step
):
    token_sets = [tokens | {0} for tokens in token_sets]
    index = InvertedIndex(
        np.array([token for tokens in token_sets for token in tokens]),
        np.array([len(tokens) for tokens in token_sets]),
    )
    candidates = list(range(1, len(token_sets), step))
    overlaps = [
        (candidate, len(token_sets[0] & token_sets[candidate]))
        for candidate in candidates
    ]
    assert list(index.search(0, candidates, threshold)) == [
        entry for entry in overlaps if entry[1] >= threshold
    ]
