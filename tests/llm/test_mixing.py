from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from guarded_lake.llm.mixing import (
    DEFAULT_MIX_CONFIG,
    MixConfig,
    named_weights,
    permute_index,
    plan_mix,
    source_mix,
)
from tests.llm.support import table
from tests.support import to_multiset, table_rows

SCHEMA = "doc_id bigint, text string, source string"
SMALL_BLOCK_RECIPE = replace(DEFAULT_MIX_CONFIG, block_tokens=7, shard_blocks=50)


def generate_doc_text(doc_id: int | None, num_tokens: int) -> str:
    return " ".join(f"{doc_id}.{i}" for i in range(num_tokens))


ROWS = [
    *[
        (doc_id, generate_doc_text(doc_id, doc_id % 40), "big")
        for doc_id in range(100, 200)
    ],
    *[(doc_id, generate_doc_text(doc_id, 30), "\u00e9") for doc_id in range(200, 212)],
    (1, generate_doc_text(1, 5), "Z"),
    (2, " a\tb\u00a0c\n", ""),
    (3, generate_doc_text(3, 3000), "long"),
    (4, None, "nothing"),
    (5, "", "big"),
    (6, generate_doc_text(6, 900), None),
    (7, generate_doc_text(7, 20), "\u00e9"),
    (7, generate_doc_text(7, 20), "\u00e9"),
    (None, generate_doc_text(None, 10), "big"),
]


def reference_targets(rows: list[tuple]) -> dict[str | None, tuple[int, float]]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        targets = {
            name: (sizes.total() - sum(capped_targets.values()))
            * uncapped_weights[name]
            / sum(uncapped_weights.values())
            for name in uncapped_weights
        }
        if not (
            sources_over_cap := [
                source
                for source in uncapped_weights
                if targets[source] > 3 * sizes[source]
            ]
        ):
            return {
                source: (sizes[source], target)
                for source, target in (targets | capped_targets).items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def assert_matches_targets(report: list, rows: list[tuple]) -> None:
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    assert to_multiset((row.doc_id, row.size) for row in report) == to_multiset(sizes)
    for source, (size, target) in reference_targets(rows).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        passes = target / max(size, 1)
        assert all(
            int(passes) * row.size <= row.taken <= min(int(passes) + 1, 3) * row.size
            for row in source_rows
        )


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(table(spark, ROWS, SCHEMA), SMALL_BLOCK_RECIPE)


@pytest.fixture(scope="module")
def report(mix):
    return mix.report().collect()


def test_each_source_meets_token_target_within_max_passes(report):
    assert_matches_targets(report, ROWS)


def test_mix_is_independent_of_row_order(spark, report):
    assert to_multiset(
        plan_mix(table(spark, ROWS[::-1], SCHEMA), SMALL_BLOCK_RECIPE).report()
    ) == to_multiset(report)


def test_shards_are_full_and_shuffled_with_unique_blocks_per_pass(mix):
    slots = mix.slots.collect()
    assert sorted(50 * row.shard + row.slot for row in slots) == list(range(len(slots)))
    assert len({(row.source_no, row.pass_no, row.block) for row in slots}) == len(slots)
    (largest_source, source_blocks), *_ = Counter(
        row.source_no for row in slots
    ).most_common()
    blocks_per_shard = Counter(
        row.shard
        for row in slots
        if row.source_no == largest_source and row.shard < len(slots) // 50
    )
    assert len(set(blocks_per_shard.values())) > 2
    assert all(
        abs(count - 50 * source_blocks / len(slots)) < 15
        for count in blocks_per_shard.values()
    )


def test_output_texts_match_sampled_token_counts(mix, report):
    texts_df = mix.texts()
    originals = {doc_id: text for doc_id, text, _ in ROWS}
    assert texts_df.columns == mix.docs.columns
    actual_counts = Counter()
    expected_counts = Counter()
    for row in texts_df.collect():
        assert row.text in originals[row.doc_id]
        actual_counts[row.doc_id] += len(row.text.encode().split())
    for row in report:
        expected_counts[row.doc_id] += row.taken
    assert actual_counts == expected_counts


def test_mix_shrinks_when_weighted_sources_are_exhausted(spark):
    config = MixConfig(named_weights({"Z": 1, "\u00e9": 4}), max_passes=2)
    token_counts_df = (
        plan_mix(table(spark, ROWS, SCHEMA), config)
        .report()
        .filter("taken > 0")
        .groupBy("source")
        .sum("taken")
    )
    assert to_multiset(token_counts_df) == to_multiset([("Z", 10), ("\u00e9", 800)])


def test_permute_index_returns_different_permutation_per_key(spark):
    cases_df = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permuted_cols = [
        permute_index(col("index"), col("size"), lit(key)) for key in (1, 2)
    ]
    rows = cases_df.select("size", "index", *permuted_cols).collect()
    assert to_multiset((row[0], row[2]) for row in rows) == to_multiset(
        (row[0], row[1]) for row in rows
    )
    assert sum(row[2] == row[3] for row in rows) < len(rows) / 10


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(table(spark, [], SCHEMA)).report().collect() == []


def test_corpus_mix_matches_targets(spark, corpus):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in table_rows(corpus, "documents")
    ]
    assert_matches_targets(source_mix(spark, corpus).collect(), rows)
