"""Test the generic operators against brute-force results and check the query plans they rely on to scale."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from guarded_lake import Records
from guarded_lake.operators import joins, substrings
from guarded_lake.operators.components import connected_components
from guarded_lake.operators.cooccurrence import find_frequent_pairs, count_item_pairs
from guarded_lake.operators.edit_distance import find_fuzzy_pairs
from guarded_lake.operators.joins import (
    as_of_join,
    join_dimension,
    filter_by_batch_keys,
)
from guarded_lake.operators.numbering import with_row_numbers
from guarded_lake.operators.suppression import suppress_with_totals
from guarded_lake.session import create_local_df
from tests.support import to_multiset, plan_text


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_join_splits_skewed_key_between_aggregations_on_join_key(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    fact_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 512) AS payload"
    )
    dimension_df = spark.range(30_000).groupBy(col("id").alias("key")).count()
    per_key_df = (
        join_dimension(fact_df, dimension_df, "key", how)
        .groupBy("key")
        .agg(F.max(F.hash("*")).alias("hash"))
    )
    result_df = per_key_df.agg(F.sum("hash"))
    result_df.collect()
    assert "skew=true" in plan_text(result_df)


def test_dimension_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        join_dimension(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


@pytest.mark.parametrize("limit, broadcast", [(200, False), (2_000, True)])
def test_batch_keys_are_broadcast_only_within_size_limit(
    spark, settings, monkeypatch, limit, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    stored_df = create_local_df(spark, zip(["a", "a", "b", None]), "key string")
    matches_df = filter_by_batch_keys(
        stored_df,
        create_local_df(spark, zip(["a", "a", "long" * 50, None]), "key string"),
        "key",
    )
    assert to_multiset(matches_df) == to_multiset(zip("aa"))
    assert ("BroadcastHashJoin" in plan_text(matches_df)) == broadcast


def test_latest_records_push_group_limit_filters_and_column_pruning_below_shuffle(
    spark, data_dirs
):
    plan = plan_text(
        Records.from_folder(spark, data_dirs["sample"]).current(
            "encounters", "start_at"
        )
    )
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert (
        "PushedFilters: [IsNotNull(id), IsNotNull(patient), IsNotNull(start_at)]"
        in pre_shuffle_plan
    )
    assert (
        "struct<id:string,start_at:string,patient:string,run_date:string>"
        in pre_shuffle_plan
    )


@pytest.mark.parametrize("within", [0, 1, 7])
def test_as_of_join(spark, within):
    rng = Random(within)
    rows = [
        (rng.choice(["a", "a", "b", "c", None]), rng.choice([*range(-30, 30), None]))
        for _ in range(400)
    ]
    events = {
        (rng.choice(["a", "b", None]), rng.randrange(-30, 30)): event_id
        for event_id in range(25)
    }

    def find_latest_event(key, timestamp):
        candidates = (
            []
            if None in (key, timestamp)
            else [(key, timestamp - lag) for lag in range(within + 1)]
        )
        return next((events[event] for event in candidates if event in events), None)

    event_rows = [(*event, event_id) for event, event_id in events.items()]
    events_df = create_local_df(spark, event_rows, "key string, at int, number int")
    joined_df = as_of_join(
        create_local_df(spark, rows, "key string, at int"),
        events_df,
        ["key"],
        "at",
        within,
    )
    assert to_multiset(joined_df, "key", "at", "number") == to_multiset(
        (*row, find_latest_event(*row)) for row in rows
    )


def test_row_numbers_are_contiguous_across_full_bigint_range(spark):
    rng = Random(3)
    boundary_positions = [
        rng.randint(-3, 3) * 2**bits + offset
        for bits in range(61)
        for offset in (-1, 0, 5)
    ]
    positions = {-(2**63), -1, 0, 2**63 - 1, *boundary_positions}
    numbered_df = with_row_numbers(
        create_local_df(spark, zip(positions), "position bigint"),
        col("position"),
        "number",
    )
    assert to_multiset(numbered_df, "number", "position") == to_multiset(
        enumerate(sorted(positions))
    )
    assert "SinglePartition" not in plan_text(numbered_df)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("segments", [3, 5, 8, 12])
def test_fuzzy_pairs_match_brute_force_for_any_segment_count(spark, segments):
    rng = Random(segments)
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product("a\U0001f600", repeat=length)
    ]
    texts += ["abcdefg", "maria de los santos"] * 10
    for _ in range(300):
        text = rng.choice(texts)
        edit_pos = rng.randint(0, len(text))
        texts.append(
            text[:edit_pos]
            + rng.choice(["", "a", "é", " "])
            + text[edit_pos + rng.randint(0, 1) :]
        )
    rows = [(1, text) for text in set(texts)] + [(2, "abcdefg")]
    distances = [
        (*pair, edit_distance(*pair)) for pair in combinations(sorted(set(texts)), 2)
    ]

    pairs_df = find_fuzzy_pairs(
        create_local_df(spark, rows, "block int, text string"), {0: segments}
    )
    ordered_pairs_df = pairs_df.selectExpr(
        "least(text_a, text_b)", "greatest(text_a, text_b)", "distance"
    )
    assert to_multiset(ordered_pairs_df) == to_multiset(
        pair for pair in distances if pair[2] <= 2
    )


def test_fuzzy_pairs_use_sort_merge_join_on_signatures(spark):
    pairs_df = find_fuzzy_pairs(
        create_local_df(
            spark,
            [(1, "abcdef"), (1, "abcdeg"), (1, "uvwxyz")],
            "block int, text string",
        )
    )
    assert to_multiset(pairs_df.collect()) == to_multiset([(1, "abcdef", "abcdeg", 1)])
    assert set(re.findall(r"(\w+Join) \[[^]]*signature", plan_text(pairs_df))) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize("edges_in_memory", [1, 40, 100_000])
def test_connected_components_handle_long_chains_and_high_degree_nodes(
    spark, edges_in_memory
):
    nodes = [f"n{i}" for i in Random(5).sample(range(700), 700)]
    chain = nodes[:300]
    star = nodes[300:697]
    cycle = nodes[697:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[-1], leaf) for leaf in star],
        *combinations(cycle, 2),
        ("alone", "alone"),
    ]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "a string, b string"), edges_in_memory
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert to_multiset(components_df) == to_multiset(expected)


@pytest.mark.parametrize("tile_items", [1, 4, 128])
def test_pair_counts_are_independent_of_tile_size(spark, tile_items):
    rng = Random(7)
    baskets = [
        sorted(rng.sample(range(20), rng.choice([0, 1, 2, 2, 4, 9, 20])))
        for _ in range(100)
    ]
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    counts_df = count_item_pairs(
        create_local_df(spark, zip(baskets), "items array<int>"), "items", tile_items
    )
    assert to_multiset(counts_df) == to_multiset(
        (*pair, count) for pair, count in expected.items()
    )


@pytest.mark.parametrize("min_baskets", [1, 11, 70])
def test_frequent_pairs_count_largest_baskets_without_enumerating_their_pairs(
    spark, min_baskets
):
    rng = Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(20), rng.choice([1, 2, 4, 9, 16])))
        for _ in range(6 * min_baskets)
    ]
    baskets.append(range(30))
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, support, item_counts[a], item_counts[b])
        for (a, b), support in pair_counts.items()
        if support >= min_baskets
    ]

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_local_df(spark, rows, "basket int, item int"), min_baskets, tile_items=4
    )
    assert expected and to_multiset(pairs_df) == to_multiset(expected)


@pytest.mark.parametrize("inline_values", [0, 1_000])
def test_inline_and_join_based_substring_matching_flag_the_same_rows(
    spark, monkeypatch, inline_values
):
    monkeypatch.setattr(substrings, "INLINE_VALUES", inline_values)
    rng = Random(9)

    def generate_text(max_length: int) -> str:
        return "".join(
            rng.choices("aA.]^\\-\n\U0001f600", k=rng.randint(3, max_length))
        )

    values = [generate_text(5) for _ in range(60)] + ["Quintavalle"]
    texts = [generate_text(25) for _ in range(300)] + [""]
    values_df = create_local_df(
        spark, zip([*values, *values, "", None]), "value string"
    )
    texts_df = create_local_df(spark, zip([*texts, None]), "text string")
    flagged_df = substrings.flag_substring_matches(texts_df, "text", values_df, "hit")
    expected = [(text, any(value in text for value in values)) for text in texts]
    assert to_multiset(flagged_df, "text", "hit") == to_multiset(
        [(None, None), *expected]
    )
    assert "uintavalle" not in plan_text(flagged_df)


def test_substring_search_distinguishes_long_values_with_common_prefix(spark):
    prefix = "a long \u00e9\U0001f600 opening\n" * 5
    rows = enumerate([f"x{prefix}one", f"{prefix}tw", f"{prefix}two{prefix}one"])
    texts_df = create_local_df(spark, rows, "n int, text string")
    values_df = create_local_df(
        spark, [(f"{prefix}one",), (f"{prefix}two",)], "value string"
    )
    matches_df = substrings.find_contained_values(
        texts_df, "text", values_df, ["n"]
    ).selectExpr("n", "right(value, 3)")
    assert to_multiset(matches_df) == to_multiset([(0, "one"), (2, "one"), (2, "two")])


def test_exploded_substrings_are_joined_without_the_full_text_column(spark):
    texts_df = create_local_df(
        spark,
        [("".join(Random(1).choices("0123456789", k=20_000)) + "-1-",)],
        "text string",
    )
    values_df = create_local_df(spark, zip(["0123456789", "-1-"]), "value string")
    matches_df = substrings.find_contained_values(
        texts_df, "text", values_df, [F.length("text").alias("length")]
    )
    assert to_multiset(matches_df, "length", "value") == to_multiset([(20_003, "-1-")])
    post_explode_plan = (
        plan_text(matches_df)
        .partition("Optimized Logical Plan")[2]
        .partition("Generate")[0]
    )
    assert "Join" in post_explode_plan and "text#" not in post_explode_plan


@pytest.mark.parametrize(
    "seed, sizes",
    [
        (1, [40] * 12 + [3]),
        (2, [0, 0, 1, 15, 60]),
        (3, [0] * 6 + [2, 30]),
        (4, [0] * 15 + [1]),
    ],
)
def test_suppressed_counts_cannot_be_derived_from_published_counts(spark, seed, sizes):
    rng = Random(seed)
    rows = [
        cell
        for cell in product(["total", "", *"abcde"], "tuvwxyz")
        for _ in range(rng.choice(sizes))
    ]
    true_counts = Counter(
        cell for row, column in rows for cell in product((row, None), (column, None))
    )
    table = suppress_with_totals(
        create_local_df(spark, rows, "kind string, day string"), "kind", "day", 11
    ).collect()
    assert len(table) == len({row for row, _ in true_counts}) * len(
        {column for _, column in true_counts}
    )
    for row, column, suppressed, count in table:
        assert (
            count is None
            if suppressed
            else count == true_counts[row, column] and not 0 < count < 11
        )

    # Each row and column total gives one linear equation. A count is safe if the system does not uniquely determine it.
    suppressed_cells = [
        (row, column)
        for row, column, suppressed, _ in table
        if suppressed and true_counts[row, column]
    ]
    margins = {(axis, cell[axis]) for cell in suppressed_cells for axis in (0, 1)}
    equations = np.array(
        [
            [
                (cell[axis] == label) * (-1 if cell[1 - axis] is None else 1)
                for cell in suppressed_cells
            ]
            for axis, label in margins
        ]
    )
    null_projection_diag = 1 - np.diag(np.linalg.pinv(equations) @ equations)
    assert suppressed_cells and (null_projection_diag > 1e-9).all()
    assert len(suppressed_cells) <= 5 * sum(
        count < 11 for count in true_counts.values()
    )
