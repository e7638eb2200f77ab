from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pytest

from guarded_lake.llm.nearest.index import build_index
from guarded_lake.llm.nearest.scan import SIGNIFICANCE, ShardScan
from guarded_lake.llm.nearest.search import find_nearest_neighbours, nearest_embeddings
from tests.llm.support import table
from tests.support import table_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def reference_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    def dot_product(vec_id: int) -> float:
        return reduce(
            lambda acc, pair: acc + pair[0] * pair[1],
            zip(vectors[query_id], vectors[vec_id]),
            0.0,
        )

    scored = [(vec_id, dot_product(vec_id)) for vec_id in vectors if vec_id != query_id]
    return sorted(scored, key=lambda entry: (-entry[1], entry[0]))[:k]


def group_neighbours_by_query(df) -> dict[int, list[tuple[int, float]]]:
    neighbours_by_query = defaultdict(list)
    for row in sorted(df.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def recall_at_k(neighbours_by_query: dict, vectors: dict, k: int) -> float:
    return np.mean(
        [
            len(set(neighbours) & set(reference_neighbours(vectors, query_id, k))) / k
            for query_id, neighbours in neighbours_by_query.items()
        ]
    )


@pytest.fixture(scope="module")
def clustered() -> dict[int, list[float]]:
    """Return vectors of varying norm clustered around a few centroids. A third are duplicates of one vector."""
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(20, 90))[rng.integers(20, size=1200)]
        + rng.normal(size=(1200, 90)) / 2
    )
    points *= rng.uniform(0.7, 1.4, size=(1200, 1))
    points[::3] = 2 * points[0]
    return dict(enumerate(points.astype(np.float32).tolist()))


@pytest.fixture(scope="module")
def index(spark, clustered):
    return build_index(table(spark, clustered.items(), SCHEMA), sample_rows=800)


def test_small_shards_preserve_recall_and_ties_break_by_id(spark, index, clustered):
    queries_df = table(spark, list(clustered.items())[::10], SCHEMA)
    neighbours_by_query = group_neighbours_by_query(
        find_nearest_neighbours(index, queries_df, k=5, block_values=96 * 30)
    )
    assert (
        len(neighbours_by_query) == 120
        and recall_at_k(neighbours_by_query, clustered, 5) >= 0.9
    )
    assert [vec_id for vec_id, _ in neighbours_by_query[30]] == [0, 3, 6, 9, 12]


def test_prunes_most_candidates_before_scoring(index, monkeypatch):
    num_probes = len(index.quantizer.centroids)
    distinct_df = index.rows.filter("vec_id % 3 > 0")
    queries = index.quantizer.encode(
        distinct_df.select("vec_id", "vector").filter("vec_id < 60"), num_probes
    ).toArrow()
    scored_counts = []
    original_admit = ShardScan._admit
    monkeypatch.setattr(
        ShardScan,
        "_admit",
        lambda scan, *args: (
            scored_counts.append(len(args[0])),
            original_admit(scan, *args),
        ),
    )
    ShardScan(queries, distinct_df.toArrow(), index.quantizer, 3, SIGNIFICANCE).run()
    assert sum(scored_counts) < 0.2 * 40 * 800


def test_min_score_keeps_ties_and_drops_lower_scores(index):
    quantizer = index.quantizer
    shard = index.rows.toArrow()
    query_df = quantizer.encode(
        index.rows.select("vec_id", "vector").filter("vec_id = 1"),
        len(quantizer.centroids),
    )
    top_k = (
        ShardScan(query_df.toArrow(), shard, quantizer, 10, SIGNIFICANCE)
        .run()
        .to_pylist()
    )
    min_score = top_k[2]["score"]
    filtered = (
        ShardScan(query_df.toArrow(), shard, quantizer, 10, SIGNIFICANCE, min_score)
        .run()
        .to_pylist()
    )
    assert filtered == [row for row in top_k if row["score"] >= min_score] != top_k


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_k_exceeds_index_size(
    spark,
):
    valid_vectors = {
        0: [1.0, 2.0],
        1: [-1.0, -2.0],
        2: [3.0],
        3: [1.0, 1.0, 5.0],
        -4: [2.0**100, -(2.0**-100)],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    df = table(
        spark,
        [
            *valid_vectors.items(),
            (0, [1.0, 2.0]),
            (None, [9.0]),
            *enumerate(invalid_vectors, 10),
        ],
        SCHEMA,
    )
    neighbours_by_query = group_neighbours_by_query(
        find_nearest_neighbours(build_index(df), df, k=20)
    )
    assert neighbours_by_query == {
        query_id: reference_neighbours(valid_vectors, query_id, 20)
        for query_id in valid_vectors
    }


def test_empty_input_returns_no_rows(spark):
    df = table(spark, [], SCHEMA)
    assert find_nearest_neighbours(build_index(df), df, k=3).collect() == []


def test_recall_on_corpus(spark, corpus):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table_rows(corpus, "embeddings")
    }
    neighbours_by_query = group_neighbours_by_query(nearest_embeddings(spark, corpus))
    assert neighbours_by_query.keys() == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    assert (
        all(len(neighbours) == 20 for neighbours in neighbours_by_query.values())
        and recall_at_k(neighbours_by_query, vectors, 20) >= 0.9
    )
