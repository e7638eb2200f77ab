"""Connected components for graphs that may have very long paths and very high-degree nodes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from guarded_lake.operators.joins import join_dimension
from guarded_lake.session import materialize, materialize_with_total

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return every non-root `node` with its `root`, the smallest node in its component.

    `edges` has two columns of node ids. Large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014) turn each component into a star, in a number of iterations logarithmic in
    its size. Between iterations, each task locally contracts up to `max_edges_in_memory` edges at a time.
    """
    forest = _orient_edges(edges.toDF("node", "root"))
    while True:
        forest, num_edges = materialize_with_total(forest)
        num_partitions = max(1, math.ceil(num_edges / max_edges_in_memory))
        forest = materialize(
            _contract_edges_locally(
                forest.coalesce(num_partitions), max_edges_in_memory
            )
        )
        if num_partitions == 1 or _is_star_forest(forest):
            return forest
        forest = _small_star(materialize(_large_star(forest)))


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = join_dimension(
        edges, _smallest_neighbours(edges).toDF("root", "smallest"), "root", "left"
    )
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    smallest = _smallest_neighbours(edges)
    neighbours = join_dimension(edges, smallest, "node").select("root", "smallest")
    return _orient_edges(smallest.union(neighbours).toDF("node", "root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_edges_locally(edges: DataFrame, max_edges_in_memory: int) -> DataFrame:
    """Replace each bounded chunk of edges with stars that preserve its connectivity."""

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch.column(side) for side in (0, 1) for batch in batches]
        )
        node_ids = endpoints.unique().sort()
        src, dst = np.split(pc.index_in(endpoints, node_ids).to_numpy(), 2)
        parent = np.arange(len(node_ids))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        (leaves,) = np.nonzero(parent != np.arange(len(node_ids)))
        return pa.record_batch(
            {"node": node_ids.take(leaves), "root": node_ids.take(parent[leaves])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, max_edges_in_memory):
                chunk.append(batch.slice(start, max_edges_in_memory))
                num_edges += chunk[-1].num_rows
                if num_edges >= max_edges_in_memory:
                    yield contract_chunk(chunk)
                    chunk, num_edges = [], 0
        if chunk:
            yield contract_chunk(chunk)

    return edges.mapInArrow(contract_partition, edges.schema)
