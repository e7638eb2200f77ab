"""Scan one shard of inverted lists with adaptive dimension sampling (Gao and Long, "ADSampling", SIGMOD 2023).

To exceed a query's k-th best inner product, a candidate's unit vector must lie within some distance of the query's.
After a random rotation, the leading dimension blocks form a random projection, so their partial distance estimates
the full distance. After each block, a hypothesis test prunes candidates whose estimate is significantly too large.
Only candidates that pass every test are scored exactly, using the original vectors.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa

from guarded_lake.llm.nearest.index import BLOCK_WIDTH, Quantizer, as_matrix

# The paper's significance parameter. Larger values prune later and drop fewer true neighbours.
SIGNIFICANCE = 2.1

_TILE_SIZE = 512
# Allows for rounding error in single-precision distances, so that ties are never pruned.
_ROUNDING_TOLERANCE = 1e-4
# While more than this fraction of a tile is active, one matrix product is cheaper than gathering the active pairs.
_DENSITY_THRESHOLD = 1 / 16


class _EncodedVectors:
    """Encoded rows as NumPy arrays. `blocks` is indexed by (block, row, dimension), `originals` by (dimension, row)."""

    def __init__(self, rows: pa.Table, quantizer: Quantizer):
        def column_to_matrix(name: str) -> np.ndarray:
            return (
                rows[name]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(rows.num_rows, -1)
            )

        self.ids = rows["vec_id"].to_numpy()
        self.norms = rows["norm"].to_numpy()
        self.lists = column_to_matrix("lists")
        self.blocks = np.stack(
            [column_to_matrix(name) for name in quantizer.block_names]
        )
        self.squares = np.square(self.blocks).sum(axis=2)
        self.originals = as_matrix(
            rows["vector"].combine_chunks(), quantizer.dimensions
        ).T.copy()


class ShardScan:
    """Top-`k` search over the lists each query probes in one shard, excluding scores below its entry in `min_scores`."""

    def __init__(
        self,
        queries: pa.Table,
        shard: pa.Table,
        quantizer: Quantizer,
        k: int,
        significance: float,
        min_scores: np.ndarray | float = -np.inf,
    ):
        self._bars = np.broadcast_to(min_scores, queries.num_rows)
        self._queries = _EncodedVectors(queries, quantizer)
        self._shard = _EncodedVectors(shard, quantizer)
        self._k = k
        sampled_dims = np.arange(BLOCK_WIDTH, quantizer.dimensions + 1, BLOCK_WIDTH)
        self._allowed_shares = (
            (
                sampled_dims
                / sampled_dims[-1]
                * (1 + significance / np.sqrt(sampled_dims)) ** 2
            )
            .clip(max=1)
            .tolist()
        )
        self._scores = np.full((queries.num_rows, k), -np.inf)
        self._ids = np.zeros((queries.num_rows, k), np.int64)

    def run(self) -> pa.Table:
        """Return `query_id`, `vec_id` and `score`. Each query's nearest 10% of lists go first, to tighten pruning early."""
        list_ids = self._shard.lists[:, 0]
        probes = self._queries.lists
        for probe_group in np.hsplit(probes, [math.ceil(probes.shape[1] / 10)]):
            for list_id in np.unique(list_ids):
                query_idx = np.nonzero(probe_group == list_id)[0]
                vector_idx = np.nonzero(list_ids == list_id)[0]
                for row, column in product(
                    range(0, len(query_idx), _TILE_SIZE),
                    range(0, len(vector_idx), _TILE_SIZE),
                ):
                    self._admit(
                        *self._survivors(
                            query_idx[row : row + _TILE_SIZE],
                            vector_idx[column : column + _TILE_SIZE],
                        )
                    )
        result_mask = (self._scores > -np.inf) & (self._scores >= self._bars[:, None])
        query_ids = self._queries.ids[np.nonzero(result_mask)[0]]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[result_mask],
                "score": self._scores[result_mask],
            }
        )

    def _survivors(
        self, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) index pairs in a tile that pass every pruning test. Distances and radii are squared."""
        queries, shard = self._queries, self._shard
        thresholds = np.maximum(self._scores[query_idx, -1], self._bars[query_idx])
        min_cosine = np.outer(
            thresholds / queries.norms[query_idx], 1 / shard.norms[vector_idx]
        )
        radius = (
            (2 + _ROUNDING_TOLERANCE - 2 * min_cosine.clip(-np.inf, 2))
            .clip(max=1e6)
            .astype(np.float32)
        )
        distance = np.zeros_like(radius)
        active = queries.ids[query_idx, None] != shard.ids[vector_idx]
        block_bounds = enumerate(self._allowed_shares)
        for block, max_fraction in block_bounds:
            distance += (
                queries.squares[block, query_idx, None]
                + shard.squares[block, vector_idx]
            )
            distance -= (
                2 * queries.blocks[block, query_idx] @ shard.blocks[block, vector_idx].T
            )
            active &= distance <= radius * max_fraction
            if np.count_nonzero(active) <= _DENSITY_THRESHOLD * active.size:
                break
        rows, columns = np.nonzero(active)
        query_idx = query_idx[rows]
        vector_idx = vector_idx[columns]
        distance = distance[active]
        radius = radius[active]
        for block, max_fraction in block_bounds:
            distance += np.square(
                queries.blocks[block, query_idx] - shard.blocks[block, vector_idx]
            ).sum(axis=1)
            active = distance <= radius * max_fraction
            query_idx = query_idx[active]
            vector_idx = vector_idx[active]
            distance = distance[active]
            radius = radius[active]
        return query_idx, vector_idx

    def _admit(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> None:
        """Score pairs and update each query's top k. Summing one dimension at a time makes equal vectors tie exactly."""
        if not len(query_idx):
            return
        scores = np.zeros(len(query_idx))
        for query_values, vector_values in zip(
            self._queries.originals, self._shard.originals
        ):
            scores += query_values[query_idx] * vector_values[vector_idx]
        updated_idx = np.unique(query_idx)
        query_idx = np.concatenate([np.repeat(updated_idx, self._k), query_idx])
        scores = np.concatenate([self._scores[updated_idx].ravel(), scores])
        ids = np.concatenate(
            [self._ids[updated_idx].ravel(), self._shard.ids[vector_idx]]
        )
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(self._k)
        ]
        self._scores[updated_idx], self._ids[updated_idx] = scores[top_k], ids[top_k]
