"""T-occurrence search within one shard, using DivideSkip.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008. A match
must occur in at least T of a document's posting lists. The longest lists are set aside, the others are merged with
a heap, and only candidates that occur often enough there are looked up in the long lists by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from guarded_lake.llm.batches import (
    lengths_to_offsets,
    groups,
    concat_ranges,
    find_run_starts,
)
from guarded_lake.llm.jaccard.shingles import Similarity, mix64

# The paper's coefficient for how many lists to set aside: T / (mu * log2(longest list) + 1).
_MU = 0.0085
_EDGES_PER_BATCH = 10_000
_EDGE_COLUMNS = ("doc_id", "other_id", "overlap", "union_size")


class InvertedIndex:
    """Sorted posting lists for the shingles that occur in more than one document of a shard.

    Shingles with identical postings, such as those of a copied passage, share one list weighted by their count.
    Lists are numbered from the shortest to the longest.
    """

    def __init__(self, shingles: np.ndarray, set_sizes: np.ndarray):
        self._documents = len(set_sizes)
        order = np.argsort(shingles, kind="stable")
        doc_indices = np.repeat(np.arange(self._documents), set_sizes)[order]
        starts = find_run_starts(shingles[order])
        lengths = np.diff(starts, append=len(doc_indices))
        doc_hashes = mix64(mix64(np.arange(1, self._documents + 1, dtype=np.uint64)))
        (shared_lists,) = np.nonzero(lengths > 1)
        signatures = np.add.reduceat(doc_hashes[doc_indices], starts)[shared_lists]
        _, first_indices, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )
        length_order = np.argsort(lengths[shared_lists[first_indices]])
        distinct_lists = shared_lists[first_indices[length_order]]

        posting_docs = doc_indices[
            concat_ranges(starts[distinct_lists], lengths[distinct_lists])
        ]
        list_ids = np.repeat(np.arange(len(distinct_lists)), lengths[distinct_lists])
        self._weights = weights[length_order]
        self._lengths = lengths[distinct_lists]
        self._postings = list_ids * self._documents + posting_docs
        self._members, self._bounds = (
            posting_docs.tolist(),
            lengths_to_offsets(self._lengths).tolist(),
        )
        self._lists_by_document = list_ids[np.argsort(posting_docs, kind="stable")]
        self._document_bounds = lengths_to_offsets(
            np.bincount(posting_docs, minlength=self._documents)
        )
        self.shared_shingles = np.bincount(
            posting_docs, self._weights[list_ids], self._documents
        )
        self.total_overlap = np.bincount(
            posting_docs, (self._weights * self._lengths)[list_ids], self._documents
        )

    def search(
        self, probe: int, candidates: list[int], threshold: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (candidate, overlap) for the sorted `candidates` sharing at least `threshold` shingles with `probe`."""
        list_ids = self._lists_by_document[
            self._document_bounds[probe] : self._document_bounds[probe + 1]
        ]
        max_long_weight = min(
            threshold - 1,
            threshold / (_MU * math.log2(self._lengths[list_ids[-1]]) + 1),
        )
        split_index = len(list_ids) - np.searchsorted(
            np.cumsum(self._weights[list_ids[::-1]]), max_long_weight, "right"
        )
        short_lists = list_ids[:split_index]
        long_lists = list_ids[split_index:]
        long_weights = self._weights[long_lists]
        long_keys = long_lists * self._documents
        short_weights = dict(
            zip(short_lists.tolist(), self._weights[short_lists].tolist())
        )
        for candidate, overlap in self._merge_skip(
            short_weights, candidates, threshold - int(long_weights.sum())
        ):
            lookup_keys = long_keys + candidate
            found = (
                self._postings.take(
                    np.searchsorted(self._postings, lookup_keys), mode="clip"
                )
                == lookup_keys
            )
            overlap += int(long_weights @ found)
            if overlap >= threshold:
                yield candidate, overlap

    def _merge_skip(
        self, weights: dict[int, int], candidates: list[int], threshold: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (candidate, weight) for candidates whose total weight in the `weights` lists reaches `threshold`."""
        posting_docs = self._members
        offsets = self._bounds
        heap: list[tuple[int, int]] = []
        popped, target = list(weights), 0
        while (candidate_index := bisect_left(candidates, target)) < len(candidates):
            target = candidates[candidate_index]
            for list_id in popped:
                end = offsets[list_id + 1]
                if (
                    position := bisect_left(posting_docs, target, offsets[list_id], end)
                ) < end:
                    heappush(heap, (posting_docs[position], list_id))
            if not heap:
                return
            # No document before the pivot can reach the threshold, so the popped lists skip straight to it.
            lowest = pivot = heap[0][0]
            popped, weight = [], 0
            while heap and (weight < threshold or heap[0][0] == pivot):
                pivot, list_id = heappop(heap)
                popped.append(list_id)
                weight += weights[list_id]
            if weight < threshold:
                return
            if lowest == pivot == target:
                yield target, weight
                target += 1
            target = max(target, pivot)


def search_shards(
    sharded_df: DataFrame, similarity: Similarity, every_link: bool
) -> DataFrame:
    """Return cross-component edges from probe documents (`asks`) to indexed documents (`resides`) in the same shard.

    `sharded_df` has `shard`, `doc_id`, `component`, `size`, `shingles`, `asks` and `resides`. Unless `every_link` is
    set, documents that a task has already connected aren't compared, so it returns fewer edges than it has documents.
    """

    def to_record_batch(edges: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(np.array(edges, np.int64).T.copy()), _EDGE_COLUMNS)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for shard in groups(batches, "shard"):
            for edge in (
                _links(shard, similarity, every_link) if shard.num_rows > 1 else ()
            ):
                edges.append(edge)
                if len(edges) == _EDGES_PER_BATCH:
                    yield to_record_batch(edges)
                    edges = []
        if edges:
            yield to_record_batch(edges)

    input_df = sharded_df.select(
        "shard", "doc_id", "component", "size", "shingles", "asks", "resides"
    )
    schema = ", ".join(f"{name} bigint" for name in _EDGE_COLUMNS)
    return (
        input_df.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(search_partition, schema)
    )


def _links(
    shard: pa.Table, similarity: Similarity, every_link: bool
) -> Iterator[tuple]:
    ids, sizes, is_probe, is_indexed = (
        shard[name].to_numpy() for name in ("doc_id", "size", "asks", "resides")
    )
    components = shard["component"].to_numpy().copy()
    shingle_sets = shard["shingles"].combine_chunks()
    index = InvertedIndex(
        shingle_sets.flatten().to_numpy(), shingle_sets.value_lengths().to_numpy()
    )
    has_probed = np.zeros(len(ids), bool)
    # Probe in descending order of relative overlap: the first documents connect the most, which prunes later searches.
    order = np.argsort(-index.total_overlap / sizes)
    for probe in order[is_probe[order]].tolist():
        min_overlap = similarity.required_overlap(sizes[probe], sizes)
        needs_comparison = (
            is_indexed
            & (components != components[probe])
            & ~(has_probed & is_indexed[probe])
        )
        (candidates,) = np.nonzero(
            needs_comparison
            & (
                min_overlap
                <= index.shared_shingles.clip(max=index.shared_shingles[probe])
            )
        )
        has_probed[probe] = True
        if not len(candidates):
            continue
        for candidate, overlap in index.search(
            probe, candidates.tolist(), int(min_overlap[candidates].min())
        ):
            if (
                overlap >= min_overlap[candidate]
                and components[candidate] != components[probe]
            ):
                yield ids[probe], ids[candidate], overlap, sizes[probe] + sizes[
                    candidate
                ] - overlap
                if not every_link:
                    components[components == components[candidate]] = components[probe]
