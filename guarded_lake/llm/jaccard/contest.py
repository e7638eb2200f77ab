"""Prune shingle sets to the shingles shared across components, since only those can produce a new edge.

The sets are hash-partitioned into blocks. Each block sends one frequency request per distinct shingle, however many
of its sets contain it, so even a shingle found in a third of the corpus causes no task skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from guarded_lake.llm.batches import lengths_to_offsets, find_run_starts
from guarded_lake.llm.jaccard.parcels import MARK, NUMBER, MESSAGE_SCHEMA, Exchange
from guarded_lake.llm.jaccard.shingles import Similarity

_MIN_BLOCKS = 48
_BLOCK_SHINGLES = 1 << 20
_MESSAGE_TYPES = {
    "question": [MARK, NUMBER, NUMBER, NUMBER],
    "answer": [MARK, NUMBER, NUMBER],
}
_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, component bigint, size bigint, shingles array<bigint>"
)


def prune_to_shared_shingles(
    sets_df: DataFrame, total_shingles: int, similarity: Similarity
) -> DataFrame:
    """Return the sets with enough cross-component shingles to match, keeping only those `shingles`, rarest first."""
    exchange = Exchange(
        max(_MIN_BLOCKS, total_shingles // _BLOCK_SHINGLES), _MESSAGE_TYPES
    )
    block_id = pmod(xxhash64("doc_id"), lit(exchange.destinations)).alias("block")
    blocks = sets_df.select(
        block_id, "doc_id", "component", "size", "shingles"
    ).groupBy("block")
    requests = exchange.deliver(
        blocks.applyInArrow(
            lambda block: _build_frequency_requests(exchange, block), MESSAGE_SCHEMA
        )
    )
    responses = exchange.deliver(
        requests.applyInArrow(
            lambda messages: _build_frequency_responses(exchange, messages),
            MESSAGE_SCHEMA,
        )
    )
    return blocks.cogroup(responses).applyInArrow(
        lambda block, messages: _prune_block(exchange, block, messages, similarity),
        _SHINGLE_SET_SCHEMA,
    )


def _postings(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's flattened shingles and the row index of each."""
    shingle_sets = block["shingles"].combine_chunks()
    return (
        shingle_sets.flatten().to_numpy(),
        pc.list_parent_indices(shingle_sets).to_numpy(),
    )


def _build_frequency_requests(exchange: Exchange, block: pa.Table) -> pa.Table:
    """Emit each shingle's component and count within the block. The count is negated if it spans several components."""
    block = block.sort_by("component")
    shingles, row_indices = _postings(block)
    order = np.argsort(shingles)
    starts = find_run_starts(shingles[order])
    components = block["component"].to_numpy()[row_indices]
    is_single_component = np.minimum.reduceat(
        components[order], starts
    ) == np.maximum.reduceat(components[order], starts)
    counts = np.zeros(len(shingles), np.int64)
    counts[order[starts]] = np.diff(starts, append=len(shingles)) * np.where(
        is_single_component, 1, -1
    )
    (distinct_indices,) = np.nonzero(counts)
    block_ids = np.full(len(distinct_indices), block["block"][0].as_py())
    return exchange.send(
        "question",
        *exchange.locate(shingles[distinct_indices]),
        components[distinct_indices],
        counts[distinct_indices],
        block_ids,
    )


def _build_frequency_responses(exchange: Exchange, messages: pa.Table) -> pa.Table:
    """Send each block the document frequency of every requested fingerprint that is shared across components."""
    fingerprints, components, counts, block_ids = exchange.receive(messages, "question")
    _, first_indices, shingle_ids = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    (shared_indices,) = np.nonzero(
        np.bincount(
            shingle_ids,
            (counts < 0) | (components != components[first_indices][shingle_ids]),
        )[shingle_ids]
    )
    frequencies = np.bincount(shingle_ids, np.abs(counts)).astype(NUMBER)[
        shingle_ids[shared_indices]
    ]
    buckets = np.full(len(shared_indices), messages["address"][0].as_py())
    return exchange.send(
        "answer",
        block_ids[shared_indices],
        fingerprints[shared_indices],
        buckets,
        frequencies,
    )


def _prune_block(
    exchange: Exchange, block: pa.Table, messages: pa.Table, similarity: Similarity
) -> pa.Table:
    shingles, row_indices = _postings(block)
    local_buckets, local_fingerprints = exchange.locate(shingles)
    fingerprints, buckets, frequencies = exchange.receive(messages, "answer")
    response_indices = (
        pc.index_in(
            local_buckets << 32 | local_fingerprints,
            pa.array(buckets << 32 | fingerprints),
        )
        .fill_null(-1)
        .to_numpy()
    )
    shared_counts = np.bincount(
        row_indices[response_indices >= 0], minlength=block.num_rows
    )
    is_candidate = 100 * shared_counts >= similarity.percent * block["size"].to_numpy()
    keep_mask = (response_indices >= 0) & is_candidate[row_indices]
    rarest_first = shingles[keep_mask][
        np.lexsort(
            (
                shingles[keep_mask],
                frequencies[response_indices[keep_mask]],
                row_indices[keep_mask],
            )
        )
    ]
    pruned_sets = pa.ListArray.from_arrays(
        lengths_to_offsets(shared_counts[is_candidate]), rarest_first
    )
    return (
        block.select(["doc_id", "component", "size"])
        .filter(is_candidate)
        .append_column("shingles", pruned_sets)
    )
