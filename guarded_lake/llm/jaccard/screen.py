"""A cheap single-pass prefilter that rules out any match for most documents.

A document can't match if too many of its shingles are exclusive, that is, found in no other document. To show this,
it is enough to check the shingles in one half of the hash space, and to shuffle only a 32-bit fingerprint of each.
Both optimisations can only undercount exclusive shingles, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from guarded_lake.llm.batches import find_run_starts
from guarded_lake.llm.jaccard.parcels import MARK, NUMBER, MESSAGE_SCHEMA, Exchange
from guarded_lake.llm.jaccard.shingles import Similarity, mix64, iter_shingle_batches
from guarded_lake.session import materialize

_MIN_BUCKETS = 48
_TEXT_BYTES_PER_BUCKET = 16 << 20
_MESSAGE_TYPES = {
    "document": [NUMBER] * 4,
    "seen_once": [MARK, NUMBER],
    "repeated": [MARK],
    "private": [NUMBER, NUMBER],
}
_PROFILE_SCHEMA = "doc_id bigint, size bigint, high bigint, low bigint, private bigint"


def profile_documents(
    docs: DataFrame, text_bytes: int, similarity: Similarity
) -> DataFrame:
    """Return each `doc_id`, its shingle set's `size` and 128-bit `digest`, and whether it may match (`may_link`)."""
    exchange = Exchange(
        max(_MIN_BUCKETS, text_bytes // _TEXT_BYTES_PER_BUCKET), _MESSAGE_TYPES
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in iter_shingle_batches(batches, similarity.words):
            yield from _emit_shingle_messages(exchange, ids, shingle_sets).to_batches()

    by_shingle = exchange.deliver(docs.mapInArrow(emit_messages, MESSAGE_SCHEMA))
    by_document = exchange.deliver(
        by_shingle.applyInArrow(
            lambda messages: _count_exclusive_shingles(exchange, messages),
            MESSAGE_SCHEMA,
        )
    )
    profiles_df = by_document.applyInArrow(
        lambda messages: _aggregate_profiles(exchange, messages), _PROFILE_SCHEMA
    )
    is_candidate_expr = f"size > 0 AND 100 * (size - private) >= {similarity.percent} * size AS may_link"
    return materialize(
        profiles_df.selectExpr(
            "doc_id", "size", "struct(high, low) AS digest", is_candidate_expr
        )
    )


def _emit_shingle_messages(
    exchange: Exchange, ids: np.ndarray, shingle_sets: list[np.ndarray]
) -> pa.Table:
    """Emit a batch's document metadata and shingles. A shingle repeated in the batch is sent once, without an id."""
    sizes = np.fromiter(map(len, shingle_sets), NUMBER)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), NUMBER)
    samples = [
        shingles[: np.searchsorted(shingles, np.uint64(1 << 63))]
        for shingles in shingle_sets
    ]
    shingles = np.concatenate(samples)
    doc_ids = np.repeat(ids, [len(sample) for sample in samples])
    is_unique = _occurs_once(shingles)
    repeated = np.sort(shingles[~is_unique])
    return pa.concat_tables(
        [
            _send_to_documents(
                exchange, "document", ids, sizes, digests[0::2], digests[1::2]
            ),
            exchange.send(
                "seen_once", *exchange.locate(shingles[is_unique]), doc_ids[is_unique]
            ),
            exchange.send(
                "repeated", *exchange.locate(repeated[find_run_starts(repeated)])
            ),
        ]
    )


def _count_exclusive_shingles(exchange: Exchange, messages: pa.Table) -> pa.Table:
    """Emit each document's count of exclusive shingles in this bucket, and forward the document metadata."""
    fingerprints, doc_ids = exchange.receive(messages, "seen_once")
    is_exclusive = _occurs_once(
        np.concatenate([fingerprints, *exchange.receive(messages, "repeated")])
    )[: len(fingerprints)]
    count_messages = _send_to_documents(
        exchange, "private", *np.unique(doc_ids[is_exclusive], return_counts=True)
    )
    return pa.concat_tables(
        [
            count_messages,
            _send_to_documents(
                exchange, "document", *exchange.receive(messages, "document")
            ),
        ]
    )


def _aggregate_profiles(exchange: Exchange, messages: pa.Table) -> pa.Table:
    documents = pa.table(
        exchange.receive(messages, "document"), ["doc_id", "size", "high", "low"]
    ).sort_by("doc_id")
    doc_ids, counts = exchange.receive(messages, "private")
    exclusive_counts = np.bincount(
        np.searchsorted(documents["doc_id"].to_numpy(), doc_ids),
        counts,
        documents.num_rows,
    )
    return documents.append_column("private", pa.array(exclusive_counts.astype(NUMBER)))


def _send_to_documents(
    exchange: Exchange, kind: str, ids: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    buckets, _ = exchange.locate(mix64(ids.view(np.uint64)))
    return exchange.send(kind, buckets, ids, *columns)


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    is_unique = np.zeros(len(values), bool)
    is_unique[order[starts[np.diff(starts, append=len(values)) == 1]]] = True
    return is_unique
