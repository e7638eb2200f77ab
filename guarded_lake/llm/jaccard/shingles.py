"""Word shingling and the Jaccard similarity threshold for shingle sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from guarded_lake.llm.batches import (
    lengths_to_offsets,
    find_run_starts,
    iter_text_slices,
)

_BATCH_BYTES = 4 << 20
# 2 ** 64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent` / 100."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must lie in 1 to 100"
            )

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that sets of these sizes must share to match."""
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A too-short text yields one, a blank text none."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero padding after each text keeps shingles from crossing into the next, and completes a short text's shingle.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(word_counts + shingle_size - 1)
    padded_words = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded_words[np.arange(len(text_indices)) + text_indices * (shingle_size - 1)] = (
        word_hashes[encoded.indices.to_numpy()]
    )
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes = mix64(hashes ^ padded_words[offset : offset + len(hashes)])

    lengths = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(hashes[start : start + length])
        for start, length in zip(starts.tolist(), lengths.tolist())
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def iter_shingle_batches(
    batches: Iterable[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield the ids and shingle sets of a partition's documents, a few megabytes of text at a time."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], _BATCH_BYTES):
            yield batch["doc_id"][rows].to_numpy(), compute_shingle_sets(
                batch["text"][rows], shingle_size
            )


def shingle_documents(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return `doc_id`, `size` and `shingles` for each document. The input `doc_id` and `text` must not be null."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in iter_shingle_batches(batches, shingle_size):
            sizes = np.fromiter(map(len, shingle_sets), np.int64)
            shingles = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), np.concatenate(shingle_sets).view(np.int64)
            )
            yield pa.record_batch({"doc_id": ids, "size": sizes, "shingles": shingles})

    return docs.mapInArrow(
        shingle_partition, "doc_id bigint, size bigint, shingles array<bigint>"
    )
