"""Helpers for slicing Arrow batches within a task, so memory usage is bounded by byte size instead of row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from guarded_lake.llm.corpus import null_to_empty

RUN_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices. A slice may exceed `target_size`, but by less than its last row's size."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def iter_text_slices(texts: pa.Array, target_bytes: int = RUN_BYTES) -> Iterator[slice]:
    return iter_slices_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a null-free string array and their offsets, as in `lengths_to_offsets`."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def map_texts(
    text: Column | str,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    target_bytes: int = RUN_BYTES,
) -> Column:
    """Apply an Arrow UDF to a text column in chunks of about `target_bytes`, without splitting individual texts.

    Nulls are treated as empty strings, and invalid UTF-8 is replaced with U+FFFD.
    Each task calls `make_transform` once to build a function that maps an array of texts to an array of results.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or make_transform()
            for row_slice in iter_text_slices(texts, target_bytes):
                yield transform(texts[row_slice])

    return arrow_udf(transform_batches, result_type)(
        make_valid_utf8(null_to_empty(text))
    )


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield a table per group of batches sorted by an integer `key`. Far cheaper than a grouped map for tiny groups."""

    def iter_keyed_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
                yield keys[start], batch[start:end]

    for _, group in groupby(iter_keyed_chunks(), itemgetter(0)):
        yield pa.Table.from_batches([chunk for _, chunk in group])
