"""Batched shuffle for values too numerous to send as one row each, such as one for every word of a corpus.

A task packs its records for one destination into a message, which is a row of typed arrays. Spark's own shuffle
routes, serialises and compresses the messages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from guarded_lake.llm.batches import find_run_starts

# MARK is a 32-bit hash fingerprint. Spark has no unsigned integers, so it is shuffled as the int32 with the same bits.
MARK, NUMBER = np.uint32, np.int64
_SIGNED_DTYPES = {MARK: np.int32, NUMBER: np.int64}
_FIELDS_BY_DTYPE = {MARK: ["marks"], NUMBER: [f"numbers_{i}" for i in range(4)]}
_ARRAY_TYPES = {
    name: pa.list_(pa.from_numpy_dtype(_SIGNED_DTYPES[dtype]))
    for dtype, names in _FIELDS_BY_DTYPE.items()
    for name in names
}
_ARROW_SCHEMA = pa.schema({"address": pa.int64(), "kind": pa.string(), **_ARRAY_TYPES})

MESSAGE_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)


@dataclass(frozen=True)
class Exchange:
    """Shuffles batched records to numbered `destinations`.

    `kinds` maps each message type to its column dtypes: at most one `MARK` and four `NUMBER` columns.
    """

    destinations: int
    kinds: Mapping[str, Sequence[type]]

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the destination and 32-bit fingerprint of each 64-bit hash. Distinct hashes may collide on both."""
        return (hashes.view(np.uint64) >> np.uint64(32)).astype(
            NUMBER
        ) % self.destinations, hashes.astype(MARK)

    def send(
        self, kind: str, destination: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Pack records into one `MESSAGE_SCHEMA` row per destination. Arrays that `kind` doesn't use are null."""
        order = np.argsort(
            destination.astype(np.min_scalar_type(self.destinations)), kind="stable"
        )
        starts = find_run_starts(destination[order])
        offsets = pa.array(np.append(starts, len(order)), pa.int32())
        arrays = {
            name: pa.nulls(len(starts), array_type)
            for name, array_type in _ARRAY_TYPES.items()
        }
        for (name, dtype), column in zip(self._fields(kind), columns, strict=True):
            arrays[name] = pa.ListArray.from_arrays(
                offsets, column[order].astype(_SIGNED_DTYPES[dtype], copy=False)
            )
        return pa.table(
            [destination[order[starts]], [kind] * len(starts), *arrays.values()],
            schema=_ARROW_SCHEMA,
        )

    def deliver(self, messages_df: DataFrame) -> GroupedData:
        """Group messages by their destination `address`."""
        return messages_df.groupBy("address")

    def receive(self, messages: pa.Table, kind: str) -> list[np.ndarray]:
        """Unpack the messages of one type into an array per column."""
        matching = messages.filter(pc.equal(messages["kind"], kind))
        return [
            pc.list_flatten(matching[name]).to_numpy().view(dtype)
            for name, dtype in self._fields(kind)
        ]

    def _fields(self, kind: str) -> list[tuple[str, type]]:
        """Return the array field name and dtype for each column of a message type."""
        unused_fields = {
            dtype: iter(names) for dtype, names in _FIELDS_BY_DTYPE.items()
        }
        return [(next(unused_fields[dtype]), dtype) for dtype in self.kinds[kind]]
