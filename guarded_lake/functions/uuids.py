"""Compact binary encoding for columns of mostly UUIDs. Spark's default shuffle codec can't compress random hex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    replace,
    substring,
    unhex,
    when,
)

UUID_TEXT_BYTES = 36

_PACKED_BYTES = 16
_LOWERCASE_UUID_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)
# The 1-based start position and length, in bytes, of each UUID group.
_UUID_BYTE_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))


def pack_uuid(text: Column) -> Column:
    """Pack a lowercase UUID into 16 bytes. Other strings keep their bytes, plus a padding byte if 16 or longer."""
    size = octet_length(text)
    as_bytes = text.cast("binary")
    return (
        when(size < _PACKED_BYTES, as_bytes)
        .when(text.rlike(_LOWERCASE_UUID_PATTERN), unhex(replace(text, lit("-"))))
        .otherwise(concat(as_bytes, lit(b"\0")))
    )


def unpack_uuid(packed: Column) -> Column:
    """Restore the exact string that was passed to `pack_uuid`."""
    size = octet_length(packed)
    groups = [
        F.hex(substring(packed, start, length)) for start, length in _UUID_BYTE_GROUPS
    ]
    return (
        when(size < _PACKED_BYTES, packed.cast("string"))
        .when(size == _PACKED_BYTES, lower(concat_ws("-", *groups)))
        .otherwise(substring(packed, 1, size - 1).cast("string"))
    )
