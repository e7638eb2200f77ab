"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    octet_length,
    struct,
    xxhash64,
)

from guarded_lake.operators.shaping import unique_column_name

# Broadcast threshold for a batch's keys, measured as estimated hash table size including per-entry overhead.
MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_ENTRY = 64


def join_dimension(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `rows`, which may be skewed, to a dimension with few rows per key.

    Adaptive query execution (AQE) broadcasts a side that turns out to be small, and otherwise splits skewed
    partitions across tasks. Splitting requires that both sides come directly from a shuffle and that nothing
    downstream relies on the join's partitioning, so an adjacent aggregate or window on the same key
    would prevent it. Adding the key's hash to the join keys forces dedicated shuffles for the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(rows.dtypes)
    right_types = dict(dimension.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(f"the join keys {keys} must have the same types on both sides")
    hash_col = unique_column_name(rows, "_key_hash")
    key_hash = xxhash64(*keys).alias(hash_col)
    return (
        rows.select("*", key_hash)
        .join(dimension.select("*", key_hash), [hash_col, *keys], how)
        .drop(hash_col)
    )


def filter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Semi-join a large table to a batch on a string or binary `key`. Pass 'left_anti' for an anti-join.

    AQE only detects a small batch after it has started shuffling the table, so the size of the keys is
    estimated up front. If they fit the threshold, they are broadcast and the table is not shuffled.
    """
    keys = batch_df.select(key)
    estimated_bytes = _estimate_hash_table_bytes(keys, key)
    if estimated_bytes is None:
        return table_df if how == "left_anti" else table_df.limit(0)
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return table_df.join(broadcast(keys.filter(isnotnull(key))), key, how)
    return join_dimension(table_df, keys.distinct(), key, how)


def broadcast_if_small(keys: DataFrame, key: str, joins: int) -> DataFrame:
    """Broadcast string or binary keys to avoid shuffles, if the copies for all concurrent `joins` fit the threshold."""
    return (
        broadcast(keys)
        if (_estimate_hash_table_bytes(keys, key) or 0) <= MAX_BROADCAST_BYTES // joins
        else keys
    )


def _estimate_hash_table_bytes(keys: DataFrame, key: str) -> int | None:
    return keys.agg(F.sum(octet_length(key) + _BYTES_PER_ENTRY)).first()[0]


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    tolerance: int,
) -> DataFrame:
    """Left-join each row to the latest event that occurred 0 to `tolerance` time units before it.

    Both DataFrames must have `join_keys` and an integer `time_col`, and `events` must be unique on those
    columns. Unmatched rows get nulls. Negate the times for a forward as-of join.

    To avoid skewed partitions, the window only processes distinct timestamps, and each key's timeline is split
    into buckets the size of the lookback range. Each event is placed in its own bucket and the next one.
    """
    payload_cols = [
        column for column in events.columns if column not in (*join_keys, time_col)
    ]
    time_bucket = expr(
        f"(`{time_col}` - pmod(`{time_col}`, {tolerance + 1})) div {tolerance + 1}"
    )
    lookup_times = (
        rows.select(*join_keys, time_col).distinct().withColumn("_slice", time_bucket)
    )
    bucketed_events = events.select(
        *join_keys,
        time_col,
        explode(array(time_bucket, time_bucket + 1)).alias("_slice"),
        struct(time_col, *payload_cols).alias("_event"),
    )
    is_lookup = isnull("_event")
    window = Window.partitionBy(*join_keys, "_slice").orderBy(time_col, is_lookup)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matches = (
        lookup_times.unionByName(bucketed_events, allowMissingColumns=True)
        .withColumn("_latest", last("_event", ignorenulls=True).over(running_window))
        .filter(is_lookup & (col(time_col) - col("_latest")[time_col] <= tolerance))
        .select(
            *join_keys,
            time_col,
            *[col("_latest")[column].alias(column) for column in payload_cols],
        )
    )
    return join_dimension(rows, matches, [*join_keys, time_col], "left")
