"""Deduplicate deliveries and partition them for storage in a single shuffle.

Each run date is split into partitions of bounded size, so a task neither spills nor writes a file per run date.
Rows are clustered by patient, so that repeated values compress well in shuffle blocks and output files.
A skewed patient is distributed by visit instead, and a skewed visit by record.
UUIDs are packed as bytes for the shuffle and converted back to strings before they are compared or stored.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import accumulate
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from guarded_lake.functions.uuids import UUID_TEXT_BYTES, pack_uuid, unpack_uuid
from guarded_lake.operators.dedupe import dedupe_deliveries
from guarded_lake.operators.protection import make_secret_columns
from guarded_lake.operators.shaping import break_codegen_fusion, unique_column_name
from guarded_lake.operators.validation import is_rejected
from guarded_lake.policy import RUN_DATE, TablePolicy
from guarded_lake.session import create_local_df

MIN_PART_ROWS, MAX_PART_ROWS = 50_000, 400_000

# Patients, visits and keys are counted per hash bucket, so the statistics stay small regardless of table size.
_HASH_BUCKETS = 1024

# Valid row counts per run date and hash bucket, plus the columns that appear to contain UUIDs.
# These only affect partitioning and shuffle encoding, never which rows are kept.
TableStats = Mapping[str, Any]


def collect_table_stats(rows: DataFrame, policy: TablePolicy) -> TableStats:
    """Compute statistics for the delivered rows in a separate scan."""
    return rows.agg(*_stats_aggregations(rows, policy)).first().asDict()


def observe_table_stats(
    rows: DataFrame, policy: TablePolicy
) -> tuple[DataFrame, Callable[[], TableStats]]:
    """Return the observed DataFrame and a function that gets its statistics after an action has run on it."""
    observation = Observation()

    def get_stats() -> TableStats:
        try:
            return observation.get
        except Py4JJavaError:
            # Spark prunes a scan whose filter is always false, which leaves no observed metrics.
            return collect_table_stats(rows, policy)

    return rows.observe(observation, *_stats_aggregations(rows, policy)), get_stats


def dedupe_for_storage(
    rows: DataFrame, policy: TablePolicy, census: TableStats
) -> DataFrame:
    """Deduplicate valid rows with `dedupe_deliveries`, producing partitions that each contain few run dates.

    If a record's duplicates would overflow a partition, or the table is too small to split, rows are deduplicated
    before and after a separate shuffle, and the result is rebalanced by run date.
    """
    run_counts = _get_value_counts(census, "runs")
    total_rows = sum(run_counts.values())
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_partition = min(
        MAX_PART_ROWS, max(MIN_PART_ROWS, math.ceil(total_rows / parallelism))
    )

    def find_skewed_buckets(name: str) -> list[int]:
        return [
            bucket
            for bucket, count in _get_value_counts(census, name).items()
            if count > 2 * total_rows / _HASH_BUCKETS + rows_per_partition
        ]

    if total_rows <= MIN_PART_ROWS or find_skewed_buckets("records"):
        deduped = dedupe_deliveries(rows, policy)
        return deduped if len(run_counts) == 1 else deduped.hint("rebalance", RUN_DATE)

    # Without a secret salt, a row's position in storage would reveal which patient it belongs to.
    (salt,) = make_secret_columns(rows.sparkSession, secrets.token_bytes(16))
    cluster_cols = _clustering_columns(rows, policy)
    visit_cols = _visit_columns(rows, policy)
    key_cols = _dedupe_key_columns(rows, policy)
    cluster_hash, visit_hash, record_hash = (
        xxhash64(salt, *columns) for columns in (cluster_cols, visit_cols, key_cols)
    )
    skew_hash = when(
        _hash_bucket(visit_cols).isin(find_skewed_buckets("visits")), record_hash
    ).otherwise(visit_hash)
    partition_hash = when(
        _hash_bucket(cluster_cols).isin(find_skewed_buckets("groups")), skew_hash
    ).otherwise(cluster_hash)

    partition_col = unique_column_name(rows, "_part")
    partition_counts = {
        run_date: math.ceil(count / rows_per_partition)
        for run_date, count in run_counts.items()
    }
    partition_policy = (
        replace(policy, key=(*policy.key, partition_col)) if policy.key else policy
    )
    uuid_cols = [
        column
        for column in _string_columns(rows, policy)
        if column in (census.get("uuids") or ())
    ]
    deduped = dedupe_deliveries(
        _repartition_by_run_date(
            rows, partition_counts, partition_hash, partition_col, uuid_cols
        ),
        partition_policy,
    )
    plaintext_key_cols = [
        column for column in key_cols if column not in policy.sensitive
    ]
    return (
        deduped.withColumn(partition_col, cluster_hash)
        .sortWithinPartitions(RUN_DATE, partition_col, *plaintext_key_cols)
        .drop(partition_col)
    )


def _repartition_by_run_date(
    rows: DataFrame,
    partition_counts: Mapping[str, int],
    partition_hash: Column,
    name: str,
    uuid_cols: Sequence[str],
) -> DataFrame:
    """Hash-partition each run date according to `partition_counts`, adding the partition ID as column `name`."""
    partition_ranges = zip(
        partition_counts,
        accumulate(partition_counts.values(), initial=0),
        partition_counts.values(),
    )
    ranges_df = create_local_df(
        rows.sparkSession, partition_ranges, "_run string, _first int, _parts int"
    )
    first_id = break_codegen_fusion(ranges_df["_first"])
    num_partitions = sum(partition_counts.values())
    partition_id = coalesce(
        first_id + pmod(partition_hash, ranges_df["_parts"]),
        pmod(xxhash64(RUN_DATE), lit(num_partitions)),
    )
    joined = rows.join(
        broadcast(ranges_df), col(RUN_DATE).cast("string") == ranges_df["_run"], "left"
    )
    with_partition_id = joined.select(rows["*"], partition_id.cast("int").alias(name))
    packed = with_partition_id.withColumns(
        {column: pack_uuid(col(f"`{column}`")) for column in uuid_cols}
    )
    repartitioned = packed.repartitionById(num_partitions, name)
    return repartitioned.withColumns(
        {column: unpack_uuid(col(f"`{column}`")) for column in uuid_cols}
    )


def _stats_aggregations(rows: DataFrame, policy: TablePolicy) -> list[Column]:
    grouping_exprs = {
        "runs": col(RUN_DATE).cast("string"),
        "groups": _hash_bucket(_clustering_columns(rows, policy)),
        "visits": _hash_bucket(_visit_columns(rows, policy)),
        "records": _hash_bucket(_dedupe_key_columns(rows, policy)),
    }
    is_valid = ~is_rejected(rows, policy)
    max_items = lit(_HASH_BUCKETS + 1)
    count_exprs = [
        call_function("approx_top_k", when(is_valid, expr), max_items, max_items).alias(
            name
        )
        for name, expr in grouping_exprs.items()
    ]
    uuid_checks = [
        when(
            F.expr(f"avg(int(octet_length(`{column}`) = {UUID_TEXT_BYTES})) > 0.5"),
            column,
        )
        for column in _string_columns(rows, policy)
    ]
    return [*count_exprs, array(*uuid_checks).cast("array<string>").alias("uuids")]


def _get_value_counts(census: TableStats, name: str) -> dict:
    return {
        value: count for value, count in census.get(name) or () if value is not None
    }


def _string_columns(rows: DataFrame, policy: TablePolicy) -> list[str]:
    return [
        column
        for column, dtype in rows.dtypes
        if dtype == "string" and column in policy.columns
    ]


def _dedupe_key_columns(rows: DataFrame, policy: TablePolicy) -> list[str]:
    """Return the deduplication key: the policy's key if it has one, otherwise all delivered columns."""
    existing_cols = set(rows.columns)
    return list(policy.key) or [
        column for column in policy.delivered_types if column in existing_cols
    ]


def _clustering_columns(rows: DataFrame, policy: TablePolicy) -> list[str]:
    """Return the subject column if it is part of the deduplication key, otherwise the full key."""
    key_cols = _dedupe_key_columns(rows, policy)
    return [policy.subject] if policy.subject in key_cols else key_cols


def _visit_columns(rows: DataFrame, policy: TablePolicy) -> list[str]:
    """Return the clustering columns plus the next required key column (the encounter, in clinical tables)."""
    cluster_cols = _clustering_columns(rows, policy)
    key_cols = _dedupe_key_columns(rows, policy)
    return (
        cluster_cols
        + [
            column
            for column in policy.required
            if column in key_cols and column not in cluster_cols
        ][:1]
    )


def _hash_bucket(columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*columns), lit(_HASH_BUCKETS))
