"""Helpers for joining wide DataFrames, such as documents, to narrow lookup tables of per-row results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.shaping import unique_column_name
from guarded_lake.session import materialize_with_total

MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class NarrowTable:
    """A materialized DataFrame with a few fixed-width columns, and its row count."""

    rows: DataFrame
    count: int

    @classmethod
    def store(cls, rows: DataFrame) -> NarrowTable:
        return cls(*materialize_with_total(rows))


def join_narrow_table(
    rows: DataFrame, lookup: NarrowTable, on: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a narrow table, broadcasting it when small enough to avoid shuffling the wide rows."""
    if lookup.count <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup.rows), on, how)
    return join_dimension(rows, lookup.rows, on, how)


def select_one_row_per_key(
    rows: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one arbitrary row for each `key` value found in the single-column `keys_df`.

    Wrap a nullable key in a struct for null-safe matching.
    """
    key_col = unique_column_name(rows, "key")
    return (
        rows.withColumn(key_col, key)
        .join(keys_df.toDF(key_col), key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )
