"""Deterministic deduplication that doesn't depend on row order, partitioning or task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from guarded_lake.policy import RUN_DATE, TablePolicy


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], keep: int = 1
) -> DataFrame:
    """Return the first `keep` rows for each key, with all their columns.

    Spark plans a filter on row_number as a window group limit on both sides of the shuffle. Each map task
    therefore shuffles at most `keep` rows per key, however many duplicates a key has.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*(order_by or key))
    )
    return (
        df.withColumn("_place", row_number).filter(col("_place") <= keep).drop("_place")
    )


def latest_first_order(df: DataFrame, key: Sequence[str]) -> list[Column]:
    """Return the sort order for a key's versions: run date descending, then other columns ascending, nulls last."""
    return [desc(RUN_DATE), *_tiebreak_order(df, key)]


def get_latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, as ranked by `latest_first_order`."""
    return get_first_per_key(df, key, latest_first_order(df, key))


def dedupe_deliveries(df: DataFrame, policy: TablePolicy) -> DataFrame:
    """Keep the row that sorts first for each key and run date, or the distinct rows if the table has no key."""
    if not policy.key:
        return df.distinct()
    return get_first_per_key(
        df, [*policy.key, RUN_DATE], _tiebreak_order(df, policy.key)
    )


def _tiebreak_order(df: DataFrame, key: Sequence[str]) -> list[Column]:
    return [
        asc_nulls_last(column)
        for column in df.columns
        if column not in (*key, RUN_DATE)
    ]
