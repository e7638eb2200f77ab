"""Incrementally update all merged tables from a batch of deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from guarded_lake.lake import Lake
from guarded_lake.plans.incremental.appends import append_unseen
from guarded_lake.plans.incremental.history import merge_history
from guarded_lake.plans.incremental.upserts import merge_by_month, merge_latest
from guarded_lake.plans.incremental.volume import refresh_volume
from guarded_lake.session import run_concurrently


def update_merged_tables(lake: Lake, deliveries: Mapping[str, DataFrame]) -> None:
    """Merge deliveries using each table's merge strategy. The operation is idempotent.

    Keyless tables have new rows appended. Encounters are upserted by month and also refresh the visit mart.
    Other keyed tables get a full-table upsert, and patients are also merged into their history table.
    """
    jobs = []
    for table, batch_df in deliveries.items():
        if not lake.policies[table].key:
            jobs.append(partial(append_unseen, lake, table, batch_df))
        elif table == "encounters":
            jobs += [
                partial(merge_by_month, lake, batch_df),
                partial(refresh_volume, lake, batch_df),
            ]
        else:
            jobs.append(partial(merge_latest, lake, table, batch_df))
    if "patients" in deliveries:
        jobs.append(partial(merge_history, lake, deliveries["patients"]))
    run_concurrently(lake.spark, jobs)
