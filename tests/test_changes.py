"""Atomicity tests: a failure at any write step leaves either the old table or the new one. All data is synthetic."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from guarded_lake import Lake
from guarded_lake.errors import ConfigError
from guarded_lake.plans.curation.deliveries import store_deliveries
from guarded_lake.plans.curation.policy_change import (
    UPDATED_OBSERVATIONS_POLICY,
    change_policy,
    read_rows_with_state,
)
from guarded_lake.plans.curation.retention import erase_patients, tokenize_patient_ids
from guarded_lake.plans.incremental.appends import append_unseen, distinct_table
from guarded_lake.plans.incremental.upserts import encounters_by_month, merge_by_month
from guarded_lake.policy import PATIENTS
from guarded_lake.session import create_local_df
from guarded_lake.sources.folders import Folder
from guarded_lake.sources.tables import PartitionedTable
from tests.support import to_multiset, make_delivery_df, read_data_files

# Methods that modify storage, used as fault injection points.
WRITE_STEPS = [(DataFrameWriter, "save"), (Folder, "reveal")]


@contextmanager
def power_cut(after_steps: int, steps: list = WRITE_STEPS):
    executed_steps = []

    def inject_failure(step):
        def wrapper(*args, **kwargs):
            if len(executed_steps) >= after_steps:
                raise OSError("power cut")
            executed_steps.append(step)
            return step(*args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        for target, method_name in steps:
            patch.setattr(
                target, method_name, inject_failure(getattr(target, method_name))
            )
        yield


@pytest.mark.parametrize("steps", range(6))
def test_replace_is_atomic_across_added_overwritten_and_emptied_partitions(
    spark, lake, steps
):
    def make_df(*rows: tuple[str, str]):
        return create_local_df(spark, rows, "id string, run_date string").coalesce(1)

    table = PartitionedTable(
        lake.root.child("table"), {"id": "string", "run_date": "string"}
    )
    old_rows = [("1", "emptied"), ("2", "rewritten")]
    new_rows = [("1", "added"), ("3", "rewritten")]
    table.replace(make_df(*old_rows, ("4", "other")))
    with power_cut(steps):
        table.replace(make_df(*new_rows), covering=[("emptied",)])
    expected = new_rows if steps >= 2 else old_rows
    assert to_multiset(table.read()) == to_multiset([*expected, ("4", "other")])

    table.replace(make_df(("5", "other")))
    assert to_multiset(spark.read.parquet(table.folder.path)) == to_multiset(
        [*expected, ("5", "other")]
    )


def test_interrupted_merge_creates_no_duplicates_and_purge_erases_leftover_data(
    spark, lake
):
    other_encounter = {"id": "e2", "patient": "p2", "start_at": "2023-12-01"}
    merge_by_month(
        lake,
        make_delivery_df(
            spark, "encounters", {"start_at": "2023-11-30"}, other_encounter
        ),
    )
    with power_cut(3):
        merge_by_month(
            lake,
            make_delivery_df(
                spark,
                "encounters",
                {"provider": "Quintavalle", "run_date": "2024-04-01"},
            ),
        )
    assert to_multiset(
        encounters_by_month(lake).read(), "id", "start_month"
    ) == to_multiset([("e1", 12), ("e2", 12)])

    erase_patients(
        lake, tokenize_patient_ids(lake, create_local_df(spark, [("p1",)], "id string"))
    )
    assert to_multiset(encounters_by_month(lake).read(), "id") == to_multiset([("e2",)])
    assert b"Quintavalle" not in b"".join(read_data_files(lake.root).values())


@pytest.mark.parametrize("steps", [0, 2])
def test_interrupted_policy_change_completes_on_retry_and_leaves_no_plaintext(
    spark, lake, steps
):
    rows = [
        {"obs_value": "Quintavalle", **override}
        for override in ({}, {"encounter": None}, {"code": None})
    ] * 2
    store_deliveries(
        lake, {"observations": make_delivery_df(spark, "observations", *rows)}
    )
    append_unseen(lake, "observations", make_delivery_df(spark, "observations", *rows))
    with power_cut(steps, [(Folder, "reveal")]):
        change_policy(lake, UPDATED_OBSERVATIONS_POLICY)

    migrated_lake = change_policy(lake, UPDATED_OBSERVATIONS_POLICY)
    expected = [
        (state, "Quintavalle")
        for state in ("kept", "admitted", "quarantined", "quarantined")
    ]
    assert to_multiset(
        read_rows_with_state(migrated_lake, "observations"), "row_state", "obs_value"
    ) == to_multiset(expected)
    distinct_df = migrated_lake.cipher.unseal(
        distinct_table(migrated_lake, "observations").read(),
        UPDATED_OBSERVATIONS_POLICY,
    )
    assert to_multiset(distinct_df, "obs_value") == to_multiset([("Quintavalle",)])
    files = read_data_files(lake.root)
    assert b"Quintavalle" not in b"".join(files.values())

    change_policy(lake, UPDATED_OBSERVATIONS_POLICY)
    assert read_data_files(lake.root) == files
    with pytest.raises(ConfigError):
        change_policy(lake, replace(UPDATED_OBSERVATIONS_POLICY, required=()))
    with pytest.raises(ConfigError, match="another policy"):
        store_deliveries(
            Lake(spark, lake.root.path, lake.keyring),
            {"observations": make_delivery_df(spark, "observations", {})},
        )


def test_policy_change_on_keyed_table_matches_full_rebuild(spark, lake, tmp_path):
    new_policy = replace(
        PATIENTS, required=("id", "zip"), sensitive=("ssn", "birthdate", "city")
    )
    versions = [
        {"zip": "1", "city": "b"},
        {"zip": "2", "birthdate": "1950", "ssn": None},
        {"id": "p2"},
    ]
    deliveries = {"patients": make_delivery_df(spark, "patients", *versions)}
    rebuilt_lake = Lake(
        spark, tmp_path / "afresh", lake.keyring, {"patients": new_policy}
    )
    for target_lake in (lake, rebuilt_lake):
        store_deliveries(target_lake, deliveries)
    migrated_df = read_rows_with_state(change_policy(lake, new_policy), "patients")
    assert to_multiset(migrated_df, "row_state", "id") == to_multiset(
        [("admitted", "p1"), ("quarantined", "p2")]
    )
    assert to_multiset(migrated_df.drop("row_state")) == to_multiset(
        read_rows_with_state(rebuilt_lake, "patients").drop("row_state")
    )
