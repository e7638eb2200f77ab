"""Migrate stored data to a new table policy without rereading the source files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from guarded_lake.catalog import PolicyChange
from guarded_lake.errors import ConfigError
from guarded_lake.inventory import list_encrypted_copies
from guarded_lake.lake import FIELD_TOKENS, Lake, quarantine_policy
from guarded_lake.operators.layout import observe_table_stats
from guarded_lake.operators.validation import MALFORMED_RECORD
from guarded_lake.plans.curation.deliveries import (
    prepare_quarantine_rows,
    prepare_curated_rows,
    store_deliveries,
)
from guarded_lake.policy import OBSERVATIONS, RUN_DATE, TablePolicy
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import run_concurrently, union_all
from guarded_lake.sources.folders import OwnedFolder
from guarded_lake.sources.tables import PartitionedTable

ADMITTED = "admitted"

# Make the encounter optional and encrypt the observation value.
UPDATED_OBSERVATIONS_POLICY = replace(
    OBSERVATIONS, required=("patient", "code"), sensitive=("patient", "obs_value")
)


def change_policy(lake: Lake, new_policy: TablePolicy) -> Lake:
    """Rewrite a table as if it had been curated under `new_policy`, and return the lake configured with that policy.

    Quarantined rows that now pass validation move to the curated partition for their run date, curated rows that
    now fail are quarantined, and every stored copy is re-encrypted. Merged tables and streams keep their rows.

    All output is staged before a single catalog entry commits the change, so an interrupted migration either has
    no effect or can be completed by rerunning it. Nothing else may use the table until the migration completes.
    Reapplying a completed change is a no-op.

    Raises:
        ConfigError: the table was last migrated to a different policy from the one configured in `lake`.
    """
    table = new_policy.name
    new_lake = lake.under(new_policy)
    rules = new_lake.policies[table].storage_rules
    if last_change := lake.catalog.policy_changes().get(table):
        if last_change.rules == rules:
            _commit_staged_changes(new_lake, table, last_change.changes)
            return new_lake
        if last_change.rules != lake.policies[table].storage_rules:
            raise ConfigError(
                f"{table} is stored under another policy than the one that it is to be changed from"
            )
        _commit_staged_changes(lake, table, last_change.changes)

    staging_folders = _stage_new_contents(lake, new_lake, table)
    changes = {location: folder.name for location, folder in staging_folders.items()}
    lake.catalog.add_policy_change(table, PolicyChange(rules, changes))
    _commit_staged_changes(new_lake, table, changes)
    for folder in staging_folders.values():
        folder.discard()
    return new_lake


def read_rows_with_state(lake: Lake, table: str) -> DataFrame:
    """Return a table's decrypted rows with their post-migration `row_state`: 'kept', 'admitted' or 'quarantined'."""
    policy = lake.policies[table]
    state = when(col(ADMITTED), "admitted").otherwise("kept")
    curated = lake.cipher.unseal(
        _curated_table_with_admitted_flag(lake, table).read(), policy
    ).withColumn("row_state", state)
    rejected = _read_decrypted_rejects(lake, table).withColumn(
        "row_state", lit("quarantined")
    )
    return union_all(
        df.select("row_state", RUN_DATE, *policy.columns) for df in (curated, rejected)
    )


def apply_policy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate observations, then make the encounter optional and encrypt the values. Return each row with its state."""
    lake = create_sandbox_lake(spark)
    store_deliveries(
        lake, Records.from_folder(spark, data_dir).deliveries("observations")
    )
    return read_rows_with_state(
        change_policy(lake, UPDATED_OBSERVATIONS_POLICY), "observations"
    )


def _commit_staged_changes(lake: Lake, table: str, changes: Mapping[str, str]) -> None:
    targets = _get_tables_by_location(lake, table)
    commits = [
        partial(targets[location].commit, name, targets[location].partitions())
        for location, name in changes.items()
    ]
    run_concurrently(lake.spark, commits)


def _curated_table_with_admitted_flag(lake: Lake, table: str) -> PartitionedTable:
    curated = lake.curated(table)
    return replace(curated, types={**curated.types, ADMITTED: "boolean"})


def _place(lake: Lake, storage: PartitionedTable) -> str:
    return storage.folder.path.removeprefix(f"{lake.root.path}/")


def _get_tables_by_location(lake: Lake, table: str) -> dict[str, PartitionedTable]:
    """Return all physical tables that may contain rows of `table`, keyed by path relative to the lake root."""
    copies = [
        storage
        for storage, policy in list_encrypted_copies(lake)
        if policy.name == table
    ]
    base_tables = [
        _curated_table_with_admitted_flag(lake, table),
        lake.quarantine(table),
        lake.unopened_cells(table),
    ]
    return {_place(lake, storage): storage for storage in copies + base_tables}


def _read_decrypted_rejects(lake: Lake, table: str) -> DataFrame:
    rejects = lake.quarantine(table).read().drop(FIELD_TOKENS)
    return lake.cipher.unseal(rejects, quarantine_policy(lake.policies[table]))


def _stage_new_contents(
    lake: Lake, new_lake: Lake, table: str
) -> dict[str, OwnedFolder]:
    """Stage replacement data for each of the table's storage locations, and return the staging folders by location."""
    old_policy = lake.policies[table]
    new_policy = new_lake.policies[table]
    targets = _get_tables_by_location(new_lake, table)

    def conform_to_schema(df: DataFrame, target_types: dict[str, str]) -> DataFrame:
        columns = {
            name: col(name) if name in df.columns else lit(None)
            for name in target_types
        }
        return df.withColumns(
            {name: columns[name].cast(dtype) for name, dtype in target_types.items()}
        )

    outputs = {}
    for storage, policy in list_encrypted_copies(lake):
        if policy.name == table:
            location = _place(lake, storage)
            types = {
                name: dtype
                for name, dtype in new_policy.delivered_types.items()
                if name in targets[location].types
            }
            outputs[location] = new_lake.cipher.seal(
                conform_to_schema(lake.cipher.unseal(storage.read(), policy), types),
                new_policy,
            )
    if (undecryptable := lake.unopened_cells(table)).folder.exists():
        location = _place(lake, undecryptable)
        outputs[location] = conform_to_schema(
            new_lake.cipher.with_links(undecryptable.read(), new_policy),
            targets[location].types,
        )

    curated = lake.records().delivered(table).withColumn(ADMITTED, lit(False))
    rejected = _read_decrypted_rejects(lake, table).withColumn(ADMITTED, lit(True))
    combined = conform_to_schema(
        union_all([curated, rejected]), new_policy.delivered_types
    )
    combined = combined.select(*new_policy.delivered_types, ADMITTED, MALFORMED_RECORD)
    observed_df, get_stats = observe_table_stats(combined, new_lake.policies[table])
    outputs[_place(lake, lake.quarantine(table))] = prepare_quarantine_rows(
        new_lake, table, observed_df
    )
    jobs = [partial(targets[location].stage, df) for location, df in outputs.items()]
    staging_folders = dict(zip(outputs, run_concurrently(lake.spark, jobs)))
    location = _place(lake, lake.curated(table))
    return staging_folders | {
        location: targets[location].stage(
            prepare_curated_rows(new_lake, table, combined, get_stats())
        )
    }
