"""Audit the encryption state of stored cells and rotate tables to the current key."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from guarded_lake.errors import KeyringError
from guarded_lake.functions import crypto
from guarded_lake.inventory import list_encrypted_copies
from guarded_lake.lake import Lake
from guarded_lake.operators.protection import (
    Cipher,
    as_text,
    data_key_id,
    filled_cells,
    is_text,
)
from guarded_lake.operators.shaping import cells, with_table_name, total
from guarded_lake.policy import KEY_ID, RUN_DATE, TablePolicy
from guarded_lake.sandbox import create_sandbox_with_encrypted_patients
from guarded_lake.session import materialize, run_concurrently, union_all
from guarded_lake.sources.tables import PartitionedTable

ROTATION_COUNT_COLUMNS = ("rotated_cells", "sealed_cells", "lost_cells")

_UNDECRYPTABLE = "_unopened"


def count_cell_states(lake: Lake, table: str) -> DataFrame:
    """Count a stored table's sensitive cells per run date, column and encryption state.

    The states are 'null', 'current_key', 'retired_key', 'unverified' (ciphertext that no key on the keyring
    authenticates) and 'plaintext'. Corrupt cells never fail the scan.
    """
    policy = lake.policies[table]
    df = lake.stored(table)
    columns = policy.sealed_columns
    cell = col("cell")
    if KEY_ID in df.columns:
        unpivoted = cells(df, columns, [RUN_DATE, KEY_ID])
        key_state = when(
            data_key_id() == lake.keyring.current_id, "current_key"
        ).otherwise("retired_key")
        state = (
            when(cell.isNull(), "null")
            .when(
                lake.cipher.opens(cell, lit(policy.name), col("column_name")), key_state
            )
            .when(is_text(cell), "plaintext")
            .otherwise("unverified")
        )
    else:
        keys = lake.cipher.fernet_keys
        key_states = [
            lit("retired_key" if index else "current_key") for index in range(len(keys))
        ]
        state = coalesce(
            crypto.select_by_signing_key(col("token"), keys, key_states),
            when(cell.isNull(), "null")
            .when(_looks_like_fernet(cell), "unverified")
            .otherwise("plaintext"),
        )
        unpivoted = cells(df, columns, [RUN_DATE]).withColumn(
            "token", crypto.decode_fernet_token(cell)
        )
    return unpivoted.groupBy(RUN_DATE, "column_name", state.alias("cell_state")).agg(
        count("*").alias("cells")
    )


def rotate_table(lake: Lake, table: str) -> DataFrame:
    """Write a table to the curated zone with every sensitive cell encrypted with the current key.

    Cells encrypted with an older key are re-encrypted, and plaintext cells are encrypted as is. Undecryptable
    ciphertext is quarantined before being set to null. The old files stay readable until the new ones are
    complete, and a source Fernet table is never modified. Run dates already fully encrypted with the current
    key are skipped, so an interrupted rotation can safely be rerun.

    Returns the rewritten rows, encrypted, each with its `rotated_cells`, `sealed_cells` and `lost_cells` counts.

    Raises:
        KeyringError: If rows reference a data key missing from the keyring. Rotating would lose all their
            encrypted cells.
    """
    policy = lake.policies[table]
    curated = lake.curated(table)
    run_dates = (
        None
        if table in lake.fernet_tables
        else _find_stale_partitions(lake, curated, policy)
    )
    target_table = replace(
        curated, types={**curated.types, **dict.fromkeys(ROTATION_COUNT_COLUMNS, "int")}
    )
    if run_dates != []:
        df = lake.stored(table) if run_dates is None else curated.read(run_dates)
        # Re-encryption is the expensive step, so materialize the encrypted result once and write both tables from it.
        staged = materialize(
            lake.cipher.seal(_decrypt_for_rotation(lake.cipher, df, policy), policy)
        )
        undecryptable = staged.select("*", inline(_UNDECRYPTABLE)).withColumns(
            {
                KEY_ID: col(_stored_column_name(KEY_ID)),
                "rotated_to": lit(lake.keyring.current_id),
            }
        )
        lake.unopened_cells(table).replace(undecryptable.filter(isnotnull("cell")))
        target_table.replace(staged)
    return target_table.read(run_dates)


def rotate_lake(lake: Lake) -> DataFrame:
    """Rotate every encrypted row in the lake to the current key so that older keys can be discarded.

    Returns the totals of `rotate_table`'s counts for each curated table.
    """

    def rotate_curated(table: str) -> DataFrame:
        return with_table_name(
            rotate_table(lake, table).agg(
                *[total(name).alias(name) for name in ROTATION_COUNT_COLUMNS]
            ),
            table,
        )

    def rotate_copy(storage: PartitionedTable, policy: TablePolicy) -> None:
        if stale_partitions := _find_stale_partitions(lake, storage):
            storage.replace(
                lake.cipher.seal(
                    lake.cipher.unseal(storage.read(stale_partitions), policy), policy
                )
            )

    copies = [
        copy for copy in list_encrypted_copies(lake) if KEY_ID in copy.storage.types
    ]
    run_concurrently(lake.spark, [partial(rotate_copy, *copy) for copy in copies])
    rotation_tasks = [
        partial(rotate_curated, table) for table in lake.sensitive_tables()
    ]
    return union_all(run_concurrently(lake.spark, rotation_tasks))


def _find_stale_partitions(
    lake: Lake, storage: PartitionedTable, policy: TablePolicy | None = None
) -> list[list[str]]:
    """Return partitions that use an older key or, if `policy` is given, contain plaintext sensitive cells."""
    is_stale = ~data_key_id().eqNullSafe(lake.keyring.current_id)
    for column in policy.sealed_columns if policy else ():
        is_stale |= is_text(col(column)) & ~lake.cipher.opens(
            col(column), lit(policy.name), lit(column)
        )
    partition_key_pairs = (
        storage.read()
        .filter(is_stale)
        .select(storage.partition_values(), data_key_id())
        .distinct()
        .collect()
    )
    if (
        missing_key_ids := {str(key_id) for _, key_id in partition_key_pairs}
        - lake.keyring.data_keys.keys()
    ):
        raise KeyringError(
            f"{storage.folder.path} needs keys that were not supplied: {', '.join(sorted(missing_key_ids))}"
        )
    return [partition for partition, _ in partition_key_pairs]


def _decrypt_for_rotation(
    cipher: Cipher, df: DataFrame, policy: TablePolicy
) -> DataFrame:
    """Decrypt stored rows and add `ROTATION_COUNT_COLUMNS`, the previous key ID and any undecryptable cells."""
    columns = policy.sealed_columns
    is_fernet = KEY_ID not in df.columns
    stored_cells = {name: col(_stored_column_name(name)) for name in columns}
    backup_columns = {_stored_column_name(name): col(name) for name in columns}
    backup_columns[_stored_column_name(KEY_ID)] = (
        lit("fernet") if is_fernet else col(KEY_ID)
    )
    decrypted = cipher.try_unseal(df.withColumns(backup_columns), policy).withColumn(
        "rotated_cells", filled_cells(columns)
    )

    def extract_plaintext(cell: Column) -> Column:
        return (
            when(~_looks_like_fernet(cell), cell)
            if is_fernet
            else when(is_text(cell), as_text(cell))
        )

    decrypted = decrypted.withColumns(
        {
            name: coalesce(col(name).cast("string"), extract_plaintext(cell))
            for name, cell in stored_cells.items()
        }
    )
    undecryptable_cells = [
        struct(
            lit(name).alias("column_name"),
            when(isnull(name), cell.cast("binary")).alias("cell"),
        )
        for name, cell in stored_cells.items()
    ]
    with_counts = decrypted.withColumns(
        {
            "sealed_cells": filled_cells(columns) - col("rotated_cells"),
            "lost_cells": filled_cells([_stored_column_name(name) for name in columns])
            - filled_cells(columns),
            _UNDECRYPTABLE: array(*undecryptable_cells),
        }
    )
    # The backups of sensitive columns may contain plaintext and must never be persisted.
    return with_counts.drop(*map(_stored_column_name, columns))


def _looks_like_fernet(cell: Column) -> Column:
    return cell.startswith(crypto.FERNET_PREFIX)


def _stored_column_name(column: str) -> str:
    return f"_stored_{column}"


def token_integrity_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored patient cells by encryption state to detect plaintext, corruption and retired keys."""
    return count_cell_states(
        create_sandbox_with_encrypted_patients(spark, data_dir), "patients"
    )


def rotate_encryption_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate stored patients from their Fernet keys to a new key, then decrypt them using only that key."""
    lake = create_sandbox_with_encrypted_patients(spark, data_dir)
    policy = lake.policies["patients"]
    decrypted = Cipher(spark, lake.keyring.current_only()).unseal(
        rotate_table(lake, "patients"), policy
    )
    return decrypted.select("id", RUN_DATE, *policy.sensitive, *ROTATION_COUNT_COLUMNS)
