"""Erase patient data from storage. Rows are matched by token, so no decryption is needed."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit

from guarded_lake.errors import ConfigError, LakeError
from guarded_lake.functions.parsing import parse_date
from guarded_lake.inventory import list_encrypted_copies
from guarded_lake.lake import FIELD_TOKENS, Lake
from guarded_lake.operators.joins import broadcast_if_small, join_dimension
from guarded_lake.operators.shaping import with_table_name
from guarded_lake.plans.curation.deliveries import store_deliveries
from guarded_lake.policy import PATIENT_TOKEN, TablePolicy
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import (
    MAX_CONCURRENT_JOBS,
    create_local_df,
    run_concurrently,
    union_all,
)
from guarded_lake.sources.folders import Folder
from guarded_lake.sources.tables import PartitionedTable, EncryptedTable

RETENTION_CUTOFF = date(2025, 1, 1)
PURGE_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"
)

_ORDERED, _DONE = "_ORDERED", "_DONE"


def find_expired_patients(lake: Lake, died_before: date) -> DataFrame:
    """Return the tokens of patients whose latest record has a death date earlier than `died_before`."""
    latest = lake.pseudonymous_records().current("patients", "id", "deathdate")
    return latest.filter(parse_date("deathdate") < lit(died_before)).select(
        col("id").alias(PATIENT_TOKEN)
    )


def tokenize_patient_ids(lake: Lake, patient_ids: DataFrame) -> DataFrame:
    """Tokenize a single-column DataFrame of patient IDs, such as those from right-to-erasure requests."""
    return patient_ids.toDF("id").select(
        lake.cipher.link_token("id").alias(PATIENT_TOKEN)
    )


def erase_patients(lake: Lake, tokens: DataFrame) -> DataFrame:
    """Delete the patients' rows from all partitions of the curated zone and its encrypted copies.

    The tokens are persisted as an erasure request before any deletion, and each run processes all pending requests.
    Rerunning therefore completes an interrupted purge, even if the rows that identified the patients are gone.
    Only affected partitions are rewritten, and the remaining cells keep their ciphertext.
    A quarantined malformed record is deleted if any of its fields matches a requested patient's ID.
    Source files and exports are never modified, so they need their own retention policy.

    Returns rows_before, rows_erased and rows_after for each curated table, counted from storage.

    Raises:
        LakeError: the lake still reads external Fernet tables, which it doesn't own and can't delete from.
    """
    if lake.fernet_tables:
        raise LakeError(
            f"rotate {', '.join(lake.fernet_tables)} into the lake before purging"
        )
    table_names = [name for name, policy in lake.policies.items() if policy.subject]
    if not table_names:
        raise ConfigError("no table names a subject to erase")
    pending_requests = _enqueue_erasure_request(lake, tokens)
    requested_tokens = lake.spark.read.schema(f"{PATIENT_TOKEN} binary").parquet(
        *[request.path for request in pending_requests]
    )
    tokens_to_erase = broadcast_if_small(
        requested_tokens.distinct(), PATIENT_TOKEN, MAX_CONCURRENT_JOBS
    )
    tables = [
        EncryptedTable(lake.curated(name), lake.policies[name]) for name in table_names
    ]
    related_tables = [
        *[
            EncryptedTable(lake.unopened_cells(name), lake.policies[name])
            for name in table_names
        ],
        *list_encrypted_copies(lake),
    ]
    tables += [
        table
        for table in related_tables
        if table.policy.subject and table.storage.folder.exists()
    ]
    for storage, policy in list(tables):
        storage.finish_open_change()
        tables += [EncryptedTable(leftover, policy) for leftover in storage.leftovers()]

    counts_before, affected_partitions = _scan_for_erasure(
        lake, tables, tokens_to_erase
    )
    jobs = [
        partial(_erase_from, *table, lake, tokens_to_erase, partitions)
        for table, partitions in zip(tables, affected_partitions)
        if partitions
    ]
    run_concurrently(lake.spark, jobs)
    for request in pending_requests:
        request.add_file(_DONE)

    remaining = union_all(
        with_table_name(lake.curated(name).read().select(), name)
        for name in table_names
    )
    counts_after = Counter(dict(remaining.groupBy("table_name").count().collect()))
    report = [
        (name, count, count - counts_after[name], counts_after[name])
        for name, count in zip(table_names, counts_before)
    ]
    return create_local_df(lake.spark, report, PURGE_REPORT_SCHEMA)


def _enqueue_erasure_request(lake: Lake, tokens: DataFrame) -> list[Folder]:
    """Persist the tokens as a new erasure request and return all pending requests, including the new one."""
    requests_root = lake.root.child("erasures")
    new_request = requests_root.child(uuid.uuid4().hex)
    tokens.select(PATIENT_TOKEN).write.parquet(new_request.path)
    new_request.add_file(_ORDERED)
    requests = map(requests_root.child, requests_root.names())
    return [
        request
        for request in requests
        if request.child(_ORDERED).exists() and not request.child(_DONE).exists()
    ]


def _with_patient_token(lake: Lake, rows: DataFrame, policy: TablePolicy) -> DataFrame:
    """Add `patient_token` if it is missing. Tables with plaintext IDs don't store it."""
    if PATIENT_TOKEN in rows.columns:
        return rows
    return rows.withColumn(PATIENT_TOKEN, lake.cipher.link_token(policy.subject))


def _scan_for_erasure(
    lake: Lake, tables: Sequence[EncryptedTable], doomed: DataFrame
) -> tuple[list[int], list[list[list[str]]]]:
    """Return each curated table's row count and all partitions containing a token to erase, in a single scan."""

    def read_tokens(
        table_index: int, storage: PartitionedTable, policy: TablePolicy
    ) -> DataFrame:
        exploded_tokens = explode(coalesce(FIELD_TOKENS, array(PATIENT_TOKEN)))
        token = exploded_tokens if FIELD_TOKENS in storage.types else PATIENT_TOKEN
        rows = _with_patient_token(lake, storage.read(), policy)
        return rows.select(lit(table_index), storage.partition_values(), token).toDF(
            "place", "folder", PATIENT_TOKEN
        )

    combined = union_all(
        read_tokens(table_index, *table) for table_index, table in enumerate(tables)
    )
    flagged = join_dimension(
        combined, doomed.withColumn("doomed", lit(True)), PATIENT_TOKEN, "left"
    )
    row_counts = [0] * len(tables)
    affected_partitions = [[] for _ in tables]
    for table_index, partition, row_count, match_count in (
        flagged.groupBy("place", "folder")
        .agg(F.count("*"), F.count("doomed"))
        .collect()
    ):
        row_counts[table_index] += row_count
        if match_count:
            affected_partitions[table_index].append(partition)
    return row_counts, affected_partitions


def _erase_from(
    table: PartitionedTable,
    policy: TablePolicy,
    lake: Lake,
    doomed: DataFrame,
    partitions: Sequence[Sequence[str]],
) -> None:
    stored = _with_patient_token(lake, table.read(partitions), policy)
    retained = join_dimension(stored, doomed, PATIENT_TOKEN, "left_anti")
    if FIELD_TOKENS in table.types:
        field_tokens = stored.select(
            FIELD_TOKENS, explode(FIELD_TOKENS).alias(PATIENT_TOKEN)
        )
        malformed_matches = (
            join_dimension(field_tokens, doomed, PATIENT_TOKEN, "left_semi")
            .select(FIELD_TOKENS)
            .distinct()
        )
        retained = join_dimension(
            retained, malformed_matches, FIELD_TOKENS, "left_anti"
        )
    table.replace(retained, covering=partitions)


def purge_expired_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all deliveries, erase patients who died before `RETENTION_CUTOFF`, and report the erased row counts."""
    lake = create_sandbox_lake(spark)
    store_deliveries(lake, Records.from_folder(spark, data_dir).deliveries())
    return erase_patients(lake, find_expired_patients(lake, RETENTION_CUTOFF))
