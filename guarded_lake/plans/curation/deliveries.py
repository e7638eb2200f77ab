"""Validate, deduplicate, encrypt and write deliveries, with one partition per table and run date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, array_union, lit, split

from guarded_lake.errors import LakeError
from guarded_lake.lake import FIELD_TOKENS, Lake, quarantine_policy
from guarded_lake.operators.layout import (
    TableStats,
    dedupe_for_storage,
    collect_table_stats,
    observe_table_stats,
)
from guarded_lake.operators.shaping import filter_by_run_dates, collect_run_dates
from guarded_lake.operators.validation import (
    MALFORMED_RECORD,
    rejected_rows,
    valid_rows,
)
from guarded_lake.policy import BIRTH_YEAR, RUN_DATE
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import run_concurrently

# Field delimiter patterns for malformed records: the first for CSV, the second for padded text and JSON.
_FIELD_SEPARATORS = (r'[,"\r\n]', r'[,;"\s:{}]')


def prepare_curated_rows(
    lake: Lake, table: str, rows: DataFrame, stats: TableStats | None = None
) -> DataFrame:
    """Validate, deduplicate and encrypt rows for the curated zone. Encryption runs last to avoid shuffling ciphertext.

    If `stats` is omitted, it is computed with an extra scan of the rows.
    """
    if table in lake.fernet_tables:
        raise LakeError(
            f"rotate {table} into the lake first, or its new rows would not show beside the Fernet ones"
        )
    policy = lake.policies[table]
    stats = collect_table_stats(rows, policy) if stats is None else stats
    return lake.cipher.seal(
        dedupe_for_storage(valid_rows(rows, policy), policy, stats), policy
    )


def prepare_quarantine_rows(lake: Lake, table: str, rows: DataFrame) -> DataFrame:
    """Select the rejected rows from a batch or streaming DataFrame and encrypt them for quarantine.

    Any field of a malformed record could be the patient ID, so all fields are tokenized to let a purge find it.
    """
    policy = lake.policies[table]
    rejects = rejected_rows(rows, policy)
    if policy.subject and MALFORMED_RECORD not in rows.columns:
        rejects = rejects.withColumn(FIELD_TOKENS, lit(None).cast("array<binary>"))
    elif policy.subject:
        fields = array_union(
            *[split(MALFORMED_RECORD, pattern) for pattern in _FIELD_SEPARATORS]
        )
        rejects = lake.cipher.with_link_tokens(
            rejects, FIELD_TOKENS, array_remove(fields, "")
        )
    return lake.cipher.seal(rejects, quarantine_policy(policy))


def store_curated(
    lake: Lake, table: str, rows: DataFrame, run_dates: Sequence[str] = ()
) -> None:
    """Overwrite the curated partitions for run dates with valid rows, and for `run_dates` even if they have none."""
    lake.curated(table).replace(
        prepare_curated_rows(lake, table, rows), covering=zip(run_dates)
    )


def store_rejects(
    lake: Lake, table: str, rows: DataFrame, run_dates: Sequence[str] = ()
) -> None:
    """Overwrite the quarantine partitions for run dates with rejects, and for `run_dates` even if they have none."""
    lake.quarantine(table).replace(
        prepare_quarantine_rows(lake, table, rows), covering=zip(run_dates)
    )


def store_deliveries(
    lake: Lake,
    deliveries: Mapping[str, DataFrame],
    run_dates: Sequence[str] | None = None,
) -> None:
    """Write deliveries to the curated zone and quarantine for `run_dates` (default: all delivered run dates).

    Existing data for these tables and run dates is overwritten, including rejects. Other run dates are unchanged.
    """
    if run_dates is not None:
        deliveries = {
            table: filter_by_run_dates(rows, run_dates)
            for table, rows in deliveries.items()
        }
    elif any(
        lake.curated(table).folder.exists() or lake.quarantine(table).folder.exists()
        for table in deliveries
    ):
        run_dates = collect_run_dates(*deliveries.values())

    def write_table(table: str, rows: DataFrame) -> None:
        observed_df, get_stats = observe_table_stats(rows, lake.policies[table])
        store_rejects(lake, table, observed_df, run_dates or ())
        lake.curated(table).replace(
            prepare_curated_rows(lake, table, rows, get_stats()),
            covering=zip(run_dates or ()),
        )

    run_concurrently(
        lake.spark,
        [partial(write_table, table, rows) for table, rows in deliveries.items()],
    )


def curate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate patients and return the decrypted rows, including the birth year, which is stored in plaintext."""
    return _curate_and_read_back(spark, data_dir, "patients", BIRTH_YEAR)


def curate_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate encounters, deduplicating by ID within each delivery, and return the decrypted rows."""
    return _curate_and_read_back(spark, data_dir, "encounters")


def curate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate observations, dropping exact duplicates within each delivery, and return the decrypted rows."""
    return _curate_and_read_back(spark, data_dir, "observations")


def _curate_and_read_back(
    spark: SparkSession, data_dir: str, table: str, *derived_columns: str
) -> DataFrame:
    lake = create_sandbox_lake(spark)
    store_deliveries(lake, Records.from_folder(spark, data_dir).deliveries(table))
    policy = lake.policies[table]
    return lake.cipher.unseal(lake.stored(table), policy).select(
        RUN_DATE, *policy.columns, *derived_columns
    )
