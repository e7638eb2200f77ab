"""Upserts that keep the latest version of each record, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month, row_number, year

from guarded_lake.functions.parsing import parse_date
from guarded_lake.lake import Lake
from guarded_lake.operators.dedupe import latest_first_order, get_latest_per_key
from guarded_lake.operators.validation import valid_rows
from guarded_lake.plans.incremental.batches import split_initial_and_incremental
from guarded_lake.policy import RUN_DATE
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import materialize
from guarded_lake.sources.tables import PartitionedTable, SnapshotTable

FIRST_RUN_DATE = "first_run_date"
START_MONTH = ("start_year", "start_month")


def current_table(lake: Lake, table: str) -> SnapshotTable:
    """Return the encrypted table with one row per key, including the run date on which the key was first seen."""
    types = {**lake.policies[table].stored_types, FIRST_RUN_DATE: "string"}
    return SnapshotTable(lake.root.child("current", table), types)


def merge_latest(lake: Lake, table: str, batch: DataFrame) -> None:
    """Upsert the valid rows of a batch into `current_table`. A newer row fully replaces the older one.

    Intended for dimension tables, where updates are spread across the table. Each merge writes a new snapshot,
    so a failure leaves the previous one in place. Only rows matching the batch's keys are decrypted.
    """
    policy = lake.policies[table]
    target = current_table(lake, table)
    key, existing = list(policy.key), target.read()
    incoming = valid_rows(batch, policy).withColumn(FIRST_RUN_DATE, col(RUN_DATE))
    incoming_keys = incoming.select(*key).distinct()
    matched = lake.cipher.unseal(existing.join(incoming_keys, key, "left_semi"), policy)
    versions = incoming.unionByName(matched.select(*incoming.columns))
    first_seen = versions.groupBy(*key).agg(F.min(FIRST_RUN_DATE).alias(FIRST_RUN_DATE))
    latest = get_latest_per_key(versions.drop(FIRST_RUN_DATE), key).join(
        first_seen, key
    )
    target.publish(
        existing.join(incoming_keys, key, "left_anti").unionByName(
            lake.cipher.seal(latest, policy)
        )
    )


def encounters_by_month(lake: Lake) -> PartitionedTable:
    """Return the encrypted table with one row per encounter, partitioned by start year and month.

    Both partition values are 0 if the start date can't be parsed.
    """
    types = {
        **lake.policies["encounters"].stored_types,
        **dict.fromkeys(START_MONTH, "int"),
    }
    return PartitionedTable(
        lake.root.child("current", "encounters_by_month"), types, START_MONTH
    )


def merge_by_month(lake: Lake, batch: DataFrame) -> None:
    """Upsert the valid rows of a batch into `encounters_by_month`.

    Only partitions with inserts or deletes are rewritten, all in one job, so a correction that changes an
    encounter's month removes it from the old partition in the same write that adds it to the new one.
    """
    policy = lake.policies["encounters"]
    target = encounters_by_month(lake)
    key = list(policy.key)
    start_date = parse_date("start_at")
    incoming = get_latest_per_key(valid_rows(batch, policy), key).withColumns(
        {
            name: coalesce(date_part(start_date), lit(0))
            for name, date_part in zip(START_MONTH, (year, month))
        }
    )
    if not target.folder.exists():
        target.replace(
            lake.cipher.seal(incoming.hint("rebalance", *START_MONTH), policy)
        )
        return

    matched = lake.cipher.unseal(
        target.read().join(incoming.select(*key), key, "left_semi"), policy
    )
    versions = incoming.withColumn("is_new", lit(True)).unionByName(
        matched.select(*incoming.columns, lit(False).alias("is_new"))
    )
    # Break ties in favour of the existing row, so replaying a delivery is a no-op.
    is_latest = (
        row_number().over(
            Window.partitionBy(*key).orderBy(*latest_first_order(versions, key))
        )
        == 1
    )
    inserts_and_deletes = versions.withColumn("wins", is_latest).filter(
        "IF(is_new, wins, NOT wins)"
    )
    changes = materialize(lake.cipher.seal(inserts_and_deletes, policy))
    affected_months = changes.select(*START_MONTH).distinct().collect()
    if affected_months:
        unchanged = target.read(affected_months).join(
            changes.filter("NOT is_new"), [*key, *START_MONTH], "left_anti"
        )
        merged = unchanged.unionByName(changes.filter("is_new").select(*target.types))
        target.replace(merged.hint("rebalance", *START_MONTH), covering=affected_months)


def merge_patients_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the patient deliveries into an encrypted current-state table, and return its decrypted rows."""
    lake = create_sandbox_lake(spark)
    for batch in split_initial_and_incremental(
        Records.from_folder(spark, data_dir).delivered("patients")
    ):
        merge_latest(lake, "patients", batch)
    policy = lake.policies["patients"]
    decrypted = lake.cipher.unseal(current_table(lake, "patients").read(), policy)
    return decrypted.select(*policy.columns, RUN_DATE, FIRST_RUN_DATE)


def merge_encounters_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the encounter deliveries into a table partitioned by month, and return its rows."""
    lake = create_sandbox_lake(spark)
    for batch in split_initial_and_incremental(
        Records.from_folder(spark, data_dir).delivered("encounters")
    ):
        merge_by_month(lake, batch)
    return (
        encounters_by_month(lake)
        .read()
        .select("id", *START_MONTH, "start_at", "stop_at", "total_cost", RUN_DATE)
    )
