"""Track each patient's name and contact details as a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    get,
    lag,
    lead,
    lit,
    sort_array,
    struct,
)

from guarded_lake.lake import Lake
from guarded_lake.operators.dedupe import dedupe_deliveries
from guarded_lake.operators.validation import valid_rows
from guarded_lake.plans.incremental.batches import split_initial_and_incremental
from guarded_lake.policy import KEY_ID, PATIENT_TOKEN, RUN_DATE
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import union_all
from guarded_lake.sources.tables import SnapshotTable

TRACKED_COLUMNS = ("last_name", "marital", "address", "city", "zip", "phone")
_VALIDITY_TYPES = {"version_no": "int", "valid_from": "string", "valid_to": "string"}


def patient_history_table(lake: Lake) -> SnapshotTable:
    """Return the encrypted SCD2 table, with one row per version.

    `valid_to` is null for the current version, and `seen_in` lists the run dates on which a version was delivered.
    """
    schema = lake.policies["patients"].stored_types
    types = {
        name: schema[name]
        for name in ("id", *TRACKED_COLUMNS, PATIENT_TOKEN, KEY_ID)
        if name in schema
    }
    return SnapshotTable(
        lake.root.child("history", "patients"),
        {**types, **_VALIDITY_TYPES, "seen_in": "array<string>"},
    )


def merge_history(lake: Lake, batch: DataFrame) -> None:
    """Merge a batch of complete deliveries, closing and inserting versions where a tracked column changed.

    Only patients in the batch are decrypted and recomputed. Each version records every delivery it appeared
    in, so out-of-order deliveries produce the same history as in-order ones.
    """
    policy = lake.policies["patients"]
    target = patient_history_table(lake)
    existing = target.read()
    incoming = valid_rows(batch, policy)
    incoming_ids = incoming.select("id").distinct()
    matched = lake.cipher.unseal(existing.join(incoming_ids, "id", "left_semi"), policy)
    observations = union_all(
        [
            dedupe_deliveries(incoming, policy).select(
                "id", RUN_DATE, *TRACKED_COLUMNS, lit(False).alias("is_stored")
            ),
            matched.select(
                "id",
                explode("seen_in").alias(RUN_DATE),
                *TRACKED_COLUMNS,
                lit(True).alias("is_stored"),
            ),
        ]
    )
    unchanged = existing.join(incoming_ids, "id", "left_anti")
    target.publish(
        unchanged.unionByName(
            lake.cipher.seal(_build_scd2_versions(observations), policy)
        )
    )


def _build_scd2_versions(observations: DataFrame) -> DataFrame:
    """Collapse each patient's consecutive rows with identical tracked values into SCD2 versions.

    Each window partition contains at most two rows per delivery.
    """
    patient_window = Window.partitionBy("id")
    ordered_window = patient_window.orderBy(RUN_DATE, "is_stored")
    tracked_values = struct(*TRACKED_COLUMNS)
    return (
        observations.withColumn(
            "replaced", lag(RUN_DATE).over(ordered_window).eqNullSafe(col(RUN_DATE))
        )
        .filter("NOT replaced")
        .withColumn(
            "changed",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(ordered_window)),
        )
        .withColumn("version_no", count_if("changed").over(ordered_window).cast("int"))
        .groupBy("id", "version_no", *TRACKED_COLUMNS)
        .agg(sort_array(collect_list(RUN_DATE)).alias("seen_in"))
        .withColumn("valid_from", get("seen_in", 0))
        .withColumn(
            "valid_to", lead("valid_from").over(patient_window.orderBy("version_no"))
        )
    )


def patient_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encrypted history table from the patient deliveries, and return its decrypted rows."""
    lake = create_sandbox_lake(spark)
    for batch in split_initial_and_incremental(
        Records.from_folder(spark, data_dir).delivered("patients")
    ):
        merge_history(lake, batch)
    decrypted = lake.cipher.unseal(
        patient_history_table(lake).read(), lake.policies["patients"]
    )
    return decrypted.select("id", *_VALIDITY_TYPES, *TRACKED_COLUMNS)
