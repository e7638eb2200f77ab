"""Jobs that read views, columns and reports through `AccessGate` as different roles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from guarded_lake.plans.access.gate import AccessGate, Answer
from guarded_lake.plans.curation.deliveries import store_curated
from guarded_lake.plans.marts.summaries import (
    MEDICATION_TREND,
    prescription_counts_per_delivery,
)
from guarded_lake.records import Records
from guarded_lake.sandbox import (
    create_sandbox_lake,
    create_sandbox_with_encrypted_patients,
)
from guarded_lake.session import create_local_df, union_all
from guarded_lake.sources.inputs import read_input, roles_from_grants


def column_response_to_df(spark: SparkSession, response: Answer) -> DataFrame:
    """Convert a single-column response to a DataFrame with one row per value, or one null-valued row if denied."""
    values = (
        response.rows.toDF("cell_value")
        if response.allowed
        else create_local_df(spark, [(None,)], "cell_value string")
    )
    return values.select(
        lit(response.decision.role).alias("role_name"),
        lit(response.decision.columns[0]).alias("column_name"),
        lit(response.allowed).alias("allowed"),
        "cell_value",
    )


def clinician_patient_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decrypted patient records for a clinician, with a per-row count of decryption failures."""
    gate = AccessGate(create_sandbox_with_encrypted_patients(spark, data_dir))
    return gate.view("clinician", "patients", count_bad_cells=True).rows


def analyst_medication_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate medications and return the analyst view, which excludes patient identifiers."""
    lake = create_sandbox_lake(spark)
    store_curated(
        lake,
        "medications",
        Records.from_folder(spark, data_dir).delivered("medications"),
    )
    return AccessGate(lake).view("analyst", "medications").rows


def preview_patient_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the analyst view of the patients table."""
    return (
        AccessGate(create_sandbox_with_encrypted_patients(spark, data_dir))
        .preview("analyst", "patients")
        .rows
    )


def request_single_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request one sensitive and one non-sensitive patient column as each of four roles."""
    roles = ("clinician", "analyst", "billing", "guest")
    gate = _gate_with_granted_roles(spark, data_dir, roles)
    return union_all(
        column_response_to_df(spark, gate.column(role, "patients", column))
        for role in roles
        for column in ("ssn", "zip")
    )


def decrypt_if_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored last names as each of three roles. Values are decrypted or null, never ciphertext or an error."""
    roles = ("clinician", "analyst", "guest")
    gate = _gate_with_granted_roles(spark, data_dir, roles)
    return union_all(
        gate.masked(role, "patients", "last_name").select(
            lit(role).alias("role_name"), "*"
        )
        for role in roles
    )


def read_mart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the medication mart for each delivery, then read its top rows by mart name as an analyst."""
    lake = create_sandbox_lake(spark)
    lake.store_mart(
        MEDICATION_TREND.entry,
        prescription_counts_per_delivery(Records.from_folder(spark, data_dir)),
    )
    return AccessGate(lake).mart("analyst", MEDICATION_TREND.name).rows


def _gate_with_granted_roles(
    spark: SparkSession, data_dir: str, role_names: Sequence[str]
) -> AccessGate:
    roles = roles_from_grants(read_input(spark, data_dir, "role_grants"), role_names)
    return AccessGate(create_sandbox_with_encrypted_patients(spark, data_dir), roles)
