"""Patient chart summaries for clinicians, with one row per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, struct

from guarded_lake.functions.parsing import parse_date, parse_number
from guarded_lake.plans.access.gate import AccessGate
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake

HEART_RATE = "V01"

# Columns that the summary exposes from each table. The role must have access to all of them.
CHART_COLUMNS = {
    "patients": ("id", "first_name", "last_name"),
    "encounters": ("patient", "start_at"),
    "conditions": ("patient", "code", "stop_at"),
    "medications": ("patient", "code", "stop_at"),
    "observations": ("patient", "code", "taken_at", "obs_value"),
}


def patient_charts(records: Records) -> DataFrame:
    """Return each patient's name, encounter summary, active condition and medication counts, and latest heart rate.

    Each table is aggregated to one row per patient before joining, so patients with many rows don't skew the joins.
    """

    def count_active_codes(table: str) -> DataFrame:
        active_records = records.valid(table).filter(isnull("stop_at"))
        return active_records.groupBy("patient").agg(
            count_distinct("code").alias(f"open_{table}")
        )

    encounter_stats = (
        records.current("encounters", "patient", "start_at")
        .groupBy("patient")
        .agg(
            count("*").alias("encounter_count"),
            F.max(parse_date("start_at")).alias("last_visit"),
        )
    )
    rate = parse_number("obs_value")
    is_valid_rate = (
        (col("code") == HEART_RATE)
        & parse_date("taken_at").isNotNull()
        & rate.isNotNull()
    )
    latest_rate = F.max(struct("taken_at", rate.alias("rate")))["rate"]
    heart_rates = (
        records.valid("observations")
        .filter(is_valid_rate)
        .groupBy("patient")
        .agg(latest_rate.alias("heart_rate"))
    )

    chart = records.current("patients", *CHART_COLUMNS["patients"])
    for summary in (
        encounter_stats,
        count_active_codes("conditions"),
        count_active_codes("medications"),
        heart_rates,
    ):
        chart = chart.join(summary.withColumnRenamed("patient", "id"), "id", "left")
    return chart.fillna(0, ["encounter_count", "open_conditions", "open_medications"])


def chart_summary(
    gate: AccessGate, role: str, records: Records | None = None
) -> DataFrame:
    """Authorize the role and return `patient_charts` for `records`, which defaults to the lake's curated zone.

    Raises:
        AccessDenied: the role lacks access to a column in `CHART_COLUMNS`.
    """
    for table, columns in CHART_COLUMNS.items():
        gate.authorize(role, table, columns).raise_if_denied()
    return patient_charts(records or gate.lake.records())


def patient_chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart summary for all patients, with access authorized and logged as a clinician."""
    return chart_summary(
        AccessGate(create_sandbox_lake(spark)),
        "clinician",
        Records.from_folder(spark, data_dir),
    )
