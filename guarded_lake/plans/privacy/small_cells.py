"""Small-cell suppression for published counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when

from guarded_lake.functions.parsing import age_band, parse_month, parse_year
from guarded_lake.operators.suppression import suppress_with_totals
from guarded_lake.policy import BIRTH_YEAR, MIN_PUBLISHED_COUNT, today
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake

PLAUSIBLE_MONTHS = ("1900-01", "2099-12")


def publishable_prevalence(
    records: Records, threshold: int = MIN_PUBLISHED_COUNT
) -> DataFrame:
    """Count distinct patients per code, age band and gender, replacing counts below `threshold` with null."""
    # The count only needs one row per patient, code and year, so deduplicate first to avoid join skew.
    conditions = (
        records.valid("conditions")
        .select("patient", "code", parse_year("start_at").alias("year"))
        .distinct()
    )
    patients = records.current(
        "patients", "id", BIRTH_YEAR, "gender"
    ).withColumnRenamed("id", "patient")
    counts = (
        conditions.join(patients, "patient")
        .groupBy("code", age_band("year", BIRTH_YEAR).alias("age_band"), "gender")
        .agg(count_distinct("patient").alias("patients"))
    )
    is_suppressed = col("patients") < threshold
    output_columns = {
        "suppressed": is_suppressed,
        "distinct_patients": when(~is_suppressed, col("patients")),
    }
    return counts.withColumns(output_columns).drop("patients")


def publishable_monthly_cases(
    records: Records, threshold: int = MIN_PUBLISHED_COUNT
) -> DataFrame:
    """Count dated conditions per code and month, with complementary suppression so small cells can't be derived.

    Total rows have a null code or month. Each distinct month adds a cell for every code, so months outside
    `PLAUSIBLE_MONTHS` are grouped into a single 'implausible' bucket.
    """
    month = parse_month("start_at")
    month_label = when(month.between(*PLAUSIBLE_MONTHS), month).otherwise("implausible")
    conditions = records.current("conditions", "code", "patient", "start_at").filter(
        month.isNotNull()
    )
    counts = suppress_with_totals(
        conditions.withColumn("month", month_label),
        "code",
        "month",
        threshold,
        person="patient",
    )
    return counts.withColumnRenamed("count", "cases")


def suppress_small_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish condition prevalence by age band and gender, suppressing counts of fewer than 11 patients."""
    prevalence = publishable_prevalence(Records.from_folder(spark, data_dir))
    return create_sandbox_lake(spark).publish_mart(
        "published_prevalence", prevalence, today(), ["patients", "conditions"]
    )


def complementary_cell_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly condition counts with row and column totals, applying complementary suppression."""
    cases = publishable_monthly_cases(Records.from_folder(spark, data_dir))
    return create_sandbox_lake(spark).publish_mart(
        "published_monthly_cases", cases, today(), ["conditions"]
    )
