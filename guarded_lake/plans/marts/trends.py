"""Time series and rate marts that complement the standard count marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    rank,
    trunc,
    when,
)

from guarded_lake.functions.parsing import age_band, parse_date, parse_month
from guarded_lake.operators.joins import join_dimension
from guarded_lake.policy import BIRTH_YEAR, today
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake

REPORTING_YEAR = 2025


def condition_cases(records: Records) -> DataFrame:
    """Count cases, patients and newly diagnosed patients per condition code and month."""
    conditions = records.current(
        "conditions", "code", "patient", "start_at"
    ).withColumn("month", parse_month("start_at"))
    per_patient = (
        conditions.filter(isnotnull("month"))
        .groupBy("code", "patient", "month")
        .count()
    )
    # Pre-aggregation limits each window partition to one row per month, regardless of the number of conditions.
    is_first = col("month") == F.min("month").over(
        Window.partitionBy("code", "patient")
    )
    return (
        per_patient.withColumn("is_first", is_first)
        .groupBy("code", "month")
        .agg(
            F.sum("count").alias("cases"),
            count("*").alias("patients"),
            count_if("is_first").alias("new_patients"),
        )
    )


def prescriptions_by_month(records: Records) -> DataFrame:
    """Count prescriptions per description and month, with the month-over-month change and rank within the month."""
    counts = (
        records.current("medications", "description", "start_at")
        .groupBy(
            "description", trunc(parse_date("start_at"), "month").alias("first_day")
        )
        .agg(count("*").alias("prescription_count"))
        .filter(isnotnull("first_day"))
    )
    window = Window.partitionBy("description").orderBy("first_day")
    is_consecutive_month = lag("first_day").over(window) == add_months("first_day", -1)
    previous_month_count = when(
        is_consecutive_month, lag("prescription_count").over(window)
    ).otherwise(0)
    return counts.select(
        "description",
        date_format("first_day", "yyyy-MM").alias("month"),
        "prescription_count",
        (col("prescription_count") - previous_month_count).alias("count_change"),
        rank()
        .over(Window.partitionBy("first_day").orderBy(desc("prescription_count")))
        .alias("month_rank"),
    )


def prevalence_rates(records: Records, year: int = REPORTING_YEAR) -> DataFrame:
    """Compute the fraction of patients with each code, per ten-year age group as of `year` and for 'all' ages."""
    age_group = coalesce(age_band(lit(year), BIRTH_YEAR).cast("string"), lit("unknown"))
    patients = records.current("patients", "id", BIRTH_YEAR).select(
        col("id").alias("patient"), age_group.alias("age_group")
    )
    diagnoses = records.valid("conditions").select("patient", "code").distinct()
    age_group_rollup = explode(array("age_group", lit("all"))).alias("age_group")
    affected_counts = (
        join_dimension(diagnoses, patients, "patient")
        .select("code", age_group_rollup)
        .groupBy("code", "age_group")
        .agg(count("*").alias("affected"))
    )
    population = (
        patients.select(age_group_rollup)
        .groupBy("age_group")
        .agg(count("*").alias("population"))
    )
    return join_dimension(affected_counts, population, "age_group").selectExpr(
        "code",
        "age_group",
        "affected",
        "population",
        "affected / population AS prevalence",
    )


def monthly_condition_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the mart of monthly cases and newly diagnosed patients per condition."""
    cases = condition_cases(Records.from_folder(spark, data_dir))
    return create_sandbox_lake(spark).publish_mart(
        "condition_cases", cases, today(), ["conditions"]
    )


def medication_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prescription counts per medication, with the month-over-month change and rank."""
    return prescriptions_by_month(Records.from_folder(spark, data_dir))


def prevalence_rates_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prevalence of each condition, per age group and overall."""
    return prevalence_rates(Records.from_folder(spark, data_dir))
