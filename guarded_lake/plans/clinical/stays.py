"""Inpatient stay metrics: readmission rates and the daily census."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    lower,
    unix_date,
    year,
)

from guarded_lake.functions.parsing import parse_date
from guarded_lake.operators.intervals import compute_daily_coverage
from guarded_lake.operators.joins import as_of_join
from guarded_lake.records import Records

READMISSION_DAYS = 30
CENSUS_FROM = date(2023, 1, 1)
CENSUS_UNTIL = date(2026, 1, 1)


def visits(records: Records) -> DataFrame:
    """Return encounters with id, patient, organization, lowercase encounter_class, start_day and stop_day."""
    columns = (
        "id",
        "patient",
        "organization",
        "encounter_class",
        "start_at",
        "stop_at",
    )
    return records.current("encounters", *columns).select(
        "id",
        "patient",
        "organization",
        lower("encounter_class").alias("encounter_class"),
        parse_date("start_at").alias("start_day"),
        parse_date("stop_at").alias("stop_day"),
    )


def is_inpatient_stay() -> Column:
    """Return a predicate matching inpatient visits with valid dates and `start_day` on or before `stop_day`."""
    return expr("encounter_class = 'inpatient' AND start_day <= stop_day")


def with_readmission(
    stays: DataFrame, window_days: int = READMISSION_DAYS
) -> DataFrame:
    """Add `readmitted`: whether the patient is admitted to any organization 1 to `window_days` days after discharge."""
    # Negate the dates so the as-of join searches forward, starting on the day after discharge.
    admissions = stays.select(
        "patient", (-unix_date("start_day")).alias("tick")
    ).distinct()
    discharges = stays.withColumn("tick", -(unix_date("stop_day") + 1))
    joined = as_of_join(
        discharges,
        admissions.withColumn("readmitted", lit(True)),
        ["patient"],
        "tick",
        window_days - 1,
    )
    return joined.drop("tick").fillna(False, ["readmitted"])


def readmissions(records: Records) -> DataFrame:
    """Compute the stay count, readmission count and readmission rate per organization and discharge year."""
    return (
        with_readmission(visits(records).filter(is_inpatient_stay()))
        .groupBy("organization", year("stop_day").alias("discharge_year"))
        .agg(
            count("*").alias("stays"), count_if("readmitted").alias("readmitted_stays")
        )
        .withColumn("readmission_rate", col("readmitted_stays") / col("stays"))
    )


def census(
    records: Records, first_day: date = CENSUS_FROM, until: date = CENSUS_UNTIL
) -> DataFrame:
    """Count stays and distinct patients per organization for each night from `first_day` to `until` (exclusive)."""
    clipped_dates = {
        "start_day": greatest("start_day", lit(first_day)),
        "stop_day": least("stop_day", lit(until)),
    }
    stays = visits(records).filter(is_inpatient_stay()).withColumns(clipped_dates)
    daily_counts = compute_daily_coverage(
        stays, "organization", "patient", "start_day", "stop_day"
    )
    return daily_counts.toDF("organization", "census_day", "stays", "patients")


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day readmission rates for inpatient stays."""
    return readmissions(Records.from_folder(spark, data_dir))


def daily_inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays and patients per organization for each night from 2023 through 2025."""
    return census(Records.from_folder(spark, data_dir))
