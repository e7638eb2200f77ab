"""Prescription history: treatment episodes and the latest blood pressure reading as of each prescription."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_date

from guarded_lake.functions.parsing import parse_date, parse_number
from guarded_lake.operators.intervals import with_run_start
from guarded_lake.operators.joins import as_of_join
from guarded_lake.records import Records

EPISODE_GAP_DAYS = 30
ONGOING_UNTIL = date(2025, 12, 31)
SYSTOLIC_PRESSURE = "V02"
READING_VALID_DAYS = 365


def episodes(
    records: Records,
    gap_days: int = EPISODE_GAP_DAYS,
    ongoing_until: date = ONGOING_UNTIL,
) -> DataFrame:
    """Merge prescriptions that overlap or are at most `gap_days` apart into episodes, per patient and code."""
    group_keys = ["patient", "code"]
    intervals = records.current(
        "medications", *group_keys, "start_at", "stop_at"
    ).withColumns(
        {
            "start": parse_date("start_at"),
            "end": coalesce(parse_date("stop_at"), lit(ongoing_until)),
        }
    )
    intervals_by_start = (
        intervals.filter("start <= end")
        .groupBy(*group_keys, "start")
        .agg(F.max("end").alias("end"), count("*").alias("prescriptions"))
    )
    return (
        with_run_start(
            intervals_by_start,
            group_keys,
            "start",
            "end",
            lit(gap_days),
            "episode_start",
        )
        .groupBy(*group_keys, "episode_start")
        .agg(
            F.max("end").alias("episode_end"),
            F.sum("prescriptions").alias("prescriptions"),
        )
    )


def prescriptions_with_pressure(
    records: Records, valid_days: int = READING_VALID_DAYS
) -> DataFrame:
    """Join each prescription to the patient's maximum systolic pressure on the latest reading date as of its start."""
    # Duplicates don't affect the daily maximum, so skip deduplicating the large observations table.
    readings = (
        records.valid("observations")
        .filter(col("code") == SYSTOLIC_PRESSURE)
        .groupBy("patient", parse_date("taken_at").alias("reading_date"))
        .agg(F.max(parse_number("obs_value")).alias("systolic"))
        .dropna()
        .withColumn("day", unix_date("reading_date"))
    )
    columns = ("patient", "encounter", "code", "start_at")
    prescriptions = records.current("medications", *columns).withColumn(
        "day", unix_date(parse_date("start_at"))
    )
    joined = as_of_join(prescriptions, readings, ["patient"], "day", valid_days)
    return joined.select(*columns, "reading_date", "systolic")


def medication_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute treatment episodes per patient and medication."""
    return episodes(Records.from_folder(spark, data_dir))


def reading_before_prescription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prescription to the patient's latest systolic pressure within a one-year lookback window."""
    return prescriptions_with_pressure(Records.from_folder(spark, data_dir))
