"""The three standard marts: condition prevalence, encounter volume and medication counts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from guarded_lake.catalog import MartEntry
from guarded_lake.functions.parsing import age_band, month_label, parse_year
from guarded_lake.lake import Lake
from guarded_lake.operators.shaping import collect_run_dates, total
from guarded_lake.plans.curation.deliveries import store_curated
from guarded_lake.policy import BIRTH_YEAR, RUN_DATE, today
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import create_local_df, run_concurrently, union_all


def condition_prevalence(records: Records) -> DataFrame:
    """Count the conditions of known patients by description and age band.

    `patient_count` counts conditions; `distinct_patients` counts people. Conditions are pre-aggregated by patient,
    description and year, so each patient's join input is bounded by the number of codes and years.
    The distinct patient count then reuses the join's partitioning.
    """
    per_patient = (
        records.current("conditions", "patient", "description", "start_at")
        .groupBy("patient", "description", parse_year("start_at").alias("year"))
        .count()
    )
    patients = records.current("patients", "id", BIRTH_YEAR).withColumnRenamed(
        "id", "patient"
    )
    return (
        per_patient.join(patients, "patient")
        .groupBy("description", age_band("year", BIRTH_YEAR).alias("age_band"))
        .agg(
            F.sum("count").alias("patient_count"),
            count_distinct("patient").alias("distinct_patients"),
        )
    )


def encounter_volume(records: Records) -> DataFrame:
    """Count encounters per month. A corrected encounter counts only in the month of its latest version."""
    by_month = records.current("encounters", "start_at").groupBy(
        month_label("start_at").alias("month")
    )
    return by_month.agg(count("*").alias("encounter_count"))


def prescription_counts(records: Records) -> DataFrame:
    """Count prescriptions per description across all dates."""
    medications = records.current("medications", "description")
    return medications.groupBy("description").agg(
        count("*").alias("prescription_count")
    )


def prescription_counts_per_delivery(records: Records) -> DataFrame:
    """Count prescriptions per description separately for each run date."""
    medications = records.valid("medications").distinct()
    return medications.groupBy(RUN_DATE, "description").agg(
        count("*").alias("prescription_count")
    )


@dataclass(frozen=True)
class Mart:
    """Definition of an aggregate table that is built on every run.

    `measure` names the column that counts source rows. See `MartEntry` for the other metadata fields.
    """

    name: str
    sources: tuple[str, ...]
    types: Mapping[str, str]
    measure: str
    order: tuple[str, ...]
    summarise: Callable[[Records], DataFrame]

    @property
    def entry(self) -> MartEntry:
        return MartEntry(self.name, self.sources, self.types, self.order)

    def build(self, lake: Lake, records: Records, run_date: str) -> DataFrame:
        """Aggregate the records, overwrite only the `run_date` partition and return the stored rows."""
        return lake.publish_mart(
            self.name, self.summarise(records), run_date, self.sources, self.order
        )


CONDITION_PREVALENCE = Mart(
    "condition_prevalence",
    sources=("patients", "conditions"),
    types={
        "description": "string",
        "age_band": "int",
        "patient_count": "bigint",
        "distinct_patients": "bigint",
    },
    measure="patient_count",
    order=("description", "age_band", "-run_date"),
    summarise=condition_prevalence,
)
ENCOUNTER_VOLUME = Mart(
    "encounter_volume",
    sources=("encounters",),
    types={"month": "string", "encounter_count": "bigint"},
    measure="encounter_count",
    order=("month", "-run_date"),
    summarise=encounter_volume,
)
MEDICATION_TREND = Mart(
    "medication_trend",
    sources=("medications",),
    types={"description": "string", "prescription_count": "bigint"},
    measure="prescription_count",
    order=("-prescription_count", "-run_date", "description"),
    summarise=prescription_counts,
)
MARTS: Mapping[str, Mart] = {
    mart.name: mart
    for mart in (CONDITION_PREVALENCE, ENCOUNTER_VOLUME, MEDICATION_TREND)
}


def build_marts(
    lake: Lake, run_date: str, as_of: bool = False, deduplicated: Collection[str] = ()
) -> DataFrame:
    """Build the standard marts from the curated zone without decrypting, and return row counts for each.

    Marts cover the whole zone or, with `as_of`, only the deliveries up to the run date. A mart is skipped if any of
    its source tables is missing from the lake's policy. `deduplicated` lists tables known to have no duplicates.
    """
    records = lake.pseudonymous_records(
        up_to=run_date if as_of else None, deduplicated=deduplicated
    )

    def build_and_count(mart: Mart) -> DataFrame:
        return mart.build(lake, records, run_date).agg(
            lit(mart.name).alias("mart"),
            lit(run_date).alias(RUN_DATE),
            count("*").alias("mart_rows"),
            total(mart.measure).alias("counted_rows"),
        )

    marts = [
        mart for mart in MARTS.values() if set(mart.sources) <= lake.policies.keys()
    ]
    if not marts:
        return create_local_df(
            lake.spark,
            [],
            "mart string, run_date string, mart_rows bigint, counted_rows bigint",
        )
    return union_all(
        run_concurrently(lake.spark, [partial(build_and_count, mart) for mart in marts])
    )


def build_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the marts' source tables and build all three marts for the latest run date."""
    sources = {table for mart in MARTS.values() for table in mart.sources}
    deliveries = Records.from_folder(spark, data_dir).deliveries(*sources)
    latest_run_date = max(collect_run_dates(*deliveries.values()), default=None)
    report = build_marts(
        _sandbox_with_curated(spark, deliveries), latest_run_date or today()
    )
    return report.withColumn(RUN_DATE, lit(latest_run_date).cast("string"))


def condition_prevalence_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store condition prevalence per ten-year age band, joining the encrypted tables on tokens."""
    deliveries = Records.from_folder(spark, data_dir).deliveries(
        *CONDITION_PREVALENCE.sources
    )
    lake = _sandbox_with_curated(spark, deliveries)
    return CONDITION_PREVALENCE.build(lake, lake.pseudonymous_records(), today())


def encounter_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the monthly encounter volume mart."""
    return ENCOUNTER_VOLUME.build(
        create_sandbox_lake(spark), Records.from_folder(spark, data_dir), today()
    )


def medication_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the mart of the most prescribed medications."""
    return MEDICATION_TREND.build(
        create_sandbox_lake(spark), Records.from_folder(spark, data_dir), today()
    )


def _sandbox_with_curated(
    spark: SparkSession, deliveries: Mapping[str, DataFrame]
) -> Lake:
    lake = create_sandbox_lake(spark)
    run_concurrently(
        spark,
        [partial(store_curated, lake, table, df) for table, df in deliveries.items()],
    )
    return lake
