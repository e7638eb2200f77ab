"""Streaming marts, updated incrementally by adding each micro-batch's deltas to the last stored counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower

from guarded_lake.catalog import MartEntry
from guarded_lake.functions.parsing import age_band, month_label, parse_year
from guarded_lake.lake import STREAM_VERSIONS, Lake
from guarded_lake.operators.dedupe import get_latest_per_key
from guarded_lake.operators.joins import join_dimension, filter_by_batch_keys
from guarded_lake.operators.validation import valid_rows
from guarded_lake.plans.curation.deliveries import store_curated
from guarded_lake.policy import BIRTH_YEAR, KEY_ID, PATIENT_TOKEN, RUN_DATE
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import cached, run_concurrently
from guarded_lake.sources.tables import EncryptedTable, SnapshotTable
from guarded_lake.streaming.micro_batches import (
    BatchLog,
    DeduplicatedTable,
    StreamJob,
    add_counts,
    key_bucket,
)

LIVE_VOLUME = MartEntry(
    "live_encounter_volume",
    sources=["encounters"],
    types={"month": "string", "encounter_class": "string", "encounter_count": "bigint"},
    stream="encounter_volume",
)
LIVE_PREVALENCE = MartEntry(
    "live_condition_prevalence",
    sources=["patients", "conditions"],
    types={"description": "string", "age_band": "int", "patient_count": "bigint"},
    stream="condition_prevalence",
)


class EncounterVolume(StreamJob):
    """Count encounters per month and class, retracting the count of any version that is superseded."""

    name = LIVE_VOLUME.stream
    inputs = ("raw_encounters",)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._policy = lake.policies["encounters"]
        # Columns after `encounter_class` can't affect which month and class an encounter is counted in.
        self._compared = [
            *self._policy.columns[: self._policy.columns.index("encounter_class") + 1],
            RUN_DATE,
        ]
        types = {
            name: self._policy.stored_types[name]
            for name in (*self._compared, PATIENT_TOKEN, KEY_ID)
        }
        self.versions = BatchLog(self.folder.child("versions"), types, key_bucket("id"))
        self.mart = lake.stream_mart(LIVE_VOLUME)

    def prepare(self, encounters: DataFrame) -> DataFrame:
        return valid_rows(encounters, self._policy).select(*self._compared)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = list(self._policy.key)
        cipher = self.lake.cipher
        encrypted_df = self.versions.earlier_matches(batch, "id", batch_id)
        with cached(
            cipher.unseal(encrypted_df, self._policy).select(*self._compared)
        ) as history_df:
            old_df = get_latest_per_key(history_df, key_cols)
            new_df = get_latest_per_key(history_df.unionByName(batch), key_cols)
            add_counts(
                self.lake,
                LIVE_VOLUME,
                self._counted(new_df, 1).union(self._counted(old_df, -1)),
                batch_id,
            )
        self.versions.add(
            cipher.seal(get_latest_per_key(batch, key_cols), self._policy), batch_id
        )

    def sealed_tables(self) -> list[EncryptedTable]:
        return [EncryptedTable(self.versions.table, self._policy)]

    @staticmethod
    def _counted(encounters: DataFrame, delta: int) -> DataFrame:
        return encounters.select(
            month_label("start_at").alias("month"),
            lower("encounter_class").alias("encounter_class"),
            lit(delta).alias("encounter_count"),
        )


class ConditionPrevalence(StreamJob):
    """Count conditions per description and age band. Rows that match no curated patient are stored separately."""

    name = LIVE_PREVALENCE.stream
    inputs = ("raw_conditions",)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.conditions = DeduplicatedTable(
            self.folder.child("conditions"), lake, "conditions"
        )
        self.unmatched = BatchLog(self.folder.child("unmatched"), self.conditions.types)
        self.mart = lake.stream_mart(LIVE_PREVALENCE)
        types = {PATIENT_TOKEN: "binary", BIRTH_YEAR: "int"}
        self.birth_years = SnapshotTable(
            self.folder.child("birth_years"), types, STREAM_VERSIONS
        )
        self._patient_files: set[str] | None = None

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.conditions.add_unseen(batch, batch_id)
        new_df = self.conditions.read(batch_id)
        with cached(
            filter_by_batch_keys(self._current_birth_years(), new_df, PATIENT_TOKEN)
        ) as patients:
            age = age_band(parse_year("start_at"), BIRTH_YEAR).alias("age_band")
            deltas = join_dimension(new_df, patients, PATIENT_TOKEN).select(
                "description", age, lit(1).alias("patient_count")
            )
            run_concurrently(
                self.lake.spark,
                [
                    partial(
                        self.unmatched.add,
                        join_dimension(new_df, patients, PATIENT_TOKEN, "left_anti"),
                        batch_id,
                    ),
                    partial(add_counts, self.lake, LIVE_PREVALENCE, deltas, batch_id),
                ],
            )

    def sealed_tables(self) -> list[EncryptedTable]:
        tables = (
            self.conditions.table,
            self.unmatched.table,
            self.birth_years.all_versions(),
        )
        return [
            EncryptedTable(table, self.lake.policies["conditions"]) for table in tables
        ]

    def _current_birth_years(self) -> DataFrame:
        """Return each patient's latest birth year, refreshed on first use and when the curated patients change."""
        patient_files = set(self.lake.stored("patients").inputFiles())
        if patient_files != self._patient_files:
            latest_df = self.lake.pseudonymous_records().current(
                "patients", "id", BIRTH_YEAR
            )
            self.birth_years.publish(
                latest_df.toDF(PATIENT_TOKEN, BIRTH_YEAR).orderBy(PATIENT_TOKEN)
            )
            self._patient_files = patient_files
        return self.birth_years.read()


def stream_encounter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly encounter counts by class from a stream in which corrections replace earlier versions."""
    job = EncounterVolume(create_sandbox_lake(spark))
    job.catch_up(*job.streams_from(data_dir))
    return job.mart.read()


def stream_condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the patients, and then maintain the prevalence mart from a stream of conditions."""
    lake = create_sandbox_lake(spark)
    store_curated(
        lake, "patients", Records.from_folder(spark, data_dir).delivered("patients")
    )
    job = ConditionPrevalence(lake)
    job.catch_up(*job.streams_from(data_dir))
    return job.mart.read()
