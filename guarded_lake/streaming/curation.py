"""Streaming curation of observations, and of procedures that are buffered until their encounter arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from guarded_lake.lake import Lake, quarantine_policy
from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.protection import ROW_TOKEN
from guarded_lake.operators.shaping import with_table_name
from guarded_lake.operators.validation import valid_rows
from guarded_lake.plans.curation.deliveries import prepare_quarantine_rows
from guarded_lake.policy import PATIENT_TOKEN
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import cached, run_concurrently, union_all
from guarded_lake.sources.tables import EncryptedTable
from guarded_lake.streaming.micro_batches import (
    BatchLog,
    DeduplicatedTable,
    StreamJob,
    key_bucket,
)

VISIT_TOKEN = "visit_token"

_VISIT_KEY_COLUMNS = ("encounter", "patient")


class ObservationCuration(StreamJob):
    """Deduplicates, encrypts and stores valid observations, and quarantines invalid ones with a reason."""

    name = "observations"
    inputs = ("raw_observations",)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.curated = DeduplicatedTable(
            self.folder.child("curated"), lake, "observations"
        )
        self.quarantine = BatchLog(
            self.folder.child("quarantine"), lake.quarantine("observations").types
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = prepare_quarantine_rows(self.lake, "observations", batch_df)
        run_concurrently(
            self.lake.spark,
            [
                partial(self.curated.add_unseen, batch_df, batch_id),
                partial(self.quarantine.add, rejected_df, batch_id),
            ],
        )

    def sealed_tables(self) -> list[EncryptedTable]:
        policy = self.lake.policies["observations"]
        return [
            EncryptedTable(self.curated.table, policy),
            EncryptedTable(self.quarantine.table, quarantine_policy(policy)),
        ]


class ProcedureLinking(StreamJob):
    """Emits a procedure once a valid encounter with the same encounter id and patient has arrived, in either order.

    The join key on both sides is a token of the encounter id and patient, so stored data is never decrypted.
    """

    name = "procedures"
    inputs = ("raw_encounters", "raw_procedures")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        token_types = {VISIT_TOKEN: "binary", PATIENT_TOKEN: "binary"}
        self.visits = BatchLog(
            self.folder.child("visits"), token_types, key_bucket(VISIT_TOKEN)
        )
        self.arrived = DeduplicatedTable(
            self.folder.child("arrived"),
            lake,
            "procedures",
            visit_token=_VISIT_KEY_COLUMNS,
        )
        self.linked = BatchLog(self.folder.child("linked"), self.arrived.types)

    def prepare(self, encounters_df: DataFrame, procedures_df: DataFrame) -> DataFrame:
        visits_df = valid_rows(
            encounters_df, self.lake.policies["encounters"]
        ).selectExpr("id AS encounter", "patient")
        return union_all(
            [
                with_table_name(visits_df, "encounters"),
                with_table_name(procedures_df, "procedures"),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        visit_keys_df = (
            batch_df.filter("table_name = 'encounters'")
            .select(*_VISIT_KEY_COLUMNS)
            .distinct()
        )
        token_columns = {
            VISIT_TOKEN: self.lake.cipher.row_token(_VISIT_KEY_COLUMNS),
            PATIENT_TOKEN: self.lake.cipher.link_token("patient"),
        }
        with cached(visit_keys_df.withColumns(token_columns)) as visits_df:
            run_concurrently(
                self.lake.spark,
                [
                    partial(
                        self.visits.add,
                        self.visits.unseen(visits_df, VISIT_TOKEN, batch_id),
                        batch_id,
                    ),
                    partial(
                        self.arrived.add_unseen,
                        batch_df.filter("table_name = 'procedures'"),
                        batch_id,
                    ),
                ],
            )
        # Whichever side arrives last triggers the match, so unmatched procedures never need to be reprocessed.
        new_visits_df = self.visits.read(batch_id)
        new_procedures_df = self.arrived.read(batch_id)
        candidate_visits_df = new_visits_df.unionByName(
            self.visits.earlier_matches(new_procedures_df, VISIT_TOKEN, batch_id)
        )
        late_matches_df = self.arrived.earlier_matches(
            new_visits_df, VISIT_TOKEN, batch_id
        )
        self.linked.add(
            join_dimension(
                new_procedures_df, candidate_visits_df, VISIT_TOKEN, "left_semi"
            ).unionByName(late_matches_df),
            batch_id,
        )

    def sealed_tables(self) -> list[EncryptedTable]:
        logs = (self.visits, self.arrived, self.linked)
        return [
            EncryptedTable(log.table, self.lake.policies["procedures"]) for log in logs
        ]

    def procedures(self) -> DataFrame:
        """Return all procedures received so far, encrypted, with status 'linked' or 'waiting'."""
        linked_df = self.linked.read()
        dfs_by_status = {
            "linked": linked_df,
            "waiting": self.arrived.read().join(linked_df, ROW_TOKEN, "left_anti"),
        }
        return union_all(
            df.withColumn("status", lit(status)) for status, df in dfs_by_status.items()
        )


def stream_curate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate observations from a file stream and return the stored table, decrypted."""
    lake = create_sandbox_lake(spark)
    job = ObservationCuration(lake)
    policy = lake.policies["observations"]
    job.catch_up(*job.streams_from(data_dir))
    return lake.cipher.unseal(job.curated.read(), policy).select(*policy.columns)


def stream_link_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream encounters and procedures, and report whether each procedure matched an encounter."""
    job = ProcedureLinking(create_sandbox_lake(spark))
    job.catch_up(*job.streams_from(data_dir))
    return job.procedures().select("encounter", "code", "start_at", "status")
