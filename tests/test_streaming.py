"""Tests that streaming jobs match their batch results despite out-of-order input and a crash between write and commit."""

from __future__ import annotations

import io
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from guarded_lake import Lake, Records, session
from guarded_lake.plans.access.gate import AccessGate
from guarded_lake.plans.curation.deliveries import store_curated
from guarded_lake.policy import CONDITIONS, OBSERVATIONS
from guarded_lake.session import create_local_df
from guarded_lake.sources.inputs import INPUT_SCHEMAS, stream_input
from guarded_lake.sources.tables import SnapshotTable
from guarded_lake.streaming.curation import ObservationCuration, ProcedureLinking
from guarded_lake.streaming.marts import ConditionPrevalence, EncounterVolume
from guarded_lake.streaming.micro_batches import BatchLog, StreamJob, key_bucket
from guarded_lake.streaming.monitoring import AccessSessions, DenialAlerts
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_delivery_df,
    plan_text,
    read_data_files,
    table_rows,
    write_parquet,
)

NUM_FILES = 3


@pytest.fixture
def dirty(data_dirs) -> str:
    return data_dirs["dirty"]


@pytest.fixture
def stream_with_a_crash(spark, lake: Lake, dirty: str, tmp_path: Path):
    """Run a job on shuffled input, one file per micro-batch. The second batch is written but not committed, forcing a replay."""

    def run(job_class: type[StreamJob], *tables: str):
        for table in tables:
            rows = table_rows(dirty, table)
            Random(table).shuffle(rows)
            for part in range(NUM_FILES):
                path = tmp_path / f"{table}.parquet" / f"{part}.parquet"
                write_parquet(path, rows[part::NUM_FILES], INPUT_SCHEMAS[table])
        applied_batch_ids = []

        class CrashingJob(job_class):
            def apply(self, batch_df, batch_id):
                super().apply(batch_df, batch_id)
                applied_batch_ids.append(batch_id)
                if applied_batch_ids == [0, 1]:
                    raise OSError("power cut")

        streams = [
            stream_input(spark, str(tmp_path), table, batch_bytes=1) for table in tables
        ]
        with pytest.raises(StreamingQueryException, match="power cut"):
            CrashingJob(lake).catch_up(*streams)
        resumed_job = CrashingJob(Lake(spark, lake.root.path, lake.keyring))
        resumed_job.catch_up(*streams)
        assert applied_batch_ids == [0, 1, 1, 2]
        return resumed_job

    return run


def test_observation_curation(stream_with_a_crash, lake, dirty):
    job = stream_with_a_crash(ObservationCuration, "raw_observations")
    assert_matches_sql(
        lake.cipher.unseal(job.curated.read(), OBSERVATIONS),
        dirty,
        "stream_curate_observations",
    )
    rejected_rows = [
        row
        for row in table_rows(dirty, "raw_observations")
        if None in map(row.get, OBSERVATIONS.required)
    ]
    assert job.quarantine.read().filter(
        "_reject_reason LIKE 'missing%'"
    ).count() == len(rejected_rows)


def test_procedure_linking(stream_with_a_crash, dirty):
    job = stream_with_a_crash(ProcedureLinking, "raw_encounters", "raw_procedures")
    assert_matches_sql(job.procedures(), dirty, "stream_link_procedures")


def test_encounter_volume(stream_with_a_crash, dirty):
    job = stream_with_a_crash(EncounterVolume, "raw_encounters")
    assert_matches_sql(job.mart.read(), dirty, "stream_encounter_volume")


def test_condition_prevalence(stream_with_a_crash, spark, lake, dirty):
    records = Records.from_folder(spark, dirty)
    store_curated(lake, "patients", records.delivered("patients"))
    job = stream_with_a_crash(ConditionPrevalence, "raw_conditions")
    assert_matches_sql(job.mart.read(), dirty, "stream_condition_prevalence")
    conditions_df = records.current("conditions", "patient")
    unmatched_df = conditions_df.join(
        records.valid("patients"), expr("patient = id"), "left_anti"
    )
    assert to_multiset(
        lake.cipher.unseal(job.unmatched.read(), CONDITIONS), "patient"
    ) == to_multiset(unmatched_df)


def test_denial_alerts(stream_with_a_crash, dirty):
    job = stream_with_a_crash(DenialAlerts, "audit_lines")
    assert_matches_sql(job.alerts.read(), dirty, "stream_denial_alerts")


def test_access_sessions(stream_with_a_crash, dirty):
    job = stream_with_a_crash(AccessSessions, "access_requests")
    assert_matches_sql(job.sessions.read(), dirty, "stream_access_sessions")


def test_file_and_partition_counts_stay_low_across_batches(spark, lake):
    log = BatchLog(lake.root.child("log"), {"key": "string"}, key_bucket("key"))
    counts_table = SnapshotTable(lake.root.child("counts"), {"id": "bigint"}, folders=3)

    def make_keys_df(batch_id: int):
        return spark.range(
            10 * batch_id, 10 * batch_id + 10, numPartitions=1
        ).selectExpr("string(id) AS key")

    for batch_id in [*range(16), 15, 16]:
        log.add(make_keys_df(batch_id), batch_id)
        counts_table.publish(spark.range(0, batch_id, numPartitions=1), batch_id)
    assert to_multiset(log.read()) == to_multiset(zip(map(str, range(170))))
    assert (counts_table.read().count(), counts_table.read(before=16).count()) == (
        16,
        15,
    )
    assert len(counts_table.all_versions().partitions()) == 3

    arrow_tables = [
        pq.read_table(io.BytesIO(content))
        for content in read_data_files(log.table.folder).values()
    ]
    buckets_per_file = [
        table["bucket"].to_pylist() for table in arrow_tables if table.num_rows
    ]
    assert (
        len(arrow_tables) == len(log.table.partitions()) == 7
        and not log.table.leftovers()
    )
    assert len(buckets_per_file) == 2 and all(
        buckets == sorted(buckets) for buckets in buckets_per_file
    )
    matches_df = log.earlier_matches(make_keys_df(3), "key", 17)
    assert to_multiset(matches_df) == to_multiset(
        make_keys_df(3)
    ) and "In(bucket" in plan_text(matches_df)


def test_birth_years_are_recomputed_only_when_patients_change(spark, lake):
    job = ConditionPrevalence(lake)
    store_curated(lake, "patients", make_delivery_df(spark, "patients", {}))
    for batch_id in range(3):
        if batch_id == 2:
            store_curated(
                lake,
                "patients",
                make_delivery_df(
                    spark, "patients", {"birthdate": "1950-01-01", "run_date": "2025"}
                ),
            )
        job.apply(
            make_delivery_df(
                spark, "conditions", {"start_at": "2024-01-01", "code": str(batch_id)}
            ),
            batch_id,
        )
    assert job.birth_years.versions() == [0, 1]
    mart_df = (
        AccessGate(lake).mart("analyst", "live_condition_prevalence", limit=None).rows
    )
    assert to_multiset(mart_df) == to_multiset([(None, 30, 2), (None, 70, 1)])


def test_late_request_merges_sessions_across_midnight_without_scratch_table(
    spark, lake, monkeypatch
):
    job = AccessSessions(lake)
    midnight = datetime(2025, 12, 2, tzinfo=timezone.utc)
    monkeypatch.setattr(
        session,
        "new_scratch_folder",
        lambda _: pytest.fail("a batch asked for scratch space"),
    )
    for batch_id, minute_offsets in enumerate([(-20, -10, 20), (5,)]):
        rows = [
            (offset, midnight + timedelta(minutes=offset), 1, "analyst", "t", None)
            for offset in minute_offsets
        ]
        job.apply(
            job.prepare(create_local_df(spark, rows, INPUT_SCHEMAS["access_requests"])),
            batch_id,
        )
    assert to_multiset(job.sessions.read(), "requests", "end_day") == to_multiset(
        [(4, "2025-12-02")]
    )
