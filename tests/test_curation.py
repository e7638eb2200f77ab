"""Storage-level tests for curation, backfills and purges. All patient data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit, raise_error, when

from guarded_lake import Keyring, Lake
from guarded_lake.config import table_policies
from guarded_lake.errors import CheckFailed, KeyringError
from guarded_lake.lake import quarantine_policy
from guarded_lake.plans.curation import accounting, retention
from guarded_lake.plans.curation.accounting import (
    curate_all_tables,
    curate_runs,
    rerun_deliveries,
    count_stored_rows,
)
from guarded_lake.plans.curation.backfill import Backfill
from guarded_lake.plans.curation.compaction import compact_table
from guarded_lake.plans.curation.deliveries import store_deliveries
from guarded_lake.plans.curation.retention import (
    erase_patients,
    find_expired_patients,
    tokenize_patient_ids,
)
from guarded_lake.session import create_local_df, materialize
from tests.support import RUN_DATE, to_multiset, make_delivery_df, read_data_files

LATER_RUN_DATE = "2024-04-01"


def test_report_reconciles_row_counts_and_shows_zeros_for_missing_tables(spark, lake):
    patients = make_delivery_df(
        spark,
        "patients",
        {},
        {"city": "Oak"},
        {"id": "p2", "ssn": None},
        {"id": "p3", "ssn": "  "},
    )
    report = to_multiset(curate_runs(lake, {"patients": patients}, [RUN_DATE]))
    missing_table_rows = [
        (table, RUN_DATE, 0, 0, 0, 0, 0)
        for table in lake.policies
        if table != "patients"
    ]
    assert report == to_multiset(
        [("patients", RUN_DATE, 4, 1, 1, 2, 2), *missing_table_rows]
    )


def test_skips_tables_missing_from_input_folder(spark, tmp_path):
    make_delivery_df(spark, "conditions", {}).write.parquet(
        str(tmp_path / "raw_conditions.parquet")
    )
    assert to_multiset(
        curate_all_tables(spark, str(tmp_path)), "written_rows"
    ) == to_multiset(zip([1, 0, 0, 0, 0, 0]))


def test_curates_only_requested_run_dates_across_write_batches(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(accounting, "RUN_DATES_PER_WRITE", 2)
    df = make_delivery_df(
        spark, "conditions", *[{"run_date": run_date} for run_date in "abcd"]
    )
    report = curate_runs(lake, {"conditions": df}, ["a", "b", "d"]).filter(
        "written_rows = 1"
    )
    assert (
        to_multiset(report, "run_date")
        == to_multiset(lake.stored("conditions"), "run_date")
        == to_multiset(zip("abd"))
    )


def test_run_without_valid_rows_fails_with_report(spark, lake):
    df = make_delivery_df(
        spark, "conditions", {}, {"code": None, "run_date": LATER_RUN_DATE}
    )
    with pytest.raises(CheckFailed, match=LATER_RUN_DATE) as exc_info:
        curate_runs(lake, {"conditions": df}, [RUN_DATE, LATER_RUN_DATE])
    assert ("conditions", LATER_RUN_DATE, 1, 1, 0, 0, 0) in to_multiset(
        exc_info.value.report
    )
    with pytest.raises(CheckFailed):
        curate_runs(lake, {}, [RUN_DATE])


def test_writes_nothing_without_encryption_key(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    with pytest.raises(KeyringError):
        curate_runs(
            lake,
            {"patients": make_delivery_df(spark, "patients", {}, {"id": None})},
            [RUN_DATE],
        )
    assert not read_data_files(lake.root)


def test_deduplication_keeps_one_intact_valid_row_regardless_of_input_order(
    spark, lake
):
    versions = [
        {"address": "b", "city": "a"},
        {"address": "a", "city": "b"},
        {"city": "a"},
    ]
    versions.append({"address": "0", "ssn": None})
    for ordered in (versions, versions[::-1]):
        store_deliveries(
            lake, {"patients": make_delivery_df(spark, "patients", *ordered)}
        )
        assert to_multiset(
            lake.records().valid("patients"), "address", "city"
        ) == to_multiset([("a", "b")])


def test_rejects_are_json_lines_with_explicit_nulls_and_encrypted_values(spark, lake):
    store_deliveries(
        lake,
        {
            "patients": make_delivery_df(
                spark, "patients", {"ssn": None, "last_name": "Quintavalle"}
            )
        },
    )
    ((path, content),) = read_data_files(lake.root.child("quarantine")).items()
    reject = json.loads(content)
    assert path.startswith(f"patients/run_date={RUN_DATE}/")
    required = "['id', 'birthdate', 'ssn', 'first_name', 'last_name']"
    assert reject["_reject_reason"] == f"missing one of required fields: {required}"
    assert (reject["id"], reject["ssn"], reject["_missing_columns"]) == (
        "p1",
        None,
        "ssn",
    )
    assert b"Quintavalle" not in content


@pytest.mark.parametrize("run_date", [LATER_RUN_DATE, "x/../y=%41 [1]*"])
def test_rerun_overwrites_only_its_run_date_partition(spark, lake, run_date):
    initial_rows = [
        {},
        {"code": None},
        {"run_date": run_date},
        {"run_date": run_date, "code": None},
    ]
    store_deliveries(
        lake, {"conditions": make_delivery_df(spark, "conditions", *initial_rows)}
    )
    unaffected_files = {
        path: content
        for path, content in read_data_files(lake.root).items()
        if RUN_DATE in path
    }

    corrected_df = make_delivery_df(
        spark,
        "conditions",
        {"run_date": run_date},
        {"run_date": run_date, "code": "20"},
    )
    report = rerun_deliveries(lake, {"conditions": corrected_df}, [run_date])
    assert to_multiset(report) == to_multiset(
        [("conditions", RUN_DATE, 1, 1, 1, 1), ("conditions", run_date, 1, 1, 2, 0)]
    )

    store_deliveries(
        lake,
        {
            "conditions": make_delivery_df(
                spark, "conditions", {"run_date": run_date, "code": None}
            )
        },
    )
    assert ("conditions", run_date, 0, 1) in to_multiset(
        count_stored_rows(lake, ["conditions"])
    )
    assert unaffected_files.items() <= read_data_files(lake.root).items()


def test_configured_table_preserves_column_types(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    df = create_local_df(
        spark,
        [
            (1, timestamp, 0.1, timestamp, RUN_DATE),
            (None, timestamp, -1e300, timestamp, RUN_DATE),
        ],
        "id bigint, paid_at timestamp_ntz, amount double, seen_at timestamp_ntz, run_date string",
    )
    config = {
        "payments": {
            "required": "id",
            "key": "id",
            "sensitive": ["paid_at", "amount", "absent"],
        }
    }
    policy = table_policies(config)["payments"].with_schema(df.schema)
    lake = Lake(spark, tmp_path, Keyring.generate(), {"payments": policy})
    store_deliveries(lake, {"payments": df})
    rejects = lake.cipher.unseal(
        lake.quarantine("payments").read(), quarantine_policy(policy)
    )
    assert to_multiset(lake.records().valid("payments")) + to_multiset(
        rejects, *df.columns
    ) == to_multiset(df)


def test_failed_backfill_resumes_without_rewriting_completed_run_dates(spark, lake):
    run_dates = ["a", "b", "c-1/2"]
    rows = [
        {"run_date": run_date, "code": code}
        for run_date in run_dates
        for code in ("10", "10", None)
    ]
    tables = {
        table: make_delivery_df(spark, table, *rows)
        for table in ("conditions", "procedures")
    }
    failing_expr = when(
        col("run_date") == "b", raise_error(lit("disk lost")).cast("string")
    )
    with pytest.raises(PySparkException):
        procedures = materialize(tables["procedures"]).withColumn(
            "description", failing_expr
        )
        Backfill(lake).run({**tables, "procedures": procedures}, run_dates, step=1)
    completed_files = {
        path: content
        for path, content in read_data_files(lake.root).items()
        if "run_date=a" in path
    }

    assert Backfill(lake).run(tables, run_dates) == run_dates[1:]
    assert Backfill(lake).run(tables, run_dates) == []
    expected = [
        (table, run_date, attempt, 1, 1)
        for table in tables
        for run_date, attempt in zip(run_dates, (1, 2, 2))
    ]
    assert to_multiset(Backfill(lake).report(list(tables))) == to_multiset(expected)
    assert (
        len(completed_files) == 4
        and completed_files.items() <= read_data_files(lake.root).items()
    )


def test_compaction_merges_small_files_and_preserves_data(spark, lake, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_delivery_df(
        spark,
        "conditions",
        *[{"code": str(code)} for code in range(40)],
        {"run_date": LATER_RUN_DATE},
    )
    for run_date in (RUN_DATE, LATER_RUN_DATE):
        store_deliveries(lake, {"conditions": df}, [run_date])
    table = lake.curated("conditions")
    rows_before = to_multiset(table.read())
    files_before = read_data_files(table.folder)

    assert [compact_table(table), compact_table(table)] == [1, 0]
    assert len(files_before) > len(read_data_files(table.folder)) == 2
    assert to_multiset(table.read()) == rows_before


def test_small_backlog_writes_one_file_per_run_date_regardless_of_task_count(
    spark, lake, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_delivery_df(
        spark,
        "conditions",
        *[
            {"code": str(code), "run_date": run_date}
            for code in range(40)
            for run_date in "abc"
        ],
    )
    store_deliveries(lake, {"conditions": df})
    assert len(read_data_files(lake.curated("conditions").folder)) == 3


def test_purge_removes_malformed_records_with_patient_id_in_any_field(spark, lake):
    records = ["p1,e2,1,x,surplus", 'e3,"cut, p1', "p11,e4,1,x,surplus", ",,,,"]
    df = make_delivery_df(spark, "conditions", {"patient": None}).withColumn(
        "_malformed_record", explode(lit(records))
    )
    store_deliveries(lake, {"conditions": df})
    erase_patients(
        lake, tokenize_patient_ids(lake, create_local_df(spark, [("p1",)], "id string"))
    )
    remaining_df = lake.cipher.unseal(
        lake.quarantine("conditions").read(),
        quarantine_policy(lake.policies["conditions"]),
    )
    assert to_multiset(remaining_df, "_malformed_record") == to_multiset(
        zip(records[2:])
    )


@pytest.fixture
def lake_with_an_expired_patient(spark, lake) -> Lake:
    patients = [
        {"id": "gone"},
        {"id": "gone", "deathdate": "2024-12-31", "run_date": LATER_RUN_DATE},
        {"id": "gone", "ssn": None},
        {"id": "corrected", "deathdate": "2020-01-01", "run_date": "2023"},
        {"id": "corrected"},
        {"id": "recent", "deathdate": "2025-01-01"},
    ]
    conditions = [
        {"patient": "gone"},
        {"patient": "gone", "code": None},
        {"patient": "recent", "run_date": LATER_RUN_DATE},
    ]
    conditions += [{"patient": "corrected"}, {"patient": None}]
    tables = {"patients": patients, "conditions": conditions}
    store_deliveries(
        lake,
        {
            table: make_delivery_df(spark, table, *rows)
            for table, rows in tables.items()
        },
    )
    return lake


def purge(lake: Lake):
    return to_multiset(
        erase_patients(lake, find_expired_patients(lake, date(2025, 1, 1))).filter(
            "rows_before > 0"
        )
    )


def test_purge_removes_patient_from_all_tables_and_preserves_other_data(
    lake_with_an_expired_patient,
):
    lake = lake_with_an_expired_patient
    ciphertexts = to_multiset(lake.stored("conditions"), "patient")
    unaffected_files = read_data_files(
        lake.curated("conditions").folder.child(f"run_date={LATER_RUN_DATE}")
    )

    token_only_lake = Lake(lake.spark, lake.root.path, lake.keyring.token_only())
    assert purge(token_only_lake) == to_multiset(
        [("patients", 5, 2, 3), ("conditions", 3, 1, 2)]
    )
    assert to_multiset(lake.records().valid("conditions"), "patient") == to_multiset(
        [("recent",), ("corrected",)]
    )
    assert to_multiset(lake.stored("conditions"), "patient") <= ciphertexts
    assert (
        read_data_files(
            lake.curated("conditions").folder.child(f"run_date={LATER_RUN_DATE}")
        )
        == unaffected_files
    )
    assert lake.quarantine("patients").read().isEmpty()
    assert to_multiset(lake.quarantine("conditions").read(), "patient") == to_multiset(
        [(None,)]
    )
    assert purge(lake) == to_multiset([("patients", 3, 0, 3), ("conditions", 2, 0, 2)])


def test_interrupted_purge_completes_on_retry(
    lake_with_an_expired_patient, monkeypatch
):
    lake = lake_with_an_expired_patient
    erase_from = retention._erase_from

    def fail_on_conditions(table, *args):
        if table.folder.path.endswith("conditions"):
            raise OSError("storage went away")
        erase_from(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(retention, "_erase_from", fail_on_conditions)
        purge(lake)
    assert purge(lake) == to_multiset([("patients", 3, 0, 3), ("conditions", 3, 1, 2)])
