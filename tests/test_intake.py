"""Tests for landing, manifests and CSV parsing. Input files are synthetic and deliberately malformed."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from dataclasses import replace

import pytest

from guarded_lake import HEALTH_TABLES, Keyring, Lake
from guarded_lake.errors import CheckFailed
from guarded_lake.lake import quarantine_policy
from guarded_lake.plans.access.gate import AccessGate
from guarded_lake.plans.curation.accounting import curate_runs
from guarded_lake.plans.curation.site_files import (
    curate_csv_deliveries,
    curate_site_files,
    curate_undeclared_columns,
    per_file_policies,
)
from guarded_lake.plans.incremental.appends import append_unseen, distinct_table
from guarded_lake.plans.intake.headers import check_headers, unusable_files
from guarded_lake.plans.intake.landing import land_bundles, land_folder
from guarded_lake.plans.intake.reading import read_landed, read_patient_csv_files
from guarded_lake.policy import PATIENTS, HEADER_ALIASES, TablePolicy
from guarded_lake.session import create_local_df
from guarded_lake.sources.csv_files import parse_csv_cells
from guarded_lake.sources.inputs import read_input
from tests.support import (
    RUN_DATE,
    to_multiset,
    parse_csv_records,
    deliver,
    executed_plans,
    local,
    plan_text,
    read_data_files,
    table_rows,
)

FILES_SCHEMA = "file_id bigint, site_id bigint, run_date string, filename string, file_bytes binary"
CONDITIONS_CSV = b"PATIENT,ENCOUNTER,CODE\np1,e1,10\n"


def test_landing_copies_files_unchanged_and_writes_manifest(lake, tmp_path):
    files = {
        "conditions.csv": CONDITIONS_CSV,
        "patients.csv": b"",
        "encounters.csv": b"\xff\xfe",
        "notes.txt": b"x",
    }
    report = land_folder(lake, deliver(tmp_path / "in", files), RUN_DATE)

    landed = read_data_files(lake.raw.child(RUN_DATE, "0"))
    manifest = json.loads(landed.pop("_manifest.json"))
    assert landed == {"conditions.csv": CONDITIONS_CSV, "patients.csv": b""}
    assert manifest["run_date"] == RUN_DATE
    row_counts = [
        (entry["filename"], entry["row_count"]) for entry in manifest["files"]
    ]
    assert row_counts == [("conditions.csv", 1), ("patients.csv", -1)]
    assert manifest["files"][0]["checksum"] == hashlib.md5(CONDITIONS_CSV).hexdigest()
    assert manifest["files"][0]["loaded_at"].endswith("+00:00")
    skipped = [
        "encounters.csv",
        "medications.csv",
        "observations.csv",
        "procedures.csv",
    ]
    assert sorted(manifest["skipped_files"]) == skipped
    assert to_multiset(report, "status") == to_multiset(
        zip(["loaded"] * 2 + ["unreadable"] + ["missing"] * 3)
    )


def test_failed_landing_is_retryable_and_completed_landing_is_immutable(lake, tmp_path):
    for source in (
        str(tmp_path / "absent"),
        deliver(tmp_path / "in", {"conditions.csv": b"\xff"}),
    ):
        with pytest.raises(CheckFailed):
            land_folder(lake, source, RUN_DATE)
    assert not lake.raw.exists()

    first_report = to_multiset(
        land_folder(
            lake, deliver(tmp_path / "in", {"conditions.csv": CONDITIONS_CSV}), RUN_DATE
        )
    )
    landed = read_data_files(lake.raw)
    assert (
        to_multiset(
            land_folder(
                lake, deliver(tmp_path / "in", {"conditions.csv": b"changed"}), RUN_DATE
            )
        )
        == first_report
    )
    assert read_data_files(lake.raw) == landed


@pytest.mark.parametrize("piece_bytes", [5, 1000])
def test_maps_columns_by_header_name_across_part_files_and_sites(
    lake, tmp_path, piece_bytes
):
    parts = {
        "conditions.csv/part[1].csv": (
            b'\xef\xbb\xbfPATIENT,ENCOUNTER,CODE,DESCRIPTION\np1,e1,10," a,""b""\nc\\ "\n\np1,e2,"",\n'
        ),
        "conditions.csv/part2.csv": b'"Code",extra,patient,encounter\r\n20,x,p2,e3\r\n30,x,p3\r\n40,x,p4,e4,surplus',
        "conditions.csv/_SUCCESS": b"",
        "patients.csv": b"",
    }
    land_folder(lake, deliver(tmp_path / "one", parts), RUN_DATE, site_id=1)
    land_folder(
        lake,
        deliver(tmp_path / "two", {"conditions.csv": CONDITIONS_CSV}),
        RUN_DATE,
        site_id=2,
    )
    deliver(
        local(lake.raw) / RUN_DATE / "3",
        {"conditions.csv": CONDITIONS_CSV + b"still,being,landed\n"},
    )

    deliveries = read_landed(lake, RUN_DATE, piece_bytes=piece_bytes)
    assert list(deliveries) == ["conditions"]
    assert ("conditions", RUN_DATE, 6, 3, 0, 3, 3) in to_multiset(
        curate_runs(lake, deliveries, [RUN_DATE])
    )
    expected = [("p1", "10", ' a,"b"\nc\\ '), ("p2", "20", None), ("p1", "10", None)]
    assert to_multiset(
        lake.records().valid("conditions"), "patient", "code", "description"
    ) == to_multiset(expected)
    assert read_landed(lake, "another day") == {}


def test_reads_files_with_duplicate_unusual_or_missing_header_names(lake, tmp_path):
    parts = {
        "conditions.csv/odd.csv": b"patient,encounter,code,CODE,a.b,\np1,e1,10,20,x,y\n",
        "conditions.csv/endless.csv": b"x" * 200_000,
        "conditions.csv/headless.csv": b"Quintavalle,e2,10\np2,e3,10\n",
    }
    land_folder(lake, deliver(tmp_path / "in", parts), RUN_DATE)
    df = read_landed(lake, RUN_DATE)["conditions"]
    assert to_multiset(df, "patient", "code") == to_multiset(
        [("p1", "10"), (None, None)]
    )
    assert "uintavalle" not in plan_text(df)
    assert to_multiset(
        df.dropna(subset="patient"), *lake.policies["conditions"].undeclared
    ) == to_multiset([("y", "x", "20")])
    assert set(lake.policies["conditions"].undeclared) <= set(
        lake.policies["conditions"].sealed_columns
    )


def test_applies_header_aliases(spark, tmp_path):
    policy = replace(HEALTH_TABLES["conditions"], aliases={"visit": "encounter"})
    lake = Lake(spark, tmp_path / "lake", policies={"conditions": policy})
    content = b"PATIENT,VISIT,CODE,Ward,Bed\np1,e1,10,East,\n"
    land_folder(lake, deliver(tmp_path / "in", {"conditions.csv": content}), RUN_DATE)
    assert to_multiset(
        read_landed(lake, RUN_DATE)["conditions"], "encounter", "ward", "bed"
    ) == to_multiset([("e1", "East", None)])
    report = check_headers(
        create_local_df(
            spark, [(1, 1, RUN_DATE, "conditions.csv", content)], FILES_SCHEMA
        ),
        lake.policies,
    )
    assert to_multiset(report, "status", "extra_columns") == to_multiset(
        [("different_columns", "ward,bed")]
    )


def test_undeclared_column_is_used_in_deduplication_and_exposed_by_name(
    spark, lake, tmp_path
):
    original_csv = b"START,PATIENT,ENCOUNTER,CODE\n2024,p1,e1,10\n"
    evolved_csv = b"START,PATIENT,PAYER,ENCOUNTER,CODE,RUN_DATE\n2024,p1,A,e1,10,\n2024,p1,B,e1,10,\n2024,p1,,e1,10,\n"
    for run_date, content in {"a": original_csv, "b": evolved_csv}.items():
        land_folder(
            lake, deliver(tmp_path / run_date, {"medications.csv": content}), run_date
        )
        deliveries = read_landed(lake, run_date)
        with executed_plans(spark) as plans:
            curate_runs(lake, deliveries, [run_date])
        read_plans = [plan for plan in plans if "ArrowEvalPython" in plan]
        assert len(read_plans) == 2 and all(
            "read_pieces" in plan and "EqualTo(run_date" in plan for plan in read_plans
        )
        append_unseen(lake, "medications", deliveries["medications"])

    analyst_df = (
        AccessGate(Lake(spark, lake.root.path)).view("analyst", "medications").rows
    )
    expected = [
        ("a", "2024", None),
        ("b", "2024", "A"),
        ("b", "2024", "B"),
        ("b", "2024", None),
    ]
    assert to_multiset(analyst_df, "run_date", "start_at", "payer") == to_multiset(
        expected
    )
    assert to_multiset(
        distinct_table(lake, "medications").read(), "run_date", "start_at", "payer"
    ) == to_multiset(expected[:3])


def test_reports_unusable_files_and_fails_when_table_has_no_usable_files(
    lake, tmp_path
):
    files = {
        "conditions.csv/good.csv": CONDITIONS_CSV,
        "conditions.csv/late_header.csv": b"\r\n" * 600_000 + CONDITIONS_CSV,
        "conditions.csv/old_line_ends.csv": CONDITIONS_CSV.replace(b"\n", b"\r"),
        "conditions.csv/blank.csv": b"\n\n",
        "conditions.csv/other.csv": b"patient,code\np1,10\n",
    }
    land_folder(lake, deliver(tmp_path / "in", files), RUN_DATE)
    assert read_landed(lake, RUN_DATE)["conditions"].count() == 3
    report = (
        unusable_files(lake)
        .read()
        .selectExpr("substring_index(file, '/', -1)", "status")
    )
    expected = {
        "old_line_ends.csv": "cr_line_ends",
        "blank.csv": "no_header",
        "other.csv": "missing_required",
    }
    assert to_multiset(report) == to_multiset(expected.items())

    land_folder(
        lake,
        deliver(
            tmp_path / "next", {"conditions.csv": files["conditions.csv/other.csv"]}
        ),
        "next",
    )
    with pytest.raises(
        CheckFailed, match="conditions lacks a required column"
    ) as exc_info:
        read_landed(lake, "next")
    assert to_multiset(exc_info.value.report, "missing_columns") == to_multiset(
        [("encounter",)]
    )


def test_landing_scans_file_content_once_without_shuffling_it(
    spark, lake, data_dirs, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with executed_plans(spark) as plans:
        land_bundles(
            lake,
            read_input(spark, data_dirs["dirty"], "bundle_files").filter(
                "area = 'inbox'"
            ),
        )
    assert sum(bool(re.search("ReadSchema: .*file_bytes", plan)) for plan in plans) == 1
    assert not any(
        re.search(r"\) Exchange\nInput .*file_bytes", plan) for plan in plans
    )


def read_inbox_records(data_dir: str, policy: TablePolicy):
    """Yield (file_id, [(fields, values by column, is_ragged), ...]) for each readable inbox file of the table."""
    for file in table_rows(data_dir, "bundle_files"):
        records = parse_csv_records(file["file_bytes"])
        if (file["area"], file["filename"]) == (
            "inbox",
            f"{policy.name}.csv",
        ) and records is not None:
            header = [name.lower() for name in records[0]] if records else []
            rows = [dict(reversed(list(zip(header, fields)))) for fields in records[1:]]
            ragged_flags = [len(fields) != len(header) for fields in records[1:]]
            yield file["file_id"], list(zip(records[1:], rows, ragged_flags))


def test_patient_csv_parsing_matches_python_csv_reader(spark, data_dir):
    expected = [
        (file_id, *[row.get(name) or None for name in PATIENTS.columns], is_ragged)
        for file_id, records in read_inbox_records(data_dir, PATIENTS)
        for _, row, is_ragged in records
    ]
    assert to_multiset(read_patient_csv_files(spark, data_dir)) == to_multiset(expected)


def test_site_file_row_counts_match_python_csv_reader(spark, data_dir):
    expected = []
    for policy in HEALTH_TABLES.values():
        for file_id, records in read_inbox_records(data_dir, policy):
            well_formed = [
                (fields, row) for fields, row, is_ragged in records if not is_ragged
            ]
            valid_records = [
                (fields, row)
                for fields, row in well_formed
                if all(map(row.get, policy.required))
            ]
            dedup_keys = [
                row["id"] if policy.key else tuple(fields)
                for fields, row in valid_records
            ]
            malformed_count = len(records) - len(well_formed)
            rejected_count = len(well_formed) - len(dedup_keys)
            expected.append(
                (
                    file_id,
                    len(records),
                    malformed_count,
                    rejected_count,
                    len(set(dedup_keys)),
                )
            )
    assert to_multiset(curate_csv_deliveries(spark, data_dir)) == to_multiset(expected)


def test_value_counts_for_every_delivered_column_match_python_csv_reader(
    spark, data_dir
):
    files = table_rows(data_dir, "bundle_files")
    inbox = [
        (file["filename"], file["file_bytes"])
        for file in files
        if file["area"] == "inbox"
    ]
    blocks = sorted(
        tuple(row.values()) for row in table_rows(data_dir, "large_csv_blocks")
    )
    values_by_column = defaultdict(list)
    for filename, content in [
        *inbox,
        ("medications.csv", b"".join(block for _, block in blocks)),
    ]:
        policy, records = HEALTH_TABLES.get(filename[:-4]), parse_csv_records(content)
        if not (policy and filename.endswith(".csv") and records):
            continue
        header = [HEADER_ALIASES.get(name.lower(), name.lower()) for name in records[0]]
        well_formed = {
            tuple(fields) for fields in records[1:] if len(fields) == len(header)
        }
        rows = [
            dict(reversed(list(zip(header, fields)))) | {None: fields}
            for fields in well_formed
        ]
        rows = [row for row in rows if all(map(row.get, policy.required))]
        if policy.key:
            sort_columns = (*policy.columns, *sorted(header))
            rows.sort(
                key=lambda row: [
                    (not row.get(name), row.get(name, "")) for name in sort_columns
                ]
            )
            rows = {row["id"]: row for row in reversed(rows)}.values()
        for index, name in enumerate(header):
            values_by_column[policy.name, name] += [
                row[None][index] for row in rows if row[None][index]
            ]
    expected = [
        (*key, len(values), len(set(values)))
        for key, values in values_by_column.items()
    ]
    assert to_multiset(curate_undeclared_columns(spark, data_dir)) == to_multiset(
        expected
    )


def test_parses_long_fields_and_unbalanced_quotes(spark):
    long_text = 'a "quoted" line,\r\n' * 20_000
    escaped = long_text.replace('"', '""')
    content = f'a,b\n"{escaped}",1\n5\'10",lone\rreturn\nlast,"never closed'.encode()
    files = create_local_df(spark, [(content,)], "file_bytes binary")
    records = parse_csv_cells(files, TablePolicy("any", columns=("a", "b")))
    assert to_multiset(records, "a", "b") == to_multiset(
        [(long_text, "1"), ("5'10\"", "lone\rreturn"), ("last", '"never closed')]
    )


def test_misaligned_fields_and_undeclared_columns_are_stored_encrypted(spark, tmp_path):
    policies = {
        "conditions": replace(HEALTH_TABLES["conditions"], seal_undeclared=True)
    }
    lake = Lake(spark, tmp_path, Keyring.generate(), per_file_policies(policies))
    content = b"patient,encounter,code,mother\np1,e1,10,Quintavalle\nextra,900-11-2222,e1,10,x\n"
    report = curate_site_files(
        lake,
        create_local_df(
            spark, [(7, 1, RUN_DATE, "conditions.csv", content)], FILES_SCHEMA
        ),
    )
    assert to_multiset(report) == to_multiset([(7, 2, 1, 0, 1)])

    stored_bytes = b"".join(read_data_files(lake.root).values())
    assert b"Quintavalle" not in stored_bytes and b"900-11-2222" not in stored_bytes
    rejects = lake.cipher.unseal(
        lake.quarantine("conditions").read(),
        quarantine_policy(lake.policies["conditions"]),
    )
    assert to_multiset(rejects, "file_id", "_malformed_record") == to_multiset(
        [(7, "extra,900-11-2222,e1,10,x")]
    )
