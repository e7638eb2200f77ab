"""End-to-end CLI tests covering operator workflows. All data is synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from guarded_lake.cli import main as cli
from tests.support import RUN_DATE, to_multiset, deliver
from tests.test_runs import BUNDLE

SHORT_HEADERS_PATH = (
    Path(__file__).resolve().parent.parent / "examples" / "short_headers.json"
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    def run_cli(*args, keys: str | None = "keys.json") -> tuple[int, dict | None]:
        options = [
            "--lake",
            tmp_path / "lake",
            *(["--keys", tmp_path / keys] if keys else []),
        ]
        exit_code = cli.main([str(arg) for arg in (*options, *args)])
        return exit_code, json.loads(capsys.readouterr().out or "null")

    assert run_cli("new-keys", tmp_path / "keys.json", keys=None)[0] == 0
    return run_cli


def test_cli_processes_bundle_from_landing_to_views(command, tmp_path):
    assert (
        command(
            "land", "--source", deliver(tmp_path / "in", BUNDLE), "--date", RUN_DATE
        )[0]
        == 0
    )
    assert command("curate", "--date", RUN_DATE, keys=None) == (1, None)
    for args in (
        ("curate", "--date", RUN_DATE),
        ("marts", "--date", RUN_DATE),
        ("verify",),
        ("leak-check",),
    ):
        assert command(*args)[0] == 0
    assert command("new-keys", tmp_path / "next.json", "--key-id", "next")[0] == 0
    assert command("rotate", keys="next.json")[0] == 0

    assert command("roles") == (0, {"roles": ["clinician", "analyst"]})
    assert (
        command("view", "clinician", "patients", keys="next.json")[1]["rows"][0]["ssn"]
        == "111-11-1111"
    )
    assert (
        command("report", "analyst", "encounter_volume", "--limit", 1)[1]["rows"][0][
            "month"
        ]
        == "2024-01"
    )
    expected_denial = {
        "allowed": False,
        "outcome": "column_denied",
        "columns": [],
        "rows": [],
    }
    assert command("column", "analyst", "patients", "ssn") == (1, expected_denial)
    entries = [
        (entry["table_name"], entry["allowed"])
        for entry in command("audit-log")[1]["rows"]
    ]
    assert entries == [
        ("patients", False),
        ("marts/encounter_volume", True),
        ("patients", True),
    ]

    assert command("extract", "analyst", keys="next.json")[0] == 0
    assert command("review-log", "violations", "--out", tmp_path / "violations")[0] == 0
    assert pq.read_table(tmp_path / "violations").num_rows == 0


def test_backfill_merge_and_purge_with_short_headers(command, tmp_path):
    def run_with_policy(*args):
        exit_code, output = command("--policy", SHORT_HEADERS_PATH, *args)
        assert exit_code == 0
        return output

    patients_csv = b"Id,BIRTHDATE,SSN,PASSPORT,FIRST,LAST\np1,1990-12-31,111-11-1111,X1234567,Ann,Lee\np2,,,,Bo,Ray\n"
    run_with_policy(
        "land",
        "--source",
        deliver(tmp_path / "in", {"patients.csv": patients_csv}),
        "--date",
        RUN_DATE,
    )
    deliver(tmp_path / "lake/raw/still-landing/0", {"patients.csv": patients_csv})
    assert [run_with_policy("backfill") for _ in range(2)] == [
        {"curated": [RUN_DATE]},
        {"curated": []},
    ]
    assert run_with_policy("merge", "--date", RUN_DATE) == {"merged": ["patients"]}

    (row,) = run_with_policy("view", "clinician", "patients")["rows"]
    assert (row["last_name"], row["passport"]) == ("Lee", "X1234567")
    assert "passport" not in run_with_policy("view", "analyst", "patients")["columns"]
    assert {
        "table_name": "patients",
        "cell_state": "current_key",
        "cells": 5,
    } in run_with_policy("key-states")["rows"]
    run_with_policy("rejects", "--out", tmp_path / "rejects")
    assert pq.read_table(tmp_path / "rejects")["missing_columns"].to_pylist() == [
        "birthdate,ssn"
    ]

    purge_summary = run_with_policy(
        "purge", "--ids", Path(deliver(tmp_path, {"ids.txt": b"p1\n\n"})) / "ids.txt"
    )["rows"][0]
    assert purge_summary == {
        "table_name": "patients",
        "rows_before": 1,
        "rows_erased": 1,
        "rows_after": 0,
    }
    assert command("purge") == (1, None)


def test_access_decision_logging_alerting_review_and_tamper_detection(
    command, tmp_path, data_dirs
):
    requests_path = f"{data_dirs['dirty']}/access_requests.parquet"
    assert command(
        "decide", "--requests", tmp_path / "absent", "--out", tmp_path / "decided"
    ) == (1, None)
    assert (
        command("decide", "--requests", requests_path, "--out", tmp_path / "decided")[0]
        == 0
    )
    decision_count = pq.read_table(tmp_path / "decided").num_rows
    assert (
        sum(day["line_count"] for day in command("compact-log")[1]["rows"])
        == decision_count
        > 0
    )

    assert command("stream", "denial_alerts")[0] == 0
    assert pq.read_table(tmp_path / "lake/streams/denial_alerts/alerts").num_rows > 0
    assert command("stream", "observations") == (1, None)
    assert command("review-log", "violations", "--out", tmp_path / "violations")[0] == 0
    assert pq.read_table(tmp_path / "violations").num_rows == 0
    assert (
        command(
            "review-requests",
            "grants",
            "--requests",
            requests_path,
            "--out",
            tmp_path / "grants",
        )[0]
        == 0
    )
    access_levels = to_multiset(
        pq.read_table(tmp_path / "grants", columns=["role_name", "access_level"])
    )
    assert access_levels == to_multiset(
        [("clinician", "full"), ("analyst", "without_sensitive")] * 6
    )

    assert command("seal-log")[1]["rows"][0]["line_count"] == decision_count
    deliver(tmp_path / "lake/audit/log", {"slipped-in.jsonl": b"a forged line\n"})
    assert command("seal-log")[0] == 1


def test_analysis_output_is_written_only_for_authorized_roles(command, tmp_path):
    assert command("analyse", "analyst", "episodes", "--out", tmp_path / "out") == (
        1,
        None,
    )
    assert not (tmp_path / "out").exists()
    assert (
        command("analyse", "clinician", "episodes", "--out", tmp_path / "out")[0] == 0
    )
    assert "episode_start" in pq.read_table(tmp_path / "out").column_names
    assert command("analyse", "clinician", "episodes", "--out", tmp_path / "out") == (
        1,
        None,
    )


@pytest.mark.parametrize(
    "line",
    ["analyses", "reports", "metrics", "compact", "extract analyst", "audit-log"],
)
def test_commands_succeed_on_empty_lake(command, line):
    assert command(*line.split())[0] == 0


def test_commands_fail_cleanly_when_not_applicable_to_configured_tables(
    command, tmp_path
):
    deliver(
        tmp_path,
        {
            "policy.json": b'{"tables": {"notes": {"columns": ["id", "text"]}}}',
            "ids.txt": b"p1",
        },
    )
    for args in (
        ["analyse", "analyst", "census", "--out", tmp_path / "out"],
        ["stream", "observations", "--source", tmp_path],
        ["purge", "--ids", tmp_path / "ids.txt"],
        ["key-states"],
        ["rotate"],
        ["leak-check"],
        ["change-policy", "patients", "--to", tmp_path / "policy.json"],
    ):
        assert command("--policy", tmp_path / "policy.json", *args) == (1, None)


def test_truncated_report_is_saved_in_full_and_shows_omitted_row_count(
    command, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "MAX_PRINTED_ROWS", 2)
    deliver(tmp_path / "lake/raw" / RUN_DATE / "0", dict.fromkeys("abc", b""))
    exit_code, report = command("verify")
    assert (exit_code, len(report["rows"]), report["rows_not_shown"]) == (1, 2, 1)
    assert pq.read_table(report["written_to"]).num_rows == 3


def test_key_file_is_owner_only_and_never_overwritten(command, tmp_path):
    key_file = tmp_path / "keys.json"
    original_keys = key_file.read_text()
    assert command("new-keys", key_file, keys=None)[0] == 1
    assert (key_file.read_text(), key_file.stat().st_mode & 0o777) == (
        original_keys,
        0o600,
    )
