"""Tests for access control, bulk authorization and the audit log. All requests and log lines are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException

from guarded_lake import DEFAULT_ROLES, HEALTH_TABLES, Lake, RolePolicy
from guarded_lake.errors import AccessDenied
from guarded_lake.plans.access.anomalies import score_caller_days
from guarded_lake.plans.access.gate import AccessGate
from guarded_lake.plans.access.requests import (
    authorize_requests,
    read_requests_and_grants,
    serve_requests,
)
from guarded_lake.plans.access.rules import decide
from guarded_lake.plans.access.views import (
    clinician_patient_view,
    decrypt_if_allowed,
    request_single_column,
)
from guarded_lake.plans.audit.compaction import (
    compact_log,
    compact_lake_log,
    daily_log_table,
)
from guarded_lake.plans.audit.hash_tree import find_tampered_ranges, seal_log
from guarded_lake.plans.audit.reports import (
    list_data_products,
    rank_by_recency,
    find_policy_violations,
)
from guarded_lake.plans.clinical.chart import CHART_COLUMNS, chart_summary
from guarded_lake.plans.curation.deliveries import store_deliveries
from guarded_lake.plans.privacy.extract import export_encounters
from guarded_lake.policy import PATIENTS
from guarded_lake.sandbox import sample_keyring
from guarded_lake.session import create_local_df
from guarded_lake.sources import audit_log
from guarded_lake.sources.audit_log import AuditLog, entries
from guarded_lake.sources.inputs import (
    INPUT_SCHEMAS,
    grants_from_roles,
    read_input,
    roles_from_grants,
)
from tests.support import (
    to_multiset,
    executed_plans,
    fernet_decrypt,
    make_delivery_df,
    read_data_files,
    table_rows,
)

ROLES = {**DEFAULT_ROLES, "billing": RolePolicy(allowed_tables=("encounters",))}


def read_audit_log(lake: Lake) -> list[tuple]:
    files = read_data_files(lake.audit_log.folder)
    lines = [line for path in sorted(files) for line in files[path].splitlines()]
    return [
        (entry["role"], entry["table"], entry["columns"], entry["allowed"])
        for entry in map(json.loads, lines)
    ]


def test_views_return_only_permitted_columns_for_each_role(spark, lake):
    deliveries = {table: make_delivery_df(spark, table, {}) for table in HEALTH_TABLES}
    store_deliveries(lake, deliveries)
    keyless_gate = AccessGate(Lake(spark, lake.root.path))
    for table, df in deliveries.items():
        non_sensitive_df = df.drop(*HEALTH_TABLES[table].sensitive)
        assert to_multiset(
            AccessGate(lake).preview("clinician", table).rows
        ) == to_multiset(df)
        assert to_multiset(keyless_gate.view("analyst", table).rows) == to_multiset(
            non_sensitive_df
        )
        assert read_audit_log(lake)[-2] == ("clinician", table, df.columns, True)
        assert read_audit_log(lake)[-1] == (
            "analyst",
            table,
            non_sensitive_df.columns,
            True,
        )


@pytest.mark.parametrize(
    "role, table, column, outcome",
    [
        ("guest", "patients", "zip", "unknown_role"),
        ("Clinician", "patients", "zip", "unknown_role"),
        ("clinician", "../raw", "zip", "unknown_table"),
        ("billing", "patients", "zip", "table_denied"),
        ("analyst", "patients", "SSN", "unknown_column"),
        ("analyst", "patients", "patient_token", "unknown_column"),
        ("analyst", "patients", "*", "unknown_column"),
        ("analyst", "patients", "ssn", "column_denied"),
    ],
)
def test_denied_request_is_logged_once_and_reads_no_data(
    spark, tmp_path, role, table, column, outcome
):
    lake = Lake(
        spark, tmp_path, fernet_tables={"patients": str(tmp_path / "unreachable")}
    )
    response = AccessGate(lake, ROLES).column(role, table, column)
    assert (response.allowed, response.decision.outcome, response.rows) == (
        False,
        outcome,
        None,
    )
    assert read_audit_log(lake) == [(role, table, [column], False)]


def test_access_is_logged_even_if_read_fails(spark, tmp_path):
    lake = Lake(
        spark, tmp_path, fernet_tables={"patients": str(tmp_path / "unreachable")}
    )
    with pytest.raises(AnalysisException):
        AccessGate(lake).column("analyst", "patients", "zip")
    assert read_audit_log(lake) == [("analyst", "patients", ["zip"], True)]


def test_mart_access_requires_access_to_all_source_tables(spark, lake):
    counts_df = create_local_df(
        spark, [("b", 2), ("a", 1)], "ward string, visits bigint"
    )
    lake.publish_mart("ward_volume", counts_df, "2024", ["encounters"])
    lake.publish_mart("ward_cases", counts_df, "2024", ["encounters", "conditions"])
    gate = AccessGate(lake, ROLES)
    mart_names = [
        "ward_volume",
        "ward_cases",
        "medication_trend",
        "../curated/patients",
    ]
    responses = [gate.mart("billing", name) for name in mart_names]
    assert [response.decision.outcome for response in responses] == [
        "allowed",
        "table_denied",
        "unknown_report",
        "unknown_report",
    ]
    assert to_multiset(responses[0].rows) == to_multiset(
        [(1, "2024", "a", 1), (2, "2024", "b", 2)]
    )
    assert [entry[3] for entry in read_audit_log(lake)] == [True, False, False, False]

    lake.audit_log.append("billing", "marts/ward_cases", [], True, "allowed")
    violations_df = find_policy_violations(
        lake.audit_log.lines(),
        grants_from_roles(spark, ROLES),
        products=list_data_products(lake),
    )
    assert to_multiset(violations_df, "table_name", "violation") == to_multiset(
        [("marts/ward_cases", "table_denied")]
    )


def test_curated_zone_jobs_authorize_and_log_access(spark, lake):
    store_deliveries(
        lake,
        {
            table: make_delivery_df(spark, table, {})
            for table in ("patients", "encounters", "conditions")
        },
    )
    gate = AccessGate(lake, ROLES)
    chart_df = chart_summary(gate, "clinician")
    actual = to_multiset(
        chart_df, "id", "last_name", "encounter_count", "open_conditions", "heart_rate"
    )
    assert actual == to_multiset([("p1", "Lee", 1, 1, None)])
    assert export_encounters(gate, "analyst").count() == 1
    assert [entry[1] for entry in read_audit_log(lake)] == [
        *CHART_COLUMNS,
        "extracts/encounters",
    ]
    for job, role in ((chart_summary, "analyst"), (export_encounters, "billing")):
        with pytest.raises(AccessDenied):
            job(gate, role)


def test_decrypted_views_match_reference_decryption(spark, data_dir):
    encrypted_rows = table_rows(data_dir, "sealed_patients")
    keys = sample_keyring().fernet_keys
    decrypted_rows = [
        {
            **row,
            **{
                name: fernet_decrypt(spark, keys, row[name])
                for name in PATIENTS.sensitive
            },
        }
        for row in encrypted_rows
    ]
    failure_counts = [
        sum(
            encrypted[name] is not None and decrypted[name] is None
            for name in encrypted
        )
        for encrypted, decrypted in zip(encrypted_rows, decrypted_rows)
    ]
    expected_view = [
        (*row.values(), failures)
        for row, failures in zip(decrypted_rows, failure_counts)
    ]
    assert to_multiset(clinician_patient_view(spark, data_dir)) == to_multiset(
        expected_view
    )

    expected_by_role = [
        (role, row["id"], row["run_date"], None)
        for role in ("analyst", "guest")
        for row in decrypted_rows
    ]
    expected_by_role += [
        ("clinician", row["id"], row["run_date"], row["last_name"])
        for row in decrypted_rows
    ]
    assert to_multiset(decrypt_if_allowed(spark, data_dir)) == to_multiset(
        expected_by_role
    )

    role_grants = table_rows(data_dir, "role_grants")
    granted = (
        [("clinician", "ssn"), ("clinician", "zip"), ("analyst", "zip")]
        if role_grants
        else []
    )
    requests = [
        (role, column)
        for role in ("clinician", "analyst", "billing", "guest")
        for column in ("ssn", "zip")
    ]
    expected_responses = [
        (role, column, True, row[column])
        for role, column in granted
        for row in decrypted_rows
    ]
    expected_responses += [
        (*request, False, None) for request in requests if request not in granted
    ]
    assert to_multiset(request_single_column(spark, data_dir)) == to_multiset(
        expected_responses
    )


def test_bulk_authorization_matches_single_request_decisions(spark, data_dirs):
    requests_df, grants_df = read_requests_and_grants(spark, data_dirs["dirty"])
    bulk_decisions = authorize_requests(requests_df, grants_df).collect()
    roles = roles_from_grants(grants_df, {row.role_name for row in bulk_decisions})
    assert len({row.outcome for row in bulk_decisions}) == 6
    for row in bulk_decisions:
        decision = decide(
            row.role_name,
            row.table_name,
            None if row.column_name is None else [row.column_name],
            roles,
        )
        assert (decision.outcome, list(decision.columns)) == (
            row.outcome,
            row["columns"],
        )


def test_request_logging_is_idempotent_and_append_only(spark, lake, data_dirs):
    requests_df, grants_df = read_requests_and_grants(spark, data_dirs["dirty"])
    AccessGate(lake).view("guest", "patients")
    serve_requests(lake, requests_df.filter("request_id < 900"), grants_df)
    files_before = read_data_files(lake.audit_log.folder)
    with executed_plans(spark) as plans:
        for _ in range(2):
            served_df = serve_requests(lake, requests_df, grants_df)

    assert not any("Scan json" in plan or "Scan text" in plan for plan in plans)
    assert lake.audit_log.logged_requests(range(2**62, 2**62 + 9)).inputFiles() == []
    assert files_before.items() <= read_data_files(lake.audit_log.folder).items()
    logged_decisions = to_multiset(
        lake.audit_log.fields("request_id bigint, allowed boolean")
    )
    assert logged_decisions == to_multiset(
        served_df, "request_id", "allowed"
    ) + to_multiset([(None, False)])
    assert entries(lake.audit_log.lines()).count() == len(logged_decisions)
    assert find_policy_violations(lake.audit_log.lines(), grants_df).isEmpty()


def test_audit_log_preserves_append_order_across_file_splits(lake, settings):
    assert rank_by_recency(lake.audit_log.lines()).isEmpty()
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    batch_rows = [(str(i), "t", [], True) for i in range(1, 60)]
    lake.audit_log.append("0", "t", [], True, "allowed")
    schema = "role string, table string, columns array<string>, allowed boolean"
    lake.audit_log.append_all(
        create_local_df(lake.spark, batch_rows, schema).coalesce(1)
    )
    lake.audit_log.append(
        "60", "t", ['a "name"\nwith a line break'], False, "unknown_column"
    )
    ranked_df = rank_by_recency(lake.audit_log.lines())
    assert to_multiset(ranked_df, "recency_rank", "role_name") == to_multiset(
        (61 - i, str(i)) for i in range(61)
    )


def test_log_compaction_is_lossless_and_idempotent(spark, lake, data_dirs):
    lines_df = read_input(spark, data_dirs["dirty"], "audit_lines")
    for predicate in ("line_no > 0", "line_no < 100"):
        compact_log(lake, lines_df.filter(predicate))
    files = read_data_files(lake.root)
    compact_log(lake, lines_df)
    assert to_multiset(
        daily_log_table(lake).read(), "line_no", "line_text"
    ) == to_multiset(lines_df)
    assert read_data_files(lake.root) == files
    assert len(files) == len(daily_log_table(lake).partitions())


def test_reads_skip_already_compacted_log_files(lake, monkeypatch):
    log = lake.audit_log
    start = datetime(2025, 12, 1, 22, tzinfo=timezone.utc)

    def append_entry(role: str, offset_hours: int) -> None:
        monkeypatch.setattr(
            audit_log, "_now", lambda: start + timedelta(hours=offset_hours)
        )
        log.append(role, "t", [], True, "allowed")

    append_entry("a", 0)
    append_entry("b", 3)
    compact_lake_log(lake)
    append_entry("slow clock", 2)
    append_entry("c", 7)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(AuditLog, "record_compaction", None)
        compact_lake_log(lake)
    assert log.fields("role string").count() == 4
    compact_lake_log(lake)
    append_entry("d", 7)

    assert sum("/log/" in path for path in log.fields("role string").inputFiles()) == 1
    ordered_entries = entries(log.lines()).orderBy("line_no").collect()
    assert [entry.role_name for entry in ordered_entries] == [
        "a",
        "b",
        "slow clock",
        "c",
        "d",
    ]


@pytest.mark.parametrize(
    "size, levels", [(1, [1]), (16, [1]), (17, [1, 1, 2]), (256, [1] * 16 + [2])]
)
def test_hash_tree_stops_at_first_single_node_level(spark, lake, size, levels):
    lines_df = create_local_df(
        spark, [(7 * i, "same") for i in range(size)], INPUT_SCHEMAS["audit_lines"]
    )
    assert to_multiset(seal_log(lake, lines_df), "tree_level") == to_multiset(
        zip(levels)
    )


def test_tamper_check_locates_edits_and_deletions_but_allows_appends(spark, lake):
    def make_log_df(lines: list[str]):
        return create_local_df(spark, enumerate(lines), INPUT_SCHEMAS["audit_lines"])

    lines = [f"line {i}" for i in range(40)]
    seal_log(lake, make_log_df(lines))
    assert find_tampered_ranges(lake, make_log_df([*lines, "new"])).isEmpty()
    assert to_multiset(
        find_tampered_ranges(lake, make_log_df([*lines[:20], "forged", *lines[21:]]))
    ) == to_multiset([(16, 16)])
    assert to_multiset(
        find_tampered_ranges(lake, make_log_df(lines[:-1]))
    ) == to_multiset([(32, 8)])


def test_off_hours_probing_gets_highest_anomaly_score(spark, data_dirs):
    start = datetime(2025, 12, 1, 9, tzinfo=timezone.utc)
    baseline_requests = [
        (
            start + timedelta(days=day, minutes=minute),
            caller_id,
            role,
            "encounters",
            None,
        )
        for caller_id, role, requests_per_day in (
            (1, "analyst", 5),
            (2, "clinician", 90),
            (None, "guest", 1),
        )
        for day in range(10)
        for minute in range(requests_per_day)
    ]
    probing_requests = [
        (start + timedelta(days=4, hours=-7), 1, "guest", "patients", "ssn")
    ] * 8
    rows = [
        (request_id, *request)
        for request_id, request in enumerate(baseline_requests + probing_requests)
    ]
    requests_df = create_local_df(
        spark, rows + rows[:3], INPUT_SCHEMAS["access_requests"]
    )
    scores = score_caller_days(
        requests_df, read_input(spark, data_dirs["dirty"], "role_grants")
    ).collect()
    highest, second_highest, *_ = sorted(scores, key=lambda row: -row.anomaly_score)
    assert len(scores) == 20
    assert (
        highest.caller_id,
        highest.day.day,
        highest.requests,
        highest.denied_requests,
    ) == (1, 5, 13, 8)
    assert highest.anomaly_score > 10 * second_highest.anomaly_score
