"""Boundary tests for reports, with hand-computed expected results. All data is synthetic."""

from __future__ import annotations

import hmac
from datetime import date, datetime, timedelta, timezone

from guarded_lake import DEFAULT_ROLES, Records
from guarded_lake.plans.access.requests import role_switches
from guarded_lake.plans.clinical.stays import census
from guarded_lake.plans.clinical.treatments import episodes
from guarded_lake.plans.leaks.free_text import exposed_patients, redact_notes
from guarded_lake.plans.leaks.policy_gaps import identifying_columns
from guarded_lake.plans.marts.reconciliation import reconcile_marts
from guarded_lake.plans.privacy.extract import deidentify_encounters
from guarded_lake.plans.privacy.small_cells import publishable_monthly_cases
from guarded_lake.plans.quality.missing_encounters import (
    rows_without_encounter,
    suggested_encounters,
)
from guarded_lake.plans.quality.vocabulary import description_variants
from guarded_lake.session import create_local_df
from guarded_lake.sources.inputs import INPUT_SCHEMAS, grants_from_roles
from tests.support import RUN_DATE, to_multiset, make_records


def test_role_switch_is_detected_up_to_ten_minutes_after_denial(spark):
    start = datetime(2025, 12, 1, tzinfo=timezone.utc)
    max_delay = timedelta(minutes=10)
    denied_requests = [
        (caller_id, start, caller_id, "analyst", "patients", "ssn")
        for caller_id in (1, 2, 3, 4)
    ]
    delays = {1: max_delay, 2: max_delay + timedelta(microseconds=1), 3: timedelta(0)}
    retried_requests = [
        (
            10 + caller_id,
            start + delays[caller_id],
            caller_id,
            "clinician",
            "patients",
            "ssn",
        )
        for caller_id in delays
    ]
    other_requests = [
        (21, start + max_delay, 1, "clinician", "patients", "ssn"),
        (14, start + max_delay, 4, "clinician", "patients", "phone"),
    ]
    requests_df = create_local_df(
        spark,
        denied_requests + retried_requests + other_requests,
        INPUT_SCHEMAS["access_requests"],
    )
    switches_df = role_switches(requests_df, grants_from_roles(spark, DEFAULT_ROLES))
    assert to_multiset(switches_df) == to_multiset([(1, 1, "analyst", 11, "clinician")])


def test_census_counts_inpatient_nights_and_excludes_discharge_day(spark):
    periods = [("2022-12-30", "2023-01-03"), ("2023-01-02", "2023-01-04")]
    periods += [("2023-02-01", "2023-02-01"), ("2023-03-05", "2023-03-01")]
    stays = [
        {
            "id": start,
            "start_at": start,
            "stop_at": stop,
            "encounter_class": "Inpatient",
        }
        for start, stop in periods
    ]
    census_df = census(make_records(spark, encounters=stays))
    assert to_multiset(census_df) == to_multiset(
        (None, date(2023, 1, day), stay_count, 1)
        for day, stay_count in ((1, 1), (2, 2), (3, 1))
    )


def test_episode_splits_when_gap_exceeds_thirty_days(spark):
    periods = [
        ("01-01", "03-01"),
        ("01-05", "01-06"),
        ("03-31", "04-01"),
        ("05-02", "05-02"),
        ("08-02", "08-01"),
    ]
    rows = [
        {"start_at": f"2024-{start}", "stop_at": f"2024-{stop}"}
        for start, stop in periods
    ]
    episodes_df = episodes(
        make_records(spark, medications=[*rows, {"start_at": "2025-06-01"}])
    )
    expected = [
        ("2024-01-01", "2024-04-01", 3),
        ("2024-05-02", "2024-05-02", 1),
        ("2025-06-01", "2025-12-31", 1),
    ]
    assert to_multiset(
        episodes_df.selectExpr(
            "string(episode_start)", "string(episode_end)", "prescriptions"
        )
    ) == to_multiset(expected)


def test_redacts_only_identifier_patterns_and_own_patient_values(spark):
    expected_by_note = {
        ("p1", "Ann Lee, ANN LEE, ann lee"): "[NAME], [NAME], ann lee",
        ("p1", "born 1990-12-31 at 1 El"): "born [DATE] at 1 El",
        ("p1", "900-11-2222 x900-11-2222 555-010-0000"): "[SSN] x900-11-2222 [PHONE]",
        ("p2", "Ann Lee wrote from a.b@mail.test."): "Ann Lee wrote from [EMAIL].",
        ("p1", None): None,
    }
    rows = [
        {"category": "note", "patient": patient, "obs_value": text}
        for patient, text in expected_by_note
    ]
    redacted_df = redact_notes(
        make_records(spark, patients=[{"address": "1 El"}], observations=rows)
    )
    assert to_multiset(redacted_df, "redacted_text") == to_multiset(
        zip(expected_by_note.values())
    )


def test_leaks_match_substrings_and_count_once_per_note_and_identifier_type(spark):
    patients = [
        {"phone": "555010000"},
        {"ssn": "900-22-2222"},
        {"id": "p2", "ssn": "12345678", "phone": "555010000"},
    ]
    texts = [
        ("p1", "900-11-1111 900-11-1111 900-22-2222"),
        ("p2", "x1555010000900-22-22221"),
        ("p2", "12345678 900111111"),
    ]
    notes = [{"patient": patient, "obs_value": text} for patient, text in texts * 2]
    expected = [("p1", "ssn", 2, 1), ("p1", "phone", 1, 1), ("p2", "phone", 1, 0)]
    assert to_multiset(
        exposed_patients(make_records(spark, patients=patients, observations=notes))
    ) == to_multiset(expected)


def test_deidentification_shifts_dates_consistently_per_patient_and_caps_ages(
    spark, lake
):
    start_dates = {
        "e1": "1920-06-01",
        "e2": "2020-01-01",
        "e3": "2021-01-01",
        "e4": "2040-01-01",
        "e5": "unknown",
    }
    encounters = [
        {"id": encounter_id, "start_at": start}
        for encounter_id, start in start_dates.items()
    ] + [{"id": "e6", "patient": "stranger"}]
    records = make_records(
        spark,
        patients=[{"birthdate": "1931-12-31", "zip": "12345"}],
        encounters=encounters,
    )
    token = hmac.new(lake.keyring.token_key, b"p1", "sha256").hexdigest()
    shift = timedelta(days=1 + int(token[:8], 16) % 365)
    shifted_dates = [
        date.fromisoformat(start) - shift for start in list(start_dates.values())[:4]
    ]
    expected = [
        (token, day, age_band, "123")
        for day, age_band in zip([*shifted_dates, None], [0, 80, 90, 90, None])
    ]
    extract_df = deidentify_encounters(records, lake.cipher)
    assert to_multiset(
        extract_df, "patient_token", "shifted_date", "age_band", "zip3"
    ) == to_multiset(expected)


def test_encounter_suggestions_require_unique_same_day_match_and_join_back_on_row_token(
    spark, lake
):
    encounters = [
        {"id": encounter_id, "start_at": f"2024-01-0{day}T09:00:00Z"}
        for encounter_id, day in (("e1", 1), ("e2", 2), ("e3", 2))
    ]
    rows = [{"encounter": None, "start_at": f"2024-01-0{day}"} for day in (1, 2, 3)]
    rows += [
        rows[0] | {"run_date": "2025"},
        rows[2] | {"patient": "p2", "run_date": "2025"},
        rows[0] | {"code": None},
    ]
    records = Records(
        make_records(spark, encounters=encounters, conditions=rows).delivered,
        cipher=lake.cipher,
    )
    missing_encounter_df = rows_without_encounter(records).select(
        "row_token", "patient"
    )
    resolved_df = suggested_encounters(records).join(missing_encounter_df, "row_token")
    expected = [
        ("p1", RUN_DATE, 1, "e1"),
        ("p1", RUN_DATE, 2, None),
        ("p1", RUN_DATE, 0, None),
        ("p2", "2025", 0, None),
    ]
    assert to_multiset(
        resolved_df, "patient", "run_date", "visits_that_day", "suggested_encounter"
    ) == to_multiset(expected)


def test_reconciliation_counts_each_source_row_exactly_once(spark):
    records = make_records(
        spark,
        patients=[{}, {"id": "p2", "ssn": None}],
        conditions=[
            {},
            {"run_date": "2025"},
            {"patient": "p2"},
            {"code": None},
            {"code": None},
        ],
        encounters=[{}, {"start_at": "2024-02-01", "run_date": "2025"}],
    )
    expected = [
        ("condition_prevalence", 5, 2, 1, 1, 1),
        ("encounter_volume", 2, 0, 1, 0, 1),
    ]
    assert to_multiset(reconcile_marts(records)) == to_multiset(
        [*expected, ("medication_trend", 0, 0, 0, 0, 0)]
    )


def test_unencrypted_column_is_policy_gap_at_ninety_percent_uniqueness(spark):
    patients = [
        {
            "id": str(n),
            "ssn": str(n),
            "drivers": str(max(n, 1)),
            "city": str(max(n, 2)),
            "zip": " ",
        }
        for n in range(20)
    ]
    uniqueness_df = identifying_columns(make_records(spark, patients=patients)).filter(
        "unique_share > 0 OR column_name = 'zip'"
    )
    expected = [("ssn", 1.0, False), ("drivers", 0.9, True), ("city", 0.85, False)]
    assert to_multiset(
        uniqueness_df, "column_name", "unique_share", "policy_gap"
    ) == to_multiset(expected)


def test_most_frequent_description_is_selected_with_lexicographic_tiebreak(spark):
    descriptions_by_code = {
        "1": ["flu", "flu", "Flu", None],
        "2": ["b", "a"],
        "3": ["same", "same"],
        "4": ["one", None, None],
    }
    rows = [
        {"code": code, "description": text}
        for code in descriptions_by_code
        for text in descriptions_by_code[code]
    ]
    variants_df = description_variants(make_records(spark, conditions=rows)).drop(
        "table_name"
    )
    assert to_multiset(variants_df) == to_multiset(
        [("1", "flu", 2, 4, 2), ("2", "a", 2, 2, 1), ("4", "one", 1, 3, 2)]
    )


def test_small_cell_suppression_uses_distinct_patient_count(spark):
    patient_counts = {(code, month): 20 for code in "abc" for month in (1, 2, 3)} | {
        ("a", 3): 10
    }
    rows = [
        {
            "code": code,
            "start_at": f"2024-0{month}-01",
            "patient": str(case_id % patient_count),
            "encounter": str(case_id),
        }
        for (code, month), patient_count in patient_counts.items()
        for case_id in range(20 + month)
    ]
    suppressed_df = publishable_monthly_cases(
        make_records(spark, conditions=rows)
    ).filter("suppressed")
    assert to_multiset(suppressed_df, "code", "month") == to_multiset(
        (code, f"2024-0{month}") for code in "ab" for month in (1, 3)
    )
