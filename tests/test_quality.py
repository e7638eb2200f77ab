"""Tests for data quality and privacy reports, using synthetic rows and hand-computed expected results."""

from __future__ import annotations

from guarded_lake.plans.clinical.measurements import standard_measurements
from guarded_lake.plans.intake.scorecard import score_sites
from guarded_lake.plans.privacy.anonymity import generalize
from guarded_lake.plans.quality.consistency import reference_repairs
from guarded_lake.plans.quality.drift import missing_value_drift
from guarded_lake.session import create_local_df
from tests.support import to_multiset, make_records


def test_standardizes_only_unambiguous_measurements(spark):
    cases = {
        ("72", "kg"): (None, 72.0, "kg", "as_sent"),
        (" -3 ", None): (None, -3.0, None, "reformatted"),
        ("7,5", "kg"): (None, 7.5, "kg", "reformatted"),
        ("100", "lb"): (None, 45.359237, "kg", "converted"),
        ("212", "°F"): (None, 100.0, "°C", "converted"),
        (" > 10", "in"): (">", 25.4, "cm", "limit"),
        **{
            (text, "g"): (None, None, "g", "no_number")
            for text in ("1,240", "NaN", "<", "8\n", "1e3", "", None)
        },
    }
    rows = [{"obs_value": text, "units": units} for text, units in cases]
    records = make_records(
        spark, observations=[*rows, *rows, {"obs_value": "1", "category": "note"}]
    )
    standardized_df = standard_measurements(records)
    assert to_multiset(
        standardized_df, "comparator", "standard_value", "units", "handling"
    ) == to_multiset(cases.values())


def test_drift_requires_statistically_significant_change(spark):
    missing_counts = {"a": 2, "b": 5, "c": 60}
    rows = [
        {
            "run_date": run_date,
            "description": [None, " "][i % 2] if i < count else "Flu",
        }
        for run_date, count in missing_counts.items()
        for i in range(100)
    ]
    drifted_df = missing_value_drift(
        make_records(spark, conditions=[*rows, {"run_date": "d"}])
    ).filter("drifted")
    assert to_multiset(drifted_df) == to_multiset(
        [("conditions", "description", "c", 100, 0.6, 0.035, True)]
    )


def test_foreign_key_is_repairable_only_with_unique_match(spark):
    patients = [{"id": "p1"}, {"id": "p2"}, {"id": "P2"}, {"id": "p3", "ssn": None}]
    conditions = [
        {"patient": patient_id}
        for patient_id in ("p1", "P1", "P1", " p1", "p2 ", "p3", None)
    ]
    repairs_df = reference_repairs(
        make_records(spark, patients=patients, conditions=conditions)
    ).drop("table_name")
    assert to_multiset(repairs_df) == to_multiset(
        [("repairable", 2, 3), ("ambiguous", 1, 1), ("unknown", 1, 1)]
    )


def test_file_is_stale_only_when_same_site_resends_rows(spark):
    header = b"patient,encounter,code\n"
    files = [
        (1, run_date, "conditions.csv", header + b"p1,e1,10\n") for run_date in "abc"
    ]
    files += [(1, run_date, "procedures.csv", header) for run_date in "ab"]
    files += [
        (2, "a", "conditions.csv", files[0][3]),
        (2, "a", "patients.csv", b"\xff"),
        (3, "a", "notes.txt", b""),
    ]
    schema = "file_id bigint, site_id bigint, run_date string, filename string, file_bytes binary"
    scores_df = score_sites(
        create_local_df(
            spark, [(file_id, *file) for file_id, file in enumerate(files)], schema
        )
    )
    assert to_multiset(scores_df) == to_multiset(
        [(1, 3, 13, 0, 5, 2), (2, 1, 4, 1, 1, 0), (3, 1, 6, 0, 0, 0)]
    )


def test_generalizes_patients_to_lowest_k_anonymous_level(spark):
    zip_codes = [
        "",
        "",
        "",
        None,
        None,
        "12301",
        "12302",
        "12303",
        "12304",
        "12304",
        "99999",
    ]
    generalized_df = generalize(
        make_records(
            spark,
            patients=[
                {"id": str(i), "zip": zip_code} for i, zip_code in enumerate(zip_codes)
            ],
        )
    )
    expected = [(0, 1990, None)] * 5 + [(1, 1990, "123")] * 5 + [(5, None, None)]
    assert to_multiset(
        generalized_df, "release_level", "birth_from", "zip_prefix"
    ) == to_multiset(expected)
