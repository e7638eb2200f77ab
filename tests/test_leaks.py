"""Test the leak check and the trained identifier tagger. All names and addresses are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from guarded_lake import Lake, Records
from guarded_lake.errors import CheckFailed, LakeError
from guarded_lake.plans.curation.deliveries import store_deliveries
from guarded_lake.plans.leaks.free_text import notes_with_patients, redacted_note
from guarded_lake.plans.leaks.stored_cells import build_leak_report, require_no_leaks
from guarded_lake.plans.leaks.tagging import unlisted_identifiers
from guarded_lake.plans.protection.key_upkeep import count_cell_states, rotate_lake
from guarded_lake.sandbox import create_sandbox_with_encrypted_patients
from guarded_lake.session import create_local_df
from guarded_lake.sources.inputs import read_input
from tests.support import (
    RUN_DATE,
    to_multiset,
    make_delivery_df,
    make_records,
    read_data_files,
)


def test_leak_check_writes_report_then_fails_without_exposing_values(spark, data_dirs):
    lake = create_sandbox_with_encrypted_patients(spark, data_dirs["dirty"])
    with pytest.raises(CheckFailed, match="patients.last_name") as exc_info:
        require_no_leaks(lake, read_input(spark, data_dirs["dirty"], "known_values"))
    assert set(to_multiset(exc_info.value.report, "gate_passed")) == {(False,)}
    report_bytes = b"".join(read_data_files(lake.root.child("leak_reports")).values())
    assert (
        b"last_name" in report_bytes
        and b"Leigh" not in report_bytes + str(exc_info.value).encode()
    )


def test_leak_check_detects_plaintext_in_curated_tables_without_known_values(
    spark, lake
):
    store_deliveries(
        lake, {"conditions": make_delivery_df(spark, "conditions", {}, {"code": "20"})}
    )
    assert to_multiset(require_no_leaks(lake)) == to_multiset(
        [("conditions", RUN_DATE, "patient", 2, 0, True, True)]
    )

    tampered_patient = when(col("code") == "20", lit(b"p1")).otherwise(col("patient"))
    lake.curated("conditions").replace(
        lake.stored("conditions").withColumn("patient", tampered_patient)
    )
    with pytest.raises(CheckFailed) as exc_info:
        require_no_leaks(lake)
    assert to_multiset(exc_info.value.report) == to_multiset(
        [("conditions", RUN_DATE, "patient", 2, 1, False, False)]
    )


def write_patient_ciphertexts(lake: Lake, *raw_values: bytes) -> None:
    """Write one condition per value, with that value replacing its patient ciphertext, plus one unmodified row."""
    codes = range(len(raw_values) + 1)
    store_deliveries(
        lake,
        {
            "conditions": make_delivery_df(
                lake.spark, "conditions", *[{"code": str(code)} for code in codes]
            )
        },
    )
    overrides = [
        when(col("code") == str(code), lit(value))
        for code, value in enumerate(raw_values)
    ]
    tampered_patient = coalesce(*overrides, "patient")
    lake.curated("conditions").replace(
        lake.stored("conditions").withColumn("patient", tampered_patient)
    )


def test_known_values_match_arbitrary_bytes_but_not_valid_ciphertext(spark, lake):
    write_patient_ciphertexts(
        lake,
        b"Jos\xe9 123-45-6789",
        b"\x00\xffJos\xe9",
        b"\x00\xffJos\xc3\xa9",
        b"\x80\x00\xff",
    )

    def count_leaks(*values: str) -> int:
        report = build_leak_report(
            lake,
            create_local_df(spark, zip(values), "known_text string"),
            any_text=False,
        )
        return report.filter("column_name = 'patient'").first().leaking_cells

    assert (
        count_leaks("123-45-6789"),
        count_leaks("Jos\u00e9"),
        count_leaks(*map(chr, range(1, 128))),
    ) == (1, 3, 3)


def test_leak_check_fails_on_missing_lake_or_run(spark, lake):
    with pytest.raises(LakeError, match="no curated table"):
        require_no_leaks(lake)
    store_deliveries(lake, {"conditions": make_delivery_df(spark, "conditions", {})})
    with pytest.raises(LakeError, match="another day"):
        require_no_leaks(lake, run_date="another day")


def test_plaintext_in_encrypted_column_is_reported_and_encrypted_by_key_rotation(lake):
    write_patient_ciphertexts(lake, b"Quintavalle", b"Jos\xe9")
    assert to_multiset(
        count_cell_states(lake, "conditions"), "cell_state", "cells"
    ) == to_multiset([("plaintext", 2), ("current_key", 1)])
    assert ("conditions", 1, 2, 0) in to_multiset(rotate_lake(lake))
    assert to_multiset(lake.records().valid("conditions"), "patient") == to_multiset(
        zip(["Quintavalle", "Jos\u00e9", "p1"])
    )
    assert b"Quintavalle" not in b"".join(read_data_files(lake.root).values())


def test_tagger_finds_names_and_addresses_missed_by_redaction(spark, sample_data):
    records = Records.from_folder(spark, str(sample_data / "sf0.1"))
    # In the sample notes, names and addresses follow these prefixes. The tagger is not given this mapping.
    kind_by_prefix = {
        "Spoke with": "name",
        "Label reads": "name",
        "Home visit to": "address",
    }
    notes = (
        notes_with_patients(records)
        .select("encounter", "taken_at", redacted_note())
        .collect()
    )
    unredacted = {
        (encounter, taken_at, kind_by_prefix[prefix])
        for encounter, taken_at, text in notes
        for prefix in re.findall(f"({'|'.join(kind_by_prefix)}) [^[]", text or "")
    }
    detected = set(
        to_multiset(unlisted_identifiers(records), "encounter", "taken_at", "kind")
    )
    assert len(unredacted) > 50
    assert len(detected & unredacted) >= 0.95 * max(len(detected), len(unredacted))


def test_tagger_returns_word_positions_and_handles_edge_case_notes(spark):
    texts = [f"Day {day} was calm. Spoke with Ann Lee. Less pain." for day in range(30)]
    texts += [
        "Less pain.\n Spoke with Zoë O'Quin. Day 3 was calm.",
        None,
        "",
        " \n",
        "word " * 6_000,
    ]
    notes = [
        {"category": "note", "encounter": f"e{i}", "obs_value": text}
        for i, text in enumerate(texts)
    ]
    detected_df = unlisted_identifiers(
        make_records(spark, patients=[{}], observations=notes)
    )
    assert to_multiset(
        detected_df, "encounter", "kind", "first_word", "words"
    ) == to_multiset([("e30", "name", 5, 2)])
    assert unlisted_identifiers(make_records(spark, observations=notes)).isEmpty()
