"""Tests for keyrings, encryption, tokenization and key rotation. All keys and patient data are synthetic."""

from __future__ import annotations

import base64
import hmac
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from guarded_lake import Keyring, Lake
from guarded_lake.errors import AccessDenied, KeyringError, LakeError
from guarded_lake.functions.crypto import compute_hmac_pads
from guarded_lake.lake import quarantine_policy
from guarded_lake.operators.protection import Cipher
from guarded_lake.plans.access.gate import AccessGate
from guarded_lake.plans.curation.deliveries import store_curated, store_deliveries
from guarded_lake.plans.curation.retention import erase_patients, tokenize_patient_ids
from guarded_lake.plans.marts.summaries import condition_prevalence
from guarded_lake.plans.protection.fernet_export import export_as_fernet
from guarded_lake.plans.protection.key_upkeep import (
    count_cell_states,
    rotate_encryption_key,
    rotate_lake,
    rotate_table,
)
from guarded_lake.policy import PATIENTS
from guarded_lake.sandbox import sample_keyring, create_sandbox_with_encrypted_patients
from guarded_lake.session import create_local_df, materialize
from tests.support import (
    RUN_DATE,
    to_multiset,
    fernet_decrypt,
    fernet_encrypt,
    make_delivery_df,
    plan_text,
    read_data_files,
    table_rows,
)

EDGE_CASE_TEXTS = [
    "123-45-6789",
    "John Smith",
    "",
    "  ",
    "Zoë \U0001f600",
    "a\r\nb",
    "x" * 70_000,
    None,
]


def test_encryption_round_trip_preserves_values(spark, lake):
    patients_df = make_delivery_df(
        spark, "patients", *[{"address": text} for text in EDGE_CASE_TEXTS]
    )
    assert to_multiset(
        lake.cipher.unseal(lake.cipher.seal(patients_df, PATIENTS), PATIENTS),
        *patients_df.columns,
    ) == to_multiset(patients_df)


def test_encryption_is_nondeterministic_and_hides_plaintext(spark, lake):
    patients_df = make_delivery_df(
        spark,
        "patients",
        *[{"first_name": "John Smith", "last_name": "John Smith"}] * 50,
    )
    encrypted_rows = lake.cipher.seal(patients_df, PATIENTS).collect()
    ciphertexts = [
        bytes(cell)
        for row in encrypted_rows
        for cell in (row.first_name, row.last_name)
    ]
    assert len(set(ciphertexts)) == 100
    assert not any(b"John Smith" in ciphertext for ciphertext in ciphertexts)
    assert {(row.phone, row.birth_year) for row in encrypted_rows} == {(None, 1990)}


@pytest.mark.parametrize(
    "damage",
    [
        "concat(substring(ssn, 1, 20), substring(ssn, 22))",
        "concat(ssn, X'00')",
        "first_name",
    ],
)
def test_decryption_fails_for_tampered_or_wrong_column_ciphertext(spark, lake, damage):
    tampered_df = lake.cipher.seal(
        make_delivery_df(spark, "patients", {}), PATIENTS
    ).withColumn("ssn", expr(damage))
    assert to_multiset(
        lake.cipher.try_unseal(tampered_df, PATIENTS), "ssn", "last_name"
    ) == to_multiset([(None, "Lee")])
    with pytest.raises(PySparkException):
        lake.cipher.unseal(tampered_df, PATIENTS).collect()


def test_each_task_encrypts_with_distinct_key(spark, lake):
    patients_df = make_delivery_df(
        spark, "patients", *[{"id": str(i)} for i in range(40)]
    ).repartition(3, "id")
    encrypted_df = materialize(lake.cipher.seal(patients_df, PATIENTS))
    ((key_id,), row_count), *other_key_counts = to_multiset(
        encrypted_df, "key_id"
    ).items()
    decrypted_df = lake.cipher.try_unseal(
        encrypted_df.withColumn("key_id", lit(key_id)), PATIENTS
    )
    assert (
        len(other_key_counts) == 2
        and decrypted_df.filter("ssn IS NOT NULL").count() == row_count
    )


def test_decryption_raises_on_unknown_key(spark, lake):
    encrypted_df = lake.cipher.seal(make_delivery_df(spark, "patients", {}), PATIENTS)
    with pytest.raises(PySparkException, match="no key opens"):
        Cipher(spark, Keyring.generate("other")).unseal(
            encrypted_df, PATIENTS
        ).collect()


def test_encryption_raises_on_empty_keyring(spark):
    with pytest.raises(KeyringError):
        Cipher(spark, Keyring()).seal(make_delivery_df(spark, "patients", {}), PATIENTS)


@pytest.mark.parametrize("key", [b"short", bytes(range(64)), bytes(range(100))])
def test_tokens_are_hmac_sha256(spark, key):
    texts_df = create_local_df(spark, zip(EDGE_CASE_TEXTS), "text string")
    tokens_df = texts_df.select(Cipher(spark, Keyring(token_key=key)).token("text"))
    expected = [
        None if text is None else hmac.new(key, text.encode(), "sha256").hexdigest()
        for text in EDGE_CASE_TEXTS
    ]
    assert to_multiset(tokens_df) == to_multiset(zip(expected))


def test_row_tokens_distinguish_column_boundaries_and_nulls(spark, lake):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a,b", "c"),
        ("a", "b,c"),
        ('a","b', "c"),
        ("a", "null"),
    ]
    tokens_df = create_local_df(spark, pairs * 2, "x string, y string").select(
        lake.cipher.row_token(["x", "y"])
    )
    assert list(to_multiset(tokens_df).values()) == [2] * len(pairs)


def test_keys_do_not_leak_into_query_plans_or_data_files(spark, tmp_path):
    keyring = replace(Keyring.generate(), fernet_keys=sample_keyring().fernet_keys)
    lake = Lake(spark, tmp_path, keyring)
    patients_df = make_delivery_df(spark, "patients", {}, {"ssn": None})
    store_deliveries(lake, {"patients": patients_df})
    results = [
        lake.cipher.seal(patients_df, PATIENTS),
        lake.records().valid("patients"),
        lake.cipher.try_unseal(patients_df, PATIENTS),
        lake.cipher.seal_as_fernet(patients_df, PATIENTS),
    ]
    for result in results:
        result.collect()
    debug_output = "".join(map(plan_text, results)).lower() + repr(keyring)
    stored_bytes = b"".join(read_data_files(lake.root).values())

    keys = [*keyring.data_keys.values(), keyring.token_key, *keyring.fernet_keys]
    for secret in [
        *keys,
        *[key[16:] for key in keys],
        *[pad for key in keys for pad in compute_hmac_pads(key)],
    ]:
        assert secret[:12].hex() not in debug_output
        assert secret[:12] not in stored_bytes
    # Rule out derived keys too: the only long binary literals must be the names that bind ciphertexts to their columns.
    assert all(
        literal.startswith(b"patients.".hex())
        for literal in re.findall(r"0x([0-9a-f]{32,})", debug_output)
    )


def test_decrypts_fernet_spec_test_vector(spark):
    # Test vector from the Fernet specification.
    key = base64.urlsafe_b64decode("cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4=")
    token = "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="
    decrypted_df = Cipher(spark, Keyring(fernet_keys=(key,))).try_unseal(
        make_delivery_df(spark, "patients", {"ssn": token}), PATIENTS
    )
    assert to_multiset(decrypted_df, "ssn", "first_name") == to_multiset(
        [("hello", None)]
    )


def test_fernet_decrypts_any_length_and_rejects_truncated_tokens(spark):
    keyring = sample_keyring()
    texts = [text for text in EDGE_CASE_TEXTS if text is not None] + [
        "y" * length for length in (15, 16, 31, 32, 48)
    ]
    tokens = [
        fernet_encrypt(spark, key, text)
        for text in texts
        for key in keyring.fernet_keys
    ]
    truncated_tokens = [tokens[0][:length] for length in range(len(tokens[0]))]
    patients_df = make_delivery_df(
        spark, "patients", *[{"ssn": token} for token in tokens + truncated_tokens]
    )
    decrypted_df = Cipher(spark, keyring).try_unseal(patients_df, PATIENTS)
    assert to_multiset(decrypted_df, "ssn") == to_multiset(
        zip(texts * 2 + [None] * len(truncated_tokens))
    )


def test_fernet_export_is_interoperable_and_requires_privileged_role(spark, tmp_path):
    gate = AccessGate(Lake(spark, tmp_path, sample_keyring()))
    patients = [
        {"id": str(i), "address": text} for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    store_deliveries(
        gate.lake, {"patients": make_delivery_df(spark, "patients", *patients)}
    )
    for role, table in (("analyst", "patients"), ("clinician", "../raw")):
        with pytest.raises(AccessDenied):
            export_as_fernet(gate, role, table)

    tokens = [
        row.address
        for row in export_as_fernet(gate, "clinician", "patients").read().collect()
    ]
    newest_key = gate.lake.keyring.fernet_keys[:1]
    assert Counter(
        fernet_decrypt(spark, newest_key, token) for token in tokens
    ) == Counter(EDGE_CASE_TEXTS * 2)
    assert len(set(tokens)) == len(tokens) - 1


def test_fernet_table_with_aliased_columns_is_read_in_place(spark, tmp_path):
    keyring = sample_keyring()
    policy = replace(PATIENTS, aliases={"last": "last_name"})
    row = ("p1", fernet_encrypt(spark, keyring.fernet_keys[1], "Lee"), RUN_DATE)
    legacy_df = create_local_df(spark, [row], "Id string, LAST string, run_date string")
    legacy_df.write.partitionBy("run_date").parquet(str(tmp_path / "old"))
    lake = Lake(
        spark,
        tmp_path / "lake",
        keyring,
        {"patients": policy},
        {"patients": str(tmp_path / "old")},
    )
    view_df = AccessGate(lake).view("clinician", "patients").rows
    assert to_multiset(view_df, "id", "last_name", "run_date") == to_multiset(
        [("p1", "Lee", RUN_DATE)]
    )


def test_fernet_tables_are_read_only_mart_sources(spark, tmp_path):
    keyring = sample_keyring()
    paths = {table: str(tmp_path / table) for table in ("patients", "conditions")}
    lake = Lake(spark, tmp_path / "lake", keyring, fernet_tables=paths)
    for table, path in paths.items():
        lake.cipher.seal_as_fernet(
            make_delivery_df(spark, table, {}), lake.policies[table]
        ).write.parquet(path)

    for records in (lake.records(), lake.pseudonymous_records()):
        assert to_multiset(condition_prevalence(records)) == to_multiset(
            [(None, None, 1, 1)]
        )
    with pytest.raises(LakeError, match="rotate"):
        store_curated(lake, "patients", make_delivery_df(spark, "patients", {}))
    with pytest.raises(LakeError, match="rotate"):
        erase_patients(
            lake,
            tokenize_patient_ids(lake, create_local_df(spark, [("p1",)], "id string")),
        )


def test_keyring_round_trips_through_json_and_rejects_invalid_keys():
    keyring = sample_keyring().with_new_key("next")
    assert Keyring.from_json(keyring.to_json()) == keyring
    for make_invalid_keyring in (
        lambda: Keyring("a", {"a": b"too short"}),
        lambda: Keyring("absent", {}),
        lambda: Keyring("a.b", {"a.b": bytes(32)}),
        lambda: Keyring("a", {"a": bytes(32)}, token_key=bytes(32)),
        lambda: keyring.with_new_key("next"),
        lambda: Keyring.from_json(keyring.to_json()[:-3]),
    ):
        with pytest.raises(KeyringError):
            make_invalid_keyring()


def test_key_rotation_matches_reference_decryption(spark, data_dir):
    expected = []
    for row in table_rows(data_dir, "sealed_patients"):
        values, counts = [], Counter()
        for cell in map(row.get, PATIENTS.sensitive):
            plaintext = fernet_decrypt(spark, sample_keyring().fernet_keys, cell)
            if cell is None or plaintext is not None:
                values.append(plaintext)
                counts["rotated"] += cell is not None
            else:
                values.append(None if cell.startswith("gAAAA") else cell)
                counts["lost" if cell.startswith("gAAAA") else "sealed"] += 1
        expected.append(
            (
                row["id"],
                row["run_date"],
                *values,
                counts["rotated"],
                counts["sealed"],
                counts["lost"],
            )
        )
    assert to_multiset(rotate_encryption_key(spark, data_dir)) == to_multiset(expected)


def test_key_rotation_quarantines_only_undecryptable_cells(spark, data_dirs):
    lake = create_sandbox_with_encrypted_patients(spark, data_dirs["dirty"])
    rotate_table(lake, "patients")
    undecryptable_cells = [
        (row["id"], row["run_date"], column, row[column].encode())
        for row in table_rows(data_dirs["dirty"], "sealed_patients")
        for column in PATIENTS.sensitive
        if (row[column] or "").startswith("gAAAA")
        and fernet_decrypt(spark, lake.keyring.fernet_keys, row[column]) is None
    ]
    assert undecryptable_cells
    assert to_multiset(
        lake.unopened_cells("patients").read(), "id", "run_date", "column_name", "cell"
    ) == to_multiset(undecryptable_cells)
    assert b"Marianne" not in b"".join(read_data_files(lake.root).values())


def test_only_new_key_decrypts_lake_after_rotation(spark, lake):
    store_deliveries(
        lake,
        {
            "patients": make_delivery_df(
                spark, "patients", {}, {"id": "p2", "ssn": None}
            )
        },
    )
    rotated_lake = Lake(spark, lake.root.path, lake.keyring.with_new_key("k2"))

    def count_ssn_states(target_lake: Lake) -> Counter:
        return to_multiset(
            count_cell_states(target_lake, "patients").filter("column_name = 'ssn'"),
            "run_date",
            "cell_state",
            "cells",
        )

    assert count_ssn_states(rotated_lake) == to_multiset([(RUN_DATE, "retired_key", 1)])
    tokens = to_multiset(lake.pseudonymous_records().delivered("patients"), "id")
    assert ("patients", 4, 0, 0) in to_multiset(rotate_lake(rotated_lake))

    new_key_lake = Lake(spark, lake.root.path, rotated_lake.keyring.current_only())
    assert count_ssn_states(new_key_lake) == to_multiset([(RUN_DATE, "current_key", 1)])
    assert count_ssn_states(lake) == to_multiset([(RUN_DATE, "unverified", 1)])
    assert (
        to_multiset(new_key_lake.pseudonymous_records().delivered("patients"), "id")
        == tokens
    )
    rejected_df = new_key_lake.cipher.unseal(
        lake.quarantine("patients").read(), quarantine_policy(PATIENTS)
    )
    assert to_multiset(rejected_df, "id", "first_name") == to_multiset([("p2", "Ann")])
