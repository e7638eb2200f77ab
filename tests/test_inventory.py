"""Tests that key rotation and purges cover every encrypted table written by any job. All patient data is synthetic."""

from __future__ import annotations

import base64
import io
import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from guarded_lake import HEALTH_TABLES, Keyring, Lake
from guarded_lake.errors import KeyringError
from guarded_lake.inventory import list_encrypted_copies
from guarded_lake.plans.curation.deliveries import store_deliveries
from guarded_lake.plans.curation.retention import erase_patients, tokenize_patient_ids
from guarded_lake.plans.protection.key_upkeep import rotate_lake
from guarded_lake.plans.runs.updates import update_merged_tables
from guarded_lake.policy import KEY_ID, PATIENT_TOKEN
from guarded_lake.session import create_local_df, run_concurrently, union_all
from guarded_lake.streaming.jobs import STREAM_JOBS
from tests.support import to_multiset, make_delivery_df, read_data_files


def read_stored_values(lake: Lake, column: str) -> dict[str, set]:
    """Return a column's distinct values by table, reading the lake's files directly rather than via the inventory."""
    values_by_table = {}
    for path, content in read_data_files(lake.root).items():
        if path.endswith(".parquet"):
            rows = pq.read_table(io.BytesIO(content)).to_pylist()
        elif path.endswith(".json"):
            rows = [json.loads(line) for line in content.splitlines()]
            for row in rows:
                row |= {
                    name: base64.b64decode(row[name])
                    for name in row.keys() & {PATIENT_TOKEN}
                }
        else:
            continue
        table = "/".join(part for part in Path(path).parent.parts if "=" not in part)
        for row in rows:
            if column in row and not table.startswith("erasures"):
                values_by_table.setdefault(table, set()).add(row[column])
    return values_by_table


@pytest.fixture
def busy_lake(spark, lake, tmp_path) -> Lake:
    """Return a lake in which every job has written data for patients p1 and p2."""
    deliveries = {}
    for table, policy in HEALTH_TABLES.items():
        rows = [
            {
                "id": f"e-{patient_id}",
                "encounter": f"e-{patient_id}",
                policy.subject: patient_id,
            }
            for patient_id in ("p1", "p2")
        ]
        rejects = [{**row, "ssn": None, "start_at": None, "code": None} for row in rows]
        deliveries[table] = make_delivery_df(
            spark,
            table,
            *rows,
            *rejects,
            *[{**row, "encounter": "late"} for row in rows],
        )
        pq.write_table(deliveries[table].toArrow(), tmp_path / f"raw_{table}.parquet")
    jobs = [
        job(lake) for job in STREAM_JOBS.values() if job.inputs[0].startswith("raw_")
    ]
    run_concurrently(
        spark, [partial(job.catch_up, *job.streams_from(str(tmp_path))) for job in jobs]
    )
    run_concurrently(
        spark,
        [
            partial(store, lake, deliveries)
            for store in (store_deliveries, update_merged_tables)
        ],
    )
    return lake


def test_no_file_retains_old_key_id_or_erased_patient(spark, busy_lake):
    key_ids_by_table = read_stored_values(busy_lake, KEY_ID)
    tokens_by_table = read_stored_values(busy_lake, PATIENT_TOKEN)
    zones = {table.split("/")[0] for table in key_ids_by_table}
    assert zones == {
        "curated",
        "quarantine",
        "current",
        "distinct",
        "history",
        "streams",
    }

    plaintext_id_tables = {
        table
        for table, ids in read_stored_values(busy_lake, "id").items()
        if "p1" in ids
    }
    assert (
        len(plaintext_id_tables) == 4
        and not plaintext_id_tables & tokens_by_table.keys()
    ), "a clear id lies beside its token"

    keyring = busy_lake.keyring.with_new_key("k2")
    rotate_lake(Lake(spark, busy_lake.root.path, keyring))
    lake = Lake(spark, busy_lake.root.path, keyring.current_only())
    data_key_ids = {
        table: {key_id[:2] for key_id in ids}
        for table, ids in read_stored_values(lake, KEY_ID).items()
    }
    assert data_key_ids == dict.fromkeys(key_ids_by_table, {"k2"})
    decrypted_df = union_all(
        lake.cipher.unseal(storage.read(), policy).select(
            "last_name" if policy.subject == "id" else "patient"
        )
        for storage, policy in list_encrypted_copies(lake)
        if KEY_ID in storage.types
    )
    assert set(to_multiset(decrypted_df)) == {(None, "p1"), (None, "p2"), ("Lee", None)}

    tokens_to_erase = tokenize_patient_ids(
        lake, create_local_df(spark, [("p1",)], "id string")
    )
    erase_patients(lake, tokens_to_erase)
    ((token,),) = to_multiset(tokens_to_erase)
    assert all(token in tokens for tokens in tokens_by_table.values())
    assert read_stored_values(lake, PATIENT_TOKEN) == {
        table: tokens - {token} for table, tokens in tokens_by_table.items()
    }
    assert [
        ids
        for table, ids in read_stored_values(lake, "id").items()
        if table in plaintext_id_tables
    ] == [{"p2"}] * 4


def test_rotation_rewrites_only_stale_partitions_and_fails_without_old_key(spark, lake):
    store_deliveries(
        lake, {"conditions": make_delivery_df(spark, "conditions", {"run_date": "old"})}
    )
    new_key_lake = Lake(spark, lake.root.path, lake.keyring.with_new_key("k2"))
    store_deliveries(
        new_key_lake,
        {"conditions": make_delivery_df(spark, "conditions", {"run_date": "new"})},
    )
    files_before = read_data_files(lake.root)

    with pytest.raises(KeyringError, match="k1"):
        rotate_lake(Lake(spark, lake.root.path, Keyring.generate("k2")))
    assert read_data_files(lake.root) == files_before

    assert ("conditions", 1, 0, 0) in to_multiset(rotate_lake(new_key_lake))
    assert [
        path.split("/")[2]
        for path in files_before.keys() & read_data_files(lake.root).keys()
    ] == ["run_date=new"]
