"""End-to-end tests for pipeline runs and mart builds. All patient data is synthetic."""

from __future__ import annotations

import io

import pyarrow.parquet as pq
import pytest

from guarded_lake import Keyring, Lake, Records
from guarded_lake.config import table_policies
from guarded_lake.errors import CheckFailed
from guarded_lake.lake import quarantine_policy
from guarded_lake.plans.access.gate import AccessGate
from guarded_lake.plans.curation.deliveries import store_deliveries
from guarded_lake.plans.marts.summaries import MEDICATION_TREND, build_marts
from guarded_lake.plans.runs import metrics
from guarded_lake.plans.runs.daily import read_combined_marts, run_pipeline
from guarded_lake.plans.runs.metrics import StageMeter, stage_metrics
from guarded_lake.session import create_local_df
from tests.support import (
    RUN_DATE,
    to_multiset,
    deliver,
    make_delivery_df,
    read_data_files,
)

BUNDLE = {
    "patients.csv": b"""Id,BIRTHDATE,SSN,FIRST,LAST,ADDRESS,PHONE
p1,1990-12-31,111-11-1111,Ann,Lee,1 Elm,555-0001
p2,,222-22-2222,Bob,Ray,2 Elm,
p3,1980-01-01,"",Cy,Fox,3 Elm,555-0003
p4,1955-06-15,444-44-4444,Di,Orr,4 Elm,
p4,1955-06-15,444-44-4444,Di,Orr,4 Oak,
p5,2025-03-01,555-55-5555,Ed,Kay,,
""",
    "conditions.csv": b"""START_AT,PATIENT,ENCOUNTER,CODE,DESCRIPTION
2024-01-01,p1,e1,10,Flu
2024-02-01,p1,e2,10,Flu
2024-02-01,p1,e2,10,Flu
2024-01-01,p4,e3,10,Flu
2024-01-01,p5,e4,20,Asthma
2024-01-01,p2,e5,20,Asthma
2024-01-01,,e6,20,Asthma
""",
    "encounters.csv": b"Id,START,PATIENT\ne1,2024-01-01T10:00:00Z,p1\ne2,soon,p1\n",
}
EXPECTED_MART_ROWS = [
    ("condition_prevalence", "Asthma", -10, 1),
    ("condition_prevalence", "Flu", 30, 2),
    ("condition_prevalence", "Flu", 60, 1),
    ("encounter_volume", "2024-01", None, 1),
    ("encounter_volume", "soon", None, 1),
]


def test_pipeline_builds_marts_idempotently(lake, tmp_path):
    source = deliver(tmp_path / "in", BUNDLE)
    for _ in range(2):
        run_pipeline(lake, source, RUN_DATE)
        assert to_multiset(read_combined_marts(lake, RUN_DATE)) == to_multiset(
            EXPECTED_MART_ROWS
        )
        assert (
            lake.stored("patients").count(),
            lake.quarantine("patients").read().count(),
        ) == (3, 2)

    protected_bytes = b"".join(
        content
        for path, content in read_data_files(lake.root).items()
        if not path.startswith("raw")
    )
    assert (
        b"111-11-1111" not in protected_bytes and b"222-22-2222" not in protected_bytes
    )
    metrics_df = stage_metrics(lake).read().filter("seconds > 0 AND peak_memory_kb > 0")
    stages = ["ingestion", "curation", "leak_check", "marts"]
    assert to_multiset(metrics_df, "run_date", "population", "stage") == to_multiset(
        [(RUN_DATE, 3, stage) for stage in stages * 2]
    )


def test_pipeline_with_custom_tables_skips_marts_and_quarantines_type_mismatches(
    spark, tmp_path
):
    claims_config = {
        "columns": ["id", "amount"],
        "types": {"amount": "double"},
        "sensitive": "amount",
    }
    lake = Lake(
        spark,
        tmp_path / "lake",
        Keyring.generate(),
        table_policies({"claims": claims_config}),
    )
    assert run_pipeline(
        lake,
        deliver(tmp_path / "in", {"claims.csv": b"id,amount\nc1,12.5\nc2,\nc3,n/a\n"}),
        RUN_DATE,
    ).isEmpty()

    assert to_multiset(
        AccessGate(lake).view("clinician", "claims").rows
    ) == to_multiset([("c1", 12.5, RUN_DATE), ("c2", None, RUN_DATE)])
    rejected_df = lake.cipher.unseal(
        lake.quarantine("claims").read(), quarantine_policy(lake.policies["claims"])
    )
    assert to_multiset(rejected_df, "_malformed_record") == to_multiset(
        [('{"id":"c3","amount":"n/a"}',)]
    )


def test_pipeline_curates_table_without_rules(spark, tmp_path):
    lake = Lake(
        spark,
        tmp_path / "lake",
        policies=table_policies({"notes": {"columns": ["id", "text"]}}),
    )
    run_pipeline(
        lake,
        deliver(tmp_path / "in", {"notes.csv": b"id,text\n1,a\n1,a\n,\n"}),
        RUN_DATE,
    )
    assert to_multiset(lake.records().valid("notes")) == to_multiset(
        [("1", "a", RUN_DATE), (None, None, RUN_DATE)]
    )


def test_pipeline_stops_at_first_failed_stage(lake, tmp_path):
    with pytest.raises(CheckFailed):
        run_pipeline(
            lake, deliver(tmp_path / "in", {"patients.csv": b"Id\np1\n"}), RUN_DATE
        )
    assert not lake.root.child("marts").exists()
    assert to_multiset(
        stage_metrics(lake).read(), "stage", "population"
    ) == to_multiset([("ingestion", None)])


def test_pipeline_quarantines_unclosed_quote_and_fails_leak_check_before_marts(
    spark, lake, tmp_path
):
    content = b'patient,encounter,code,description\npA,e1,1,"cut\npB,e2,1,x\npC,e3,1,ssn 900-11-2222\n'
    known_pii_df = create_local_df(spark, [("900-11-2222",)], "known_text string")
    with pytest.raises(CheckFailed, match="conditions.description"):
        run_pipeline(
            lake,
            deliver(tmp_path / "in", {"conditions.csv": content}),
            RUN_DATE,
            known=known_pii_df,
        )
    assert to_multiset(lake.stored("conditions"), "description") == to_multiset(
        [("x",), ("ssn 900-11-2222",)]
    )
    assert (
        lake.quarantine("conditions").read().count() == 1
        and not lake.root.child("marts").exists()
    )


def test_peak_memory_uses_executor_samples_on_cluster(spark, lake, monkeypatch):
    monkeypatch.setattr(metrics, "is_local", lambda _: False)
    meter = StageMeter(lake, RUN_DATE)
    with meter.stage("busy"):
        spark.range(1).selectExpr(
            "java_method('java.lang.Thread', 'sleep', 500L + id)"
        ).collect()
    with meter.stage("idle"):
        pass
    meter.store(None)
    metrics_df = (
        stage_metrics(lake)
        .read()
        .selectExpr("stage", "peak_memory_kb > 10000", "session_memory_kb > 0")
    )
    assert to_multiset(metrics_df) == to_multiset(
        [("busy", True, True), ("idle", None, True)]
    )


def test_mart_build_needs_no_data_key_and_overwrites_only_its_partition(spark, lake):
    store_deliveries(
        lake,
        {
            "medications": make_delivery_df(
                spark, "medications", {}, {"code": "20", "run_date": "2024-04-01"}
            )
        },
    )
    token_only_lake = Lake(spark, lake.root.path, lake.keyring.token_only())
    for run_date in (RUN_DATE, "2024-04-01"):
        build_marts(token_only_lake, run_date)
    build_marts(token_only_lake, RUN_DATE, as_of=True)
    mart_df = lake.mart(MEDICATION_TREND.name, MEDICATION_TREND.types).read()
    assert to_multiset(mart_df, "run_date", "prescription_count") == to_multiset(
        [(RUN_DATE, 1), ("2024-04-01", 2)]
    )


def test_mart_preserves_sort_order_across_files(spark, lake, data_dirs, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    MEDICATION_TREND.build(
        lake, Records.from_folder(spark, data_dirs["sample"]), RUN_DATE
    )
    data_files = read_data_files(lake.root.child("marts"))
    arrow_tables = [
        pq.read_table(io.BytesIO(data_files[path])) for path in sorted(data_files)
    ]
    counts = [
        count
        for table in arrow_tables
        for count in table["prescription_count"].to_pylist()
    ]
    assert len(arrow_tables) > 1 and counts == sorted(counts, reverse=True)
