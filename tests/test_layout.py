"""Test the shuffles, writes and storage layout of curation and table rewrites. All personal data is synthetic."""

from __future__ import annotations

import hashlib
import re
import uuid
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, sha2, spark_partition_id, when

from guarded_lake.functions.uuids import pack_uuid, unpack_uuid
from guarded_lake.operators import joins, layout, substrings
from guarded_lake.operators.dedupe import dedupe_deliveries
from guarded_lake.operators.layout import dedupe_for_storage, collect_table_stats
from guarded_lake.plans.curation.accounting import curate_runs
from guarded_lake.plans.curation.deliveries import store_curated, store_deliveries
from guarded_lake.plans.curation.policy_change import (
    UPDATED_OBSERVATIONS_POLICY,
    change_policy,
    read_rows_with_state,
)
from guarded_lake.plans.curation.retention import erase_patients, tokenize_patient_ids
from guarded_lake.plans.leaks.stored_cells import build_leak_report, require_no_leaks
from guarded_lake.plans.runs.daily import read_combined_marts, run_pipeline
from guarded_lake.plans.runs.metrics import stage_metrics
from guarded_lake.policy import CONDITIONS, HEALTH_TABLES
from guarded_lake.session import create_local_df
from guarded_lake.sources.folders import Folder
from guarded_lake.sources.tables import PartitionedTable
from tests.support import (
    RUN_DATE,
    to_multiset,
    deliver,
    executed_plans,
    make_delivery_df,
    local,
    plan_text,
    read_data_files,
)
from tests.test_changes import power_cut

PART_ROWS = 20


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(layout, "MIN_PART_ROWS", PART_ROWS)
    monkeypatch.setattr(layout, "MAX_PART_ROWS", PART_ROWS)


def visits(run_dates: str = "ab") -> list[dict]:
    """Return two distinct rows for each of 15 patients per run date, with every row duplicated."""
    rows = [
        {"id": f"e{i}", "patient": f"p{i}", "code": code}
        for code in "12"
        for i in range(15)
    ]
    return [{**row, "run_date": run_date} for run_date in run_dates for row in rows * 2]


def count_shuffles_with_column(column: str, plans: list[str]) -> int:
    """Count the executed shuffles whose input includes the column."""

    def count_in_plan(plan: str) -> int:
        exchange_ids = re.findall(
            r" Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
        )
        return sum(
            bool(re.search(rf"\({exchange_id}\) Exchange\nInput .*\b{column}#", plan))
            for exchange_id in exchange_ids
        )

    return sum(map(count_in_plan, plans))


def is_clustered_by_patient(table: PartitionedTable) -> bool:
    files = sorted(local(table.folder).rglob("*.parquet"))
    cluster_keys = [
        (path.parent, token)
        for path in files
        for token in pq.read_table(path)["patient_token"].to_pylist()
    ]
    return len(list(groupby(cluster_keys))) == len(set(cluster_keys)) > 0


@pytest.mark.parametrize("table", ["conditions", "encounters"])
def test_deduplication_is_unaffected_by_incomplete_table_stats(spark, table):
    policy = HEALTH_TABLES[table]
    df = make_delivery_df(
        spark, table, *visits("abc"), {"run_date": None}, {"run_date": None}
    )
    partial_stats = collect_table_stats(df.filter("run_date < 'c'"), policy)
    assert to_multiset(dedupe_for_storage(df, policy, partial_stats)) == to_multiset(
        dedupe_deliveries(df, policy)
    )


def test_skewed_patient_is_spread_across_partitions(spark):
    df = make_delivery_df(
        spark, "conditions", *[{"code": str(code)} for code in range(200)] * 2
    )
    deduped_df = dedupe_for_storage(df, CONDITIONS, collect_table_stats(df, CONDITIONS))
    partition_sizes = to_multiset(deduped_df.select(spark_partition_id())).values()
    assert sum(partition_sizes) == 200 and max(partition_sizes) <= 2 * PART_ROWS


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark):
    df = make_delivery_df(spark, "conditions", *visits(), *[{}] * 200)
    with executed_plans(spark) as plans:
        deduped_rows = to_multiset(
            dedupe_for_storage(df, CONDITIONS, collect_table_stats(df, CONDITIONS))
        )
    assert deduped_rows == to_multiset(df.distinct())
    assert re.search(r"HashAggregate \(\d+\)\n[^\n]*LocalTableScan", plans[-1])


def test_erasure_writes_remaining_rows_once_without_shuffling_them(
    spark, lake, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with executed_plans(spark) as store_plans:
        store_deliveries(
            lake, {"conditions": make_delivery_df(spark, "conditions", *visits())}
        )
    assert count_shuffles_with_column(
        "code", store_plans
    ) == 1 and is_clustered_by_patient(lake.curated("conditions"))

    with executed_plans(spark) as erase_plans:
        report = erase_patients(
            lake,
            tokenize_patient_ids(lake, create_local_df(spark, [("p1",)], "id string")),
        )
    assert ("conditions", 60, 4, 56) in to_multiset(report)
    assert count_shuffles_with_column("code", erase_plans) == 0
    assert (
        sum("WriteFiles" in plan and "Scan parquet" in plan for plan in erase_plans)
        == 1
    )


@pytest.mark.parametrize("steps", range(1, 6))
def test_interrupted_replace_neither_loses_nor_duplicates_files(spark, lake, steps):
    def make_df(start: int):
        return spark.range(start, start + 3, numPartitions=3).withColumn(
            "run_date", lit("a")
        )

    table = PartitionedTable(
        lake.root.child("table"), {"id": "bigint", "run_date": "string"}
    )
    table.replace(make_df(0))
    with power_cut(steps, [(Folder, "reveal")]):
        table.replace(make_df(10))
    assert (
        to_multiset(table.read())
        == to_multiset(table.read([("a",)]))
        == to_multiset(make_df(10))
    )

    table.finish_open_change()
    assert to_multiset(spark.read.parquet(table.folder.path)) == to_multiset(
        make_df(10)
    )
    assert sum(path.endswith(".parquet") for path in read_data_files(table.folder)) == 3


def test_policy_change_shuffles_and_writes_each_row_once(spark, lake):
    invalid_rows = [{"encounter": None}, {"code": None}] * 2
    store_deliveries(
        lake,
        {
            "observations": make_delivery_df(
                spark, "observations", *visits(), *invalid_rows
            )
        },
    )
    with executed_plans(spark) as plans:
        updated_lake = change_policy(lake, UPDATED_OBSERVATIONS_POLICY)
    state_counts = to_multiset(
        read_rows_with_state(updated_lake, "observations"), "row_state"
    )
    assert state_counts == {("kept",): 60, ("admitted",): 1, ("quarantined",): 2}
    assert count_shuffles_with_column("code", plans) == 1
    assert sum("Scan parquet" in plan or "Scan json" in plan for plan in plans) == 2


@pytest.fixture
def bundle(tmp_path) -> str:
    lines = [
        "PATIENT,ENCOUNTER,CODE",
        *["{patient},{id},{code}".format(**row) for row in visits("a")],
    ]
    return deliver(tmp_path / "in", {"conditions.csv": "\n".join(lines).encode()})


def test_pipeline_clusters_stored_rows_by_patient(lake, bundle):
    run_pipeline(lake, bundle, RUN_DATE)
    assert lake.stored("conditions").count() == 30 and is_clustered_by_patient(
        lake.curated("conditions")
    )


def test_pipeline_with_metrics_sizes_partitions_without_a_third_source_scan(
    spark, lake, bundle
):
    with executed_plans(spark) as plans:
        run_pipeline(lake, bundle, RUN_DATE)
    assert to_multiset(stage_metrics(lake).read(), "stage") == to_multiset(
        zip(["ingestion", "curation", "leak_check", "marts"])
    )
    assert len(read_data_files(lake.curated("conditions").folder)) >= 2
    assert (
        sum("read_pieces" in plan for plan in plans) == 2
        and count_shuffles_with_column("code", plans) == 1
    )


@pytest.mark.parametrize(("table", "valid"), [("conditions", 30), ("encounters", 15)])
def test_backlog_row_counts_are_reconciled_with_one_shuffle(spark, lake, table, valid):
    with executed_plans(spark) as plans:
        report = curate_runs(
            lake, {table: make_delivery_df(spark, table, *visits())}, ["a", "b"]
        )
    assert to_multiset(report.filter("read_rows > 0")) == to_multiset(
        (table, run_date, 60, 0, 60 - valid, valid, valid) for run_date in "ab"
    )
    assert count_shuffles_with_column("code", plans) == 1


def test_write_and_leak_check_shuffle_table_once(spark, lake):
    with executed_plans(spark) as plans:
        store_curated(
            lake, "conditions", make_delivery_df(spark, "conditions", *visits())
        )
        report = require_no_leaks(
            lake, create_local_df(spark, [("p14",)], "known_text string")
        )
    assert to_multiset(
        report.filter("column_name = 'patient'"), "checked_cells"
    ) == to_multiset(zip([30, 30]))
    assert (
        count_shuffles_with_column("code", plans),
        count_shuffles_with_column("cell", plans),
    ) == (1, 0)


def test_marts_deduplicate_only_when_table_has_multiple_run_dates(
    spark, lake, tmp_path
):
    files = {
        "medications.csv": b"PATIENT,ENCOUNTER,CODE,DESCRIPTION\np1,e1,1,Pill\np1,e1,1,Pill\np2,e1,1,Pill",
        "encounters.csv": b"Id,PATIENT,START_AT\ne1,p1,2023-02-01\ne1,p1,2023-01-01",
    }
    source = deliver(tmp_path / "in", files)
    expected = to_multiset(
        [
            ("medication_trend", "Pill", None, 2),
            ("encounter_volume", "2023-01", None, 1),
        ]
    )
    for run_date, expected_shuffles in [(RUN_DATE, 0), ("2024-04-01", 1)]:
        with executed_plans(spark) as plans:
            run_pipeline(lake, source, run_date)
        mart_plans = [
            plan
            for plan in plans
            if "prescription_count" in plan or "encounter_count" in plan
        ]
        assert to_multiset(read_combined_marts(lake, run_date)) == expected
        assert (
            count_shuffles_with_column("code", mart_plans)
            == count_shuffles_with_column("id", mart_plans)
            == expected_shuffles
        )


def test_rows_differing_only_in_encrypted_column_deduplicate_to_one_pseudonymous_record(
    spark, lake
):
    lake.add_columns("medications", ["phone"])
    phones_df = create_local_df(spark, [("555-0100",), ("555-0101",)], "phone string")
    store_curated(
        lake,
        "medications",
        make_delivery_df(spark, "medications", {}).crossJoin(phones_df),
    )
    records = lake.pseudonymous_records(deduplicated=["medications"])
    assert (
        records.delivered("medications").count(),
        records.current("medications", "code").count(),
    ) == (2, 1)


def made_up_uuid(number: int) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(number)))


def get_shuffle_write_bytes(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_packed_uuids_use_fewer_shuffle_bytes_than_strings(spark, monkeypatch):
    monkeypatch.setattr(layout, "MIN_PART_ROWS", 500)
    monkeypatch.setattr(layout, "MAX_PART_ROWS", 500)
    policy = HEALTH_TABLES["encounters"]
    columns = ["id", "patient", "organization", "provider"]
    uuid_rows = [
        {
            name: made_up_uuid(4 * row_idx + col_idx)
            for col_idx, name in enumerate(columns)
        }
        for row_idx in range(4000)
    ]
    df = make_delivery_df(spark, "encounters", *uuid_rows).coalesce(2)
    deduped_df = dedupe_for_storage(df, policy, collect_table_stats(df, policy))
    bytes_before = get_shuffle_write_bytes(spark)
    assert to_multiset(deduped_df.collect()) == to_multiset(df)
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < 0.7 * 36 * len(columns) * len(uuid_rows)
    )
    codegen_nodes = re.findall(r"\*\(\d+\) .*", plan_text(deduped_df))
    assert codegen_nodes and not any("unhex" in node for node in codegen_nodes)


def test_uuid_packing_preserves_and_compares_arbitrary_strings_byte_for_byte(spark):
    uuid_str = made_up_uuid(0)
    edge_cases = [
        uuid_str,
        uuid_str.upper(),
        f"{uuid_str}\n",
        f" {uuid_str}",
        uuid_str.replace("-", ""),
        "-" * 36,
        "é" * 8,
        "",
        None,
    ]
    edge_cases += [char * length for char in "a\0" for length in (15, 16, 17)]
    texts_df = create_local_df(spark, zip(edge_cases), "text string")
    uuid_bytes_df = create_local_df(
        spark, [(uuid.UUID(uuid_str).bytes,)], "text binary"
    ).select(col("text").cast("string"))
    assert (
        texts_df.union(uuid_bytes_df)
        .filter(~unpack_uuid(pack_uuid(col("text"))).eqNullSafe(col("text")))
        .isEmpty()
    )

    policy = HEALTH_TABLES["encounters"]
    values = [*edge_cases, *map(made_up_uuid, range(30))]
    versions = [
        {"id": key, "provider": value}
        for i, key in enumerate(values)
        for value in values[i:][:2]
    ]
    df = make_delivery_df(spark, "encounters", *versions)
    assert to_multiset(
        dedupe_for_storage(df, policy, collect_table_stats(df, policy))
    ) == to_multiset(dedupe_deliveries(df, policy))


def test_skewed_patient_in_backlog_is_partitioned_by_encounter(spark, lake):
    rows = [
        {"encounter": f"e{i}", "code": code, "run_date": "a"}
        for i in range(60)
        for code in "12"
    ]
    report = curate_runs(
        lake, {"conditions": make_delivery_df(spark, "conditions", *rows * 2)}, ["a"]
    )
    assert to_multiset(report.filter("read_rows > 0")) == to_multiset(
        [("conditions", "a", 240, 0, 120, 120, 120)]
    )
    files = local(lake.curated("conditions").folder).rglob("*.parquet")
    encounters_per_file = [
        len(pq.read_table(path)["encounter"].unique()) for path in files
    ]
    assert sum(encounters_per_file) == 60 and max(encounters_per_file) <= PART_ROWS


def test_leak_check_detects_plaintext_uuid_shuffled_as_binary(spark, lake, monkeypatch):
    monkeypatch.setattr(layout, "MIN_PART_ROWS", 500)
    monkeypatch.setattr(layout, "MAX_PART_ROWS", 500)
    columns = ["patient", "encounter", "description"]
    uuid_rows = [
        {
            name: made_up_uuid(3 * row_idx + col_idx)
            for col_idx, name in enumerate(columns)
        }
        for row_idx in range(2000)
    ]
    bytes_before = get_shuffle_write_bytes(spark)
    store_curated(
        lake,
        "conditions",
        make_delivery_df(spark, "conditions", *uuid_rows).coalesce(2),
    )
    report = build_leak_report(
        lake,
        create_local_df(spark, zip(uuid_rows[0].values()), "known_text string"),
        ["conditions"],
    )
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < 0.8 * 36 * len(columns) * len(uuid_rows)
    )
    leaks = to_multiset(
        report.filter("leaking_cells > 0"),
        "column_name",
        "checked_cells",
        "leaking_cells",
    )
    assert leaks == to_multiset([("encounter", 2000, 1), ("description", 2000, 1)])


@pytest.mark.parametrize(
    "others",
    [
        pytest.param(["Zed 0"] * 1500, id="repeated"),
        pytest.param([f"Zed {i}" for i in range(1500)], id="many"),
        pytest.param(["Zed " * 60], id="long"),
    ],
)
def test_leak_check_does_not_shuffle_clean_cells_for_any_known_values(
    spark, lake, settings, others
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = lake.curated("conditions")
    num_clean_rows = 20_000
    store_curated(lake, "conditions", make_delivery_df(spark, "conditions", {}))
    description = when(
        col("id") < num_clean_rows, sha2(col("id").cast("string"), 256)
    ).otherwise(f"Ask {others[-1]}.")
    table.replace(
        table.read()
        .crossJoin(spark.range(num_clean_rows + 2))
        .withColumn("description", description)
    )

    bytes_before = get_shuffle_write_bytes(spark)
    report = build_leak_report(
        lake, create_local_df(spark, zip(others), "known_text string"), ["conditions"]
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 16 * num_clean_rows
    leaks = to_multiset(
        report.filter("leaking_cells > 0"),
        "column_name",
        "checked_cells",
        "leaking_cells",
    )
    assert leaks == to_multiset([("description", num_clean_rows + 2, 2)])


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_substring_match_digests_do_not_leak_text_with_or_without_broadcast(
    spark, settings, monkeypatch, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    expected = [("Zed 7", True), ("Zed 7", True), ("Zed", False), (None, None)]
    texts_df = create_local_df(spark, [row[:1] for row in expected], "text string")
    values_df = create_local_df(
        spark, [(f"Zed {i}",) for i in range(1500)], "value string"
    )
    flagged_df = substrings.flag_substring_matches(texts_df, "text", values_df, "hit")
    assert to_multiset(flagged_df, "text", "hit") == to_multiset(expected)
    ((digest,),) = spark.read.parquet(*flagged_df.inputFiles()).collect()
    assert digest != hashlib.sha256(b"Zed 7").digest() and b"Zed 7" not in digest
