"""Tests that incremental loads are idempotent and independent of delivery batching and order."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, raise_error

from guarded_lake.plans.incremental.appends import build_append_report, append_unseen
from guarded_lake.plans.incremental.history import merge_history, patient_history_table
from guarded_lake.plans.incremental.upserts import (
    current_table,
    encounters_by_month,
    merge_by_month,
    merge_latest,
)
from guarded_lake.plans.incremental.volume import (
    refresh_volume,
    read_volume_as_of,
    volume_revisions_table,
)
from guarded_lake.policy import PATIENTS
from guarded_lake.sources.inputs import read_input
from tests.dirty_tables import RUN_DATES
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_delivery_df,
    read_data_files,
)

IN_ORDER_PLAN = [(0,), (1, 2), (1, 2), (3, 4, 5), (4,)]
OUT_OF_ORDER_PLAN = [(4, 1), (5,), (0, 3), (5, 2)]


@pytest.fixture
def dirty(data_dirs) -> str:
    return data_dirs["dirty"]


def split_into_batches(df: DataFrame, plan: list[tuple[int, ...]]) -> list[DataFrame]:
    return [
        df.filter(col("run_date").isin([RUN_DATES[index] for index in indices]))
        for indices in plan
    ]


def make_partial_delivery_batches(df: DataFrame) -> list[DataFrame]:
    """Split every delivery across batches by row hash, and repeat one of the batches."""
    return [df.filter(pmod(F.hash("*"), 3) == bucket) for bucket in (2, 0, 1, 0)]


def test_current_patients_do_not_depend_on_batching(spark, lake, dirty):
    for batch in make_partial_delivery_batches(
        read_input(spark, dirty, "raw_patients")
    ):
        merge_latest(lake, "patients", batch)
    current_df = lake.cipher.unseal(current_table(lake, "patients").read(), PATIENTS)
    assert_matches_sql(current_df, dirty, "merge_patients_latest")


def test_failed_merge_preserves_existing_table(spark, lake, dirty):
    merge_latest(lake, "patients", make_delivery_df(spark, "patients", {}))
    failing_df = read_input(spark, dirty, "raw_patients").withColumn(
        "city", raise_error("id").cast("string")
    )
    with pytest.raises(PySparkException):
        merge_latest(lake, "patients", failing_df)
    assert to_multiset(current_table(lake, "patients").read(), "id") == to_multiset(
        [("p1",)]
    )
    merge_latest(lake, "patients", make_delivery_df(spark, "patients", {"id": "p2"}))
    assert current_table(lake, "patients").read().count() == 2


def test_encounters_by_month_do_not_depend_on_batching(spark, lake, dirty):
    for batch in make_partial_delivery_batches(
        read_input(spark, dirty, "raw_encounters")
    ):
        merge_by_month(lake, batch)
    assert_matches_sql(
        encounters_by_month(lake).read(), dirty, "merge_encounters_by_month"
    )


def test_upsert_moves_encounter_between_partitions_without_rewriting_others(
    spark, lake
):
    initial_df = make_delivery_df(
        spark,
        "encounters",
        {"start_at": "2023-11-30"},
        {"id": "e2", "start_at": "2023-05-01"},
    )
    merge_by_month(lake, initial_df)
    may_files = {
        path: content
        for path, content in read_data_files(lake.root).items()
        if "start_month=5" in path
    }
    corrected_df = initial_df.union(
        make_delivery_df(
            spark, "encounters", {"start_at": "unknown", "run_date": "2024-04-01"}
        )
    )
    merge_by_month(lake, corrected_df)

    stored_df = encounters_by_month(lake).read()
    files = read_data_files(lake.root)
    assert to_multiset(stored_df, "id", "start_year", "start_month") == to_multiset(
        [("e1", 0, 0), ("e2", 2023, 5)]
    )
    assert may_files and may_files.items() <= files.items()
    merge_by_month(lake, corrected_df)
    assert read_data_files(lake.root) == files


def test_append_skips_existing_rows_without_rewriting_files(spark, lake, dirty):
    deliveries = read_input(spark, dirty, "raw_medications")
    files = {}
    for batch in split_into_batches(deliveries, IN_ORDER_PLAN):
        append_unseen(lake, "medications", batch)
        assert files.items() <= read_data_files(lake.root).items()
        files = read_data_files(lake.root)
    assert_matches_sql(
        build_append_report(lake, "medications", deliveries),
        dirty,
        "append_new_medications",
    )


@pytest.mark.parametrize("plan", [IN_ORDER_PLAN, OUT_OF_ORDER_PLAN])
def test_history_does_not_depend_on_batch_size_order_or_replays(
    spark, lake, dirty, plan
):
    for batch in split_into_batches(read_input(spark, dirty, "raw_patients"), plan):
        merge_history(lake, batch)
    assert_matches_sql(
        lake.cipher.unseal(patient_history_table(lake).read(), PATIENTS),
        dirty,
        "patient_change_history",
    )


def test_volume_revisions_do_not_depend_on_order_and_match_full_rebuild(
    spark, lake, dirty
):
    for batch in split_into_batches(
        read_input(spark, dirty, "raw_encounters"), OUT_OF_ORDER_PLAN
    ):
        refresh_volume(lake, batch)
    assert_matches_sql(
        volume_revisions_table(lake).read(), dirty, "refresh_encounter_volume"
    )
    assert_matches_sql(
        read_volume_as_of(lake, RUN_DATES[-1]), dirty, "encounter_volume_by_month"
    )
