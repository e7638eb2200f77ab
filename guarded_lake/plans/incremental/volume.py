"""Incrementally refresh the monthly encounter volume mart and record its revision history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from guarded_lake.catalog import MartEntry
from guarded_lake.functions.parsing import month_label
from guarded_lake.lake import Lake
from guarded_lake.operators.shaping import collect_run_dates
from guarded_lake.operators.validation import valid_rows
from guarded_lake.plans.incremental.batches import split_initial_and_incremental
from guarded_lake.policy import RUN_DATE
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.sources.tables import PartitionedTable

REVISIONS_MART = MartEntry(
    "encounter_volume_revisions",
    sources=["encounters"],
    types={"month": "string", "encounter_count": "bigint", "count_change": "bigint"},
)


def volume_revisions_table(lake: Lake) -> PartitionedTable:
    """Return the revisions table. Each run date partition holds the months whose count changed in that run."""
    return lake.mart(REVISIONS_MART.name, REVISIONS_MART.types)


def read_volume_as_of(lake: Lake, run_date: str) -> DataFrame:
    """Return monthly encounter counts as of the given run date, inclusive."""
    revisions = volume_revisions_table(lake).read().filter(col(RUN_DATE) <= run_date)
    return (
        revisions.groupBy("month")
        .agg(F.sum("count_change").alias("encounter_count"))
        .filter("encounter_count > 0")
    )


def refresh_volume(lake: Lake, batch: DataFrame) -> None:
    """Apply complete encounter deliveries to `volume_revisions_table`.

    A narrow ledger table stores the month for each id and run date. A new version increments its month's count
    and decrements that of the previous version. An out-of-order delivery recomputes all later revisions.
    """
    run_dates = collect_run_dates(batch)
    if not run_dates:
        return
    ledger = PartitionedTable(
        lake.root.child("ledgers", "encounter_months"),
        {"id": "string", "month": "string", RUN_DATE: "string"},
    )
    # Within a delivery, an id's first row in sort order has the smallest start, so taking the minimum is enough.
    versions = valid_rows(batch, lake.policies["encounters"]).groupBy("id", RUN_DATE)
    ledger.replace(
        versions.agg(F.min(month_label("start_at")).alias("month")),
        covering=zip(run_dates),
    )

    is_restated = col(RUN_DATE) >= run_dates[0]
    ledger_rows = ledger.read()
    affected = ledger_rows.join(
        ledger_rows.filter(is_restated).select("id"), "id", "left_semi"
    )
    transitions = affected.withColumn(
        "old_month", lag("month").over(Window.partitionBy("id").orderBy(RUN_DATE))
    )
    changes = (
        transitions.filter(is_restated)
        .selectExpr(RUN_DATE, "stack(2, month, 1, old_month, -1) AS (month, step)")
        .groupBy(RUN_DATE, "month")
        .agg(F.sum("step").alias("count_change"))
        .filter("month IS NOT NULL AND count_change != 0")
    )
    revisions = volume_revisions_table(lake)
    all_changes = changes.unionByName(
        revisions.read().filter(~is_restated).drop("encounter_count")
    )
    running_count = F.sum("count_change").over(
        Window.partitionBy("month").orderBy(RUN_DATE)
    )
    restated_dates = [
        run_date for (run_date,) in revisions.partitions() if run_date >= run_dates[0]
    ]
    lake.store_mart(
        REVISIONS_MART,
        all_changes.withColumn("encounter_count", running_count).filter(is_restated),
        restated_dates,
    )


def refresh_encounter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries to the monthly encounter volume mart, and return the months revised by each one."""
    lake = create_sandbox_lake(spark)
    for batch in split_initial_and_incremental(
        Records.from_folder(spark, data_dir).delivered("encounters")
    ):
        refresh_volume(lake, batch)
    return (
        volume_revisions_table(lake)
        .read()
        .select(RUN_DATE, "month", "encounter_count", "count_change")
    )
