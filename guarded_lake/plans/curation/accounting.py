"""Curate run dates and reconcile the read, rejected, duplicate and written row counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count_if, lit

from guarded_lake.errors import CheckFailed, EmptyRun
from guarded_lake.lake import Lake
from guarded_lake.operators.layout import observe_table_stats
from guarded_lake.operators.shaping import (
    filter_by_run_dates,
    with_table_name,
    collect_run_dates,
    total,
)
from guarded_lake.operators.validation import is_rejected
from guarded_lake.plans.curation.deliveries import (
    prepare_curated_rows,
    store_deliveries,
    store_rejects,
)
from guarded_lake.policy import RUN_DATE
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import (
    create_local_df,
    materialize,
    run_concurrently,
    union_all,
)
from guarded_lake.sources.inputs import has_input

# Every row is compared with each run date in its job, so split large backlogs into batches.
RUN_DATES_PER_WRITE = 32

RUN_REPORT_SCHEMA = (
    "table_name string, run_date string, read_rows bigint, rejected_rows bigint, "
    "duplicate_rows bigint, valid_rows bigint, written_rows bigint"
)


class RunCounts(NamedTuple):
    """Row counts for one table and run date, matching `RUN_REPORT_SCHEMA`."""

    table_name: str
    run_date: str
    read: int
    rejected: int
    duplicate: int
    valid: int
    written: int


def curate_runs(
    lake: Lake, deliveries: Mapping[str, DataFrame], run_dates: Sequence[str]
) -> DataFrame:
    """Curate the given run dates for every table in the lake and reconcile the row counts.

    Returns one row per table and run date; tables missing from `deliveries` have zero counts.
    `valid_rows` is observed during the write, and `written_rows` is counted from storage afterwards.

    Raises:
        CheckFailed: a stored row count differs from the count observed during the write.
        EmptyRun: a run wrote no rows to any table. The other runs are still stored.
    """
    counts = []
    for start in range(0, len(run_dates), RUN_DATES_PER_WRITE):
        counts += _curate_and_count(
            lake, deliveries, run_dates[start : start + RUN_DATES_PER_WRITE]
        )
    report = create_local_df(lake.spark, counts, RUN_REPORT_SCHEMA)
    if any(run.valid != run.written for run in counts):
        raise CheckFailed(
            "the curated zone doesn't hold the rows that were written to it", report
        )
    if empty_runs := set(run_dates) - {run.run_date for run in counts if run.written}:
        raise EmptyRun(
            f"no table has a valid row for {', '.join(sorted(empty_runs))}", report
        )
    return report


def _curate_and_count(
    lake: Lake, deliveries: Mapping[str, DataFrame], run_dates: Sequence[str]
) -> list[RunCounts]:
    """Write each table's rejected and valid rows in two scans, collecting row counts as observed metrics."""
    batch = {
        table: filter_by_run_dates(df, run_dates) for table, df in deliveries.items()
    }

    # Spark applies metric updates from a job's final stage exactly once, even if tasks are retried.
    def count_per_run(metric: str, condition: Column) -> Column:
        return array(
            *[
                count_if((col(RUN_DATE) == run_date) & condition)
                for run_date in run_dates
            ]
        ).alias(metric)

    def write_table(table: str) -> dict[str, list[int]]:
        df = batch[table]
        policy = lake.policies[table]
        read_metrics = Observation()
        write_metrics = Observation()
        count_exprs = count_per_run("read", lit(True)), count_per_run(
            "rejected", is_rejected(df, policy)
        )
        observed_df, get_stats = observe_table_stats(
            df.observe(read_metrics, *count_exprs), policy
        )
        store_rejects(lake, table, observed_df, run_dates)
        curated = prepare_curated_rows(lake, table, df, get_stats())
        lake.curated(table).replace(
            curated.observe(write_metrics, count_per_run("valid", lit(True))),
            covering=zip(run_dates),
        )
        return read_metrics.get | write_metrics.get

    totals = Counter()
    for table, metrics in zip(
        batch,
        run_concurrently(lake.spark, [partial(write_table, table) for table in batch]),
    ):
        for metric, values in metrics.items():
            totals.update(
                {
                    (table, run_date, metric): value
                    for run_date, value in zip(run_dates, values)
                }
            )
    stored_counts = _count_row_occurrences(
        {
            name: filter_by_run_dates(lake.curated(name).read(), run_dates).select(
                RUN_DATE
            )
            for name in batch
        }
    )

    def build_run_counts(table: str, run_date: str) -> RunCounts:
        read, rejected, valid = (
            totals[table, run_date, metric] for metric in ("read", "rejected", "valid")
        )
        return RunCounts(
            table,
            run_date,
            read,
            rejected,
            read - rejected - valid,
            valid,
            stored_counts[table, run_date],
        )

    return [
        build_run_counts(table, run_date)
        for table in lake.policies
        for run_date in run_dates
    ]


def _count_row_occurrences(tables: Mapping[str, DataFrame]) -> Counter:
    """Count occurrences of each distinct row in a single job, keyed by (table, *row). Assumes low cardinality."""
    if not tables:
        return Counter()
    combined = union_all(with_table_name(df, table) for table, df in tables.items())
    return Counter(
        {
            tuple(row): count
            for *row, count in combined.groupBy(*combined.columns).count().collect()
        }
    )


def count_stored_rows(
    lake: Lake, tables: Sequence[str], run_dates: Sequence[str] = ()
) -> DataFrame:
    """Count stored curated and rejected rows per table and run date. `run_dates` are included even if empty."""
    expected_runs = [(table, run_date) for table in tables for run_date in run_dates]
    dfs = [
        create_local_df(lake.spark, expected_runs, "table_name string, run_date string")
    ]
    for table in tables:
        dfs.append(
            with_table_name(
                lake.curated(table).read().selectExpr(RUN_DATE, "1 AS curated"), table
            )
        )
        dfs.append(
            with_table_name(
                lake.quarantine(table).read().selectExpr(RUN_DATE, "1 AS rejected"),
                table,
            )
        )
    count_exprs = total("curated").alias("curated_rows"), total("rejected").alias(
        "rejected_rows"
    )
    return union_all(dfs).groupBy("table_name", RUN_DATE).agg(*count_exprs)


def rerun_deliveries(
    lake: Lake, corrected_deliveries: Mapping[str, DataFrame], run_dates: Sequence[str]
) -> DataFrame:
    """Reprocess run dates from corrected deliveries and compare every run's stored row counts before and after."""
    counts_before = materialize(
        count_stored_rows(lake, list(corrected_deliveries), run_dates)
    )
    store_deliveries(lake, corrected_deliveries, run_dates)
    counts_after = count_stored_rows(lake, list(corrected_deliveries))
    join_keys = ["table_name", RUN_DATE]
    comparison = counts_before.toDF(
        *join_keys, "curated_before", "rejected_before"
    ).join(
        counts_after.toDF(*join_keys, "curated_after", "rejected_after"),
        join_keys,
        "left",
    )
    return comparison.fillna(0)


def curate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all deliveries for the six tables and report row counts per run, including empty runs.

    Tables missing from `data_dir` are skipped and reported with zero counts.
    """
    lake = create_sandbox_lake(spark)
    records = Records.from_folder(spark, data_dir)
    deliveries = records.deliveries(
        *[
            table
            for table in lake.policies
            if has_input(spark, data_dir, f"raw_{table}")
        ]
    )
    try:
        return curate_runs(lake, deliveries, collect_run_dates(*deliveries.values()))
    except EmptyRun as error:
        return error.report
