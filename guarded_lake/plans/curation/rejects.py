"""Report quarantined rows in a format that can be shared with data providers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from guarded_lake.lake import Lake
from guarded_lake.operators.validation import MISSING_COLUMNS, REJECT_REASON
from guarded_lake.plans.curation.deliveries import store_rejects
from guarded_lake.policy import RUN_DATE, TablePolicy
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import run_concurrently, union_all


def build_quarantine_report(lake: Lake) -> DataFrame:
    """List each quarantined row's table, run date, record reference, missing columns and reject reason."""
    return union_all(
        lake.quarantine(table)
        .read()
        .select(
            lit(table).alias("table_name"),
            RUN_DATE,
            _record_ref(policy).alias("record_ref"),
            col(MISSING_COLUMNS).alias("missing_columns"),
            col(REJECT_REASON).alias("reject_reason"),
        )
        for table, policy in lake.policies.items()
    )


def _record_ref(policy: TablePolicy) -> Column:
    """Return the first non-sensitive key or required column as a string, or null if there is none."""
    ref_columns = [
        column
        for column in (*policy.key, *policy.required)
        if column not in policy.sensitive
    ]
    return (col(ref_columns[0]) if ref_columns else lit(None)).cast("string")


def rejected_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with missing required values and return the quarantine report."""
    lake = create_sandbox_lake(spark)
    deliveries = Records.from_folder(spark, data_dir).deliveries()
    run_concurrently(
        spark,
        [partial(store_rejects, lake, table, df) for table, df in deliveries.items()],
    )
    return build_quarantine_report(lake)
