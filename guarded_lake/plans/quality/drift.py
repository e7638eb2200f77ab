"""Detect drift in each column's missing-value rate across deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from guarded_lake.operators.shaping import with_table_name
from guarded_lake.policy import RUN_DATE
from guarded_lake.records import Records
from guarded_lake.session import union_all

# Require statistical significance and a minimum effect size: in a huge delivery, even tiny changes are significant.
MIN_STANDARD_ERRORS = 4
MIN_SHARE_CHANGE = 0.01


def missing_value_drift(
    records: Records,
    standard_errors: float = MIN_STANDARD_ERRORS,
    share_change: float = MIN_SHARE_CHANGE,
) -> DataFrame:
    """Compare each column's share of null or blank values per delivery with its share in all earlier deliveries.

    Validation only checks required columns, so it misses a source that stops populating an optional one.
    `drifted` is based on a two-proportion z-test. A table's first delivery has no baseline and is never flagged.
    """

    def count_missing_values(table: str) -> DataFrame:
        columns = list(records.policies[table].columns)
        missing_counts = [
            expr(f"count_if(coalesce(ltrim(string(`{name}`)), '') = '') AS `{name}`")
            for name in columns
        ]
        counts = (
            records.delivered(table)
            .groupBy(RUN_DATE)
            .agg(count("*").alias("row_count"), *missing_counts)
        )
        return with_table_name(
            counts.unpivot([RUN_DATE, "row_count"], columns, "column_name", "missing"),
            table,
        )

    # Each window partition contains only one row per delivery.
    cumulative_window = Window.partitionBy("table_name", "column_name").orderBy(
        RUN_DATE
    )
    baseline_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    stats = union_all(map(count_missing_values, records.policies)).withColumns(
        {
            "missing_share": col("missing") / col("row_count"),
            "earlier_rows": F.sum("row_count").over(baseline_window),
            "earlier_share": F.sum("missing").over(baseline_window)
            / F.sum("row_count").over(baseline_window),
            "pooled": F.sum("missing").over(cumulative_window)
            / F.sum("row_count").over(cumulative_window),
        }
    )
    abs_change = F.abs(col("missing_share") - col("earlier_share"))
    standard_error = expr(
        "sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / earlier_rows))"
    )
    has_drifted = (abs_change >= share_change) & (
        abs_change >= standard_errors * standard_error
    )
    return stats.withColumn("drifted", has_drifted.eqNullSafe(True)).select(
        "table_name",
        "column_name",
        RUN_DATE,
        "row_count",
        "missing_share",
        "earlier_share",
        "drifted",
    )


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries in which a column's share of missing values deviates from its historical baseline."""
    return missing_value_drift(Records.from_folder(spark, data_dir))
