"""Merge intervals and count overlaps without a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, sequence, when


def with_run_start(
    intervals: DataFrame,
    partition_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
    output_col: str,
) -> DataFrame:
    """Group intervals into runs (gaps and islands) and add the start of each interval's run.

    An interval continues a run if it starts at most `max_gap` after the latest preceding end. All intervals for a
    key share one window partition, so callers bound its size by pre-aggregating to one per day or time slot.
    """
    window = Window.partitionBy(*partition_cols).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(
        prev_max_end.isNull() | (col(start_col) > prev_max_end + max_gap),
        col(start_col),
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return intervals.withColumn(output_col, run_start).withColumn(
        output_col, F.max(output_col).over(running_window)
    )


def compute_daily_coverage(
    intervals: DataFrame, group_col: str, member_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Count active intervals (`spans`) and distinct `members` for each group and covered `day`.

    Intervals include their start date and exclude their end date. Only the endpoints are shuffled, so shuffle size
    is independent of interval length and each window partition has at most one row per day.
    """
    deltas = intervals.filter(col(start_col) < col(end_col)).selectExpr(
        group_col,
        member_col,
        f"stack(2, `{start_col}`, 1, `{end_col}`, -1) AS (day, step)",
    )
    per_member = deltas.groupBy(group_col, member_col, "day").agg(
        F.sum("step").alias("step")
    )
    active_count = F.sum("step").over(
        Window.partitionBy(group_col, member_col).orderBy("day")
    )
    member_delta = (active_count > 0).cast("int") - (active_count > col("step")).cast(
        "int"
    )
    per_group = (
        per_member.withColumn("member_step", member_delta)
        .groupBy(group_col, "day")
        .agg(F.sum("step").alias("step"), F.sum("member_step").alias("member_step"))
    )
    group_window = Window.partitionBy(group_col).orderBy("day")
    running_totals = per_group.withColumns(
        {
            "spans": F.sum("step").over(group_window),
            "members": F.sum("member_step").over(group_window),
            "last_day": lead("day").over(group_window) - 1,
        }
    )
    exploded_day = explode(sequence("day", "last_day")).alias("day")
    return running_totals.filter("spans > 0").select(
        group_col, exploded_day, "spans", "members"
    )
