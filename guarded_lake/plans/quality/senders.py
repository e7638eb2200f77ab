"""Data quality reports for senders: duplicate key conflicts, unresolved rejects and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    size,
    when,
)

from guarded_lake.functions.parsing import parse_date
from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.shaping import with_table_name, collect_run_dates, total
from guarded_lake.operators.validation import is_rejected
from guarded_lake.policy import RUN_DATE, TablePolicy
from guarded_lake.records import Records
from guarded_lake.session import create_local_df, union_all


def key_conflicts(records: Records) -> DataFrame:
    """Return keys duplicated within a delivery, with their row count, distinct version count and differing columns."""

    def find_conflicts(policy: TablePolicy) -> DataFrame:
        valid_df = records.valid(policy.name)
        key_cols = [RUN_DATE, *policy.key]
        # Duplicate keys are rare. Find them first so that unique keys skip the column-by-column comparison.
        duplicate_keys_df = (
            valid_df.groupBy(*key_cols).count().filter("count > 1").drop("count")
        )
        versions_df = (
            join_dimension(valid_df, duplicate_keys_df, key_cols, "left_semi")
            .groupBy(*valid_df.columns)
            .count()
        )
        diff_exprs = [
            expr(
                f"IF(min(`{name}`) != max(`{name}`) OR count(`{name}`) NOT IN (0, count(*)), '{name}', NULL)"
            )
            for name in policy.columns
            if name not in policy.key
        ]
        conflicts_df = versions_df.groupBy(*key_cols).agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            concat_ws(",", *diff_exprs).alias("differing_columns"),
        )
        return with_table_name(conflicts_df, policy.name)

    return union_all(
        find_conflicts(policy) for policy in records.policies.values() if policy.key
    )


def reject_recovery(records: Records) -> DataFrame:
    """For each id with a rejected row, report whether a later delivery contained a valid version.

    The status is 'recovered' if so, 'older_version' if it is valid only in the last rejected run or earlier, else 'open'.
    """

    def flag_rejects(policy: TablePolicy) -> DataFrame:
        df = records.delivered(policy.name).filter(isnotnull("id"))
        return with_table_name(
            df.select("id", RUN_DATE, is_rejected(df, policy).alias("rejected")),
            policy.name,
        )

    flagged_df = union_all(
        flag_rejects(policy)
        for policy in records.policies.values()
        if policy.key == ("id",)
    )
    key_cols = ["table_name", "id"]
    # Rejects are rare, so a semi-join on the rejected ids shrinks the input before the aggregation.
    affected_df = join_dimension(
        flagged_df,
        flagged_df.filter("rejected").select(*key_cols).distinct(),
        key_cols,
        "left_semi",
    )
    history_df = affected_df.groupBy(*key_cols).agg(
        count_if("rejected").alias("rejected_rows"),
        expr("max(run_date) FILTER (WHERE rejected) AS last_rejected_run"),
        expr("collect_set(run_date) FILTER (WHERE NOT rejected) AS valid_runs"),
    )
    recovered_run = array_min(
        F.filter("valid_runs", lambda run: run > col("last_rejected_run"))
    )
    status = when(isnotnull("recovered_run"), "recovered").when(
        size("valid_runs") > 0, "older_version"
    )
    recovery_df = history_df.withColumn("recovered_run", recovered_run).withColumn(
        "status", status.otherwise("open")
    )
    return recovery_df.drop("valid_runs")


def lateness(
    records: Records, table: str = "observations", event_time: str = "taken_at"
) -> DataFrame:
    """Return each delivery's count of first-seen rows and their arrival lag in days.

    `late_rows` counts rows dated before the previous delivery, which should have included them.
    """
    valid_df = records.valid(table)
    run_dates = collect_run_dates(records.delivered(table))
    run_rows = zip(range(len(run_dates)), run_dates, [None, *run_dates])
    runs_df = create_local_df(
        valid_df.sparkSession,
        run_rows,
        "run_no int, run_date string, previous_run string",
    )
    # Aggregate on the run number, because min() over a string column would make Spark sort the whole table.
    grouped = valid_df.join(runs_df, RUN_DATE).groupBy(*records.policies[table].columns)
    first_seen_df = grouped.agg(F.min("run_no").alias("run_no"))

    # Compute the exact median from a histogram with one row per delivery and day.
    histogram_df = (
        first_seen_df.groupBy("run_no", parse_date(event_time).alias("day"))
        .count()
        .join(runs_df, "run_no")
    )
    lags_df = histogram_df.withColumn(
        "lag", datediff(parse_date(RUN_DATE), "day")
    ).filter(isnotnull("lag"))
    run_window = Window.partitionBy(RUN_DATE)
    reaches_median = 2 * F.sum("count").over(run_window.orderBy("lag")) >= F.sum(
        "count"
    ).over(run_window)
    return (
        lags_df.withColumn("past_middle", reaches_median)
        .groupBy(RUN_DATE)
        .agg(
            F.sum("count").alias("new_rows"),
            total(when(col("day") < parse_date("previous_run"), col("count"))).alias(
                "late_rows"
            ),
            F.min(when(col("past_middle"), col("lag"))).alias("median_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where deduplicating by id loses information."""
    return key_conflicts(Records.from_folder(spark, data_dir))


def reject_recovery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected patients and encounters, and whether a valid version is still outstanding."""
    return reject_recovery(Records.from_folder(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late observations arrive, to show when a period's figures can be trusted."""
    return lateness(Records.from_folder(spark, data_dir))
