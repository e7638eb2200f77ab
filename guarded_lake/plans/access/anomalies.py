"""Detect days on which a caller's access pattern deviates from its baseline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, sqrt, struct

from guarded_lake.functions.parsing import to_utc_date
from guarded_lake.operators.joins import join_dimension
from guarded_lake.plans.access.requests import (
    authorize_requests,
    read_requests_and_grants,
)
from guarded_lake.policy import HEALTH_TABLES, TablePolicy
from guarded_lake.session import materialize

# Features used to build the baseline. Time of day uses three-hour buckets, and values are hashed to keep them small.
BEHAVIOR_FEATURES = {
    "hour": "pmod(unix_seconds(requested_at), 86400) div 10800",
    "role": "role_name",
    "table": "table_name",
    "column": "column_name",
    "outcome": "outcome",
}
# Number of requests at which a caller's own history has the same weight as the population prior.
PRIOR_REQUESTS = 20


def score_caller_days(
    requests: DataFrame,
    grants: DataFrame,
    policies: Mapping[str, TablePolicy] = HEALTH_TABLES,
) -> DataFrame:
    """Return request and denial counts, an anomaly score and the most unusual feature per known caller and UTC day.

    A caller's baseline excludes the day being scored, so a burst can't mask itself. It is smoothed with a prior
    from all other callers, so new callers also have a baseline. The score is the day's KL divergence from the baseline
    in bits, summed over `BEHAVIOR_FEATURES` and scaled by the square root of the request count. A single unusual
    request therefore has little weight, and high volume alone doesn't make a day anomalous.
    """
    decisions = authorize_requests(
        requests.filter(isnotnull("caller_id")), grants, policies
    )
    stack_args = ", ".join(
        f"'{feature}', xxhash64({expr})" for feature, expr in BEHAVIOR_FEATURES.items()
    )
    daily_feature_counts = materialize(
        decisions.withColumn("day", to_utc_date("requested_at"))
        .selectExpr(
            "caller_id",
            "day",
            "allowed",
            f"stack({len(BEHAVIOR_FEATURES)}, {stack_args}) AS (habit, choice)",
        )
        .groupBy("caller_id", "habit", "choice", "day")
        .agg(count("*").alias("today"), count_if(~col("allowed")).alias("denied"))
    )
    daily_totals = _count_daily_requests(daily_feature_counts)
    global_counts = daily_feature_counts.groupBy("habit", "choice").agg(
        F.sum("today").alias("by_all")
    )
    caller_counts = daily_feature_counts.withColumn(
        "by_caller",
        F.sum("today").over(Window.partitionBy("caller_id", "habit", "choice")),
    )

    prior_probability = (
        "(by_all - by_caller + 0.5D) / (all_requests - caller_requests + 1)"
    )
    smoothed_count = f"by_caller - today + {PRIOR_REQUESTS} * {prior_probability}"
    baseline_probability = (
        f"({smoothed_count}) / (caller_requests - requests + {PRIOR_REQUESTS})"
    )
    caller_day_cols = ["caller_id", "day", "requests", "denied_requests"]
    return (
        join_dimension(
            join_dimension(caller_counts, global_counts, ["habit", "choice"]),
            daily_totals,
            ["caller_id", "day"],
        )
        .groupBy(*caller_day_cols, "habit")
        .agg(
            F.expr(
                f"sum(today / requests * log2(today / requests / ({baseline_probability}))) AS bits"
            )
        )
        .groupBy(*caller_day_cols)
        .agg(
            F.round(F.sum("bits") * sqrt("requests"), 6).alias("anomaly_score"),
            F.max(struct(F.round("bits", 6), "habit"))["habit"].alias("most_unusual"),
        )
    )


def _count_daily_requests(daily_feature_counts: DataFrame) -> DataFrame:
    """Count requests per caller and day, per caller, and overall. The input counts each request once per feature."""
    daily_totals = daily_feature_counts.groupBy("caller_id", "day").agg(
        F.expr(f"sum(today) div {len(BEHAVIOR_FEATURES)} AS requests"),
        F.expr(f"sum(denied) div {len(BEHAVIOR_FEATURES)} AS denied_requests"),
    )
    return daily_totals.withColumns(
        {
            "caller_requests": F.sum("requests").over(Window.partitionBy("caller_id")),
            "all_requests": daily_totals.agg(F.sum("requests")).scalar(),
        }
    )


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores per caller from request times, roles, tables, columns and denials."""
    return score_caller_days(*read_requests_and_grants(spark, data_dir))
