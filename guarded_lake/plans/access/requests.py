"""Authorize batches of read requests, and analyze grant usage and caller behavior."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    min_by,
    unix_micros,
    when,
)

from guarded_lake.lake import Lake
from guarded_lake.operators.joins import as_of_join, join_dimension
from guarded_lake.plans.access.rules import (
    ALLOWED,
    columns_of_table,
    grant_covers_table,
    sensitive_columns,
    with_table_denial,
)
from guarded_lake.policy import HEALTH_TABLES, TablePolicy
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import materialize
from guarded_lake.sources.inputs import read_input

FOLLOW_UP_WINDOW = timedelta(minutes=10)


def authorize_requests(
    requests: DataFrame,
    grants: DataFrame,
    policies: Mapping[str, TablePolicy] = HEALTH_TABLES,
) -> DataFrame:
    """Deduplicate requests and add `outcome`, `allowed` and `columns`. A null `column_name` requests the full view."""
    column = col("column_name")
    is_privileged = col("can_view_phi")
    all_columns = columns_of_table(
        policies, lambda policy: policy.visible_columns(with_sensitive=True)
    )
    non_sensitive_columns = columns_of_table(
        policies, lambda policy: policy.visible_columns(with_sensitive=False)
    )
    visible_columns = when(is_privileged, all_columns).otherwise(non_sensitive_columns)
    outcome = coalesce(
        "table_denial",
        when(~array_contains(all_columns, column), "unknown_column"),
        when(~array_contains(visible_columns, column), "column_denied"),
        lit(ALLOWED),
    )
    is_allowed = col("outcome") == ALLOWED
    columns = (
        when(column.isNotNull(), array(column))
        .when(is_allowed, visible_columns)
        .otherwise(array())
    )
    decisions = with_table_denial(requests.distinct(), grants, policies).withColumn(
        "outcome", outcome
    )
    return decisions.select(
        *requests.columns,
        "outcome",
        is_allowed.alias("allowed"),
        columns.alias("columns"),
    )


def serve_requests(lake: Lake, requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Authorize requests and log those whose `request_id` is not already in the audit log.

    IDs increase in arrival order, so only the few earlier batches with overlapping ID ranges are scanned.
    """
    id_stats = Observation()
    bounds = (F.min("request_id").alias("first"), F.max("request_id").alias("last"))
    decisions = materialize(
        authorize_requests(requests, grants, lake.policies).observe(id_stats, *bounds)
    )
    id_range = (
        range(0)
        if id_stats.get.get("first") is None
        else range(id_stats.get["first"], id_stats.get["last"] + 1)
    )
    new_decisions = decisions.join(
        lake.audit_log.logged_requests(id_range), "request_id", "left_anti"
    )
    audit_exprs = (
        "role_name AS role",
        "table_name AS table",
        "columns",
        "allowed",
        "outcome",
        "request_id",
        "caller_id",
    )
    lake.audit_log.append_all(new_decisions.selectExpr(*audit_exprs), id_range)
    return decisions.select(
        "request_id",
        "allowed",
        "outcome",
        array_join("columns", ",").alias("logged_columns"),
    )


def review_grants(
    requests: DataFrame,
    grants: DataFrame,
    policies: Mapping[str, TablePolicy] = HEALTH_TABLES,
) -> DataFrame:
    """Return the granted access level and request statistics for each role and table."""
    level = (
        when(~grant_covers_table(), "none")
        .when(col("can_view_phi"), "full")
        .otherwise("without_sensitive")
    )
    table_grants = grants.withColumn(
        "table_name", explode(lit(list(policies)))
    ).withColumn("access_level", level)
    usage = (
        requests.select(
            "role_name", "table_name", "request_id", "caller_id", "requested_at"
        )
        .distinct()
        .groupBy("role_name", "table_name")
        .agg(
            count("*").alias("requests"),
            count_distinct("caller_id").alias("callers"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    review = table_grants.join(usage, ["role_name", "table_name"], "left").fillna(
        0, ["requests", "callers"]
    )
    return review.select(
        "role_name",
        "table_name",
        "access_level",
        "requests",
        "callers",
        "last_requested_at",
    )


def role_switches(
    requests: DataFrame,
    grants: DataFrame,
    policies: Mapping[str, TablePolicy] = HEALTH_TABLES,
    within: timedelta = FOLLOW_UP_WINDOW,
) -> DataFrame:
    """Find unprivileged requests for a sensitive column that the caller retried with a privileged role.

    Each is matched to its earliest follow-up in the `within` window. Ties are broken by the lowest request ID.
    """
    join_keys = ["caller_id", "table_name", "column_name"]
    is_candidate = isnotnull("caller_id") & array_contains(
        sensitive_columns(policies), col("column_name")
    )
    sensitive_requests = join_dimension(
        requests.filter(is_candidate).distinct(), grants, "role_name", "left"
    )
    is_privileged = col("can_view_phi").eqNullSafe(True)
    request_micros = unix_micros("requested_at")
    follow_ups = (
        sensitive_requests.filter(is_privileged)
        .groupBy(*join_keys, (-request_micros).alias("tick"))
        .agg(
            F.min("request_id").alias("next_request_id"),
            min_by("role_name", "request_id").alias("next_role"),
        )
    )
    # Negate timestamps so that the as-of join searches forward, starting one microsecond after the denial.
    denied_requests = sensitive_requests.filter(~is_privileged).withColumn(
        "tick", -(request_micros + 1)
    )
    matched = as_of_join(
        denied_requests,
        follow_ups,
        join_keys,
        "tick",
        within // timedelta(microseconds=1) - 1,
    )
    return matched.filter(isnotnull("next_request_id")).select(
        "request_id", "caller_id", "role_name", "next_request_id", "next_role"
    )


def serve_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all pending requests against the role grants and append the decisions to the audit log."""
    return serve_requests(
        create_sandbox_lake(spark), *read_requests_and_grants(spark, data_dir)
    )


def role_grant_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report grant usage to identify unused grants and repeatedly denied table requests."""
    return review_grants(*read_requests_and_grants(spark, data_dir))


def role_switch_after_denial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers who retry a denied request with a privileged role within ten minutes."""
    return role_switches(*read_requests_and_grants(spark, data_dir))


def read_requests_and_grants(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "access_requests"), read_input(
        spark, data_dir, "role_grants"
    )
