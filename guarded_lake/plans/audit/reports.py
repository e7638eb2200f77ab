"""Audit log reports: recent entries, sensitive column access and policy violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    bitwise_not,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    when,
)

from guarded_lake.functions.parsing import to_utc_date
from guarded_lake.lake import Lake
from guarded_lake.operators.numbering import with_row_numbers
from guarded_lake.plans.access.rules import (
    MART_PREFIX,
    grant_covers,
    sensitive_columns,
    with_table_denial,
)
from guarded_lake.plans.privacy.extract import EXTRACT_NAME, EXTRACT_SOURCES
from guarded_lake.policy import HEALTH_TABLES, TablePolicy
from guarded_lake.session import materialize
from guarded_lake.sources.audit_log import entries
from guarded_lake.sources.inputs import read_input


def rank_by_recency(lines: DataFrame) -> DataFrame:
    """Return all entries with a `recency_rank`, where 1 is the last appended, regardless of timestamp."""
    numbered = with_row_numbers(
        materialize(entries(lines)), bitwise_not("line_no"), "newer_entries"
    )
    rank = (col("newer_entries") + 1).alias("recency_rank")
    return numbered.select(
        "line_no",
        rank,
        "role_name",
        "table_name",
        "column_names",
        "allowed",
        "logged_at",
    )


def get_latest_entries(lines: DataFrame, limit: int) -> DataFrame:
    """Return the last `limit` appended entries, newest first. Each task keeps at most `limit` rows."""
    return entries(lines).orderBy(desc("line_no")).limit(limit)


def count_sensitive_column_access(
    lines: DataFrame, policies: Mapping[str, TablePolicy] = HEALTH_TABLES
) -> DataFrame:
    """Count allowed and denied requests for each sensitive column, by role and UTC date."""
    sensitive_column = explode(
        array_intersect("column_names", sensitive_columns(policies))
    )
    return (
        entries(lines)
        .withColumn("column_name", sensitive_column)
        .groupBy(
            to_utc_date("logged_at").alias("log_day"),
            "role_name",
            "table_name",
            "column_name",
        )
        .agg(
            count_if("allowed").alias("allowed_count"),
            count_if(~col("allowed")).alias("denied_count"),
        )
    )


def find_policy_violations(
    lines: DataFrame,
    grants: DataFrame,
    policies: Mapping[str, TablePolicy] = HEALTH_TABLES,
    products: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return entries that were logged as allowed but violate the grants, along with the violated rule.

    `products` maps marts and extracts to their source tables. Reads of a product are checked against its sources.
    """
    is_unauthorized_phi = ~col("can_view_phi") & arrays_overlap(
        "column_names", sensitive_columns(policies)
    )
    violation = coalesce("table_denial", when(is_unauthorized_phi, "column_denied"))
    if products:
        sources = coalesce(
            *[
                when(col("table_name") == name, lit(list(products[name])))
                for name in products
            ]
        )
        is_product = (col("table_denial") == "unknown_table") & sources.isNotNull()
        violation = when(
            is_product, when(~grant_covers(sources), "table_denied")
        ).otherwise(violation)
    checked_entries = with_table_denial(
        entries(lines).filter("allowed"), grants, policies
    )
    return checked_entries.select(
        "line_no", "role_name", "table_name", violation.alias("violation")
    ).filter(isnotnull("violation"))


def list_data_products(lake: Lake) -> dict[str, Sequence[str]]:
    """Return the source tables of each mart and extract, keyed by its name in the audit log."""
    mart_sources = {
        MART_PREFIX + name: mart.sources for name, mart in lake.catalog.marts().items()
    }
    return {**mart_sources, EXTRACT_NAME: EXTRACT_SOURCES}


def audit_log_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the full audit log into typed entries, ranked in reverse append order."""
    return rank_by_recency(read_input(spark, data_dir, "audit_lines"))


def audit_sensitive_column_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily allowed and denied access to sensitive columns by role."""
    return count_sensitive_column_access(read_input(spark, data_dir, "audit_lines"))


def audit_policy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the audit log against the role grants to find access that should have been denied."""
    return find_policy_violations(
        read_input(spark, data_dir, "audit_lines"),
        read_input(spark, data_dir, "role_grants"),
    )
