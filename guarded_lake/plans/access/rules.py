"""Access rules for single requests and DataFrames of requests. Access is denied by default.

A request's outcome is the first match among 'unknown_role', 'unknown_table', 'table_denied',
'unknown_column', 'column_denied' and 'allowed'. Names must match exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    col,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from guarded_lake.errors import AccessDenied
from guarded_lake.operators.joins import join_dimension
from guarded_lake.policy import ALL_TABLES, HEALTH_TABLES, RolePolicy, TablePolicy

ALLOWED = "allowed"
UNKNOWN_REPORT = "unknown_report"
# Prefix that distinguishes marts from tables in the audit log.
MART_PREFIX = "marts/"


@dataclass(frozen=True)
class AccessDecision:
    """The result of an access check. `columns` holds the granted columns or, if denied, those explicitly requested."""

    role: str
    table: str
    columns: tuple[str, ...]
    outcome: str

    @property
    def allowed(self) -> bool:
        return self.outcome == ALLOWED

    def raise_if_denied(self) -> None:
        """Raise `AccessDenied` on a denial, for jobs that cannot continue without the data."""
        if not self.allowed:
            raise AccessDenied(
                f"role {self.role!r} was refused {self.table!r}: {self.outcome}"
            )


def decide(
    role: str,
    table: str,
    columns: Sequence[str] | None,
    roles: Mapping[str, RolePolicy],
    policies: Mapping[str, TablePolicy] = HEALTH_TABLES,
) -> AccessDecision:
    """Evaluate a request for the given columns, defaulting to all columns visible to the role."""
    requested_columns = tuple(columns or ())
    if role not in roles:
        return AccessDecision(role, table, requested_columns, "unknown_role")
    if table not in policies:
        return AccessDecision(role, table, requested_columns, "unknown_table")
    if not roles[role].may_read(table):
        return AccessDecision(role, table, requested_columns, "table_denied")
    if not policies[table].delivered_types.keys() >= set(requested_columns):
        return AccessDecision(role, table, requested_columns, "unknown_column")
    visible_columns = tuple(policies[table].visible_columns(roles[role].can_view_phi))
    if not set(visible_columns) >= set(requested_columns):
        return AccessDecision(role, table, requested_columns, "column_denied")
    return AccessDecision(role, table, requested_columns or visible_columns, ALLOWED)


def with_table_denial(
    requests: DataFrame, grants: DataFrame, policies: Mapping[str, TablePolicy]
) -> DataFrame:
    """Join grants on `role_name` and add `table_denial`: the denial reason for `table_name`, or null if allowed."""
    denial_reason = (
        when(isnull("allowed_tables"), "unknown_role")
        .when(~col("table_name").isin(list(policies)), "unknown_table")
        .when(~grant_covers_table(), "table_denied")
    )
    return join_dimension(requests, grants, "role_name", "left").withColumn(
        "table_denial", denial_reason
    )


def grant_covers(tables: Column) -> Column:
    """Check whether a row's `allowed_tables` grants access to every table in the `tables` array."""
    granted_tables = array_compact("allowed_tables")
    return array_contains(granted_tables, ALL_TABLES) | (
        array_size(array_except(tables, granted_tables)) == 0
    )


def grant_covers_table() -> Column:
    """Check whether a row's `allowed_tables` grants access to its `table_name`."""
    return grant_covers(array("table_name"))


def columns_of_table(
    policies: Mapping[str, TablePolicy],
    selector: Callable[[TablePolicy], Sequence[str]],
) -> Column:
    """Return the column names chosen by `selector` for a row's `table_name`, or null for an unknown table."""
    column_arrays = [
        lit(list(selector(policy))).cast("array<string>")
        for policy in policies.values()
    ]
    return map_from_arrays(lit(list(policies)), array(*column_arrays))[
        col("table_name")
    ]


def sensitive_columns(policies: Mapping[str, TablePolicy]) -> Column:
    """Return the sensitive column names for a row's `table_name`."""
    return columns_of_table(policies, lambda policy: policy.sealed_columns)
