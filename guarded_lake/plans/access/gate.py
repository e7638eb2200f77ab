"""Role-based access control and audit logging for all user reads from the lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from guarded_lake.lake import Lake
from guarded_lake.operators.protection import filled_cells
from guarded_lake.plans.access.rules import (
    ALLOWED,
    MART_PREFIX,
    UNKNOWN_REPORT,
    AccessDecision,
    decide,
)
from guarded_lake.policy import DEFAULT_ROLES, RUN_DATE, PrivacyLimits, RolePolicy
from guarded_lake.records import Records

# Default row limits for previews and mart reports.
PREVIEW_ROWS = 50
REPORT_ROWS = 200


@dataclass(frozen=True)
class Answer:
    """An access decision and, if access was allowed, the requested rows."""

    decision: AccessDecision
    rows: DataFrame | None = None

    @property
    def allowed(self) -> bool:
        return self.decision.allowed


class AccessGate:
    """Enforces role-based access to a lake's tables and marts.

    Every request writes exactly one audit entry before any data is read. A denied request reads no data
    and returns a normal response instead of raising. The gate handles authorization only: the caller is
    responsible for authenticating the role.
    """

    def __init__(
        self,
        lake: Lake,
        roles: Mapping[str, RolePolicy] = DEFAULT_ROLES,
        privacy: PrivacyLimits = PrivacyLimits(),
    ):
        self.lake = lake
        self.roles = roles
        self.privacy = privacy

    def authorize(
        self, role: str, table: str, columns: Sequence[str] | None = None
    ) -> AccessDecision:
        """Evaluate an access request and write the decision to the audit log."""
        return self._logged(
            decide(role, table, columns, self.roles, self.lake.policies)
        )

    def authorize_derived(
        self, role: str, name: str, sources: Sequence[str], columns: Sequence[str]
    ) -> AccessDecision:
        """Evaluate and log a request for a PHI-free data product. Requires access to all of its source tables."""
        for table in sources:
            source_decision = decide(role, table, None, self.roles, self.lake.policies)
            if not source_decision.allowed:
                return self._logged(
                    AccessDecision(role, name, (), source_decision.outcome)
                )
        return self._logged(AccessDecision(role, name, tuple(columns), ALLOWED))

    def view(self, role: str, table: str, count_bad_cells: bool = False) -> Answer:
        """Read all run dates of a table. Sensitive columns are decrypted if the role has access, otherwise dropped.

        Values that fail to decrypt become null. `count_bad_cells` adds a per-row count of these failures.
        """
        decision = self.authorize(role, table)
        if not decision.allowed:
            return Answer(decision)
        df = self.lake.stored(table)
        if not count_bad_cells:
            return Answer(
                decision, self._revealed(df, decision).select(*decision.columns)
            )
        filled_count = filled_cells(self._sensitive_in(decision))
        df = self._revealed(df.withColumn("stored_cells", filled_count), decision)
        return Answer(
            decision,
            df.select(
                *decision.columns,
                (col("stored_cells") - filled_count).alias("bad_cells"),
            ),
        )

    def column(self, role: str, table: str, column: str) -> Answer:
        """Read a single column from the role's view of a table."""
        decision = self.authorize(role, table, [column])
        if not decision.allowed:
            return Answer(decision)
        return Answer(
            decision, self._revealed(self.lake.stored(table), decision).select(column)
        )

    def preview(self, role: str, table: str, limit: int = PREVIEW_ROWS) -> Answer:
        """Read the first `limit` rows of the role's view, ordered by key and run date.

        Tables without a key are read in storage order. Only the returned rows are decrypted.
        """
        decision = self.authorize(role, table)
        if not decision.allowed:
            return Answer(decision)
        key_columns = self.lake.policies[table].key
        df = self.lake.stored(table)
        preview_df = (df.orderBy(*key_columns, RUN_DATE) if key_columns else df).limit(
            limit
        )
        return Answer(
            decision, self._revealed(preview_df, decision).select(*decision.columns)
        )

    def mart(self, role: str, name: str, limit: int | None = REPORT_ROWS) -> Answer:
        """Read a stored mart's top `limit` rows with a `report_rank`, or all rows unranked if `limit` is None."""
        mart = self.lake.catalog.mart(name)
        if mart is None:
            return Answer(
                self._logged(
                    AccessDecision(role, MART_PREFIX + name, (), UNKNOWN_REPORT)
                )
            )
        decision = self.authorize_derived(
            role, MART_PREFIX + name, mart.sources, mart.columns
        )
        if not decision.allowed:
            return Answer(decision)
        df = self.lake.read_mart(mart).select(*decision.columns)
        if limit is None:
            return Answer(decision, df)
        top_rows = df.orderBy(*mart.sort_columns()).limit(limit)
        # Each task keeps only its local top N, so the unpartitioned window sees at most `limit` rows.
        rank = row_number().over(Window.orderBy(*mart.sort_columns()))
        return Answer(
            decision, top_rows.select(rank.alias("report_rank"), *decision.columns)
        )

    def masked(self, role: str, table: str, column: str) -> DataFrame:
        """Return a table's key, run date and one sensitive column, masked as null unless the role can view PHI.

        This applies cell-level masking only and ignores the role's table grants.
        The caller is responsible for checking table-level access.
        """
        allowed = role in self.roles and self.roles[role].can_view_phi
        denial_reason = "column_denied" if role in self.roles else "unknown_role"
        decision = self._logged(
            AccessDecision(
                role, table, (column,), ALLOWED if allowed else denial_reason
            )
        )
        policy = self.lake.policies[table]
        df = self.lake.stored(table)
        df = (
            self._revealed(df, decision)
            if allowed
            else df.withColumn(column, lit(None).cast("string"))
        )
        return df.select(
            *[name for name in policy.key if name not in policy.sensitive],
            RUN_DATE,
            column,
        )

    def guarded(self, role: str, records: Records, with_phi: bool) -> Records:
        """Wrap `records` for a job running as `role`, so that each table is authorized and logged on first use.

        Set `with_phi` if the job's output contains sensitive values. Reading a table raises `AccessDenied` if
        the role lacks the required access.
        """

        def read_authorized(table: str) -> DataFrame:
            self.authorize(
                role, table, self.lake.policies[table].visible_columns(with_phi)
            ).raise_if_denied()
            return records.delivered(table)

        return Records(read_authorized, records.policies, records.cipher)

    def _logged(self, decision: AccessDecision) -> AccessDecision:
        self.lake.audit_log.append(
            decision.role,
            decision.table,
            decision.columns,
            decision.allowed,
            decision.outcome,
        )
        return decision

    def _sensitive_in(self, decision: AccessDecision) -> list[str]:
        return [
            column
            for column in self.lake.policies[decision.table].sensitive
            if column in decision.columns
        ]

    def _revealed(self, df: DataFrame, decision: AccessDecision) -> DataFrame:
        """Decrypt the granted sensitive columns and drop the others. Needs no encryption key if none are granted."""
        policy = self.lake.policies[decision.table]
        granted_columns = self._sensitive_in(decision)
        df = df.drop(
            *[column for column in policy.sensitive if column not in granted_columns]
        )
        return self.lake.cipher.try_unseal(df, policy) if granted_columns else df
