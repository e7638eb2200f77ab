"""Policies for table schemas, sensitive columns and role-based access."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql.types import StructType

from guarded_lake.errors import ConfigError

RUN_DATE = "run_date"
ALL_TABLES = "*"

# Internal columns added to stored rows. Role views never expose them.
BIRTH_YEAR = "birth_year"
PATIENT_TOKEN = "patient_token"
KEY_ID = "key_id"

# Column names reserved for the lake's tables and jobs. A source column that collides with one is renamed.
RESERVED_NAMES = (
    *(RUN_DATE, BIRTH_YEAR, PATIENT_TOKEN, KEY_ID),
    *"row_token visit_token file_id table_name column_name cell rotated_to first_run_date version".split(),
    *"start_year start_month is_new wins admitted batch_id bucket slot".split(),
)

# Undeclared columns that are encrypted regardless of policy: well-known identifiers and renamed columns.
# A policy can't list renamed columns, and they may duplicate a sensitive column.
_ALWAYS_ENCRYPTED_PATTERN = re.compile(
    r"patient|ssn|first_name|last_name|birthdate|address|phone|x_.*_[0-9a-f]{8}"
)

# Short header names that many senders use, mapped to their canonical column names.
HEADER_ALIASES = {
    "first": "first_name",
    "last": "last_name",
    "start": "start_at",
    "stop": "stop_at",
}

# Published tables suppress smaller counts, which could re-identify individuals.
MIN_PUBLISHED_COUNT = 11


def today() -> str:
    """Return the current UTC date in ISO format, used as the default run date."""
    return datetime.now(timezone.utc).date().isoformat()


@dataclass(frozen=True)
class TablePolicy:
    """Schema, validation and encryption rules for a table.

    Attributes:
        columns: the delivered columns in order, excluding the run date.
        required: non-nullable columns. A row with a null in any of them is rejected.
        key: the primary key, on which later versions replace earlier ones. If empty, the whole row is the key.
        sensitive: columns stored encrypted and hidden from unprivileged roles.
        subject: the patient identifier column. If sensitive, its keyed token is stored so that tables join without
            decryption. If plaintext, the token is omitted, since the pair would re-identify rows in other tables.
        birthdate: a date column whose year is kept in plaintext, which is all that age bands need.
        types: Spark SQL types of the non-string columns.
        aliases: alternative lower-case header names, mapped to their canonical column names.
        seal_undeclared: whether to treat all undeclared columns as sensitive, not just those listed as such.
        undeclared: the trailing entries of `columns`, added by senders. The lake tracks these automatically.
    """

    name: str
    columns: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    sensitive: tuple[str, ...] = ()
    subject: str | None = None
    birthdate: str | None = None
    types: Mapping[str, str] = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)
    seal_undeclared: bool = False
    undeclared: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        # Unlike Spark, policies are case-sensitive, so a mismatch ('SSN' vs 'ssn') would store the column in plaintext.
        sensitive_lower = {column.lower() for column in self.sensitive}
        if mismatched := [
            column
            for column in self.visible_columns(with_sensitive=False)
            if column.lower() in sensitive_lower
        ]:
            raise ConfigError(
                f"{self.name}: {mismatched} must be listed as sensitive in the same case"
            )

    @property
    def declared_columns(self) -> list[str]:
        return [column for column in self.columns if column not in self.undeclared]

    @property
    def sealed_columns(self) -> list[str]:
        """The sensitive columns present in the table."""
        return [column for column in self.sensitive if column in self.columns]

    @property
    def delivered_types(self) -> dict[str, str]:
        """Column types of a delivery, with the run date last."""
        return {
            column: self.types.get(column, "string")
            for column in (*self.columns, RUN_DATE)
        }

    @property
    def stored_types(self) -> dict[str, str]:
        """Column types of stored rows, after encryption."""
        types = self.delivered_types | dict.fromkeys(self.sealed_columns, "binary")
        if self.birthdate:
            types[BIRTH_YEAR] = "int"
        if self.subject in self.sensitive:
            types[PATIENT_TOKEN] = "binary"
        if self.sealed_columns:
            types[KEY_ID] = "string"
        return types

    @property
    def storage_rules(self) -> str:
        """The rules that affect stored rows, serialised as JSON. Unaffected by columns that senders add later."""
        default_sensitive = (
            replace(self, columns=(), sensitive=())
            .with_undeclared(self.undeclared)
            .sensitive
        )
        sensitive = sorted(set(self.sensitive) - set(default_sensitive))
        rules = replace(
            self,
            columns=self.declared_columns,
            sensitive=sensitive,
            aliases={},
            undeclared=(),
        )
        return json.dumps(asdict(rules), sort_keys=True)

    def visible_columns(self, with_sensitive: bool) -> list[str]:
        """Return the columns of a role's view, in table order."""
        return [
            column
            for column in self.delivered_types
            if with_sensitive or column not in self.sensitive
        ]

    def with_schema(self, schema: StructType) -> TablePolicy:
        """Return a copy with columns and types taken from the schema of a self-describing source."""
        types = {
            column.name: column.dataType.simpleString()
            for column in schema
            if column.name != RUN_DATE
        }
        return replace(self, columns=tuple(types), types=types)

    def with_undeclared(self, names: Iterable[str]) -> TablePolicy:
        """Return a copy with an undeclared string column for each new name. `names` must be lower case."""
        existing_cols = {column.lower() for column in self.columns}
        new_cols = tuple(
            name for name in dict.fromkeys(names) if name not in existing_cols
        )
        sensitive_lower = {column.lower() for column in self.sensitive}
        encrypted_cols = [
            name
            for name in new_cols
            if self.seal_undeclared
            or name in sensitive_lower
            or _ALWAYS_ENCRYPTED_PATTERN.fullmatch(name)
        ]
        sensitive = tuple(dict.fromkeys([*self.sensitive, *encrypted_cols]))
        return replace(
            self,
            columns=self.columns + new_cols,
            undeclared=self.undeclared + new_cols,
            sensitive=sensitive,
        )


class TablePolicies(dict[str, TablePolicy]):
    """Policies by table name. Looking up an undeclared table raises a descriptive `ConfigError`."""

    def __missing__(self, table: str) -> TablePolicy:
        raise ConfigError(
            f"this job needs the table {table!r}, which the policy doesn't declare"
        )


@dataclass(frozen=True)
class RolePolicy:
    """The tables a role may read, and whether it can view decrypted protected health information (PHI)."""

    can_view_phi: bool = False
    allowed_tables: tuple[str, ...] = ()

    def may_read(self, table: str) -> bool:
        return ALL_TABLES in self.allowed_tables or table in self.allowed_tables


@dataclass(frozen=True)
class PrivacyLimits:
    """Bounds on the privacy parameters of an analysis, which apply to every role.

    Attributes:
        smallest_count: the minimum number of patients in a published count.
        smallest_group: the minimum number of indistinguishable patients in a release (k-anonymity).
        largest_epsilon: the maximum differential privacy budget for a single noisy result.
    """

    smallest_count: int = MIN_PUBLISHED_COUNT
    smallest_group: int = 5
    largest_epsilon: float = 1.0


def _build_clinical_policy(name: str, columns: str) -> TablePolicy:
    return TablePolicy(
        name,
        columns=tuple(columns.split()),
        required=("patient", "encounter", "code"),
        sensitive=("patient",),
        subject="patient",
        aliases=HEADER_ALIASES,
    )


# The six tables of a health-record delivery, with their required, key and sensitive columns.
PATIENTS = TablePolicy(
    "patients",
    columns=tuple(
        "id birthdate deathdate ssn drivers first_name last_name gender marital address city zip phone".split()
    ),
    required=("id", "birthdate", "ssn", "first_name", "last_name"),
    key=("id",),
    sensitive=("ssn", "first_name", "last_name", "birthdate", "address", "phone"),
    subject="id",
    birthdate="birthdate",
    aliases=HEADER_ALIASES,
)
ENCOUNTERS = TablePolicy(
    "encounters",
    columns=tuple(
        "id start_at stop_at patient organization provider encounter_class code description total_cost".split()
    ),
    required=("id", "patient", "start_at"),
    key=("id",),
    sensitive=("patient",),
    subject="patient",
    aliases=HEADER_ALIASES,
)
CONDITIONS = _build_clinical_policy(
    "conditions", "start_at stop_at patient encounter code description"
)
MEDICATIONS = _build_clinical_policy(
    "medications",
    "start_at stop_at patient encounter code description dispenses total_cost",
)
OBSERVATIONS = _build_clinical_policy(
    "observations",
    "taken_at patient encounter category code description obs_value units",
)
PROCEDURES = _build_clinical_policy(
    "procedures", "start_at stop_at patient encounter code description total_cost"
)

HEALTH_TABLES: Mapping[str, TablePolicy] = {
    policy.name: policy
    for policy in (
        PATIENTS,
        ENCOUNTERS,
        CONDITIONS,
        MEDICATIONS,
        OBSERVATIONS,
        PROCEDURES,
    )
}

# The same policies without header aliases, for checks that enforce the canonical header names.
STRICT_HEADER_POLICIES: Mapping[str, TablePolicy] = {
    name: replace(policy, aliases={}) for name, policy in HEALTH_TABLES.items()
}

# Used when a lake configures no roles of its own.
DEFAULT_ROLES: Mapping[str, RolePolicy] = {
    "clinician": RolePolicy(can_view_phi=True, allowed_tables=(ALL_TABLES,)),
    "analyst": RolePolicy(can_view_phi=False, allowed_tables=(ALL_TABLES,)),
}
