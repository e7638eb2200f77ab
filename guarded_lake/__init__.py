"""A Spark data lake that ingests, curates, protects, aggregates and serves tables with sensitive columns."""

from guarded_lake.keys import Keyring
from guarded_lake.lake import Lake
from guarded_lake.policy import DEFAULT_ROLES, HEALTH_TABLES, RolePolicy, TablePolicy
from guarded_lake.records import Records

__all__ = [
    "DEFAULT_ROLES",
    "HEALTH_TABLES",
    "Keyring",
    "Lake",
    "Records",
    "RolePolicy",
    "TablePolicy",
]
