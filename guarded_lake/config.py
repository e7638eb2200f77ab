"""Load table and role policies from configuration, such as a parsed JSON file."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, fields, replace
from typing import Any

from guarded_lake.errors import ConfigError
from guarded_lake.policy import (
    DEFAULT_ROLES,
    HEALTH_TABLES,
    PrivacyLimits,
    RolePolicy,
    TablePolicy,
)

Settings = Mapping[str, Any]

_LIST_SETTINGS = ("columns", "required", "key", "sensitive", "allowed_tables")
_BOOLEAN_SETTINGS = ("can_view_phi", "seal_undeclared")


@dataclass(frozen=True)
class LakeConfig:
    """Configuration parsed from a policy file. Omitted sections use their defaults."""

    tables: Mapping[str, TablePolicy] = field(default_factory=lambda: HEALTH_TABLES)
    roles: Mapping[str, RolePolicy] = field(default_factory=lambda: DEFAULT_ROLES)
    fernet_tables: Mapping[str, str] = field(default_factory=dict)
    privacy: PrivacyLimits = PrivacyLimits()

    @classmethod
    def from_json(cls, text: str) -> LakeConfig:
        try:
            document = json.loads(text)
        except ValueError as error:
            raise ConfigError(f"the policy file is not JSON: {error}") from error
        parsers = {
            "tables": table_policies,
            "roles": role_policies,
            "fernet_tables": dict,
            "privacy": privacy_limits,
        }
        return cls(
            **{
                name: parsers[name](section)
                for name, section in _validate_settings(
                    "policy", document, parsers
                ).items()
            }
        )


def table_policies(config: Mapping[str, Settings]) -> dict[str, TablePolicy]:
    """Parse table policies, keyed by table name. Settings correspond to `TablePolicy` fields.

    Health record tables inherit their built-in policy, so only overrides need to be specified.
    """
    return {
        name: _parse_table_policy(name, settings) for name, settings in config.items()
    }


def role_policies(config: Mapping[str, Settings]) -> dict[str, RolePolicy]:
    """Parse role policies, keyed by role name."""
    allowed_keys = [setting.name for setting in fields(RolePolicy)]
    return {
        name: RolePolicy(**_validate_settings(name, settings, allowed_keys))
        for name, settings in config.items()
    }


def privacy_limits(settings: Settings) -> PrivacyLimits:
    limits = _validate_settings(
        "privacy", settings, [setting.name for setting in fields(PrivacyLimits)]
    )
    if not all(
        isinstance(limit, int | float) and limit > 0 for limit in limits.values()
    ):
        raise ConfigError("privacy: every limit must be a positive number")
    return PrivacyLimits(**limits)


def _parse_table_policy(name: str, settings: Settings) -> TablePolicy:
    settings = _validate_settings(
        name,
        settings,
        {setting.name for setting in fields(TablePolicy)} - {"name", "undeclared"},
    )
    base_policy = HEALTH_TABLES.get(name, TablePolicy(name))
    aliases = {
        alias.lower(): column for alias, column in settings.pop("aliases", {}).items()
    }
    policy = replace(base_policy, **settings)

    referenced_columns = {
        *policy.required,
        *policy.key,
        policy.subject,
        policy.birthdate,
        *aliases.values(),
    } - {None}
    if policy.columns and (undeclared := referenced_columns - set(policy.columns)):
        raise ConfigError(
            f"{name}: the rules name undeclared columns {sorted(undeclared)}"
        )
    column_names = {column.lower() for column in policy.columns}
    inherited_aliases = {
        alias: column
        for alias, column in base_policy.aliases.items()
        if alias not in column_names
    }
    return replace(policy, aliases=inherited_aliases | aliases)


def _validate_settings(
    section_name: str, settings: Settings, allowed_keys: Collection[str]
) -> dict[str, Any]:
    """Validate settings and convert list settings to tuples, treating a single string as a one-element list."""
    if unknown_keys := settings.keys() - set(allowed_keys):
        raise ConfigError(f"{section_name}: unknown settings {sorted(unknown_keys)}")
    if not all(
        isinstance(settings.get(flag, False), bool) for flag in _BOOLEAN_SETTINGS
    ):
        raise ConfigError(
            f"{section_name}: {' and '.join(_BOOLEAN_SETTINGS)} take true or false, without quotes"
        )
    validated = dict(settings)
    for name in validated.keys() & _LIST_SETTINGS:
        validated[name] = (
            (validated[name],)
            if isinstance(validated[name], str)
            else tuple(validated[name])
        )
    return validated
