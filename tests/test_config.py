"""Tests for policy file parsing. An invalid policy must fail the job because it could expose a sensitive column."""

from __future__ import annotations

import json

import pytest

from guarded_lake import DEFAULT_ROLES, RolePolicy
from guarded_lake.config import LakeConfig
from guarded_lake.errors import ConfigError
from guarded_lake.policy import PATIENTS


def test_health_table_keeps_default_rules_unless_overridden():
    tables = {"patients": {"aliases": {"GIVEN": "first_name"}, "seal_undeclared": True}}
    config = LakeConfig.from_json(json.dumps({"tables": tables}))
    (policy,) = config.tables.values()
    assert policy.required == PATIENTS.required
    assert policy.with_undeclared(["zip", "passport"]).sensitive == (
        *PATIENTS.sensitive,
        "passport",
    )
    assert (policy.aliases, config.roles) == (
        {**PATIENTS.aliases, "given": "first_name"},
        DEFAULT_ROLES,
    )


def test_role_has_only_explicitly_granted_permissions():
    roles = LakeConfig.from_json(
        '{"roles": {"nobody": {}, "billing": {"allowed_tables": "encounters"}}}'
    ).roles
    assert roles == {
        "nobody": RolePolicy(False, ()),
        "billing": RolePolicy(False, ("encounters",)),
    }


@pytest.mark.parametrize(
    "text",
    [
        '{"tables": ',
        '{"table": {}}',
        '{"privacy": {"smallest_count": 0}}',
        '{"tables": {"notes": {"columns": ["text"], "sensitve": ["text"]}}}',
        '{"tables": {"notes": {"columns": ["SSN"], "sensitive": ["ssn"]}}}',
        '{"tables": {"notes": {"columns": ["text"], "required": ["id"]}}}',
        '{"tables": {"patients": {"aliases": {"FIRST": "forename"}}}}',
        '{"roles": {"analyst": {"can_view_phi": "false"}}}',
    ],
)
def test_invalid_policy_raises_config_error(text):
    with pytest.raises(ConfigError):
        LakeConfig.from_json(text)
