"""Exceptions for expected job failures. Messages never contain encryption keys or cell values."""

from __future__ import annotations

from pyspark.sql import DataFrame


class LakeError(Exception):
    """Base class for all lake exceptions."""


class KeyringError(LakeError):
    """A required key is missing or malformed."""


class ConfigError(LakeError):
    """A policy or option is malformed or inconsistent."""


class AccessDenied(LakeError):
    """The job's role is not authorized to read its input."""


class CheckFailed(LakeError):
    """A stage completed but failed a check, so the run must stop. `report` contains the details."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


class EmptyRun(CheckFailed):
    """A run date produced no valid rows in any table, which usually indicates a wrong date or folder."""
