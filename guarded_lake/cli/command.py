"""Helpers for declaring CLI commands, and their shared arguments."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from guarded_lake.errors import LakeError
from guarded_lake.plans.access.gate import AccessGate, Answer
from guarded_lake.policy import today
from guarded_lake.sources.folders import Folder

# Command results are printed, so they must be small. Use `written` for results that scale with the data.
Result = DataFrame | Answer | dict
Action = Callable[[AccessGate, Namespace], Result]


class Argument(NamedTuple):
    """An argument name and its options for `ArgumentParser.add_argument`."""

    name: str
    options: Mapping[str, Any]


@dataclass(frozen=True)
class Command:
    """A CLI action and its arguments. The action's name and docstring supply the command name and help text."""

    action: Action
    arguments: tuple[Argument, ...]

    @property
    def name(self) -> str:
        return self.action.__name__.replace("_", "-")


def argument(name: str, **options: Any) -> Argument:
    return Argument(name, options)


def command(*arguments: Argument) -> Callable[[Action], Command]:
    """Return a decorator that wraps an action in a `Command`."""
    return lambda action: Command(action, arguments)


def written(df: DataFrame, path: str) -> dict:
    """Write `df` as Parquet and return the output path and column names. The path must not already exist."""
    if Folder(df.sparkSession, path).exists():
        raise LakeError(f"{path} exists already")
    df.write.parquet(path)
    return {"written_to": path, "columns": df.columns}


def known_values(gate: AccessGate, args: Namespace) -> DataFrame | None:
    return (
        gate.lake.spark.read.text(args.known).toDF("known_text") if args.known else None
    )


ROLE_ARG = argument("role", help="the role on whose behalf the command runs")
TABLE_ARG = argument("table")
DATE_ARG = argument("--date", default=today(), help="the run date (today in UTC)")
KNOWN_VALUES_ARG = argument(
    "--known",
    help="a text file with one plaintext value per line that no stored cell may contain",
)
OUTPUT_ARG = argument(
    "--out", required=True, help="a new folder for the result, as Parquet"
)
