"""Metadata catalog that tracks the lake's marts, columns added by senders, and policy changes."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, desc

from guarded_lake.errors import ConfigError
from guarded_lake.policy import RUN_DATE
from guarded_lake.sources.folders import Folder


@dataclass(frozen=True)
class MartEntry:
    """Catalog entry for a data mart that roles can query by name.

    Attributes:
        sources: source tables, with the table being counted listed last. Reading the mart requires access to all.
        order: sort columns for storage and reporting. A leading '-' means descending.
        stream: the streaming job that updates the mart. If unset, the mart is partitioned by run date.
    """

    name: str
    sources: Sequence[str]
    types: Mapping[str, str]
    order: Sequence[str] = ()
    stream: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z][\w-]*", self.name) or not self.sources:
            raise ConfigError(
                f"the mart {self.name!r} needs a plain name and at least one source table"
            )

    @property
    def columns(self) -> list[str]:
        """Column names exposed to readers."""
        return list(self.types) if self.stream else [RUN_DATE, *self.types]

    def sort_columns(self) -> list[Column]:
        names = self.order or self.columns
        return [
            desc(name[1:]) if name.startswith("-") else asc_nulls_last(name)
            for name in names
        ]


@dataclass(frozen=True)
class PolicyChange:
    """A table's new `storage_rules` and the name of the staged change for each of its storage locations."""

    rules: str
    changes: Mapping[str, str]


@dataclass(frozen=True)
class Catalog:
    """Append-only metadata store backed by small files under one folder. Each new version is a new file."""

    folder: Folder

    def marts(self) -> dict[str, MartEntry]:
        return {
            mart.name: mart
            for mart in map(self.mart, self.folder.child("marts").names())
            if mart
        }

    def mart(self, name: str) -> MartEntry | None:
        """Return the mart's latest entry, if any. `name` is untrusted, so it is looked up before use in a path."""
        entry_json = (
            self._newest("marts", name)
            if name in self.folder.child("marts").names()
            else None
        )
        return MartEntry(**json.loads(entry_json)) if entry_json else None

    def add_mart(self, entry: MartEntry) -> None:
        self._record(json.dumps(asdict(entry)), "marts", entry.name)

    def policy_changes(self) -> dict[str, PolicyChange]:
        """Return the latest policy change for each table that has one."""
        payloads = {
            table: self._newest("policies", table)
            for table in self.folder.child("policies").names()
        }
        return {
            table: PolicyChange(**json.loads(payload))
            for table, payload in payloads.items()
            if payload
        }

    def add_policy_change(self, table: str, change: PolicyChange) -> None:
        self._record(json.dumps(asdict(change)), "policies", table)

    def added_columns(self) -> dict[str, list[str]]:
        """Return the undeclared columns stored in each table, in the order they were added."""
        tables = self.folder.child("columns").names()
        return {
            table: [name.partition("-")[2] for name in self._files("columns", table)]
            for table in tables
        }

    def add_columns(self, table: str, columns: Iterable[str]) -> None:
        for index, column in enumerate(columns, len(self._files("columns", table))):
            self.folder.child("columns", table).add_file(f"{index:06d}-{column}")

    def _newest(self, *path: str) -> str | None:
        files = self._files(*path)
        return self.folder.child(*path).read_file(files[-1]) if files else None

    def _record(self, content: str, *path: str) -> None:
        if content != self._newest(*path):
            self.folder.child(*path).add_file(f"{len(self._files(*path)):06d}", content)

    def _files(self, *path: str) -> list[str]:
        return [name for name in self.folder.child(*path).names() if name[0].isdigit()]
