"""The lake's two table layouts, partitioned and snapshot. Both use plain files that any Spark job can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col

from guarded_lake.policy import RUN_DATE, TablePolicy
from guarded_lake.session import to_ddl, create_local_df, run_concurrently, union_all
from guarded_lake.sources.folders import Folder, OwnedFolder, without_wildcards

Partition = tuple[str, ...]

_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}
_CHANGES = "_changes"
_COMMITTED = "_COMMITTED"
_CLEARED = "_CLEARED"
_APPLIED = "_APPLIED"


def create_empty_df(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    return create_local_df(spark, [], to_ddl(types))


def _declared(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select only the declared columns, in schema order, so temporary columns are never written."""
    return rows.selectExpr(*[f"`{name}`" for name in types])


def _stringify_partitions(partitions: Iterable[Sequence]) -> set[Partition]:
    return {tuple(map(str, partition)) for partition in partitions}


@dataclass(frozen=True)
class PartitionedTable:
    """A table with Hive-style `column=value` partitions, updated by overwriting whole partitions.

    A change is first staged in full under `_changes`, then committed with a single marker file. From then on, `read`
    loads the affected partitions from staging until they are moved into place. A crash at any point therefore leaves
    either the old table or the new one, and the next change finishes applying any pending commit.

    The schema is declared, never inferred, so run dates stay strings regardless of their format.
    """

    folder: Folder
    types: Mapping[str, str]
    partition_by: tuple[str, ...] = (RUN_DATE,)
    file_format: str = "parquet"

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default). A missing table reads as empty."""
        requested_partitions = (
            None if partitions is None else _stringify_partitions(partitions)
        )
        change = self._open_change()
        if change is None:
            return self._scan(requested_partitions)
        current_partitions = (
            self._in_place().keys()
            if requested_partitions is None
            else requested_partitions
        ) - change._outdated()
        return union_all(
            [self._scan(current_partitions), change._scan(requested_partitions)]
        )

    def partition_values(self) -> Column:
        """Return each row's partition values as an array of strings."""
        return array(*[col(column).cast("string") for column in self.partition_by])

    def partitions(self) -> set[Partition]:
        """Return the stored partitions as tuples of strings."""
        change = self._open_change()
        return {*self._in_place(), *(change._in_place() if change else ())}

    def replace(self, rows: DataFrame, covering: Iterable[Sequence] = ()) -> None:
        """Atomically overwrite the partitions present in `rows`, which may be derived from this table.

        `covering` lists partitions, as tuples of values, to overwrite even if `rows` has no data
        for them.
        """
        if not self.folder.exists():
            temp_folder = self.folder.parent.pending_child()
            self._writer(_declared(rows, self.types)).partitionBy(
                *self.partition_by
            ).save(temp_folder.path)
            self.folder.parent.reveal(temp_folder, self.folder.name)
            return
        staging_folder = self.stage(rows)
        self.commit(staging_folder.name, covering)
        staging_folder.discard()

    def stage(self, rows: DataFrame) -> OwnedFolder:
        """Write a change to a new staging folder that is not yet visible to readers."""
        staging_folder = self.folder.child(_CHANGES).new_child(uuid.uuid4().hex)
        try:
            replace(self, folder=staging_folder).append(rows)
        except Exception:
            staging_folder.discard()
            raise
        return staging_folder

    def commit(self, change_id: str, covering: Iterable[Sequence] = ()) -> None:
        """Commit and apply a staged change. Committing it again is a no-op."""
        self.finish_open_change()
        change = self._staged(change_id)
        if change.folder.exists() and not change.folder.child(_COMMITTED).exists():
            change.folder.add_file(
                _COMMITTED,
                json.dumps(
                    sorted(_stringify_partitions(covering) - change._in_place().keys())
                ),
            )
            self._apply(change)

    def finish_open_change(self) -> None:
        """Apply a change committed by an interrupted job. Until then, external readers may see inconsistent data."""
        if change := self._open_change():
            self._apply(change)

    def leftovers(self) -> list[PartitionedTable]:
        """Return staged changes orphaned by interrupted jobs. Readers ignore them, but erasure must cover them."""
        return [
            self._staged(change_id) for change_id in self.folder.child(_CHANGES).names()
        ]

    def append(self, rows: DataFrame) -> None:
        """Append the rows as new files without modifying existing ones."""
        if self._open_change():
            # The rows may depend on the pending change's files, so those must not be moved before they are read.
            self.replace(self.read().unionByName(_declared(rows, self.types)))
        else:
            writer = self._writer(_declared(rows, self.types)).mode("append")
            writer.partitionBy(*self.partition_by).save(self.folder.path)

    def _apply(self, change: PartitionedTable) -> None:
        """Truncate the stale partitions, then move the staged files into place to avoid rewriting rows.

        A marker file separates the two steps, so a retry never truncates a partition that already has new files.
        """
        staged_partitions = change._in_place()
        existing_partitions = self._in_place()
        empty_df = create_empty_df(self.folder.spark, self.types)

        def truncate_partition(partition: Partition) -> None:
            # With no rows, a partitioned write produces no file, while an unpartitioned one writes a schema-only file.
            if partition in staged_partitions:
                writer = self._writer(empty_df).partitionBy(*self.partition_by)
            else:
                writer = self._writer(empty_df.drop(*self.partition_by))
            writer.save(
                existing_partitions[partition].path,
                mode="overwrite",
                partitionOverwriteMode="static",
            )

        if not change.folder.child(_CLEARED).exists():
            stale_partitions = change._outdated() & existing_partitions.keys()
            run_concurrently(
                self.folder.spark,
                [
                    partial(truncate_partition, partition)
                    for partition in stale_partitions
                ],
            )
            change.folder.add_file(_CLEARED)
        for partition, folder in staged_partitions.items():
            if partition in existing_partitions:
                for name in folder.names():
                    existing_partitions[partition].reveal(folder.child(name), name)
            else:
                self.folder.reveal(
                    folder, folder.path.removeprefix(f"{change.folder.path}/")
                )
        change.folder.add_file(_APPLIED)

    def _staged(self, change_id: str) -> PartitionedTable:
        return replace(self, folder=self.folder.child(_CHANGES, change_id))

    def _open_change(self) -> PartitionedTable | None:
        for change in self.leftovers():
            if (
                change.folder.child(_COMMITTED).exists()
                and not change.folder.child(_APPLIED).exists()
            ):
                return change
        return None

    def _outdated(self) -> set[Partition]:
        """Return the partitions this change overwrites, with or without rows, while they may still hold stale files."""
        if self.folder.child(_CLEARED).exists():
            return set()
        return self._in_place().keys() | _stringify_partitions(
            json.loads(self.folder.read_file(_COMMITTED))
        )

    def _in_place(self) -> dict[Partition, Folder]:
        partition_folders = {(): self.folder}
        for column in self.partition_by:
            partition_folders = {
                (
                    *parent_values,
                    unquote(name.removeprefix(f"{column}=")),
                ): folder.child(name)
                for parent_values, folder in partition_folders.items()
                for name in folder.names()
                if name.startswith(f"{column}=")
            }
        return partition_folders

    def _scan(self, partitions: set[Partition] | None) -> DataFrame:
        if partitions is None:
            folders = [self.folder] if self.folder.exists() else []
        else:
            folders = (
                [
                    folder
                    for partition, folder in self._in_place().items()
                    if partition in partitions
                ]
                if partitions
                else []
            )
        if not folders:
            return create_empty_df(self.folder.spark, self.types)
        reader = self.folder.spark.read.format(self.file_format).schema(
            to_ddl(self.types)
        )
        reader = reader.options(
            basePath=self.folder.path, **_FORMAT_OPTIONS[self.file_format]
        )
        return _declared(
            reader.load([without_wildcards(folder.path) for folder in folders]),
            self.types,
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully rewritten to a different `version=N` folder on each update.

    A version is visible only once its marker file records it, so readers never see a partial update. If `folders` is
    set, versions rotate through that many folders. Otherwise, all are retained until the storage owner expires them.
    """

    folder: Folder
    types: Mapping[str, str]
    folders: int | None = None

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        marker_folder = self.folder.child("_complete")
        marker_names = [name for name in marker_folder.names() if name.isdigit()]
        return sorted(
            int(text)
            for text in (
                map(marker_folder.read_file, marker_names)
                if self.folders
                else marker_names
            )
            if text
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, or the latest below `before`. The result is empty if there is none."""
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        if not versions:
            return create_empty_df(self.folder.spark, self.types)
        return self.all_versions().read([(self._place(versions[-1]),)]).drop("version")

    def publish(self, rows: DataFrame, version: int | None = None) -> None:
        """Write `rows` as the next version. Republishing an existing version is a no-op."""
        versions = self.versions()
        marker_folder = self.folder.child("_complete")
        if version is None:
            version = max(versions, default=-1) + 1
        if version not in versions:
            self.all_versions().finish_open_change()
            slot = self._place(version)
            _declared(rows, self.types).write.mode("overwrite").parquet(
                self.folder.child(f"version={slot}").path
            )
            marker_folder.set_file(str(slot), str(version))

    def all_versions(self) -> PartitionedTable:
        """Return all stored versions as one table, for jobs that must also process old snapshots."""
        return PartitionedTable(
            self.folder, {**self.types, "version": "bigint"}, ("version",)
        )

    def _place(self, version: int) -> int:
        return version % self.folders if self.folders else version


class EncryptedTable(NamedTuple):
    """A stored table and the policy used to encrypt it."""

    storage: PartitionedTable
    policy: TablePolicy
