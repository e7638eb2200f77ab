"""The append-only audit log, stored as JSON Lines with role, table, columns, allowed and timestamp fields."""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    schema_of_variant,
    when,
)

from guarded_lake.functions.parsing import parse_timestamp, parse_json_object
from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.numbering import with_prefix_sum
from guarded_lake.operators.shaping import with_column_evaluated_once
from guarded_lake.session import (
    create_local_df,
    materialize,
    run_concurrently,
    union_all,
)
from guarded_lake.sources.folders import Folder, without_wildcards
from guarded_lake.sources.tables import PartitionedTable

ENTRY_SCHEMA = "role string, table string, columns array<string>, allowed boolean, timestamp string"

_HOUR = "%Y-%m-%dT%H"
_HOUR_NAME = r"\d{4}-\d\d-\d\dT\d\d"
_LOOKS_LIKE_OTHER_JSON = r"(?m)^(?:[-0-9\[{]|true$|false$)"


@dataclass(frozen=True)
class CompactionWatermark:
    """Compaction progress: the daily table covers all hours before `open_from`, plus the listed `appends`."""

    last_line_no: int = 0
    open_from: str = ""
    appends: Sequence[str] = ()


@dataclass(frozen=True)
class AuditLog:
    """A log stored in hourly folders, where each append creates a new timestamped file or sub-folder.

    Writers never share a file, so no locking is needed. Updates and deletes are deliberately unsupported.
    Readers load compacted entries from the daily table and open only the appends past the watermark.
    """

    folder: Folder

    @property
    def by_day(self) -> PartitionedTable:
        types = {"line_no": "bigint", "line_text": "string", "log_day": "string"}
        return PartitionedTable(
            self.folder.parent.child("by_day"), types, partition_by=("log_day",)
        )

    def append(
        self, role: str, table: str, columns: Sequence[str], allowed: bool, outcome: str
    ) -> None:
        """Log a single access decision without starting a Spark job."""
        entry = dict(
            role=role,
            table=table,
            columns=list(columns),
            allowed=allowed,
            timestamp=_now().isoformat(),
        )
        self.folder.add_file(
            f"{_generate_append_name()}.jsonl",
            json.dumps({**entry, "outcome": outcome}) + "\n",
        )

    def append_all(
        self, decisions_df: DataFrame, request_ids: range | None = None
    ) -> None:
        """Log a DataFrame of role, table, columns and allowed. Extra columns are written as extra fields.

        If it has a request_id column with values in `request_ids`, the ids are also indexed for `logged_requests`.
        """
        staged_lines = self.folder.pending_child()
        staged_ids = self._request_ids.pending_child()
        writes = [
            partial(
                decisions_df.withColumn(
                    "timestamp", lit(_now().isoformat())
                ).write.json,
                staged_lines.path,
            )
        ]
        if request_ids:
            writes.append(
                partial(
                    decisions_df.select("request_id").write.parquet, staged_ids.path
                )
            )
        run_concurrently(self.folder.spark, writes)
        # Generate the name after the write completes, so the append can't sort before already numbered lines.
        name = _generate_append_name()
        if request_ids:
            self._request_ids.reveal(
                staged_ids,
                f"{request_ids.start}_{request_ids.stop}_{name.replace('/', '_')}",
            )
        self.folder.reveal(staged_lines, name)

    def logged_requests(self, request_ids: range) -> DataFrame:
        """Return every logged request_id from the appends whose id range overlaps `request_ids`."""
        paths = []
        for name in self._request_ids.names():
            if not name.startswith("."):
                start, stop, *append_parts = name.split("_")
                overlaps = int(start) < request_ids.stop and request_ids.start < int(
                    stop
                )
                if overlaps and self.folder.child(*append_parts).exists():
                    paths.append(self._request_ids.child(name).path)
        return self.folder.spark.read.schema("request_id bigint").parquet(
            *map(without_wildcards, paths)
        )

    def fields(self, schema: str) -> DataFrame:
        """Parse the fields in `schema` from every line, in no particular order. A missing log reads as empty."""
        watermark = self.compaction()
        lines_df = union_all(
            [
                self._compacted(watermark),
                self._texts(self.appends_since(watermark)[0]).select("line_text"),
            ]
        )
        return lines_df.select(from_json("line_text", schema).alias("entry")).select(
            "entry.*"
        )

    def lines(self) -> DataFrame:
        """Return all lines as line_no and line_text, numbered in append order with gaps. A missing log reads as empty."""
        watermark = self.compaction()
        return self._compacted(watermark).union(
            self.numbered(self.appends_since(watermark)[0], watermark.last_line_no)
        )

    def appended_lines(self) -> DataFrame:
        """Like `lines`, but read only the raw appends, since those are what an integrity seal must cover."""
        return self.numbered(self.appends_since(CompactionWatermark())[0])

    def follow(self) -> DataFrame:
        """Read the log as a streaming DataFrame of line_text."""
        reader = self.folder.spark.readStream
        return reader.text(
            self.folder.path, recursiveFileLookup=True
        ).withColumnRenamed("value", "line_text")

    def compaction(self) -> CompactionWatermark:
        names = [name for name in self._compactions.names() if name.isdigit()]
        return (
            CompactionWatermark(**json.loads(self._compactions.read_file(names[-1])))
            if names
            else CompactionWatermark()
        )

    def record_compaction(self, watermark: CompactionWatermark) -> None:
        self._compactions.add_file(
            f"{len(self._compactions.names()):09d}", json.dumps(asdict(watermark))
        )

    def appends_since(
        self, watermark: CompactionWatermark
    ) -> tuple[list[str], CompactionWatermark]:
        """Return the appends or whole hourly folders past `watermark`, and the watermark after compacting them.

        With clock skew, writers may still add to the current and previous hour, so those are tracked per append.
        """
        open_from = max(
            watermark.open_from, (_now() - timedelta(hours=1)).strftime(_HOUR)
        )
        compacted, candidates = set(watermark.appends), []
        partial_hours = {name.partition("/")[0] for name in compacted}
        for name in self.folder.names():
            if not re.fullmatch(_HOUR_NAME, name):
                candidates += [] if name.startswith((".", "_")) else [name]
            elif name >= watermark.open_from:
                list_appends = name >= open_from or name in partial_hours
                candidates += (
                    [f"{name}/{append}" for append in self.folder.child(name).names()]
                    if list_appends
                    else [name]
                )
        tracked = [
            name
            for name in candidates
            if name >= open_from or not re.match(rf"{_HOUR_NAME}(/|\Z)", name)
        ]
        return [name for name in candidates if name not in compacted], replace(
            watermark, open_from=open_from, appends=tracked
        )

    def numbered(self, appends: Sequence[str], last_line_no: int = 0) -> DataFrame:
        """Read and number the lines of `appends`. Files imported from another log have no hourly folder and sort first."""
        if not appends:
            return create_local_df(
                self.folder.spark, [], "line_no bigint, line_text string"
            )
        lines_df = self._texts(appends).select(
            "line_text",
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("read_order"),
        )
        files_df = lines_df.select("file_path", "file_size").distinct()
        sorted_files_df = files_df.orderBy(
            col("file_path").rlike(f"/{_HOUR_NAME}/"), "file_path"
        )
        indexed_files_df = materialize(
            sorted_files_df.withColumn("place", monotonically_increasing_id())
        )
        offsets_df = with_prefix_sum(
            indexed_files_df, col("place"), col("file_size") + 1, "start"
        ).select("file_path", "start")
        # A split has no more lines than bytes, so byte offsets leave room to number each split independently.
        split_row_number = row_number().over(
            Window.partitionBy("file_path", "file_block_start").orderBy("read_order")
        )
        numbered_df = join_dimension(
            lines_df.withColumn("in_split", split_row_number), offsets_df, "file_path"
        )
        line_no = (
            last_line_no
            + 2 * (col("start") + col("file_block_start"))
            + col("in_split")
        )
        return numbered_df.select(line_no.alias("line_no"), "line_text")

    @property
    def _request_ids(self) -> Folder:
        return self.folder.parent.child("request_ids")

    @property
    def _compactions(self) -> Folder:
        return self.folder.parent.child("compactions")

    def _compacted(self, watermark: CompactionWatermark) -> DataFrame:
        return (
            self.by_day.read()
            .filter(col("line_no") <= watermark.last_line_no)
            .drop("log_day")
        )

    def _texts(self, appends: Sequence[str]) -> DataFrame:
        paths = [without_wildcards(self.folder.child(name).path) for name in appends]
        return self.folder.spark.read.schema("line_text string").text(
            paths, recursiveFileLookup=True
        )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add role_name, table_name, column_names, allowed and logged_at to a batch or stream of line_text.

    logged_at is null for malformed or incomplete entries, in which case the other fields should be ignored.
    """
    parsed_df = with_column_evaluated_once(
        lines_df, "_entry", parse_json_object("line_text", ENTRY_SCHEMA)
    )
    entry = col("_entry")
    is_complete = (
        entry["role"].isNotNull()
        & entry["table"].isNotNull()
        & entry["columns"].isNotNull()
        & entry["allowed"].isNotNull()
        & _names_are_json_strings(entry)
    )
    timestamped_df = with_column_evaluated_once(
        parsed_df, "logged_at", when(is_complete, parse_timestamp(entry["timestamp"]))
    )
    return timestamped_df.select(
        *lines_df.columns,
        entry["role"].alias("role_name"),
        entry["table"].alias("table_name"),
        entry["columns"].alias("column_names"),
        entry["allowed"].alias("allowed"),
        "logged_at",
    )


def entries(lines_df: DataFrame) -> DataFrame:
    """Parse log lines into typed entries, skipping blank, truncated and incomplete lines."""
    return parse_lines(lines_df).filter(isnotnull("logged_at")).drop("line_text")


def _names_are_json_strings(entry: Column) -> Column:
    """Check that the names are JSON strings. Spark coerces any JSON value to string, so only ambiguous lines are reparsed."""
    names = concat_ws("\n", entry["role"], entry["table"], entry["columns"])
    variants = from_json("line_text", "role variant, table variant, columns variant")
    json_types = concat_ws(
        " ",
        *[schema_of_variant(variants[field]) for field in ("role", "table", "columns")],
    )
    matches_schema = json_types.isin(
        "STRING STRING ARRAY<STRING>", "STRING STRING ARRAY<VOID>"
    )
    return when(names.rlike(_LOOKS_LIKE_OTHER_JSON), matches_schema).otherwise(True)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _generate_append_name() -> str:
    return f"{_now().strftime(_HOUR)}/{time.time_ns():020d}-{uuid.uuid4().hex}"
