"""Shared streaming utilities for starting queries and writing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from guarded_lake.catalog import MartEntry
from guarded_lake.lake import Lake
from guarded_lake.operators.joins import filter_by_batch_keys
from guarded_lake.operators.protection import ROW_TOKEN
from guarded_lake.operators.validation import valid_rows
from guarded_lake.policy import RUN_DATE
from guarded_lake.session import cached
from guarded_lake.sources.folders import Folder
from guarded_lake.sources.inputs import stream_input
from guarded_lake.sources.tables import PartitionedTable, EncryptedTable

BATCH_ID = "batch_id"
BUCKET = "bucket"
SLOT = "slot"
KEY_BUCKETS = 4096

# Tiered compaction: every 4th batch is merged with the previous 3, every 16th with the previous 15, and so on.
_MERGE_WIDTH = 4
_MAX_LEVEL = 6


class StreamJob:
    """Base class for streaming jobs that store their checkpoint and tables under `streams/<name>` in a lake.

    `inputs` lists the source tables to stream from a data directory, in order.
    """

    name: str
    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, lake: Lake):
        self.lake = lake
        self.folder = lake.root.child("streams", self.name)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""
        (stream,) = streams
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch. Must be idempotent, as a restart may replay the last batch."""
        raise NotImplementedError

    def sealed_tables(self) -> list[EncryptedTable]:
        """Return the job's encrypted tables, which must be included in purges and key rotations."""
        return []

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval `every`. If omitted, process available data and stop."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_once)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", self.folder.child("checkpoint").path
        ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(*streams).awaitTermination()

    def streams_from(self, data_dir: str) -> list[DataFrame]:
        """Return a file stream from `data_dir` for each of the job's `inputs`."""
        return [stream_input(self.lake.spark, data_dir, name) for name in self.inputs]

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.apply(batch, batch_id)


def key_bucket(key: str) -> Column:
    return pmod(F.hash(key), lit(KEY_BUCKETS))


class BatchLog:
    """A table that each micro-batch appends to, with key lookups against earlier batches.

    Each batch is written to a slot partition. When a level's slots are full, they are compacted into one slot of the
    next level, so directory and file counts grow logarithmically with the number of batches. Within a file, rows are
    sorted by `bucket`, a small integer derived from the key, so lookups can skip the pages of other buckets.
    """

    def __init__(
        self, folder: Folder, types: Mapping[str, str], bucket: Column | None = None
    ):
        self.types = types
        self.table = PartitionedTable(
            folder,
            {**types, BUCKET: "int", BATCH_ID: "bigint", SLOT: "string"},
            (SLOT,),
        )
        self._bucket = lit(0) if bucket is None else bucket

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, overwriting any rows from a previous attempt at the same batch."""
        slots = _get_compaction_slots(batch_id)
        df = df.select(
            *self.types,
            self._bucket.alias(BUCKET),
            lit(batch_id).cast("bigint").alias(BATCH_ID),
        )
        if len(slots) > 1:
            df = df.union(
                self.table.read(slots).filter(col(BATCH_ID) < batch_id).drop(SLOT)
            )
        output_df = df.withColumn(SLOT, lit(*slots[0])).hint("rebalance", BUCKET)
        self.table.replace(output_df.sortWithinPartitions(SLOT, BUCKET), covering=slots)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return all rows, or only those of `batch_id`, which must be the most recently added batch."""
        if batch_id is None:
            return self.table.read().select(*self.types)
        return (
            self.table.read(_get_compaction_slots(batch_id)[:1])
            .filter(col(BATCH_ID) == batch_id)
            .select(*self.types)
        )

    def from_bucket(self, min_bucket: int) -> DataFrame:
        return self.table.read().filter(col(BUCKET) >= min_bucket).select(*self.types)

    def earlier_matches(self, df: DataFrame, key: str, batch_id: int) -> DataFrame:
        """Return rows from earlier micro-batches that match `df` on `key`. This scans `df` two more times."""
        buckets = (
            [str(bucket) for (bucket,) in df.select(self._bucket).distinct().collect()]
            if batch_id
            else []
        )
        if not buckets:
            return self.table.read([]).select(*self.types)
        history_df = self.table.read().filter(
            f"{BATCH_ID} < {batch_id} AND {BUCKET} IN ({', '.join(buckets)})"
        )
        return filter_by_batch_keys(history_df.select(*self.types), df, key)

    def unseen(self, df: DataFrame, key: str, batch_id: int) -> DataFrame:
        """Return the rows of `df` whose `key` was not stored by an earlier micro-batch."""
        return df.join(
            self.earlier_matches(df, key, batch_id).select(key), key, "left_anti"
        )


class DeduplicatedTable(BatchLog):
    """An encrypted log of a keyless table's valid rows, deduplicated no matter how often or how late they arrive."""

    def __init__(
        self, folder: Folder, lake: Lake, table: str, **link_tokens: Sequence[str]
    ):
        """`link_tokens` maps extra token columns to their source columns. The first token determines the bucket."""
        self._lake = lake
        self._policy = lake.policies[table]
        self._links = link_tokens
        types = {
            name: dtype
            for name, dtype in self._policy.stored_types.items()
            if name != RUN_DATE
        }
        token_cols = [*link_tokens, ROW_TOKEN]
        super().__init__(
            folder,
            types | dict.fromkeys(token_cols, "binary"),
            key_bucket(token_cols[0]),
        )

    def add_unseen(self, batch: DataFrame, batch_id: int) -> None:
        cipher = self._lake.cipher
        deduped_df = (
            valid_rows(batch, self._policy).select(*self._policy.columns).distinct()
        )
        token_exprs = {
            name: cipher.row_token(columns) for name, columns in self._links.items()
        }
        with cached(
            deduped_df.withColumns(
                {**token_exprs, ROW_TOKEN: cipher.record_token(self._policy)}
            )
        ) as df:
            self.add(
                cipher.seal(self.unseen(df, ROW_TOKEN, batch_id), self._policy),
                batch_id,
            )


def add_counts(lake: Lake, entry: MartEntry, changes: DataFrame, batch_id: int) -> None:
    """Add a batch's count deltas to a streaming mart's last column and publish it, dropping zero-count groups."""
    mart, (*group_cols, count_col) = lake.stream_mart(entry), entry.types
    totals = (
        mart.read(before=batch_id)
        .unionByName(changes)
        .groupBy(*group_cols)
        .agg(F.sum(count_col).alias(count_col))
    )
    mart.publish(totals.filter(col(count_col) != 0), version=batch_id)
    lake.catalog.add_mart(entry)


def _get_compaction_slots(batch_id: int) -> list[tuple[str]]:
    """Return a batch's target slot, followed by the slots to compact into it."""
    level, count = 0, batch_id + 1
    while level < _MAX_LEVEL and count % _MERGE_WIDTH == 0:
        level, count = level + 1, count // _MERGE_WIDTH
    target_slot = (level, count if level == _MAX_LEVEL else count % _MERGE_WIDTH)
    source_slots = [
        (lower_level, index)
        for lower_level in range(level)
        for index in range(1, _MERGE_WIDTH)
    ]
    return [
        (f"{slot_level}-{index}",) for slot_level, index in (target_slot, *source_slots)
    ]
