"""Compact the audit log's many small appends into a few files per daily partition."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from guarded_lake.functions.parsing import to_utc_date
from guarded_lake.lake import Lake
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import materialize
from guarded_lake.sources.audit_log import parse_lines
from guarded_lake.sources.inputs import read_input
from guarded_lake.sources.tables import PartitionedTable

UNREADABLE_PARTITION = "unreadable"


def daily_log_table(lake: Lake) -> PartitionedTable:
    """Return the compacted log table. Malformed lines are kept in the `log_day=unreadable` partition."""
    return lake.audit_log.by_day


def compact_log(lake: Lake, lines: DataFrame) -> DataFrame:
    """Copy numbered log lines unchanged into partitions by UTC date, and return a summary of each partition.

    Only partitions with new lines are rewritten, and their existing rows are preserved. Rerunning on all
    or part of the log is therefore idempotent: no lines are duplicated or lost.
    """
    table = daily_log_table(lake)
    existing_lines = table.read()
    _merge_into_daily_partitions(
        table, existing_lines, lines.join(existing_lines, "line_no", "left_anti")
    )
    return _summarize_daily_log(table)


def compact_lake_log(lake: Lake) -> DataFrame:
    """Compact appends since the last checkpoint, as in `compact_log`. Readers then skip those appends."""
    log = lake.audit_log
    checkpoint = log.compaction()
    appends, next_checkpoint = log.appends_since(checkpoint)
    if appends:
        lines = materialize(log.numbered(appends, checkpoint.last_line_no))
        # Exclude stored lines past the checkpoint: they come from an interrupted compaction and are also in `lines`.
        _merge_into_daily_partitions(
            log.by_day,
            log.by_day.read().filter(col("line_no") <= checkpoint.last_line_no),
            lines,
        )
        (last_line_no,) = lines.agg(F.max("line_no")).first()
        log.record_compaction(
            replace(
                next_checkpoint, last_line_no=last_line_no or checkpoint.last_line_no
            )
        )
    return _summarize_daily_log(log.by_day)


def _merge_into_daily_partitions(
    table: PartitionedTable, existing_lines: DataFrame, lines: DataFrame
) -> None:
    partition_value = coalesce(
        to_utc_date("logged_at").cast("string"), lit(UNREADABLE_PARTITION)
    )
    new_lines = parse_lines(lines).select(
        "line_no", "line_text", partition_value.alias("log_day")
    )
    affected_days = (
        [day for (day,) in new_lines.select("log_day").distinct().collect()]
        if table.folder.exists()
        else []
    )
    merged_lines = new_lines.unionByName(
        existing_lines.filter(col("log_day").isin(affected_days))
    )
    # Rebalancing coalesces small partitions into one task and splits skewed ones across several.
    table.replace(
        merged_lines.hint("rebalance", "log_day").sortWithinPartitions(
            "log_day", "line_no"
        )
    )


def _summarize_daily_log(table: PartitionedTable) -> DataFrame:
    return (
        table.read()
        .groupBy(col("log_day").try_cast("date").alias("log_day"))
        .agg(
            count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.sum(octet_length("line_text")).alias("text_bytes"),
        )
    )


def compact_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the audit log into daily partitions and count the lines in each."""
    return compact_log(
        create_sandbox_lake(spark), read_input(spark, data_dir, "audit_lines")
    )
