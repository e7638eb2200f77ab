"""Split stored CSV files of any size on record boundaries, even when quoted fields contain line breaks.

A task that starts mid-file can't tell whether it is inside quotes, so in a first pass each task scans its byte
range for both initial states. Chaining these small results from the start of the file resolves the actual
state, and with it the offset of each range's first record (the two-pass approach in Ge et al.,
"Speculative Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019).

All files use this code path. File size only affects the number of splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    when,
)

from guarded_lake.operators.shaping import with_column_evaluated_once
from guarded_lake.session import materialize, materialize_with_total
from guarded_lake.sources import csv_bytes
from guarded_lake.sources.csv_bytes import read_split, scan_range, size_and_header
from guarded_lake.sources.files import FILE_BYTES, SOURCE_PATH, per_file, spread

PIECE_BYTES = 8 << 20
MIN_TASK_BYTES = 2 << 20
MAX_TASK_BYTES = 128 << 20

FAULT = "fault"

_PIECES_PER_TASK = 4
_SCAN_SCHEMA = (
    "line_start bigint, is_utf8 boolean, closes_well boolean, "
    "plain_ends_quoted int, quoted_ends_quoted int, quoted_record_end bigint"
)


def plan_pieces(files_df: DataFrame, split_bytes: int = PIECE_BYTES) -> DataFrame:
    """Scan the files at `source_path` once and materialize the `start` and `end` of splits of up to `split_bytes`.

    Every file has a split at offset 0, which holds the `header`. Each split includes its file's other columns,
    `size` and, if none of the file's records can be read, an error code in `fault`: 'unreadable' (not UTF-8),
    'no_header', 'cr_line_ends' or 'record_too_long'.
    """
    file_metadata = per_file(size_and_header, "size bigint, header string")(SOURCE_PATH)
    metadata_df, total_bytes = materialize_with_total(
        spread(files_df)
        .withColumn("found", file_metadata)
        .select(*files_df.columns, "found.*"),
        col("size"),
    )
    num_tasks = _get_task_count(files_df.sparkSession, total_bytes)
    split_bytes = min(split_bytes, total_bytes // (_PIECES_PER_TASK * num_tasks) + 1)
    scan_udf = per_file(
        lambda path, offset: scan_range(path, offset, split_bytes), _SCAN_SCHEMA
    )
    ranges_df = (
        metadata_df.withColumn(
            "offset",
            expr(f"explode(sequence(0L, greatest(size - 1, 0), {split_bytes}L))"),
        )
        .withColumn("header", expr("IF(offset = 0, header, NULL)"))
        .repartition(num_tasks)
        .withColumn("scan", scan_udf(SOURCE_PATH, "offset"))
        .select("*", "scan.*")
    )
    file_window = Window.partitionBy(SOURCE_PATH)
    splits_df = (
        _with_record_start(ranges_df)
        .withColumn("is_utf8", bool_and("is_utf8").over(file_window))
        .filter(isnotnull("start"))
        .withColumn(
            "end", coalesce(lead("start").over(file_window.orderBy("offset")), "size")
        )
    )
    error_code = expr(rf"""CASE
            WHEN NOT is_utf8 THEN 'unreadable'
            WHEN header = '' THEN 'no_header'
            WHEN regexp_replace(header, '"[^"]*+"', '') LIKE '%\r%' THEN 'cr_line_ends'
            WHEN `end` - start > {csv_bytes.MAX_RECORD_BYTES} THEN 'record_too_long'
        END""")
    validated_df = splits_df.withColumn(FAULT, F.min(error_code).over(file_window))
    return materialize(
        validated_df.select(*files_df.columns, "size", "header", "start", "end", FAULT)
    )


def load_pieces(splits_df: DataFrame, total_bytes: int) -> DataFrame:
    """Load each planned split into `file_bytes` as a standalone CSV with a header, skipping those with a `fault`.

    Downstream filters on the other columns are pushed down and applied before any split is read.
    """

    def read_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for split in zip(*[column.to_pylist() for column in columns]):
                yield pa.array([read_split(*split)])

    valid_df = splits_df.filter(isnull(FAULT)).repartition(
        _get_task_count(splits_df.sparkSession, total_bytes)
    )
    loaded_df = with_column_evaluated_once(
        valid_df,
        FILE_BYTES,
        arrow_udf(read_splits, "binary")(SOURCE_PATH, "start", "end"),
    )
    return loaded_df.drop(SOURCE_PATH, "size", "header", "start", "end", FAULT)


def _get_task_count(spark: SparkSession, total_bytes: int) -> int:
    """Return a task count that is a multiple of the active cores, so none sit idle during a partial final wave."""
    active_cores = max(
        1,
        min(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / MIN_TASK_BYTES),
        ),
    )
    return active_cores * max(
        1, math.ceil(total_bytes / (active_cores * MAX_TASK_BYTES))
    )


def _with_record_start(ranges_df: DataFrame) -> DataFrame:
    """Add the `start` offset of each scanned range's first record, or null if the range lies within one record.

    A range that ends in the same quote state for both initial states resets the state. Any other range preserves
    or toggles it. A range's initial state is therefore the state at the last reset, with all later toggles applied.
    However, a quote that isn't properly closed in this or a later range doesn't count as opening a field.
    """
    file_window = Window.partitionBy(SOURCE_PATH)
    preceding_window = file_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    will_close = last("closes_well", ignorenulls=True).over(
        file_window.orderBy(desc("offset"))
    )
    plain_ends_quoted = col("plain_ends_quoted")
    quoted_ends_quoted = col("quoted_ends_quoted")
    quote_state_df = ranges_df.withColumn("will_close", will_close).withColumn(
        "flips", count_if(plain_ends_quoted > quoted_ends_quoted).over(preceding_window)
    )
    last_reset_state = last(
        when(plain_ends_quoted == quoted_ends_quoted, plain_ends_quoted + col("flips")),
        ignorenulls=True,
    ).over(preceding_window)
    starts_in_quotes = (
        (coalesce(last_reset_state, lit(0)) + col("flips")) % 2 == 1
    ) & col("will_close")
    return quote_state_df.withColumn(
        "start",
        when(starts_in_quotes, col("quoted_record_end")).otherwise(col("line_start")),
    )
