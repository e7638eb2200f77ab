"""Validate the headers of delivered CSV files and evolve table schemas to include new columns."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    isnull,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    replace,
    split,
    when,
)

from guarded_lake.errors import CheckFailed
from guarded_lake.functions.csv_text import file_text, is_utf8
from guarded_lake.lake import Lake
from guarded_lake.operators.shaping import with_column_evaluated_once
from guarded_lake.policy import STRICT_HEADER_POLICIES, RUN_DATE, TablePolicy
from guarded_lake.session import run_concurrently, union_all
from guarded_lake.sources.csv_files import (
    lowercase_names_array,
    with_column_names,
    resolve_aliases,
)
from guarded_lake.sources.csv_pieces import FAULT
from guarded_lake.sources.files import FILE_BYTES
from guarded_lake.sources.inputs import read_input
from guarded_lake.sources.tables import PartitionedTable

OK, MISSING_REQUIRED = "ok", "missing_required"


@dataclass(frozen=True)
class HeaderSummary:
    """Header validation results for a set of files.

    Attributes:
        problems: files with no rows that can be curated, in the `unusable_files` schema.
        files: file counts by table and status.
        readable_bytes: total size of the parseable files, by table.
        columns: for each table, a mapping from column name to the name used in its headers.
    """

    problems: DataFrame
    files: Counter[tuple[str, str]]
    readable_bytes: dict[str, int]
    columns: dict[str, dict[str, str]]


def unusable_files(lake: Lake) -> PartitionedTable:
    """Return the table of files that yielded no rows to curate, by run date, with the reason in `status`."""
    types = dict.fromkeys(
        ["table_name", "file", "status", "missing_columns", RUN_DATE], "string"
    )
    return PartitionedTable(lake.root.child("unusable_files"), types)


def summarize_headers(
    files: DataFrame, policies: Mapping[str, TablePolicy]
) -> HeaderSummary:
    """Validate and summarize the headers of `files` (table_name, run_date, file, size, header, fault).

    A first record that matches none of the table's columns may be sensitive data, so no columns are added from it.
    """

    def check_table_headers(table: str, policy: TablePolicy) -> DataFrame:
        parsed_headers = with_column_names(
            files.filter(col("table_name") == table), col("header"), policy
        )
        return parsed_headers.withColumns(
            {
                "missing": array_except(
                    lowercase_names_array(policy.required), "_names"
                ),
                "is_header": isnull(FAULT)
                & arrays_overlap("_names", lowercase_names_array(policy.columns)),
            }
        )

    status = coalesce(
        FAULT, when(F.size("missing") > 0, MISSING_REQUIRED).otherwise(OK)
    )
    results = run_concurrently(
        files.sparkSession,
        [partial(check_table_headers, *entry) for entry in policies.items()],
    )
    checked = union_all(results).withColumn("status", status)
    # Count each file once under a null name for the file totals, and once per column name in its header.
    names = F.expr(
        "explode(array_append(IF(is_header, arrays_zip(_names, _written), array()), NULL))"
    )
    stats = (
        checked.withColumn("name", names)
        .groupBy("table_name", "status", "name")
        .agg(F.count("*"), F.sum("size"))
    )

    missing = array_join("missing", ",").alias("missing_columns")
    invalid_files = checked.filter(col("status") != OK).select(
        "table_name", "file", "status", missing, RUN_DATE
    )
    summary = HeaderSummary(invalid_files, Counter(), {}, {})
    for table, file_status, name, count, size in sorted(
        stats.collect(), key=lambda row: list(policies).index(row[0])
    ):
        if name is not None:
            summary.columns.setdefault(table, {}).update([name])
            continue
        summary.files[table, file_status] = count
        if file_status in (OK, MISSING_REQUIRED):
            summary.readable_bytes[table] = summary.readable_bytes.get(table, 0) + size
    return summary


def validate_and_evolve_schema(
    lake: Lake, headers: HeaderSummary, strict: bool = True
) -> None:
    """Write the unusable files report and add any new columns to the lake's tables.

    Raises:
        CheckFailed: `strict` is set and a table has files with invalid headers or line endings, but no valid file.
    """
    if unusable_count := sum(
        count for (_, status), count in headers.files.items() if status != OK
    ):
        report = unusable_files(lake)
        report.replace(headers.problems.hint("rebalance", RUN_DATE))
        logging.getLogger(__name__).warning(
            "%d files can't be curated; see %s", unusable_count, report.folder.path
        )
    tables_with_errors = {
        table
        for table, status in headers.files
        if status in (MISSING_REQUIRED, "cr_line_ends")
    }
    if strict and (
        failed_tables := sorted(
            table for table in tables_with_errors if not headers.files[table, OK]
        )
    ):
        message = f"every header of {', '.join(failed_tables)} lacks a required column or a proper line end"
        raise CheckFailed(message, headers.problems)
    for table, columns in headers.columns.items():
        lake.add_columns(table, sorted(columns))


def check_headers(
    files: DataFrame, policies: Mapping[str, TablePolicy] = STRICT_HEADER_POLICIES
) -> DataFrame:
    """Return files for known tables, with header validation results in `status`, `missing_columns` and `extra_columns`.

    The status is the first match among 'unreadable', 'empty', 'missing_required', 'different_columns',
    'reordered' and 'ok'.
    """
    file_policies = {f"{name}.csv": policy for name, policy in policies.items()}

    def dispatch_by_filename(expr: Callable[[TablePolicy], Column]) -> Column:
        return coalesce(
            *[
                when(col("filename") == name, expr(policy))
                for name, policy in file_policies.items()
            ]
        )

    def lookup_columns(get_columns: Callable[[TablePolicy], Sequence[str]]) -> Column:
        column_lists = [
            ",".join(get_columns(policy)).lower() for policy in file_policies.values()
        ]
        columns_by_filename = map_from_arrays(
            lit(list(file_policies)), lit(column_lists)
        )
        return array_remove(split(columns_by_filename[col("filename")], ","), "")

    content = col(FILE_BYTES)
    names = F.expr("split(nullif(header, ''), ',')")
    first_line = regexp_extract(file_text(content), r"\A[^\r\n]*+", 0)
    header = when(is_utf8(content), lower(replace(first_line, lit('"'))))
    expected = lookup_columns(lambda p: p.declared_columns)
    required = lookup_columns(lambda p: p.required)
    header_diff = (
        with_column_evaluated_once(
            files.filter(col("filename").isin(list(file_policies))), "header", header
        )
        .withColumn(
            "names", dispatch_by_filename(lambda policy: resolve_aliases(names, policy))
        )
        .withColumns({"expected": expected, "required": required})
        .withColumn("missing", array_except("expected", "names"))
        .withColumn(
            "extra", F.expr("filter(names, name -> NOT array_contains(expected, name))")
        )
    )
    return header_diff.selectExpr(
        *files.columns,
        """CASE
            WHEN header IS NULL THEN 'unreadable'
            WHEN header = '' THEN 'empty'
            WHEN arrays_overlap(missing, required) THEN 'missing_required'
            WHEN size(missing) + size(extra) > 0 THEN 'different_columns'
            WHEN names != expected THEN 'reordered'
            ELSE 'ok'
        END AS status""",
        "array_join(missing, ',') AS missing_columns",
        "array_join(extra, ',') AS extra_columns",
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unexpected and reordered columns in every CSV file before parsing any records."""
    checked = check_headers(read_input(spark, data_dir, "bundle_files"))
    return checked.select("file_id", "status", "missing_columns", "extra_columns")
