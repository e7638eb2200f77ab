"""Curate CSV files from multiple sites directly from their binary content, processing each file independently."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    length,
    regexp_extract,
    when,
)

from guarded_lake.functions.csv_text import file_text, first_record, is_utf8
from guarded_lake.lake import Lake
from guarded_lake.operators.shaping import total
from guarded_lake.operators.validation import MALFORMED_RECORD
from guarded_lake.plans.curation.deliveries import store_deliveries
from guarded_lake.plans.intake.headers import (
    HeaderSummary,
    validate_and_evolve_schema,
    summarize_headers,
)
from guarded_lake.plans.intake.reading import assemble_large_file
from guarded_lake.policy import (
    STRICT_HEADER_POLICIES,
    HEALTH_TABLES,
    RUN_DATE,
    TablePolicy,
    today,
)
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import cached, create_local_df, materialize, union_all
from guarded_lake.sources.csv_files import cast_to_delivery_schema, parse_csv_cells
from guarded_lake.sources.csv_pieces import FAULT, load_pieces, plan_pieces
from guarded_lake.sources.files import FILE_BYTES, SOURCE_PATH
from guarded_lake.sources.inputs import read_input


def per_file_policies(
    policies: Mapping[str, TablePolicy] = HEALTH_TABLES,
) -> dict[str, TablePolicy]:
    """Add `file_id` to each policy's columns and any existing key, so uniqueness is scoped to the source file."""

    def add_file_id(policy: TablePolicy) -> TablePolicy:
        return replace(
            policy,
            columns=(*policy.columns, "file_id"),
            key=(*policy.key, "file_id") if policy.key else (),
            types={**policy.types, "file_id": "bigint"},
        )

    return {name: add_file_id(policy) for name, policy in policies.items()}


class SiteFiles:
    """A batch of files (file_id, run_date, filename, file_bytes) to load into a lake that uses `per_file_policies`.

    The batch must contain every file for its run dates. Rows that share a file_id are chunks of the same file.
    """

    def __init__(self, lake: Lake, files: DataFrame):
        self._lake = lake
        table_name = regexp_extract("filename", r"\A(.*)\.csv\z", 1).alias("table_name")
        files_with_table = files.select("file_id", RUN_DATE, table_name, FILE_BYTES)
        self._files = files_with_table.filter(
            col("table_name").isin(list(lake.policies))
        )

    def admit(self, strict: bool = True) -> HeaderSummary:
        """Run `validate_and_evolve_schema` on the headers. File contents are read once for all tables and reports."""
        content = col(FILE_BYTES)
        files_with_header = self._files.withColumns(
            {
                "file": col("file_id").cast("string"),
                "size": length(content),
                "header": when(is_utf8(content), first_record(file_text(content))),
            }
        )
        fault = expr(
            "CASE WHEN header IS NULL THEN 'unreadable' WHEN header = '' THEN 'no_header' END"
        )
        with cached(files_with_header.drop(FILE_BYTES)) as first_records:
            headers = summarize_headers(
                first_records.withColumn(FAULT, fault), self._delivered_policies()
            )
            validate_and_evolve_schema(self._lake, headers, strict)
        return headers

    def curate(self) -> DataFrame:
        """Parse each file once, write its records, and return row counts per file.

        Invalid records are quarantined and non-UTF-8 files are skipped; neither fails the batch.
        """
        with ExitStack() as cache_stack:
            deliveries = {}
            for table, policy in self._delivered_policies().items():
                table_files = self._files.filter(col("table_name") == table).drop(
                    "table_name"
                )
                parsed = cast_to_delivery_schema(
                    parse_csv_cells(table_files, policy), policy
                )
                deliveries[table] = cache_stack.enter_context(cached(parsed))
            readable = self._files.filter(is_utf8(col(FILE_BYTES))).select("file_id")
            records = union_all(
                [
                    readable,
                    *[
                        df.selectExpr("file_id", "1 AS one")
                        for df in deliveries.values()
                    ],
                ]
            )
            count_dfs = [
                materialize(
                    records.groupBy("file_id").agg(total("one").alias("read_rows"))
                )
            ]
            store_deliveries(self._lake, deliveries)

        malformed = isnotnull(MALFORMED_RECORD).cast("int")
        quarantine_flags = malformed.alias("malformed_rows"), (1 - malformed).alias(
            "rejected_rows"
        )
        for table in deliveries:
            count_dfs.append(
                self._lake.quarantine(table).read().select("file_id", *quarantine_flags)
            )
            count_dfs.append(
                self._lake.stored(table).selectExpr("file_id", "1 AS written_rows")
            )
        count_columns = ("read_rows", "malformed_rows", "rejected_rows", "written_rows")
        return (
            union_all(count_dfs)
            .groupBy("file_id")
            .agg(*[total(name).alias(name) for name in count_columns])
        )

    def _delivered_policies(self) -> dict[str, TablePolicy]:
        return {
            table: replace(
                policy,
                columns=tuple(name for name in policy.columns if name != "file_id"),
            )
            for table, policy in self._lake.policies.items()
        }


def curate_site_files(lake: Lake, files: DataFrame, strict: bool = True) -> DataFrame:
    """Curate a `SiteFiles` batch, keeping all columns, and return row counts per file. The source is scanned once.

    Raises:
        CheckFailed: `strict` is set and every file for a table is missing a required column.
    """
    with cached(files):
        batch = SiteFiles(lake, files)
        batch.admit(strict)
        return batch.curate()


def profile_columns(lake: Lake, headers: HeaderSummary) -> DataFrame:
    """Count the non-null and distinct stored values for each column in each table's headers."""
    names = sorted(
        {
            (table, name)
            for table, columns in headers.columns.items()
            for name in columns.values()
        }
    )
    column_ids = {name: column_id for column_id, name in enumerate(names)}
    lookup_rows = [(column_id, *name) for name, column_id in column_ids.items()]
    lookup = create_local_df(
        lake.spark, lookup_rows, "number int, table_name string, column_name string"
    )

    # Group by an integer id, since the table and column names would be larger than most cell values.
    def unpivot_table(table: str, columns: Mapping[str, str]) -> DataFrame:
        stack_args = ", ".join(
            f"{column_ids[table, name]}, string(`{column}`)"
            for column, name in columns.items()
        )
        return (
            lake.records()
            .delivered(table)
            .selectExpr(f"stack({len(columns)}, {stack_args}) AS (number, cell)")
        )

    cell_dfs = [lookup.selectExpr("number", "string(NULL) AS cell")]
    cell_dfs += [
        unpivot_table(table, columns) for table, columns in headers.columns.items()
    ]
    counts = count("cell").alias("filled_cells"), count_distinct("cell").alias(
        "distinct_values"
    )
    return (
        broadcast(lookup)
        .join(union_all(cell_dfs).groupBy("number").agg(*counts), "number")
        .drop("number")
    )


def curate_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every CSV file in the inbox and report its read, malformed, rejected and written row counts."""
    lake = create_sandbox_lake(spark, per_file_policies(STRICT_HEADER_POLICIES))
    return curate_site_files(lake, _read_inbox(spark, data_dir), strict=False)


def curate_undeclared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the inbox and the large sender's file with schema evolution, then profile each column."""
    files = _read_inbox(spark, data_dir)
    if path := assemble_large_file(spark, data_dir):
        schema = (
            f"file_id bigint, run_date string, filename string, {SOURCE_PATH} string"
        )
        chunks = plan_pieces(
            create_local_df(spark, [(None, today(), "medications.csv", path)], schema)
        )
        files = files.unionByName(load_pieces(chunks, chunks.first()["size"]))
    lake = create_sandbox_lake(spark, per_file_policies())
    # Leave the files uncached so that scans for other tables can skip the large file's chunks.
    batch = SiteFiles(lake, files)
    headers = batch.admit(strict=False)
    batch.curate()
    return profile_columns(lake, headers)


def _read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_input(spark, data_dir, "bundle_files").filter("area = 'inbox'")
    return files.select("file_id", RUN_DATE, "filename", FILE_BYTES)
