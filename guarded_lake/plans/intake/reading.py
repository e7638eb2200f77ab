"""Read stored CSV files: a single file of any size, or all landed files for a set of run dates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, regexp_replace

from guarded_lake.errors import CheckFailed
from guarded_lake.lake import Lake
from guarded_lake.operators.validation import MALFORMED_RECORD
from guarded_lake.plans.intake.headers import (
    HeaderSummary,
    validate_and_evolve_schema,
    summarize_headers,
)
from guarded_lake.policy import MEDICATIONS, PATIENTS, RUN_DATE, TablePolicy
from guarded_lake.records import Records
from guarded_lake.session import create_local_df, new_scratch_folder, run_concurrently
from guarded_lake.sources.csv_files import cast_to_delivery_schema, parse_csv_cells
from guarded_lake.sources.csv_pieces import FAULT, PIECE_BYTES, load_pieces, plan_pieces
from guarded_lake.sources.files import FILE_BYTES, SOURCE_PATH, store_blocks
from guarded_lake.sources.folders import Folder
from guarded_lake.sources.inputs import read_input
from guarded_lake.sources.manifests import (
    delivered_name,
    landed_run_dates,
    listed_files,
)
from guarded_lake.sources.tables import create_empty_df

# The large sender's medications schema, which adds payer and instructions columns.
_LARGE_SENDER_COLUMNS = "start_at stop_at patient payer encounter code description dispenses total_cost instructions"
LARGE_SENDER_POLICY = replace(MEDICATIONS, columns=tuple(_LARGE_SENDER_COLUMNS.split()))


@dataclass(frozen=True)
class _LandedFiles:
    """Planned chunks and header summary for the files listed in the manifests of the given run dates."""

    pieces: DataFrame
    headers: HeaderSummary

    @classmethod
    def scan(cls, lake: Lake, run_dates: list[str], piece_bytes: int) -> _LandedFiles:
        table_name = regexp_replace(delivered_name("filename"), r"\.csv\z", "").alias(
            "table_name"
        )
        manifest_entries = listed_files(lake.raw, run_dates).select(
            table_name, RUN_DATE, SOURCE_PATH
        )
        chunks = plan_pieces(
            manifest_entries.filter(col("table_name").isin(list(lake.policies))),
            piece_bytes,
        )
        files = chunks.filter(isnotnull("header")).withColumnRenamed(
            SOURCE_PATH, "file"
        )
        return cls(chunks, summarize_headers(files, lake.policies))

    def rows(self, policies: Mapping[str, TablePolicy]) -> dict[str, DataFrame]:
        def read_table(table: str, size: int) -> DataFrame:
            table_chunks = self.pieces.filter(col("table_name") == table).drop(
                "table_name"
            )
            records = parse_csv_cells(load_pieces(table_chunks, size), policies[table])
            return cast_to_delivery_schema(records, policies[table])

        table_sizes = self.headers.readable_bytes
        readers = [
            partial(read_table, table, size) for table, size in table_sizes.items()
        ]
        return dict(
            zip(table_sizes, run_concurrently(self.pieces.sparkSession, readers))
        )


def read_landed(
    lake: Lake, *run_dates: str, piece_bytes: int = PIECE_BYTES
) -> dict[str, DataFrame]:
    """Read all sites' landed rows for the run dates, keyed by table. Tables with no readable file are omitted.

    Only files listed in a manifest are read, so a partially landed bundle is never curated. Headers go through
    `validate_and_evolve_schema` first, so the rows include every delivered column.
    """
    landed = _LandedFiles.scan(lake, list(run_dates), piece_bytes)
    validate_and_evolve_schema(lake, landed.headers)
    return landed.rows(lake.policies)


def landed_records(lake: Lake) -> Records:
    """Return all raw zone deliveries as received, for checks that need rejected and duplicate rows."""

    @cache
    def load_tables() -> dict[str, DataFrame]:
        return _LandedFiles.scan(
            lake, list(landed_run_dates(lake.raw)), PIECE_BYTES
        ).rows(lake.policies)

    def read_table(table: str) -> DataFrame:
        types = lake.policies[table].delivered_types
        return (
            load_tables()[table].select(*types)
            if table in load_tables()
            else create_empty_df(lake.spark, types)
        )

    return Records(read_table, lake.policies, lake.cipher)


def read_csv_file(
    spark: SparkSession, path: str, policy: TablePolicy, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read a single CSV file in parallel chunks and parse its records with `parse_csv_cells`.

    Raises:
        CheckFailed: `plan_pieces` reports a fault for the file, such as a missing header.
    """
    file_df = create_local_df(
        spark, [(Folder(spark, path).qualified().path,)], f"{SOURCE_PATH} string"
    )
    chunks = plan_pieces(file_df, piece_bytes)
    report = chunks.filter(isnotnull("header")).select(SOURCE_PATH, "size", FAULT)
    _, size, fault = report.first()
    if fault:
        raise CheckFailed(f"{path} can't be read: {fault}", report)
    return parse_csv_cells(load_pieces(chunks, size), policy)


def assemble_large_file(spark: SparkSession, data_dir: str) -> str | None:
    """Assemble the delivered blocks into one file and return its path, or None if there are no blocks."""
    file = new_scratch_folder(spark).child("medications.csv")
    store_blocks(read_input(spark, data_dir, "large_csv_blocks"), file)
    return file.path if file.exists() else None


def read_large_csv_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the large sender's medications file. `ragged` flags records that don't match the header."""
    if path := assemble_large_file(spark, data_dir):
        records = read_csv_file(spark, path, LARGE_SENDER_POLICY)
        return records.select(
            *LARGE_SENDER_POLICY.columns, isnotnull(MALFORMED_RECORD).alias("ragged")
        )
    return create_empty_df(
        spark,
        dict.fromkeys(LARGE_SENDER_POLICY.columns, "string") | {"ragged": "boolean"},
    )


def read_patient_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all patient files in the inbox into one DataFrame. `ragged` flags records with the wrong field count."""
    files = read_input(spark, data_dir, "bundle_files").filter(
        "area = 'inbox' AND filename = 'patients.csv'"
    )
    records = parse_csv_cells(
        files.select("file_id", FILE_BYTES), replace(PATIENTS, aliases={})
    )
    return records.select(
        "file_id", *PATIENTS.columns, isnotnull(MALFORMED_RECORD).alias("ragged")
    )
