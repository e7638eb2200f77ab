"""Scan cells at rest for known patient plaintext."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    nvl,
    when,
)

from guarded_lake.errors import CheckFailed, LakeError
from guarded_lake.functions.csv_text import is_utf8
from guarded_lake.lake import Lake
from guarded_lake.operators.dedupe import get_first_per_key
from guarded_lake.operators.protection import as_text, is_text
from guarded_lake.operators.shaping import (
    cells,
    filter_by_run_dates,
    with_table_name,
    total,
)
from guarded_lake.operators.substrings import flag_substring_matches
from guarded_lake.policy import KEY_ID, PATIENTS, RUN_DATE, TablePolicy
from guarded_lake.sandbox import create_sandbox_with_encrypted_patients
from guarded_lake.session import create_local_df, union_all
from guarded_lake.sources.inputs import read_input
from guarded_lake.sources.tables import SnapshotTable

SPOT_CHECK_CELLS = 20

LEAK_REPORT_SCHEMA = (
    "table_name string, run_date string, column_name string, checked_cells bigint, leaking_cells bigint, "
    "column_passed boolean, gate_passed boolean"
)


def build_leak_report(
    lake: Lake,
    known_values: DataFrame | None = None,
    tables: Sequence[str] = (),
    run_date: str | None = None,
    any_text: bool = True,
    readable_columns: bool = True,
) -> DataFrame:
    """Scan all non-null stored cells, optionally filtered by table or run date, and count the leaks per column.

    A cell leaks if its stored bytes contain a `known_text` value, unless it is valid ciphertext. With `any_text`,
    a cell that the lake itself should have encrypted also leaks if it holds any text, which needs no
    `known_values`. If `known_values` is None or `readable_columns` is False, only sensitive columns are scanned.
    `gate_passed` is true only if the whole report has no leaks.
    """
    cell_dfs = []
    for table in tables or lake.policies:
        policy = lake.policies[table]
        if columns := (
            policy.columns
            if readable_columns and known_values is not None
            else policy.sealed_columns
        ):
            if known_values is None and table in lake.fernet_tables:
                raise LakeError(
                    f"checking the text cells of {table} takes a list of known values"
                )
            df = (
                lake.stored(table)
                if run_date is None
                else filter_by_run_dates(lake.stored(table), [run_date])
            )
            cell_dfs.append(
                with_table_name(_unpivot_stored_cells(df, policy, columns), table)
            )
    counts = (
        _count_leaks(lake, union_all(cell_dfs), known_values, any_text)
        if cell_dfs
        else []
    )
    gate_passed = not any(leak_count for *_, leak_count in counts)
    return create_local_df(
        lake.spark,
        [(*row, not row[-1], gate_passed) for row in counts],
        LEAK_REPORT_SCHEMA,
    )


def require_no_leaks(
    lake: Lake,
    known_values: DataFrame | None = None,
    tables: Sequence[str] = (),
    run_date: str | None = None,
    any_text: bool = True,
) -> DataFrame:
    """Write the full leak report to `leak_reports` and return it if no leaks were found.

    Raises:
        LakeError: the lake or run does not exist, so there is nothing to check.
        CheckFailed: at least one cell leaks. The report is still written.
    """
    if not any(
        _has_curated_data(lake, table, run_date) for table in tables or lake.policies
    ):
        raise LakeError(
            f"{lake.root.path} holds no curated table"
            + (f" for {run_date}" if run_date else "")
        )
    report = build_leak_report(lake, known_values, tables, run_date, any_text)
    SnapshotTable(lake.root.child("leak_reports"), dict(report.dtypes)).publish(
        report.coalesce(1)
    )
    failed_columns = {
        f"{row.table_name}.{row.column_name}"
        for row in report.filter("NOT column_passed").collect()
    }
    if failed_columns:
        raise CheckFailed(
            f"unprotected cells in {', '.join(sorted(failed_columns))}", report
        )
    return report


def aggregate_leaks_by_column(lake: Lake, report: DataFrame) -> DataFrame:
    """Aggregate a leak report across run dates, returning one row for every column of the lake's tables."""
    table_columns = [
        (table, column)
        for table, policy in lake.policies.items()
        for column in policy.columns
    ]
    columns_df = create_local_df(
        lake.spark, table_columns, "table_name string, column_name string"
    )
    agg_exprs = total("checked_cells").alias("checked_cells"), total(
        "leaking_cells"
    ).alias("leaking_cells")
    totals_df = (
        union_all([columns_df, report])
        .groupBy("table_name", "column_name")
        .agg(*agg_exprs)
    )
    return totals_df.withColumn(
        "gate_passed", lit(report.filter("NOT gate_passed").isEmpty())
    )


def _has_curated_data(lake: Lake, table: str, run_date: str | None) -> bool:
    if table in lake.fernet_tables:
        return (
            run_date is None
            or not filter_by_run_dates(lake.stored(table), [run_date]).isEmpty()
        )
    return (
        lake.curated(table).folder.exists()
        if run_date is None
        else (run_date,) in lake.curated(table).partitions()
    )


def _unpivot_stored_cells(
    df: DataFrame, policy: TablePolicy, columns: Sequence[str]
) -> DataFrame:
    """Unpivot to run_date, column_name and a binary `cell`, keeping key_id for cells that should be encrypted."""
    binary_df = df.withColumns(
        {column: col(column).cast("string").cast("binary") for column in columns}
    )
    if KEY_ID not in df.columns:
        return cells(binary_df, columns, [RUN_DATE])
    needs_encryption = col("column_name").isin(policy.sealed_columns)
    return cells(binary_df, columns, [RUN_DATE, KEY_ID]).withColumn(
        KEY_ID, when(needs_encryption, nvl(KEY_ID, lit("")))
    )


def _count_leaks(
    lake: Lake, cells_df: DataFrame, known_values: DataFrame | None, any_text: bool
) -> list[Row]:
    """Count checked and leaking cells per table, run date and column.

    Ciphertext can look like a leak by chance, so only the few suspect cells are decrypted to rule out false positives.
    """
    cell, is_leak = col("cell"), lit(False)
    if known_values is not None:
        # Bytes that are not entirely valid UTF-8 are searched as both UTF-8 and Latin-1.
        both_decodings = concat_ws(
            "\N{REPLACEMENT CHARACTER}",
            make_valid_utf8(cell.cast("string")),
            as_text(cell),
        )
        decoded_df = cells_df.withColumn(
            "text", when(is_utf8(cell), cell.cast("string")).otherwise(both_decodings)
        )
        cells_df = _flag_known_plaintext(decoded_df, known_values, "text")
        is_leak = col("leaks")
    if KEY_ID in cells_df.columns:
        is_suspect = is_leak | is_text(cell) if any_text else is_leak
        is_decryptable = lake.cipher.opens(cell, col("table_name"), col("column_name"))
        is_leak = when(isnull(KEY_ID), is_leak).when(is_suspect, ~is_decryptable)
    return (
        cells_df.groupBy("table_name", RUN_DATE, "column_name")
        .agg(count(cell), count_if(is_leak))
        .collect()
    )


def _flag_known_plaintext(
    df: DataFrame, known_values: DataFrame, text_column: str = "cell"
) -> DataFrame:
    return flag_substring_matches(
        df, text_column, known_values.select(col("known_text").alias("value")), "leaks"
    )


def spot_check(
    df: DataFrame,
    policy: TablePolicy,
    known_values: DataFrame,
    sample_size: int = SPOT_CHECK_CELLS,
) -> DataFrame:
    """Sample text cells per run date and sensitive column, and flag those that contain known plaintext.

    Sampling takes the cells with the smallest MD5 of '<column>|<key>', so an auditor can reproduce it.
    """
    non_null_cells = cells(df, policy.sealed_columns, [RUN_DATE, *policy.key]).filter(
        isnotnull("cell")
    )
    hashed_cells = non_null_cells.withColumn(
        "lot", md5(concat_ws("|", "column_name", *policy.key))
    )
    sample = get_first_per_key(
        hashed_cells, [RUN_DATE, "column_name"], ["lot", *policy.key], keep=sample_size
    )
    return _flag_known_plaintext(sample, known_values).select(
        RUN_DATE, "column_name", *policy.key, "leaks"
    )


def plaintext_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all sensitive cells of the stored patients table for known plaintext and report whether the gate passed."""
    lake = create_sandbox_with_encrypted_patients(spark, data_dir)
    known_values = read_input(spark, data_dir, "known_values")
    return build_leak_report(
        lake, known_values, ["patients"], readable_columns=False
    ).drop("table_name")


def leak_spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a deterministic sample of 20 stored patient cells per run and column for known plaintext."""
    known_values = read_input(spark, data_dir, "known_values")
    return spot_check(
        read_input(spark, data_dir, "sealed_patients"), PATIENTS, known_values
    )
