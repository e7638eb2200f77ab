"""Split delivered rows into valid and rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, isnull, lit, when

from guarded_lake.policy import TablePolicy

REJECT_REASON = "_reject_reason"
MISSING_COLUMNS = "_missing_columns"
# The CSV parser stores a record's raw text in this column if its quoting, field count or field types are invalid.
MALFORMED_RECORD = "_malformed_record"

MALFORMED_REASON = "fields do not fit the header or the column types"


def missing_fields_reason(policy: TablePolicy) -> str:
    # Data providers and their tools expect this wording in reject files.
    return f"missing one of required fields: {list(policy.required)}"


def is_rejected(df: DataFrame, policy: TablePolicy) -> Column:
    """Return whether a record is malformed or has a null required column. Blank strings don't count as missing."""
    conditions = [f"`{column}` IS NULL" for column in policy.required]
    if MALFORMED_RECORD in df.columns:
        conditions.append(f"{MALFORMED_RECORD} IS NOT NULL")
    return expr(" OR ".join(conditions) or "false")


def valid_rows(df: DataFrame, policy: TablePolicy) -> DataFrame:
    """Return the well-formed rows that have all required values, including duplicates."""
    return (
        _with_undeclared_columns(df, policy)
        .filter(~is_rejected(df, policy))
        .drop(MALFORMED_RECORD)
    )


def rejected_rows(df: DataFrame, policy: TablePolicy) -> DataFrame:
    """Return the rows that fail validation, with the reject reason and any missing required columns."""
    if MALFORMED_RECORD not in df.columns:
        df = df.withColumn(MALFORMED_RECORD, lit(None).cast("string"))
    is_well_formed = isnull(MALFORMED_RECORD)
    missing_cols = concat_ws(
        ",", *[when(isnull(column), column) for column in policy.required]
    )
    return (
        _with_undeclared_columns(df, policy)
        .filter(is_rejected(df, policy))
        .withColumns(
            {
                REJECT_REASON: when(
                    is_well_formed, missing_fields_reason(policy)
                ).otherwise(MALFORMED_REASON),
                MISSING_COLUMNS: when(is_well_formed, missing_cols),
            }
        )
    )


def _with_undeclared_columns(df: DataFrame, policy: TablePolicy) -> DataFrame:
    """Add any missing undeclared columns (those introduced by other data providers) as nulls."""
    missing_cols = [column for column in policy.undeclared if column not in df.columns]
    return (
        df.withColumns(dict.fromkeys(missing_cols, lit(None).cast("string")))
        if missing_cols
        else df
    )
