"""Detect plaintext patient columns that are as identifying as the sensitive columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from guarded_lake.operators.shaping import cells
from guarded_lake.records import Records

# A column is treated as an identifier when at least this fraction of patients have a unique value.
IDENTIFYING_SHARE = 0.9


def identifying_columns(
    records: Records, min_share: float = IDENTIFYING_SHARE
) -> DataFrame:
    """Return, per non-key patient column, the number of patients with a value and the fraction that are unique.

    `policy_gap` flags columns that are stored in plaintext although their uniqueness is at least `min_share`.
    Blank values are ignored, and the output contains no cell values.
    """
    policy = records.policies["patients"]
    columns = [name for name in policy.columns if name not in policy.key]
    string_df = records.current("patients", *columns).selectExpr(
        *[f"string(`{name}`) AS `{name}`" for name in columns]
    )
    column_stats = (
        cells(string_df, columns)
        .filter("trim(cell) != ''")
        .groupBy("column_name", "cell")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("patients"),
            expr("count_if(count = 1) / sum(count) AS unique_share"),
        )
    )
    is_sensitive = col("column_name").isin(list(policy.sensitive))
    is_gap = ~is_sensitive & (col("unique_share") >= min_share)
    return column_stats.withColumns(
        {"is_sensitive": is_sensitive, "policy_gap": is_gap}
    )


def unprotected_identifier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifying patient columns, such as a licence number, that the policy leaves in plaintext."""
    return identifying_columns(Records.from_folder(spark, data_dir))
