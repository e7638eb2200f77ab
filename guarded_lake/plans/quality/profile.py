"""Profile delivered data using summary statistics rather than raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    when,
)

from guarded_lake.operators.shaping import cells, with_table_name, total
from guarded_lake.records import Records
from guarded_lake.session import create_local_df, union_all

# A patient ID with at least this share of a table's rows is more likely a placeholder than a real patient.
HEAVY_HITTER_SHARE = 0.005

_SHA256_HEX_LENGTH = 64


def profile_columns(records: Records) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and min/max lengths for every delivered column.

    Each table is scanned once. Long values are replaced with their SHA-256 hash to avoid shuffling free-text notes.
    """
    unpivoted = union_all(
        with_table_name(cells(records.delivered(table), policy.columns), table)
        for table, policy in records.policies.items()
    )
    values = unpivoted.selectExpr(
        "table_name",
        "column_name",
        f"IF(octet_length(cell) < {_SHA256_HEX_LENGTH}, cell, sha2(cell, 256)) AS value",
        "length(cell) AS length",
        "ltrim(cell) = '' AS blank",
    )
    declared_columns = [
        (table, column)
        for table, policy in records.policies.items()
        for column in policy.columns
    ]
    column_spine = create_local_df(
        unpivoted.sparkSession,
        declared_columns,
        "table_name string, column_name string",
    )
    row_count = col("count")
    return (
        union_all([values.groupBy(*values.columns).count(), column_spine])
        .groupBy("table_name", "column_name")
        .agg(
            total(row_count).alias("row_count"),
            total(when(isnull("value"), row_count)).alias("null_count"),
            total(when(col("blank"), row_count)).alias("blank_count"),
            count("value").alias("distinct_count"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )


def heavy_patients(records: Records, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Find patient IDs that account for at least `share` of a table's rows, without shuffling all other IDs.

    A frequent-items sketch with 2 / share counters finds candidates with no false negatives. A second scan
    computes exact counts for those candidates only. The broadcast size is bounded by the size of the sketches.
    """
    references_by_table = {
        table: records.delivered(table).select("patient").filter(isnotnull("patient"))
        for table, policy in records.policies.items()
        if policy.subject == "patient"
    }
    candidates = union_all(
        with_table_name(
            df.freqItems(["patient"], share / 2).select(
                explode("patient_freqItems").alias("patient")
            ),
            table,
        )
        for table, df in references_by_table.items()
    ).withColumn("candidate", col("patient"))
    counts = (
        union_all(
            with_table_name(df, table) for table, df in references_by_table.items()
        )
        .join(broadcast(candidates), ["table_name", "patient"], "left")
        .groupBy("table_name", col("candidate").alias("patient"))
        .agg(count("*").alias("row_estimate"))
        .withColumn(
            "table_rows", F.sum("row_estimate").over(Window.partitionBy("table_name"))
        )
    )
    return counts.filter(
        isnotnull("patient") & (col("row_estimate") / col("table_rows") >= share)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six raw tables."""
    return profile_columns(Records.from_folder(spark, data_dir))


def approx_heavy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shared placeholders and other patient IDs with a disproportionate share of a table's rows."""
    return heavy_patients(Records.from_folder(spark, data_dir))
