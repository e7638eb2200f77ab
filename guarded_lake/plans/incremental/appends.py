"""Append-only storage with full-row deduplication for tables without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from guarded_lake.lake import Lake
from guarded_lake.operators.protection import ROW_TOKEN
from guarded_lake.operators.shaping import total
from guarded_lake.operators.validation import valid_rows
from guarded_lake.plans.incremental.batches import split_initial_and_incremental
from guarded_lake.policy import RUN_DATE
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import union_all
from guarded_lake.sources.tables import PartitionedTable


def distinct_table(lake: Lake, table: str) -> PartitionedTable:
    """Return the encrypted table of distinct rows, partitioned by the run date on which each was first seen."""
    types = {**lake.policies[table].stored_types, ROW_TOKEN: "binary"}
    return PartitionedTable(lake.root.child("distinct", table), types)


def append_unseen(lake: Lake, table: str, batch: DataFrame) -> None:
    """Append the valid rows of a batch that are not already in `distinct_table`.

    Encryption is non-deterministic, so rows are matched on a keyed token of their plaintext. Only that
    token column is read from the target table.
    """
    policy = lake.policies[table]
    target = distinct_table(lake, table)
    incoming = (
        valid_rows(batch, policy)
        .groupBy(*policy.columns)
        .agg(F.min(RUN_DATE).alias(RUN_DATE))
    )
    incoming = incoming.withColumn(ROW_TOKEN, lake.cipher.record_token(policy))
    target.append(
        lake.cipher.seal(
            incoming.join(target.read().select(ROW_TOKEN), ROW_TOKEN, "left_anti"),
            policy,
        )
    )


def build_append_report(lake: Lake, table: str, deliveries: DataFrame) -> DataFrame:
    """Report the distinct valid, inserted, already stored and cumulative row counts for each applied delivery."""
    count_dfs = [
        deliveries.select(RUN_DATE),
        valid_rows(deliveries, lake.policies[table])
        .distinct()
        .selectExpr(RUN_DATE, "1 AS offered"),
        distinct_table(lake, table).read().selectExpr(RUN_DATE, "1 AS inserted"),
    ]
    counts = total("offered").alias("offered_rows"), total("inserted").alias(
        "inserted_rows"
    )
    # The unpartitioned window is safe because its input has only one row per delivery.
    delivery_counts = union_all(count_dfs).groupBy(RUN_DATE).agg(*counts)
    return delivery_counts.withColumns(
        {
            "known_rows": col("offered_rows") - col("inserted_rows"),
            "table_rows": F.sum("inserted_rows").over(Window.orderBy(RUN_DATE)),
        }
    )


def append_new_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append medication deliveries to an encrypted table, skipping duplicates, and report counts per delivery."""
    lake = create_sandbox_lake(spark)
    deliveries = Records.from_folder(spark, data_dir).delivered("medications")
    for batch in split_initial_and_incremental(deliveries):
        append_unseen(lake, "medications", batch)
    return build_append_report(lake, "medications", deliveries)
