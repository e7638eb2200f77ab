"""Reconcile mart totals with delivered row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from guarded_lake.operators.shaping import total
from guarded_lake.operators.validation import is_rejected
from guarded_lake.plans.marts.summaries import MARTS, Mart
from guarded_lake.records import Records
from guarded_lake.session import union_all


def reconcile_marts(records: Records) -> DataFrame:
    """Break down the delivered rows of each mart's fact table by outcome.

    Each row is rejected, repeated (duplicate or superseded), unlinked (no matching patient) or counted.
    """

    def count_rows_by_stage(mart: Mart) -> DataFrame:
        table = mart.sources[-1]
        policy = records.policies[table]
        df = records.delivered(table)
        stage_counts = [
            df.agg(
                count("*").alias("delivered"),
                count_if(is_rejected(df, policy)).alias("rejected"),
            ),
            records.current(table, *policy.key).agg(count("*").alias("kept")),
            mart.summarise(records).agg(total(mart.measure).alias("counted")),
        ]
        return union_all(stage_counts).withColumn("mart", lit(mart.name))

    agg_exprs = [
        F.sum(name).alias(name) for name in ("delivered", "rejected", "kept", "counted")
    ]
    per_mart = (
        union_all(map(count_rows_by_stage, MARTS.values()))
        .groupBy("mart")
        .agg(*agg_exprs)
    )
    return per_mart.selectExpr(
        "mart",
        "delivered AS delivered_rows",
        "rejected AS rejected_rows",
        "delivered - rejected - kept AS repeated_rows",
        "kept - counted AS unlinked_rows",
        "counted AS counted_rows",
    )


def mart_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's total with the delivered rows, so that senders can compare it with their own counts."""
    return reconcile_marts(Records.from_folder(spark, data_dir))
