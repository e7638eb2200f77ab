"""Consistency checks for the descriptions that senders attach to each code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from guarded_lake.operators.shaping import with_table_name
from guarded_lake.records import Records
from guarded_lake.session import union_all


def description_variants(records: Records) -> DataFrame:
    """Return codes whose valid rows have inconsistent descriptions, each with its most frequent description.

    The marts group by description, so each variant splits a code's count. `deviating_rows` counts rows with
    a different or null description. Frequency ties resolve to the lexicographically smallest description.
    """
    descriptions_df = union_all(
        with_table_name(records.valid(table).select("code", "description"), table)
        for table, policy in records.policies.items()
        if {"code", "description"} <= set(policy.columns)
    )
    variants_df = (
        descriptions_df.filter(isnotnull("code"))
        .groupBy("table_name", "code", "description")
        .count()
    )
    most_frequent = F.min(
        when(
            isnotnull("description"),
            struct((-col("count")).alias("rank"), "description"),
        )
    )
    return (
        variants_df.groupBy("table_name", "code")
        .agg(
            most_frequent["description"].alias("usual_description"),
            count("description").alias("spellings"),
            F.sum("count").alias("row_count"),
            (F.sum("count") + coalesce(most_frequent["rank"], lit(0))).alias(
                "deviating_rows"
            ),
        )
        .filter("deviating_rows > 0")
    )


def code_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that the marts split across description variants, and the description to standardise on."""
    return description_variants(Records.from_folder(spark, data_dir))
