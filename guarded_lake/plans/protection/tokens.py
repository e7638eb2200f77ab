"""Measure patient token join coverage across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit

from guarded_lake.operators.protection import Cipher
from guarded_lake.policy import PATIENT_TOKEN
from guarded_lake.records import Records
from guarded_lake.sandbox import sample_keyring
from guarded_lake.session import union_all


def count_token_usage(records: Records, cipher: Cipher) -> DataFrame:
    """Count the patient rows and fact rows for each patient token.

    Rows are aggregated before tokenization, so each token is computed once per identifier rather than per row.
    """
    references = union_all(
        records.delivered(table)
        .select(policy.subject, lit(table == "patients"))
        .toDF("identifier", "own")
        for table, policy in records.policies.items()
        if policy.subject
    )
    return (
        references.filter(isnotnull("identifier"))
        .groupBy("identifier")
        .agg(
            count_if("own").alias("patient_rows"),
            count_if(~col("own")).alias("fact_rows"),
        )
        .select(
            cipher.token("identifier").alias(PATIENT_TOKEN), "patient_rows", "fact_rows"
        )
    )


def patient_join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each patient identifier with its keyed token and count the rows per token."""
    return count_token_usage(
        Records.from_folder(spark, data_dir), Cipher(spark, sample_keyring())
    )
