"""Suggest encounters for rows that were rejected only because their encounter ID is null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    struct,
    to_json,
)

from guarded_lake.functions.parsing import parse_date
from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.protection import ROW_TOKEN, Cipher
from guarded_lake.policy import RUN_DATE
from guarded_lake.records import Records
from guarded_lake.sandbox import sample_keyring
from guarded_lake.session import union_all

# Event time column for each clinical table.
EVENT_TIME_COLUMNS = {
    "conditions": "start_at",
    "medications": "start_at",
    "observations": "taken_at",
    "procedures": "start_at",
}


def rows_without_encounter(records: Records) -> DataFrame:
    """Return distinct rows whose only null required column is `encounter`.

    Each row includes the full record as JSON and the token that identifies it in reports.
    """

    def find_rows_in_table(table: str) -> DataFrame:
        policy = records.policies[table]
        other_required = [column for column in policy.required if column != "encounter"]
        missing_encounter = (
            records.delivered(table)
            .filter(isnull("encounter"))
            .dropna(subset=other_required)
        )
        serialized_row = concat_ws(
            ",",
            *[expr(f"coalesce(hex(string(`{name}`)), '-')") for name in policy.columns],
        )
        deduplicated = missing_encounter.groupBy(*policy.columns).agg(
            F.min(RUN_DATE).alias(RUN_DATE)
        )
        return deduplicated.select(
            lit(table).alias("table_name"),
            RUN_DATE,
            records.cipher.token(serialized_row).alias(ROW_TOKEN),
            "patient",
            "code",
            col(EVENT_TIME_COLUMNS[table]).alias("event_at"),
            to_json(struct(*policy.columns)).alias("record"),
        )

    return union_all(
        find_rows_in_table(table)
        for table in EVENT_TIME_COLUMNS
        if table in records.policies
    )


def suggested_encounters(records: Records) -> DataFrame:
    """Match each distinct row missing only its encounter to the patient's visits that started on the same day.

    `suggested_encounter` is set if exactly one visit matches. The data provider must confirm it: a suggestion
    never releases a row from quarantine. Rows are identified by their first run date and their `row_token`, which
    can be looked up in `rows_without_encounter`. Visits are aggregated per patient and day before the join.
    """
    rejected = rows_without_encounter(records)
    daily_visits = (
        records.current("encounters", "id", "patient", "start_at")
        .groupBy("patient", parse_date("start_at").alias("day"))
        .agg(count("*").alias("visits"), F.min("id").alias("id"))
    )
    return join_dimension(
        rejected.withColumn("day", parse_date("event_at")),
        daily_visits,
        ["patient", "day"],
        "left",
    ).selectExpr(
        "table_name",
        RUN_DATE,
        ROW_TOKEN,
        "code",
        "event_at",
        "coalesce(visits, 0) AS visits_that_day",
        "IF(visits = 1, id, NULL) AS suggested_encounter",
    )


def suggest_missing_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows that were rejected for a missing encounter to the patient's visit on the same day."""
    return suggested_encounters(
        Records.from_folder(spark, data_dir, Cipher(spark, sample_keyring()))
    )
