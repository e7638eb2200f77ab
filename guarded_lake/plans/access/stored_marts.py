"""Serve batches of requests for the marts stored in the lake."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, isnull, lit, when

from guarded_lake.catalog import MartEntry
from guarded_lake.lake import Lake
from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.shaping import total
from guarded_lake.plans.access.rules import (
    ALLOWED,
    MART_PREFIX,
    UNKNOWN_REPORT,
    grant_covers,
)
from guarded_lake.plans.marts.summaries import MEDICATION_TREND
from guarded_lake.plans.marts.trends import condition_cases
from guarded_lake.policy import today
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import (
    create_local_df,
    materialize,
    run_concurrently,
    union_all,
)
from guarded_lake.sources.inputs import read_input

REQUESTED_REPORTS = (
    "medication_trend",
    "condition_cases",
    "procedure_volume",
    "no_such_report",
    "../curated/patients",
)

_MART_SIZE_SCHEMA = (
    "report_name string, allowed boolean, mart_rows bigint, counted_rows bigint"
)


def serve_mart_requests(
    lake: Lake, requests: DataFrame, grants: DataFrame
) -> DataFrame:
    """Authorize and log (`role_name`, `report_name`) requests using the same rules as `AccessGate.mart`.

    Allowed requests include the full mart's row count (`mart_rows`) and the sum of its count column (`counted_rows`).
    Marts with no allowed requests are not read.
    """
    marts = lake.catalog.marts()
    catalog_rows = [(mart.name, mart.sources, mart.columns) for mart in marts.values()]
    catalog = create_local_df(
        lake.spark,
        catalog_rows,
        "report_name string, sources array<string>, columns array<string>",
    )
    outcome = (
        when(isnull("sources"), UNKNOWN_REPORT)
        .when(isnull("allowed_tables"), "unknown_role")
        .when(~grant_covers(col("sources")), "table_denied")
        .otherwise(ALLOWED)
    )
    enriched = join_dimension(
        join_dimension(requests, grants, "role_name", "left"),
        catalog,
        "report_name",
        "left",
    )
    decisions = materialize(
        enriched.withColumn("outcome", outcome).withColumn(
            "allowed", col("outcome") == ALLOWED
        )
    )
    audit_exprs = (
        f"'{MART_PREFIX}' || report_name AS table",
        "IF(allowed, columns, array()) AS columns",
    )
    lake.audit_log.append_all(
        decisions.selectExpr("role_name AS role", *audit_exprs, "allowed", "outcome")
    )

    allowed_marts = (
        decisions.filter("allowed").select("report_name").distinct().collect()
    )
    sizes = [
        create_local_df(lake.spark, [], _MART_SIZE_SCHEMA),
        *[_measure_mart_size(lake, marts[name]) for (name,) in allowed_marts],
    ]
    responses = join_dimension(
        decisions, union_all(sizes), ["report_name", "allowed"], "left"
    )
    return responses.select(
        "role_name", "report_name", "outcome", "mart_rows", "counted_rows"
    )


def _measure_mart_size(lake: Lake, mart: MartEntry) -> DataFrame:
    """Count a mart's rows and sum its count column, which is assumed to be the first bigint column."""
    count_column = next(
        (col(name) for name, data_type in mart.types.items() if data_type == "bigint"),
        lit(0),
    )
    stats = lake.read_mart(mart).agg(
        count("*").alias("mart_rows"), total(count_column).alias("counted_rows")
    )
    return stats.withColumns({"report_name": lit(mart.name), "allowed": lit(True)})


def serve_stored_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two built-in marts and a custom one, then request these and some unknown marts as every role."""
    lake = create_sandbox_lake(spark)
    records = Records.from_folder(spark, data_dir)
    run_date = today()
    procedure_volume = records.current("procedures", "code").groupBy("code").count()
    run_concurrently(
        spark,
        [
            partial(MEDICATION_TREND.build, lake, records, run_date),
            partial(
                lake.publish_mart,
                "condition_cases",
                condition_cases(records),
                run_date,
                ["conditions"],
            ),
            partial(
                lake.publish_mart,
                "procedure_volume",
                procedure_volume,
                run_date,
                ["procedures"],
            ),
        ],
    )
    grants = read_input(spark, data_dir, "role_grants")
    requests = grants.select(
        "role_name", explode(lit(list(REQUESTED_REPORTS))).alias("report_name")
    )
    return serve_mart_requests(lake, requests, grants)
