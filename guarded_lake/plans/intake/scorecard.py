"""File delivery quality metrics per site, used to identify sites that need follow-up."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, md5, when

from guarded_lake.functions.csv_text import data_line_count
from guarded_lake.operators.dedupe import get_first_per_key
from guarded_lake.plans.intake.headers import check_headers
from guarded_lake.policy import STRICT_HEADER_POLICIES, TablePolicy
from guarded_lake.session import union_all
from guarded_lake.sources.files import FILE_BYTES
from guarded_lake.sources.inputs import read_input
from guarded_lake.sources.manifests import BUNDLE

UNUSABLE_HEADER_STATUSES = ("unreadable", "empty", "missing_required")
DRIFTED_HEADER_STATUSES = ("different_columns", "reordered")


def score_sites(
    files: DataFrame, policies: Mapping[str, TablePolicy] = STRICT_HEADER_POLICIES
) -> DataFrame:
    """Count each site's bundles and its missing, unusable, drifted and stale files.

    An unusable file has no rows that can be curated. A drifted file is readable, but its header differs from the
    expected schema. A stale file has data rows and is byte-identical to the same table's file in another bundle
    from that site, which suggests that the upstream export has stopped running.
    """
    content = col(FILE_BYTES)
    status = col("status")
    checksum = when(data_line_count(content) > 0, md5(content)).alias("checksum")
    checked_df = check_headers(files, policies).select(
        *BUNDLE, "filename", "file_id", "status", checksum
    )
    return (
        union_all(
            [
                get_first_per_key(checked_df, [*BUNDLE, "filename"], ["file_id"]),
                files.select(*BUNDLE).distinct(),
            ]
        )
        .groupBy("site_id")
        .agg(
            count_if(status.isNull()).alias("bundles"),
            (count_if(status.isNull()) * len(policies) - count(status)).alias(
                "missing_files"
            ),
            count_if(status.isin(*UNUSABLE_HEADER_STATUSES)).alias("unusable_files"),
            count_if(status.isin(*DRIFTED_HEADER_STATUSES)).alias("drifted_files"),
            (count("checksum") - count_distinct("filename", "checksum")).alias(
                "stale_files"
            ),
        )
    )


def site_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site in the inbox on missing, unusable, drifted and stale files."""
    return score_sites(
        read_input(spark, data_dir, "bundle_files").filter("area = 'inbox'")
    )
