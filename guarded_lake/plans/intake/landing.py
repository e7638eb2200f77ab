"""Land bundles of delivered files unchanged in the raw zone, with one manifest per bundle."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    concat,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from guarded_lake.errors import CheckFailed
from guarded_lake.lake import Lake
from guarded_lake.operators.dedupe import get_first_per_key
from guarded_lake.operators.joins import join_dimension, filter_by_batch_keys
from guarded_lake.policy import RUN_DATE
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import materialize, union_all
from guarded_lake.sources.files import (
    FILE_BYTES,
    copied_with_measures,
    stored_content,
    write_files,
)
from guarded_lake.sources.folders import Folder
from guarded_lake.sources.inputs import read_input
from guarded_lake.sources.manifests import (
    BUNDLE,
    bundle_in_folder,
    delivered_name,
    manifest_path,
    parse_manifest,
    raw_path,
)


def land_bundles(lake: Lake, files: DataFrame) -> DataFrame:
    """Land files from multiple bundles, given as file_id, site_id, run_date, filename and file content.

    A bundle should contain one CSV file per table. UTF-8 files are stored unchanged; unexpected filenames are
    ignored. The manifest is written last as a commit marker, so a failed or interrupted bundle can be
    retried, and a landed bundle is never modified.

    Returns each expected file's status ('loaded', 'missing' or 'unreadable'), row_count and checksum, and
    whether its bundle has landed. For previously landed bundles, these come from the existing manifest.
    """
    expected_files = [f"{table}.csv" for table in lake.policies]
    metadata = files.select(*BUNDLE, "filename", "file_id")
    existing_manifests, pending = [], metadata
    if lake.raw.exists():
        existing_manifests.append(
            materialize(
                _read_stored_manifests(lake, metadata.select(*BUNDLE).distinct())
            )
        )
        pending = join_dimension(
            metadata, existing_manifests[0].select(*BUNDLE), BUNDLE, "left_anti"
        )
    table_files = files.filter(delivered_name("filename").isin(expected_files))
    copied = copied_with_measures(
        _deduplicate_files(table_files, metadata, pending),
        raw_path(lake.raw, col("filename")),
    )
    bundles = materialize(
        _build_manifests(union_all([copied, pending.select(*BUNDLE)]), expected_files)
    )
    json_bytes = to_json("manifest", {"pretty": "true"}).cast("binary")
    write_files(
        bundles.filter(size("manifest.files") > 0).withColumn(FILE_BYTES, json_bytes),
        manifest_path(lake.raw),
    )
    return _build_file_report(union_all([bundles, *existing_manifests]))


def land_folder(
    lake: Lake, source_dir: str, run_date: str, site_id: int = 0
) -> DataFrame:
    """Land the files in a folder as one bundle, and return the report from `land_bundles`.

    Raises:
        CheckFailed: the folder contains no readable file. Nothing is left behind that would block a retry.
    """
    report = land_bundles(
        lake,
        materialize(
            bundle_in_folder(Folder(lake.spark, source_dir), run_date, site_id)
        ),
    )
    if report.filter("bundle_landed").isEmpty():
        raise CheckFailed(f"no expected file in {source_dir} is readable", report)
    return report


def _read_stored_manifests(lake: Lake, bundles: DataFrame) -> DataFrame:
    """Return the bundles that have already landed, each with its parsed `manifest`."""
    landed = bundles.withColumn(
        "content", stored_content(manifest_path(lake.raw))
    ).filter(isnotnull("content"))
    return landed.select(*BUNDLE, parse_manifest(col("content")).alias("manifest"))


def _deduplicate_files(
    files: DataFrame, metadata: DataFrame, pending: DataFrame
) -> DataFrame:
    """Drop already landed bundles and duplicate filenames per bundle, comparing metadata to avoid shuffling content."""
    deduplicated = get_first_per_key(pending, [*BUNDLE, "filename"], ["file_id"])
    join_key = col("file_id").cast("string").alias("file_key")
    excluded_keys = metadata.join(
        deduplicated.select("file_id"), "file_id", "left_anti"
    ).select(join_key)
    return filter_by_batch_keys(
        files.select("*", join_key), excluded_keys, "file_key", "left_anti"
    )


def _build_manifests(file_stats: DataFrame, expected_files: list[str]) -> DataFrame:
    """Aggregate file statistics into one `manifest` per bundle."""
    loaded_at = lit(datetime.now(timezone.utc).isoformat()).alias("loaded_at")
    readable = col("readable")
    bundles = file_stats.groupBy(*BUNDLE).agg(
        _collect_sorted_list(
            when(readable, struct("filename", "row_count", "checksum", loaded_at))
        ).alias("files"),
        _collect_sorted_list(when(~readable, col("filename"))).alias(
            "unreadable_files"
        ),
    )
    received_files = transform(
        concat("files.filename", "unreadable_files"), lambda name: delivered_name(name)
    )
    skipped = concat(
        array_except(lit(expected_files), received_files), "unreadable_files"
    ).alias("skipped_files")
    manifest = struct(RUN_DATE, "files", skipped, "unreadable_files").alias("manifest")
    return bundles.select(*BUNDLE, manifest)


def _collect_sorted_list(values: Column) -> Column:
    return sort_array(collect_list(values))


def _build_file_report(bundles: DataFrame) -> DataFrame:
    bundles = bundles.withColumn("bundle_landed", size("manifest.files") > 0)
    loaded = bundles.select(
        "*", inline("manifest.files"), lit("loaded").alias("status")
    )
    is_unreadable = array_contains("manifest.unreadable_files", col("filename"))
    skipped = bundles.withColumn(
        "filename", explode("manifest.skipped_files")
    ).withColumn("status", when(is_unreadable, "unreadable").otherwise("missing"))
    return union_all([loaded, skipped]).select(
        *BUNDLE, "filename", "status", "row_count", "checksum", "bundle_landed"
    )


def land_raw_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every bundle in the inbox and report the status of each expected file."""
    return land_bundles(
        create_sandbox_lake(spark),
        read_input(spark, data_dir, "bundle_files").filter("area = 'inbox'"),
    )
