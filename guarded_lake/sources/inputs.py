"""Read the Parquet input tables in a data folder using explicit schemas."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from guarded_lake.policy import HEALTH_TABLES, PATIENTS, RolePolicy
from guarded_lake.session import to_ddl, create_local_df
from guarded_lake.sources.folders import Folder

INPUT_SCHEMAS = {
    **{
        f"raw_{name}": to_ddl(policy.delivered_types)
        for name, policy in HEALTH_TABLES.items()
    },
    "sealed_patients": to_ddl(PATIENTS.delivered_types),
    "bundle_files": (
        "file_id bigint, area string, site_id bigint, run_date string, filename string, file_bytes binary"
    ),
    "large_csv_blocks": "block_no bigint, block_bytes binary",
    "access_requests": (
        "request_id bigint, requested_at timestamp, caller_id bigint, "
        "role_name string, table_name string, column_name string"
    ),
    "audit_lines": "line_no bigint, line_text string",
    "role_grants": "role_name string, can_view_phi boolean, allowed_tables array<string>",
    "known_values": "known_text string, kind string",
}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def has_input(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    return Folder(spark, input_path(data_dir, table_name)).exists()


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, inferring the schema from its files if none is declared."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[table_name])
        if table_name in INPUT_SCHEMAS
        else spark.read
    )
    return reader.parquet(input_path(data_dir, table_name))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS["access_requests"]).parquet(path)


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream, with about `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source rejects a literal path to a single file, but accepts a glob matching a file or a folder.
    return reader.parquet(input_path(data_dir, f"{{{table_name}}}"))


def roles_from_grants(
    grants_df: DataFrame, role_names: Collection[str]
) -> dict[str, RolePolicy]:
    """Collect the given roles' policies from a grants table (role_name, can_view_phi, allowed_tables) of any size."""
    rows = grants_df.filter(grants_df.role_name.isin(list(role_names))).collect()
    return {
        row.role_name: RolePolicy(row.can_view_phi, tuple(row.allowed_tables))
        for row in rows
    }


def grants_from_roles(
    spark: SparkSession, roles: Mapping[str, RolePolicy]
) -> DataFrame:
    """Convert role policies to the grants table that bulk access decisions and reviews join against."""
    rows = [
        (name, role.can_view_phi, list(role.allowed_tables))
        for name, role in roles.items()
    ]
    return create_local_df(spark, rows, INPUT_SCHEMAS["role_grants"])
