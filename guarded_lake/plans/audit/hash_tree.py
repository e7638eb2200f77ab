"""Build a SHA-256 Merkle tree over the audit log to detect and locate tampering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
)

from guarded_lake.lake import Lake
from guarded_lake.operators.numbering import with_row_numbers
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import union_all
from guarded_lake.sources.inputs import read_input
from guarded_lake.sources.tables import SnapshotTable

FAN_OUT = 16


def hash_tree_table(lake: Lake) -> SnapshotTable:
    """Return the table of hash tree snapshots, which is stored separately from the log."""
    schema = {
        "tree_level": "int",
        "node_no": "bigint",
        "digest": "string",
        "line_count": "bigint",
    }
    return SnapshotTable(lake.root.child("audit_seals"), schema)


def build_hash_tree(lines: DataFrame, line_count: int) -> DataFrame:
    """Build a hash tree over the first `line_count` log lines and return its non-leaf nodes.

    Each leaf is the digest of one line. Node n hashes the concatenated digests of child nodes 16n to 16n + 15.
    """
    digests = lines.select(
        "line_no", sha2("line_text", 256).alias("digest"), lit(1).alias("line_count")
    )
    nodes = with_row_numbers(digests, col("line_no"), "node_no").filter(
        col("node_no") < line_count
    )
    child_digests = sort_array(collect_list(struct("node_no", "digest")))["digest"]
    levels = []
    while not levels or FAN_OUT ** len(levels) < line_count:
        nodes = (
            nodes.groupBy(expr(f"node_no div {FAN_OUT}").alias("parent_no"))
            .agg(
                sha2(array_join(child_digests, ""), 256).alias("digest"),
                F.sum("line_count").alias("line_count"),
            )
            .withColumnRenamed("parent_no", "node_no")
        )
        levels.append(nodes.select(lit(len(levels) + 1).alias("tree_level"), "*"))
    return union_all(levels)


def seal_log(lake: Lake, lines: DataFrame) -> DataFrame:
    """Publish and return a hash tree snapshot of the current log."""
    tree_table = hash_tree_table(lake)
    tree_table.publish(build_hash_tree(lines, lines.count()))
    return tree_table.read()


def find_tampered_ranges(lake: Lake, lines: DataFrame) -> DataFrame:
    """Return line ranges that no longer match the latest hash tree, as `first_line` (zero-based) and `line_count`.

    Lines appended after the snapshot are ignored.
    """
    stored_nodes = hash_tree_table(lake).read().filter("tree_level = 1")
    hashed_line_count = stored_nodes.agg(F.sum("line_count")).first()[0] or 0
    current_nodes = build_hash_tree(lines, hashed_line_count).filter("tree_level = 1")
    mismatched_nodes = stored_nodes.join(
        current_nodes, ["node_no", "digest"], "left_anti"
    )
    return mismatched_nodes.select(
        (col("node_no") * FAN_OUT).alias("first_line"), "line_count"
    )


def audit_hash_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the audit log's hash tree."""
    return seal_log(
        create_sandbox_lake(spark), read_input(spark, data_dir, "audit_lines")
    )
