"""Exact deduplication with an extendible hash index (Fagin et al., 1979) on shared storage.

Each text is keyed by its hash, and a bucket holds the keys that share a prefix. The directory maps the leading
bits of a key to its bucket, and doubles while an oversized bucket can still be split. Each text is then shuffled once,
to the task that processes its bucket. Texts with the same key are compared byte by byte and collisions are resolved
by chaining, so equality never depends on the hash alone.

Splitting can't separate duplicates of the same text. A bucket that remains oversized is salted into overflow pages,
which are deduplicated independently. One representative per page and chain entry is then compared across pages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from guarded_lake.llm.corpus import null_to_empty, read_documents
from guarded_lake.llm.frames import select_one_row_per_key
from guarded_lake.operators.joins import join_dimension
from guarded_lake.session import materialize, new_scratch_folder
from guarded_lake.sources.folders import Folder

BUCKET_BYTES = 1 << 20
# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH slots. Beyond that, bucket size grows instead.
MAX_DEPTH = 22

_PARTITION_BYTES = 32 << 20
_ENTRY_BYTES = 64
_EXTRA_DEPTH = 4
_CHAIN_ENTRY_COLUMNS = ("bucket", "page", "key", "link")

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index, persisted as two tables.

    `directory` has one row per `slot`, with its `bucket`, the bucket's `local_depth` and its number of `pages`.
    `entries` has one row per document, with its `bucket`, `page`, `key` and collision chain position (`link`).
    """

    directory: DataFrame
    entries: DataFrame

    def copies(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every indexed row."""
        overflow_df = self.entries.filter("pages > 1")
        heads_df = overflow_df.filter("is_head")
        survivor = struct("keep_id", "page")
        groups_df = heads_df.groupBy("content").agg(
            F.max(survivor).alias("keeper"), F.sum("group_size").alias("group_size")
        )
        group_lookup_df = join_dimension(
            heads_df.select(*_CHAIN_ENTRY_COLUMNS, "content"), groups_df, "content"
        ).drop("content")
        multi_page_df = join_dimension(
            overflow_df.drop("group_size"), group_lookup_df, _CHAIN_ENTRY_COLUMNS
        )
        resolved_df = (
            self.entries.filter("pages = 1")
            .withColumn("keeper", survivor)
            .unionByName(multi_page_df)
        )
        kept_expr = "is_head AND page = keeper.page AS kept"
        return resolved_df.selectExpr(
            "doc_id", "keeper.keep_id", "group_size", kept_expr, "text_sha256"
        )


def build_index(
    docs_df: DataFrame,
    path: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    hasher: Callable[[Column], Column] = xxhash64,
) -> HashIndex:
    """Build a hash index of `text` to `doc_id`, written to a new folder at `path` or to a scratch folder by default.

    Texts are compared byte by byte in full, with null treated as empty. Exactly one row per duplicate group is
    kept: the one with the largest id, with null ids ranked lowest. Fully identical rows also count as duplicates.
    Other columns are ignored, and empty input produces an empty index.
    """
    spark = docs_df.sparkSession
    folder = Folder(spark, path) if path else new_scratch_folder(spark)
    content = null_to_empty("text").cast("binary")
    hashed_df = docs_df.select(
        "doc_id", content.alias("content"), hasher(content).alias("key")
    )

    size_agg = F.sum(octet_length("content") + _ENTRY_BYTES).alias("load")
    prefix_sizes_df = materialize(
        hashed_df.groupBy(_hash_prefix(MAX_DEPTH).alias("cell")).agg(size_agg)
    )
    total_bytes = prefix_sizes_df.agg(F.sum("load")).first()[0] or 0
    capacity = max(bucket_bytes, total_bytes >> (MAX_DEPTH - 2))
    depth_limit = min(MAX_DEPTH, (total_bytes // capacity).bit_length() + _EXTRA_DEPTH)
    directory_df, depth = _grow_directory(prefix_sizes_df, capacity, depth_limit)
    directory_df = _store(directory_df, folder.child("directory"))

    bucketed_df = hashed_df.withColumn("slot", _hash_prefix(depth)).join(
        broadcast(directory_df), "slot"
    )
    # Salt with the input partition id to spread out duplicate and null ids. It is stable across task retries.
    salted_df = bucketed_df.withColumn(
        "page", pmod(xxhash64("doc_id", spark_partition_id()), "pages")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _PARTITION_BYTES
    )
    return HashIndex(
        directory_df,
        _store(
            _build_hash_chains(salted_df.repartition(num_partitions, "bucket", "page")),
            folder.child("entries"),
        ),
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate documents by exact text using the rules of `build_index`, preserving all columns."""
    survivor_keys_df = (
        build_index(docs_df)
        .copies()
        .filter("kept")
        .select(struct("doc_id", "text_sha256"))
    )
    return select_one_row_per_key(
        docs_df,
        struct("doc_id", sha2(null_to_empty("text"), 256).alias("text_sha256")),
        survivor_keys_df,
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is kept."""
    return build_index(read_documents(spark, sf_dir)).copies()


def _hash_prefix(bits: int) -> Column:
    return shiftrightunsigned("key", 64 - bits) if bits else lit(0).cast("bigint")


def _grow_directory(
    prefix_sizes_df: DataFrame, capacity: int, depth_limit: int
) -> tuple[DataFrame, int]:
    """Start with one bucket and double the directory to split oversized buckets. Return it with its global depth."""
    leaf_sizes_df = prefix_sizes_df.groupBy(
        shiftright("cell", MAX_DEPTH - depth_limit).alias("cell")
    ).agg(F.sum("load").alias("load"))
    oversized_df = materialize(
        leaf_sizes_df.withColumn("depth", explode(sequence(lit(0), lit(depth_limit))))
        .groupBy("depth", expr(f"shiftright(cell, {depth_limit} - depth) AS slot"))
        .agg(ceil(F.sum("load") / capacity).alias("needed_pages"))
        .filter("needed_pages > 1")
    )

    def join_needed_pages(slots_df: DataFrame, depth: int) -> DataFrame:
        return slots_df.join(
            oversized_df.filter(col("depth") == depth).drop("depth"), "slot", "left"
        )

    (global_depth,) = oversized_df.selectExpr(
        f"least(coalesce(max(depth) + 1, 0), {depth_limit})"
    ).first()
    directory_df = prefix_sizes_df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "id AS slot", "0 AS local_depth"
    )
    for depth in range(global_depth):
        directory_df = join_needed_pages(directory_df, depth).selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + int(needed_pages IS NOT NULL) AS local_depth",
        )
    unused_bits = f"{global_depth} - local_depth"
    return (
        join_needed_pages(directory_df, global_depth).selectExpr(
            "slot",
            f"shiftleft(shiftright(slot, {unused_bits}), {unused_bits}) AS bucket",
            "local_depth",
            "coalesce(needed_pages, 1) AS pages",
        ),
        global_depth,
    )


def _build_hash_chains(partitioned_df: DataFrame) -> DataFrame:
    """Group duplicates and chain collisions per page in one sort. Only heads in overflow pages retain `content`."""
    key_window = Window.partitionBy("bucket", "page", "key").orderBy("content")
    text_window = Window.partitionBy("bucket", "page", "key", "content").orderBy(
        desc_nulls_last("doc_id")
    )
    full_group_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = partitioned_df.withColumns(
        {
            "is_head": row_number().over(text_window) == 1,
            "keep_id": F.max("doc_id").over(full_group_window),
            "group_size": count("*").over(full_group_window),
        }
    )
    return ranked_df.withColumn("link", dense_rank().over(key_window)).selectExpr(
        *_CHAIN_ENTRY_COLUMNS,
        "pages",
        "doc_id",
        "is_head",
        "keep_id",
        "group_size",
        "sha2(content, 256) AS text_sha256",
        "IF(is_head AND pages > 1, content, NULL) AS content",
    )


def _store(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
