"""Route queries to the lists they probe, in blocks of bounded size, and merge the scan results.

Each query first scans one shard of its nearest list. Its k-th best score there becomes the score threshold for all
other shards, so they can prune from the start and return only candidates that may still reach the top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from guarded_lake.llm.batches import lengths_to_offsets
from guarded_lake.llm.frames import NarrowTable, join_narrow_table
from guarded_lake.llm.nearest.index import (
    VectorIndex,
    build_index,
    select_valid_vectors,
)
from guarded_lake.llm.nearest.scan import SIGNIFICANCE, ShardScan
from guarded_lake.operators.joins import join_dimension
from guarded_lake.session import create_local_df, materialize
from guarded_lake.sources.inputs import read_input

TARGET_RECALL = 0.97
# Maximum number of vector elements (rows * dimensions) in a shard or a block of queries.
BLOCK_VALUES = 1 << 19

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_EXHAUSTIVE_MAX_K = 16
_MIN_SHARDS = 16


class _ShardLayout:
    """Splits the concatenated inverted lists into shards, so small lists share a shard and large ones span several."""

    def __init__(self, spark: SparkSession, list_sizes: np.ndarray, max_rows: int):
        layout = zip(
            range(len(list_sizes)),
            lengths_to_offsets(list_sizes).tolist(),
            list_sizes.tolist(),
        )
        list_ranges = create_local_df(
            spark, layout, "list int, start bigint, length bigint"
        )
        # Safe to broadcast: one row per centroid, and the index's sample size bounds the number of centroids.
        self._places = broadcast(list_ranges.filter("length > 0"))
        self._rows = min(max_rows, list_sizes.sum() // _MIN_SHARDS + 1)

    def with_home(self, encoded: DataFrame) -> DataFrame:
        """Add each vector's primary `shard`, chosen by id hash from the shards of its nearest list."""
        joined = encoded.withColumn("list", col("lists")[0]).join(self._places, "list")
        shard_sql = (
            f"(start + pmod(xxhash64(vec_id), length)) div {self._rows} AS shard"
        )
        return joined.selectExpr(*encoded.columns, shard_sql)

    def probed(self, encoded: DataFrame) -> DataFrame:
        """Return the distinct (`vec_id`, `shard`) pairs covering every list that each vector probes."""
        joined = encoded.select("vec_id", explode("lists").alias("list")).join(
            self._places, "list"
        )
        shards_sql = f"explode(sequence(start div {self._rows}, (start + length - 1) div {self._rows})) AS shard"
        return joined.selectExpr("vec_id", shards_sql).distinct()


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    significance: float = SIGNIFICANCE,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's approximate top `k` by inner product as `query_id`, one-based `rank`, `vec_id` and `score`.

    Queries are also filtered by `select_valid_vectors`, and never match their own id. The number of lists probed is
    chosen to reach `target_recall`. Scores are exact in double precision, and ties go to the smaller id. If the index
    has fewer than `k` other vectors, all are returned. An empty index returns no rows.
    """
    quantizer = index.quantizer
    block_rows = max(1, block_values // quantizer.dimensions)
    list_sizes = np.zeros(len(quantizer.centroids), int)
    for list_id, size in index.rows.groupBy(col("lists")[0]).count().collect():
        list_sizes[list_id] = size
    layout = _ShardLayout(index.rows.sparkSession, list_sizes, block_rows)
    encoded_queries = materialize(
        quantizer.encode(
            select_valid_vectors(queries), _probes(index, list_sizes, k, target_recall)
        )
    )

    def scan_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not query_block.num_rows or not shard.num_rows:
            return _RESULT_SCHEMA.empty_table()
        query_block = query_block.sort_by("vec_id")
        min_scores = query_block["bar"].fill_null(-np.inf).to_numpy()
        return ShardScan(
            query_block, shard.sort_by("vec_id"), quantizer, k, significance, min_scores
        ).run()

    def search_shards(routes: DataFrame) -> DataFrame:
        """Return the top k for each (`vec_id`, `shard`) pair, using the `bar` column as the minimum score."""
        block_counts = NarrowTable.store(
            routes.groupBy("shard").agg(ceil(count("*") / block_rows).alias("parts"))
        )
        query_rows = join_dimension(
            join_narrow_table(routes, block_counts, "shard"), encoded_queries, "vec_id"
        )
        index_rows = join_narrow_table(
            layout.with_home(index.rows), block_counts, "shard"
        )
        query_blocks = _group_by_task(query_rows, pmod(xxhash64("vec_id"), "parts"))
        cogrouped = query_blocks.cogroup(
            _group_by_task(index_rows, expr("explode(sequence(0L, parts - 1))"))
        )
        return cogrouped.applyInArrow(
            scan_shard, "query_id bigint, vec_id bigint, score double"
        )

    primary_routes = layout.with_home(encoded_queries).select("vec_id", "shard")
    primary_results = materialize(
        search_shards(primary_routes.withColumn("bar", lit(None).cast("double")))
    )
    thresholds = (
        primary_results.groupBy("query_id")
        .agg(when(count("*") == k, F.min("score")))
        .toDF("vec_id", "bar")
    )
    remaining_routes = layout.probed(encoded_queries).join(
        primary_routes, ["vec_id", "shard"], "left_anti"
    )
    candidates = primary_results.union(
        search_shards(
            materialize(join_dimension(remaining_routes, thresholds, "vec_id", "left"))
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of 20, searching all other embeddings."""
    embeddings = read_input(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def _group_by_task(df: DataFrame, salt: Column) -> GroupedData:
    keyed = df.withColumn("part", salt).withColumn("task", xxhash64("shard", "part"))
    return keyed.drop("shard", "part", "parts").groupBy("task")


def _probes(
    index: VectorIndex, list_sizes: np.ndarray, k: int, target_recall: float
) -> int:
    """Return how many lists to probe to reach `target_recall` and cover `k` other vectors even with the smallest lists."""
    if list_sizes.sum() <= _EXHAUSTIVE_MAX_K * k:
        return len(list_sizes)
    return max(
        index.probes_for(k, target_recall),
        int(np.searchsorted(np.cumsum(np.sort(list_sizes)), k + 1)) + 1,
    )
