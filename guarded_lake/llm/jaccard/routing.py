"""Assign shingle sets to shards. A shard has a bounded number of shingles, however large a cluster of duplicates is.

All DataFrames here have `doc_id`, `component`, `size` and `shingles`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_remove,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
)

from guarded_lake.llm.frames import NarrowTable, join_narrow_table
from guarded_lake.llm.jaccard.shingles import Similarity
from guarded_lake.operators.joins import join_dimension
from guarded_lake.session import materialize

# Fixed overhead per document in a shard, measured in shingles. A document may have to be compared with every
# other one in the shard, so even a short one is expensive.
_DOCUMENT_LOAD = 2048


@dataclass(frozen=True)
class ShardRouter:
    similarity: Similarity
    shard_shingles: int

    def by_min_hashes(self, sets_df: DataFrame) -> DataFrame:
        """Shard each set by its two smallest shingle hashes, which co-locates most similar sets.

        A large group is salted across many shards, with a different salt for each hash, so its shards overlap.
        """
        min_hash = array_min(_anchor_candidates())
        anchors = array_compact(
            array(min_hash, array_min(array_remove(_anchor_candidates(), min_hash)))
        )
        sharded_df, _ = self._deal(sets_df.withColumn("anchor", explode(anchors)))
        return sharded_df.withColumns({"asks": lit(True), "resides": lit(True)})

    def housed(self, pruned_df: DataFrame) -> tuple[DataFrame, int]:
        """Assign each set a `home` shard by its smallest shingle hash. Also return the maximum shards per anchor."""
        sharded_df, hot_anchors = self._deal(
            pruned_df.withColumn("anchor", array_min(_anchor_candidates()))
        )
        max_anchor_shards = (
            hot_anchors.rows.agg(F.max("parts")).first()[0] if hot_anchors.count else 1
        )
        return sharded_df.withColumnRenamed("shard", "home"), max_anchor_shards

    def by_prefixes(self, assigned_df: DataFrame) -> DataFrame:
        """Shard the sets so that every similar pair from different components is co-located.

        Each set is indexed in its home shard. It probes the shards where a larger component has one of its rarest
        shingles, so the few sets outside a huge cluster are replicated instead of the cluster's members.
        """
        probe_targets_df = materialize(
            self._visits(assigned_df).withColumnRenamed("home", "anchor")
        )

        # Split a home shard that has too many probes, and replicate its indexed sets to every split.
        probes_df, _ = self._deal(probe_targets_df.withColumn("home", col("anchor")))
        indexed_df = assigned_df.select("doc_id", "home").join(
            probes_df.select("home", "shard").distinct(), "home"
        )
        roles_df = (
            indexed_df.selectExpr("shard", "doc_id", "false AS visits")
            .union(probes_df.selectExpr("shard", "doc_id", "true"))
            .repartition("doc_id")
            .groupBy("doc_id", "shard")
            .agg(
                expr("bool_or(visits) AS asks"), expr("bool_or(NOT visits) AS resides")
            )
        )
        return roles_df.join(assigned_df, "doc_id")

    def _visits(self, assigned_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `size` and each `home` shard with a candidate match, using prefix and positional filtering.

        The rarest shingle that two similar sets share is followed, in both, by the rest of their overlap. That
        keeps it within a short prefix, and its position there bounds the size of a matching set.
        """
        percent = self.similarity.percent
        component_sizes = NarrowTable.store(
            assigned_df.groupBy("component").agg(count("*").alias("members"))
        )
        prefix_expr = f"slice(shingles, 1, int(size(shingles) - ({percent} * size + 99) div 100 + 1))"
        prefixes_df = materialize(
            join_narrow_table(assigned_df, component_sizes, "component")
            .selectExpr(
                "*",
                "bigint(size(shingles)) AS contested",
                f"posexplode({prefix_expr}) AS (position, shingle)",
            )
            .selectExpr(
                "shingle",
                "doc_id",
                "home",
                "size",
                "CAST(members AS decimal(16)) * 100000000000000000000 + component AS rank",
                f"(contested - position) * {100 + percent} div {percent} - size AS reach",
            )
        )
        bound_aggs = [
            F.max("rank").alias("top_rank"),
            F.min("size").alias("min_size"),
            F.max("reach").alias("max_reach"),
        ]
        candidate_filter = "rank < top_rank AND reach >= min_size AND size <= max_reach"
        shard_bounds_df = prefixes_df.groupBy("shingle", "home").agg(*bound_aggs)
        global_bounds_df = (
            shard_bounds_df.toDF("shingle", "home", "rank", "size", "reach")
            .groupBy("shingle")
            .agg(*bound_aggs)
        )
        probes_df = (
            join_dimension(prefixes_df.drop("home"), global_bounds_df, "shingle")
            .filter(candidate_filter)
            .drop(*global_bounds_df.columns[1:])
        )
        return (
            join_dimension(probes_df, shard_bounds_df, "shingle")
            .filter(candidate_filter)
            .select("doc_id", "size", "home")
            .distinct()
        )

    def _deal(self, anchored_df: DataFrame) -> tuple[DataFrame, NarrowTable]:
        """Replace `anchor` with a salted `shard`. Also return the anchors needing several shards, with their `parts`."""
        num_shards = ceil(F.sum(col("size") + _DOCUMENT_LOAD) / self.shard_shingles)
        shard_counts_df = anchored_df.groupBy("anchor").agg(
            least(num_shards, count("*")).alias("parts")
        )
        hot_anchors = NarrowTable.store(shard_counts_df.filter("parts > 1"))
        shard = expr(
            "xxhash64(anchor, pmod(xxhash64(doc_id, anchor), coalesce(parts, 1)))"
        )
        return (
            join_narrow_table(anchored_df, hot_anchors, "anchor", "left")
            .withColumn("shard", shard)
            .drop("anchor", "parts"),
            hot_anchors,
        )


def _anchor_candidates() -> Column:
    """Return the first half of `shingles`. In a pruned set that is the rarer half, so boilerplate causes no skew."""
    return expr("slice(shingles, 1, int(size(shingles) div 2 + 1))")
