"""Exact Jaccard similarity join and clustering over word shingles. No pair is missed, and no similarity is estimated.

Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer words than a shingle yields one
shingle. A null or blank text yields none and matches nothing. Texts are never truncated. Shingles are compared by
64-bit hashes.

Rows with a null `doc_id` are skipped. Rows with the same id count as one document; if their texts differ, the one
that sorts last is used. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from guarded_lake.llm.corpus import null_to_empty, read_documents
from guarded_lake.llm.frames import (
    NarrowTable,
    join_narrow_table,
    select_one_row_per_key,
)
from guarded_lake.llm.jaccard.contest import prune_to_shared_shingles
from guarded_lake.llm.jaccard.divide_skip import search_shards
from guarded_lake.llm.jaccard.routing import ShardRouter
from guarded_lake.llm.jaccard.screen import profile_documents
from guarded_lake.llm.jaccard.shingles import Similarity, shingle_documents
from guarded_lake.operators.components import connected_components
from guarded_lake.operators.joins import join_dimension
from guarded_lake.session import materialize, materialize_with_total

NEAR_DUPLICATE_SIMILARITY = Similarity(words=5, percent=75)
SHARD_SHINGLES = 1 << 18

_HOT_ANCHOR_SHARDS = 8

NEAR_COPY_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w FROM documents
), starts AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM starts QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    shard_shingles: int = SHARD_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The pairs have `doc_id` < `other_id`, `overlap` and `union_size`. Each set is identified by its smallest document
    id. The second DataFrame gives that `representative` and `n_shingles` for every `doc_id`.
    """
    members_df, sets_df, total_shingles = _deduplicate_shingle_sets(docs, similarity)
    router = ShardRouter(similarity, shard_shingles)
    assigned_df, _ = router.housed(
        materialize(prune_to_shared_shingles(sets_df, total_shingles, similarity))
    )
    edges_df = search_shards(
        router.by_prefixes(assigned_df), similarity, every_link=True
    )
    ordered_id_exprs = [
        "least(doc_id, other_id) AS doc_id",
        "greatest(doc_id, other_id) AS other_id",
    ]
    return (
        edges_df.selectExpr(*ordered_id_exprs, "overlap", "union_size").distinct(),
        members_df,
    )


def cluster_by_similarity(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A cluster of near duplicates has quadratically many edges but needs few of them to be connected. Likely neighbours
    are therefore searched first, and the exhaustive search then looks only for edges between different components.
    """
    members_df, sets_df, total_shingles = _deduplicate_shingle_sets(docs, similarity)
    router = ShardRouter(similarity, shard_shingles)

    def find_edges(sharded_df: DataFrame) -> DataFrame:
        return search_shards(sharded_df, similarity, every_link=False).select(
            "doc_id", "other_id"
        )

    components_df = connected_components(find_edges(router.by_min_hashes(sets_df)))
    pruned_df = materialize(
        prune_to_shared_shingles(
            _relabel_components(sets_df, components_df), total_shingles, similarity
        )
    )
    assigned_df, max_anchor_shards = router.housed(pruned_df)
    if max_anchor_shards >= _HOT_ANCHOR_SHARDS:
        # Match in a single shard the remaining sets that would otherwise be replicated to every shard of a hot anchor.
        components_df = connected_components(
            components_df.union(find_edges(router.by_min_hashes(pruned_df)))
        )
        assigned_df = _relabel_components(assigned_df, components_df)
    return _with_components(
        members_df, components_df.union(find_edges(router.by_prefixes(assigned_df)))
    )


def count_similar_documents(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return the columns of `cluster_by_similarity` plus `n_links`, the number of other documents each one matches.

    This computes all pairs with `find_similar_pairs`. Documents with identical sets are counted without being paired.
    """
    pairs_df, members_df = find_similar_pairs(docs, similarity)
    edges_df = materialize(pairs_df.select("doc_id", "other_id"))
    member_counts_df = members_df.groupBy("representative").count()
    symmetric_edges_df = edges_df.selectExpr(
        "stack(2, doc_id, other_id, other_id, doc_id) AS (own, representative)"
    )
    match_counts_df = member_counts_df.union(
        join_dimension(symmetric_edges_df, member_counts_df, "representative").select(
            "own", "count"
        )
    )
    totals_df = match_counts_df.groupBy("representative").agg(
        (F.sum("count") - 1).alias("n_links")
    )
    return _with_components(
        join_dimension(members_df, totals_df, "representative"), edges_df
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, with all its columns. Rows with a null id are all kept."""
    canonical_ids_df = (
        cluster_by_similarity(docs, similarity)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return select_one_row_per_key(
        docs, col("doc_id").cast("bigint"), canonical_ids_df
    ).unionByName(docs.filter("doc_id IS NULL"))


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return cluster_by_similarity(read_documents(spark, sf_dir))


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, int]:
    """Return each document's representative, the sets of the representatives that may match, and their total size."""
    texts_df = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    has_duplicate_ids, text_bytes = texts_df.selectExpr(
        "count(*) > count(DISTINCT doc_id)", "sum(octet_length(text))"
    ).first()
    if has_duplicate_ids:
        texts_df = texts_df.groupBy("doc_id").agg(F.max("text").alias("text"))
    profiles_df = profile_documents(texts_df, text_bytes or 0, similarity)
    representatives = NarrowTable.store(
        profiles_df.filter("may_link")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    members_df = join_dimension(
        profiles_df,
        representatives.rows.withColumnRenamed("doc_id", "first_id"),
        "digest",
        "left",
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(first_id, doc_id) AS representative"
    )
    representative_texts_df = join_narrow_table(
        texts_df, representatives, "doc_id", "left_semi"
    )
    sets_df, total_shingles = materialize_with_total(
        shingle_documents(representative_texts_df, similarity.words), col("size")
    )
    return members_df, sets_df.withColumn("component", col("doc_id")), total_shingles


def _with_components(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Replace each document's `representative` with its `component_id`."""
    joined_df = join_dimension(
        members_df,
        connected_components(edges_df).toDF("representative", "root"),
        "representative",
        "left",
    )
    return joined_df.withColumn(
        "component_id", coalesce("root", "representative")
    ).drop("root", "representative")


def _relabel_components(sets_df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = join_narrow_table(
        sets_df,
        NarrowTable(components_df.toDF("doc_id", "root"), components_df.count()),
        "doc_id",
        "left",
    )
    return joined_df.withColumn("component", coalesce("root", "doc_id")).drop("root")
