"""Build a training mix by packing sources into token blocks and distributing them across output shards by weight.

Each source's documents are concatenated in pseudorandom order and split into fixed-length blocks. The number of
slots each source fills is sampled per shard. A source's slots are numbered across shards and mapped through a
pseudorandom permutation of its blocks, with a new permutation for each pass. Slots and blocks then join by index.

Per-shard counts are multinomial, conditioned on each source's total, i.e. sampled without replacement. Independent
draws would miss a small source's target by a wide margin and could exceed the repetition limit.

A token is a word. All steps use built-in Spark operations, and only `MixPlan.texts` shuffles any text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from guarded_lake.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    read_documents,
    word_count,
)
from guarded_lake.operators.joins import join_dimension
from guarded_lake.session import materialize, materialize_with_total

_SHUFFLE_STEPS = 48
_SLOTS_PER_TASK = 500_000

# Maps a source's name and zero-based index to its weight. Sources are indexed in code point order, nulls last.
Weighting = Callable[[Column, Column], Column]


def repeating_weights(*weights: float) -> Weighting:
    """Assign the given weights to sources round-robin."""
    return lambda _, source_no: get(
        lit([float(weight) for weight in weights]), source_no % len(weights)
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name, using `default` for unlisted sources."""

    def get_weight(source: Column, _: Column) -> Column:
        return coalesce(
            *[when(source == name, float(weight)) for name, weight in weights.items()],
            lit(default),
        )

    return get_weight


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus's token count, with at most `max_passes` passes per source."""

    weighting: Weighting
    share: float = 1.0
    max_passes: int = 3
    block_tokens: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


DEFAULT_MIX_CONFIG = MixConfig(repeating_weights(5, 2, 1))


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of `docs`.

    `sources` has each source's `source_no`, `source_size` and `target`. `layout` has each document's `size` and
    `offset` in its source. `slots` maps each `shard` and `slot` to a `block` and the number of `tokens` read from it.
    That number equals the block length, except for a source's last block and the slot that completes its target.
    """

    docs: DataFrame
    recipe: MixConfig
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame

    def spans(self) -> DataFrame:
        """Return the document spans in each slot: `length` words from word `start`, in pass `pass_no` over the source."""
        block_size = self.recipe.block_tokens
        blocks = expr(
            f"explode(sequence(offset div {block_size}, (offset + size - 1) div {block_size}))"
        )
        start_sql = f"greatest(offset, block * {block_size})"
        end_sql = f"least(offset + size, block * {block_size} + tokens)"
        return (
            self.layout.filter("size > 0")
            .withColumn("block", blocks)
            .join(self.slots, ["source_no", "block"])
            .withColumns(
                {
                    "start": expr(f"{start_sql} - offset"),
                    "length": expr(f"{end_sql} - {start_sql}"),
                }
            )
            .filter("length > 0")
        )

    def report(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, words `taken` (including repeats) and `source`."""
        doc_keys = ["source_no", "offset", "size"]
        sampled_counts = (
            self.spans().groupBy(*doc_keys).agg(F.sum("length").alias("taken"))
        )
        joined = join_dimension(
            join_dimension(self.layout, sampled_counts, doc_keys, "left"),
            self.sources,
            "source_no",
        )
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def texts(self) -> DataFrame:
        """Return the mix with the schema of `docs`, one row per pass and contiguous sampled span of a document.

        Fully sampled documents are unchanged. Otherwise `text` is the span, with its original whitespace.
        """
        doc_pass_keys = ["source_no", "offset", "pass_no"]
        cumulative_length = F.sum("length").over(
            Window.partitionBy(*doc_pass_keys).orderBy("start")
        )
        merged_spans = (
            self.spans()
            .withColumn("skipped", col("start") + col("length") - cumulative_length)
            .groupBy(
                *doc_pass_keys,
                "skipped",
                "size",
                _document_join_key(col("fingerprint")),
            )
            .agg(
                F.min("start").cast("int").alias("start"),
                F.sum("length").cast("int").alias("length"),
            )
        )
        keyed_docs = self.docs.select(
            _document_join_key(_fingerprint()), struct("*").alias("row")
        )
        joined = (
            keyed_docs.repartition("identity")
            .dropDuplicates(["identity"])
            .join(merged_spans, "identity")
        )
        words = regexp_extract_all(
            "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        span_text = array_join(F.slice(words, col("start") + 1, col("length")), "")
        text = when(col("length") == col("size"), col("row.text")).otherwise(span_text)
        return joined.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def plan_mix(docs: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG) -> MixPlan:
    """Plan a mix from `doc_id`, `text` and `source`. Each source contributes its target, rounded to a whole word.

    Targets are proportional to weight. When `max_passes` caps a source, its shortfall is redistributed among the
    others, and if all are capped the mix is smaller. Null is treated as a separate source. Null or blank texts have
    size 0 and are never sampled, and long texts span multiple blocks. Every row counts as a document, including
    duplicates and rows with a null id. Other columns don't affect the plan, empty input produces an empty mix, and
    the result is independent of row order.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", word_count("text").alias("size"), _fingerprint()
        )
    )
    sources, total_slots = materialize_with_total(
        _with_quotas(_with_targets(doc_sizes, config), config), col("tickets")
    )
    # Slots are exploded from a few small rows, so Spark can't estimate the parallelism needed or the output size.
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_slots // _SLOTS_PER_TASK,
    )
    slots = materialize(
        _map_slots_to_blocks(
            _sample_shard_counts(sources, config, num_partitions),
            sources,
            config,
            num_partitions,
        )
    )
    return MixPlan(
        docs,
        config,
        sources,
        materialize(_assign_offsets(doc_sizes, sources, config)),
        slots,
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words sampled per document, with round-robin source weights 5, 2 and 1 and at most three passes."""
    return plan_mix(read_documents(spark, sf_dir)).report()


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a keyed pseudorandom permutation of [0, `size`), without a lookup table or sort.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which works for any size.
    """

    def apply_round(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - position, size)
        return when(
            xxhash64(key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_STEPS)), index.cast("bigint"), apply_round
    )


def _fingerprint() -> Column:
    return xxhash64(isnull("source"), "source", "text").alias("fingerprint")


def _document_join_key(fingerprint: Column) -> Column:
    """Build a non-null document join key. A struct key would be cast, causing a second shuffle of the texts."""
    return concat_ws(":", "doc_id", fingerprint).alias("identity")


def _exclusive_prefix_sum(column: str, window: Window) -> Column:
    return coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _with_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's token target. The unpartitioned windows only process one row per source.

    Sources reach their limit in ascending order of limit / weight. For each source, compute the tokens per unit of
    weight left for the rest, assuming all preceding sources are capped. The final rate is the maximum of these.
    """
    global_window = Window.partitionBy()
    source_no = (
        row_number().over(
            Window.orderBy(col("source").cast("string").cast("binary").asc_nulls_last())
        )
        - 1
    )
    weighted = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumns(
            {"source_no": source_no, "limit": col("source_size") * config.max_passes}
        )
        .withColumn("weight", config.weighting(col("source"), col("source_no")))
    )
    limit_per_weight = try_divide("limit", "weight")
    asc_window = Window.orderBy(limit_per_weight.asc_nulls_last(), asc("source_no"))
    desc_window = Window.orderBy(limit_per_weight.desc_nulls_first(), desc("source_no"))
    remaining_tokens = F.sum("source_size").over(global_window) * float(
        config.share
    ) - _exclusive_prefix_sum("limit", asc_window)
    with_rates = weighted.withColumn(
        "rate", try_divide(remaining_tokens, F.sum("weight").over(desc_window))
    )
    final_rate = coalesce(F.max("rate").over(global_window), lit(0))
    target = least(col("limit").cast("double"), col("weight") * final_rate)
    return with_rates.select(
        "source", "source_no", "source_size", target.alias("target")
    )


def _with_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's token `quota`, block count (`blocks`) and slot count (`tickets`)."""
    block_size = config.block_tokens
    slot_count_sql = f"IF(quota = 0, 0, quota div source_size * blocks + (quota % source_size + {block_size - 1}) div {block_size})"
    return (
        sources.selectExpr(
            "*",
            "bigint(round(target)) AS quota",
            f"(source_size + {block_size - 1}) div {block_size} AS blocks",
        )
        .withColumn("tickets", expr(slot_count_sql))
        .withColumn(
            "first_ticket",
            _exclusive_prefix_sum("tickets", Window.orderBy("source_no")),
        )
        .withColumn("all_tickets", F.sum("tickets").over(Window.partitionBy()))
    )


def _assign_offsets(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign document offsets. The prefix sum is bucketed by hash range, so no window partition holds a whole source."""
    range_bits = doc_sizes.count().bit_length() // 2 + 1
    source_key = struct("source").alias("name")
    bucketed = (
        join_dimension(
            doc_sizes.select("*", source_key),
            sources.select(source_key, "source_no"),
            "name",
        )
        .select("doc_id", "fingerprint", "size", "source_no")
        .withColumn("order", xxhash64(lit(config.seed), "doc_id", "fingerprint"))
        .withColumn("range", shiftright("order", 64 - range_bits))
    )
    base_offset = _exclusive_prefix_sum(
        "size", Window.partitionBy("source_no").orderBy("range")
    ).alias("base")
    range_sizes = bucketed.groupBy("source_no", "range").agg(
        F.sum("size").alias("size")
    )
    local_offset = _exclusive_prefix_sum(
        "size",
        Window.partitionBy("source_no", "range").orderBy(
            "order", "doc_id", "fingerprint"
        ),
    )
    return (
        bucketed.withColumn("within", local_offset)
        .join(
            range_sizes.select("source_no", "range", base_offset),
            ["source_no", "range"],
        )
        .selectExpr(
            "doc_id", "fingerprint", "size", "source_no", "base + within AS offset"
        )
    )


def _sample_shard_counts(
    sources: DataFrame, config: MixConfig, num_partitions: int
) -> DataFrame:
    """Sample slots into shards without replacement, and return the `count` per `shard` and `source_no`."""
    shard_size = config.shard_blocks
    slots = (
        sources.filter("tickets > 0")
        .withColumn(
            "bundle", expr(f"explode(sequence(0L, tickets - 1, {shard_size}L))")
        )
        .repartition(num_partitions, "source_no", "bundle")
        .withColumn(
            "ticket",
            expr(
                f"explode(sequence(bundle, least(bundle + {shard_size}, tickets) - 1))"
            ),
        )
    )
    permuted_index = permute_index(
        col("first_ticket") + col("ticket"), col("all_tickets"), lit(config.seed)
    )
    return (
        slots.withColumn("draw", permuted_index)
        .groupBy(expr(f"draw div {shard_size} AS shard"), "source_no")
        .count()
    )


def _map_slots_to_blocks(
    shard_counts: DataFrame, sources: DataFrame, config: MixConfig, num_partitions: int
) -> DataFrame:
    """Number each source's slots across shards and map them to blocks. A partial block comes last in every pass."""
    block_size = config.block_tokens
    with_offsets = shard_counts.withColumn(
        "before",
        _exclusive_prefix_sum(
            "count", Window.partitionBy("source_no").orderBy("shard")
        ),
    )
    slots = (
        with_offsets.join(sources, "source_no", "left")
        .repartition(num_partitions, "shard")
        .withColumn("turn", expr("explode(sequence(before, before + count - 1))"))
        .selectExpr(
            "*",
            "turn div blocks AS pass_no",
            "turn % blocks AS index",
            f"source_size div {block_size} AS full",
        )
    )
    permutation_key = xxhash64(lit(config.seed), "source", "pass_no")
    permuted_index = permute_index(col("index"), col("full"), permutation_key)
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(permutation_key, "index"), "source_no", "turn"
    )
    return slots.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "source_no",
        "pass_no",
        when(col("index") < col("full"), permuted_index)
        .otherwise(col("index"))
        .alias("block"),
        expr(
            f"least({block_size}, least(source_size, quota - pass_no * source_size) - index * {block_size}) AS tokens"
        ),
    )
