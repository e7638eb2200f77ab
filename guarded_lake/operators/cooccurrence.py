"""Count how often two items from a fixed vocabulary co-occur in a basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    row_number,
    size,
    sort_array,
)

from guarded_lake.operators.joins import join_dimension

TILE_ITEMS = 128

_MASK_BITS = 63


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return pairs item_a < item_b found in at least `min_baskets` baskets, with baskets_both, baskets_a and baskets_b.

    `basket_items` has distinct rows of basket and item. Counts are exact, but candidates are pruned in two ways.
    Infrequent items are dropped, since they can't be in a frequent pair. The `min_baskets - 1` largest baskets can't
    make a pair frequent on their own, so they generate no pairs. They are instead encoded as a bitmask per item, which
    is used to complete the counts of pairs from the other baskets.
    """
    largest_first = [desc("count"), asc("basket")]
    largest = (
        basket_items.groupBy("basket")
        .count()
        .orderBy(*largest_first)
        .limit(min(min_baskets - 1, _MASK_BITS))
    )
    # The unpartitioned window and the broadcast handle at most _MASK_BITS rows.
    ranked = largest.withColumn(
        "place", row_number().over(Window.orderBy(*largest_first))
    )
    flagged = basket_items.join(
        broadcast(ranked.selectExpr("basket", "shiftleft(1L, place - 1) AS bit")),
        "basket",
        "left",
    )

    items = flagged.groupBy("item").agg(
        count("*").alias("baskets"), expr("coalesce(bit_or(bit), 0) AS mask")
    )
    items = items.filter(col("baskets") >= min_baskets)
    small_basket_items = join_dimension(
        flagged.filter(isnull("bit")), items, "item", "left_semi"
    )
    baskets = small_basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    pairs = count_item_pairs(baskets, "items", tile_items)
    for side in "ab":
        pairs = join_dimension(
            pairs,
            items.toDF(f"item_{side}", f"baskets_{side}", f"mask_{side}"),
            f"item_{side}",
        )
    pair_counts = pairs.withColumn(
        "baskets_both", expr("baskets + bit_count(mask_a & mask_b)")
    )
    return pair_counts.filter(col("baskets_both") >= min_baskets).select(
        "item_a", "item_b", "baskets_both", "baskets_a", "baskets_b"
    )


def count_item_pairs(
    baskets: DataFrame, items_col: str, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Count the `baskets` containing each pair item_a < item_b, given one sorted array of items per basket.

    To avoid a self-join, each basket's triangular pair matrix is split into tiles of bounded size. Grouping by tile
    merges identical tiles across baskets and spreads a large basket over many tasks. Each tile's pairs then feed
    directly into partial aggregation, so at most one row per pair and task is shuffled.
    """
    last_tile = f"(size(`{items_col}`) - 1) div {tile_items}"
    tiles = (
        baskets.filter(size(items_col) > 1)
        .selectExpr(f"`{items_col}`", f"explode(sequence(0, {last_tile})) AS tile_row")
        .selectExpr("*", f"explode(sequence(tile_row, {last_tile})) AS tile_column")
        .selectExpr(
            f"slice(`{items_col}`, int(tile_row) * {tile_items} + 1, {tile_items}) AS firsts",
            f"slice(`{items_col}`, int(tile_column) * {tile_items} + 1, {tile_items}) AS seconds",
        )
        .groupBy("firsts", "seconds")
        .count()
    )
    pairs = tiles.withColumn("item_a", explode("firsts")).withColumn(
        "item_b", explode("seconds")
    )
    return (
        pairs.filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("baskets"))
    )
