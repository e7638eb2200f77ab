"""Prefix sums and consecutive row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned

# Bit widths that split a 64-bit position into nested blocks, innermost first.
_BLOCK_BITS = (18, 22, 24)
_SIGN_BIT = -(2**63)


def with_row_numbers(df: DataFrame, position: Column, output_col: str) -> DataFrame:
    """Add zero-based row numbers ordered by `position`, a unique bigint that may have gaps."""
    return with_prefix_sum(df, position, lit(1), output_col)


def with_prefix_sum(
    df: DataFrame, position: Column, weight: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of `weight` ordered by `position`, a unique bigint that may have gaps.

    Rows are summed within blocks of adjacent positions, and each block's offset is computed recursively from
    the block totals. The block width bounds the size of each window partition, regardless of how positions
    are distributed. `df` is scanned twice, so materialize it first if it is expensive to compute.
    """
    # A non-nullable position stops the joins from inferring null filters, so the upper levels can share one scan.
    unsigned_position = coalesce(position.cast("bigint"), lit(0)).bitwiseXOR(
        lit(_SIGN_BIT)
    )
    weighted = df.withColumns({"_position": unsigned_position, "_weight": weight})
    return _with_block_prefix_sum(weighted, _BLOCK_BITS).select(
        *df.columns, col("_before").alias(output_col)
    )


def _with_block_prefix_sum(df: DataFrame, block_bits: Sequence[int]) -> DataFrame:
    """Add `_before`, the exclusive prefix sum of `_weight` ordered by `_position`."""
    df = df.withColumn("_block", shiftrightunsigned("_position", block_bits[0]))
    block_window = Window.partitionBy("_block").orderBy("_position")
    running_total = F.sum("_weight").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = df.withColumn("_before", running_total - col("_weight"))
    if len(block_bits) == 1:
        return local_sums
    block_totals = df.groupBy(col("_block").alias("_position")).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets = _with_block_prefix_sum(block_totals, block_bits[1:]).selectExpr(
        "_position AS _block", "_before AS _offset"
    )
    return local_sums.join(offsets, "_block").withColumn(
        "_before", col("_before") + col("_offset")
    )
