"""Find all pairs of texts within edit distance 2, using an equi-join instead of an all-pairs comparison.

When a text is split into segments, two edits can affect at most two of them. Each text is therefore indexed with
one signature per pair of masked segments. Any text within two edits produces one of the same signatures when its
unmasked segments are read at the right offsets (based on Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, levenshtein, lit, when

from guarded_lake.operators.joins import join_dimension

MAX_EDITS = 2

# Maps minimum block size to segment count. More segments give longer, more selective signatures, but more of them.
SEGMENTS_BY_MIN_SIZE = {0: 3, 200: 5, 20_000: 8, 2_000_000: 12}


def find_fuzzy_pairs(
    texts: DataFrame, segments_by_min_size: dict[int, int] = SEGMENTS_BY_MIN_SIZE
) -> DataFrame:
    """Return block, text_a, text_b and distance for each pair of different texts in a block within edit distance 2.

    `texts` has distinct rows of block and text. Each pair appears once, with its two texts in no particular order.
    """
    segment_counts = [
        when(col("count") >= min_size, count)
        for min_size, count in segments_by_min_size.items()
    ]
    num_segments = greatest(lit(MAX_EDITS + 1), *segment_counts)
    blocks = (
        texts.groupBy("block")
        .count()
        .filter("count > 1")
        .select("block", num_segments.alias("segments"))
    )
    masked = (
        join_dimension(texts, blocks, "block")
        .selectExpr(
            "*",
            "length(text) AS length",
            "explode(sequence(0, segments - 2)) AS first_gap",
        )
        .selectExpr("*", "explode(sequence(first_gap + 1, segments - 1)) AS second_gap")
    )
    indexed = masked.selectExpr("*", "0 AS growth", "0 AS shift")
    # The longer text of a pair probes for the shorter one. Unless the gaps are adjacent, each contains one edit.
    probes = (
        masked.selectExpr("*", "explode(array(0, 1, 2)) AS growth")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS shift")
        .filter(
            "growth <= length AND IF(second_gap = first_gap + 1, shift = 0, abs(growth - shift) <= 1)"
        )
    )
    # Signatures take far more space than their texts. A sort-merge join can spill to disk, while a hash join can't.
    candidates = join_dimension(
        probes.select("block", _signature(), "growth", col("text").alias("text_b")),
        indexed.select("block", _signature(), col("text").alias("text_a")).hint(
            "merge"
        ),
        ["block", "signature"],
    )
    return (
        candidates.filter("growth > 0 OR text_a < text_b")
        .select(
            "block",
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", MAX_EDITS).alias("distance"),
        )
        .filter("distance > 0")
        .distinct()
    )


def _signature() -> Column:
    """Hash the substrings around two gaps, segmented as for a text `growth` shorter, with the middle moved by `shift`."""

    def offset(segment: str) -> str:
        return f"int(({segment}) * (length - growth) div segments)"

    prefix = f"left(text, {offset('first_gap')})"
    middle = f"substr(text, {offset('first_gap + 1')} + shift + 1, {offset('second_gap')} - {offset('first_gap + 1')})"
    suffix = f"right(text, length - growth - {offset('second_gap + 1')})"
    return expr(
        f"xxhash64(length - growth, first_gap, second_gap, {prefix}, {middle}, {suffix}) AS signature"
    )
