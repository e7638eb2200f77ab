"""Small-cell suppression for crosstabs, with complementary suppression so counts can't be derived from totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    expr,
    first,
    lag,
    lead,
    lit,
    row_number,
    substr,
    when,
)

from guarded_lake.operators.dedupe import get_first_per_key
from guarded_lake.session import materialize, union_all

# Cells are keyed internally by `row` and `col`. Their labels are prefixed to avoid colliding with `_TOTAL`.
_CELL_KEY = ["row", "col"]
_PREFIX = "="
_TOTAL = "total"


def suppress_with_totals(
    df: DataFrame,
    row_dimension: str,
    col_dimension: str,
    threshold: int,
    person: str | None = None,
) -> DataFrame:
    """Cross-tabulate two string columns and suppress counts below `threshold`. Totals have a null label.

    If `person` is given, the threshold applies to the number of distinct people instead of the row count.
    Returns the full grid with both dimensions, `suppressed` and `count`, which is null where suppressed.
    `col_dimension` must have low enough cardinality to pivot on, such as months.

    A suppressed cell is protected if it is a corner of a rectangle of suppressed cells: adding 1 to two opposite
    corners and subtracting 1 from the others changes no published figure. A row with a small count therefore has a
    second cell suppressed, and each pair of suppressed columns is also suppressed in the other row with the least
    information loss. Zeros among the suppressed cells are suppressed too, or readers could infer a lower bound of 1.
    """
    cell_key_exprs = [
        concat(lit(_PREFIX), dimension).alias(axis)
        for dimension, axis in zip((row_dimension, col_dimension), _CELL_KEY)
    ]
    per_person = df.groupBy(*cell_key_exprs, *[person] if person else []).count()
    person_count = count_distinct(person) if person else F.sum("count")
    counts = (
        per_person.cube(*_CELL_KEY)
        .agg(F.sum("count").alias("count"), person_count.alias("people"))
        .fillna(_TOTAL, _CELL_KEY)
    )
    crosstab = materialize(_suppress_within_rows(counts, threshold))
    cells = (
        union_all(
            [
                crosstab,
                _find_complementary_cells(crosstab).withColumn("hidden", lit(True)),
                _build_full_grid(crosstab),
            ]
        )
        .groupBy(*_CELL_KEY)
        .agg(
            coalesce(F.max("count"), lit(0)).alias("count"),
            (count_if("hidden") > 0).alias("hidden"),
        )
    )
    row_has_suppressed, col_has_suppressed = (
        F.max("hidden").over(Window.partitionBy(axis)) for axis in _CELL_KEY
    )
    flagged = cells.withColumn(
        "suppressed",
        col("hidden") | ((col("count") == 0) & row_has_suppressed & col_has_suppressed),
    )
    return flagged.select(
        _published_name("row").alias(row_dimension),
        _published_name("col").alias(col_dimension),
        "suppressed",
        when(~col("suppressed"), col("count")).alias("count"),
    )


def _suppress_within_rows(counts: DataFrame, threshold: int) -> DataFrame:
    """Flag small counts as `hidden`, plus the next smallest count in each non-total row that has only one."""
    is_small = col("people") < threshold
    row_window = Window.partitionBy("row").orderBy(~is_small, "count", "col")
    is_complementary = (row_number().over(row_window) == 2) & first(is_small).over(
        row_window
    )
    return counts.withColumn(
        "hidden", is_small | (is_complementary & ~_is_total("row"))
    ).drop("people")


def _find_complementary_cells(crosstab: DataFrame) -> DataFrame:
    """Find the cells that complete a rectangle for each suppressed cell with the least loss of published counts."""
    row_window = Window.partitionBy("row").orderBy("col")
    adjacent_col = coalesce(lead("col").over(row_window), lag("col").over(row_window))
    suppressed = crosstab.filter(col("hidden") & ~_is_total("row"))
    column_pairs = (
        suppressed.select("col", adjacent_col.alias("other_col"))
        .groupBy("col", "other_col")
        .count()
    )
    costs = crosstab.select(*_CELL_KEY, expr("IF(hidden, 0, count) AS cost"))
    other_costs = costs.toDF("row", "other_col", "other_cost")

    # A column pair suppressed in two rows already forms a rectangle. For the rest, the totals row is always a candidate.
    candidates = (
        column_pairs.filter("count = 1")
        .join(costs, "col")
        .join(other_costs, ["row", "other_col"])
    )
    pair_complements = get_first_per_key(
        candidates,
        ["col", "other_col"],
        [col("cost") + col("other_cost"), "row"],
        keep=2,
    )

    # Protect a suppressed total by reusing a column pair from a row in which its column is suppressed.
    suppressed_totals = costs.filter(_is_total("row") & (col("cost") == 0))
    candidates = column_pairs.join(suppressed_totals, "col").join(
        other_costs, ["row", "other_col"]
    )
    total_complements = get_first_per_key(
        candidates, ["col"], ["other_cost", "other_col"]
    )
    return union_all([pair_complements, total_complements]).select(
        "row", explode(array("col", "other_col")).alias("col")
    )


def _build_full_grid(crosstab: DataFrame) -> DataFrame:
    """Return every row and column combination of the crosstab, including empty cells."""
    col_labels = [
        label for (label,) in crosstab.filter(_is_total("row")).select("col").collect()
    ]
    return crosstab.filter(_is_total("col")).select(
        "row", explode(lit(col_labels).cast("array<string>")).alias("col")
    )


def _is_total(axis: str) -> Column:
    return col(axis) == _TOTAL


def _published_name(axis: str) -> Column:
    return when(~_is_total(axis), substr(axis, lit(len(_PREFIX) + 1)))
