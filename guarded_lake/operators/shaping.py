"""Small DataFrame and column helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, transform

from guarded_lake.policy import RUN_DATE
from guarded_lake.session import union_all


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that downstream filters can reference without re-evaluating an expensive expression.

    The optimiser inlines a projected expression into every downstream filter, but not through a generator.
    """
    return df.withColumn(output_col, explode(array(expr)))


def break_codegen_fusion(expr: Column) -> Column:
    """Wrap a cheap expression in an identity lambda to exclude its projection from whole-stage codegen.

    The JVM does not JIT-compile methods larger than 8,000 bytes, and CSV parsing alone nearly reaches that limit.
    """
    return transform(array(expr), lambda x: x)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with a column of `df`."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def cells(
    df: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `value_cols` into rows of `id_cols`, `column_name` and `cell`, keeping nulls."""
    return df.unpivot(list(id_cols), list(value_cols), "column_name", "cell")


def with_table_name(df: DataFrame, table_name: str) -> DataFrame:
    """Prepend a `table_name` column that identifies the rows in a union with other tables."""
    return df.select(lit(table_name).alias("table_name"), "*")


def filter_by_run_dates(df: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    return df.filter(col(RUN_DATE).isin(list(run_dates)))


def total(column: Column | str) -> Column:
    """Sum a column, returning zero instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def collect_run_dates(*dfs: DataFrame) -> list[str]:
    """Collect the sorted, distinct run dates of the DataFrames. The result is only one short string per delivery."""
    run_dates_df = union_all(df.select(RUN_DATE) for df in dfs).distinct()
    return sorted(row[RUN_DATE] for row in run_dates_df.collect())
