"""Estimate the expected cost of each encounter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log2,
    lower,
    struct,
    when,
)

from guarded_lake.functions.parsing import parse_date, parse_number
from guarded_lake.operators.joins import join_dimension
from guarded_lake.records import Records
from guarded_lake.session import materialize

SCORED_YEAR = 2025

# Cost factors and their input columns, from coarsest to finest. Each is fitted to the residuals of the previous ones.
PRICE_FACTORS = {
    "by_class": ("encounter_class",),
    "by_length": ("encounter_class", "length_band"),
    "by_organization": ("organization",),
}
# Pseudo-count that shrinks each factor towards 1, equivalent to this many extra encounters with zero residual.
PRIOR_VISITS = 2
# Bound on log costs that keeps the product of factors finite and positive for any input.
_LOG_COST_LIMIT = 700


def expected_costs(records: Records, year: int = SCORED_YEAR) -> DataFrame:
    """Return id, actual_cost and expected_cost for the encounters in `year`, using a model trained on earlier years.

    The model multiplies a base price by `PRICE_FACTORS` and is fitted in log space so that outliers don't dominate.
    A single pass aggregates the encounters per combination of inputs. Values not seen in training get a factor of 1.
    """
    columns = (
        "id",
        "start_at",
        "stop_at",
        "organization",
        "encounter_class",
        "total_cost",
    )
    cost = parse_number("total_cost")
    nights = datediff(parse_date("stop_at"), parse_date("start_at"))
    encounters = records.current("encounters", *columns).withColumns(
        {
            "year": F.year(parse_date("start_at")),
            "actual_cost": when(cost > 0, cost),
            "encounter_class": lower("encounter_class"),
            "length_band": when(nights >= 0, F.round(4 * log2(nights + 1)).cast("int")),
        }
    )
    encounters = encounters.withColumns(
        {name: struct(*inputs) for name, inputs in PRICE_FACTORS.items()}
    )
    factors = materialize(
        _fit_cost_factors(
            encounters.filter((col("year") < year) & isnotnull("actual_cost"))
        )
    )

    scored_df = encounters.filter(col("year") == year)
    log_cost = coalesce(factors.agg(F.max("log_base")).scalar(), lit(0.0))
    for name in PRICE_FACTORS:
        scored_df = join_dimension(
            scored_df,
            factors.groupBy(name).agg(F.max(f"log_{name}").alias(f"log_{name}")),
            name,
            "left",
        )
        log_cost += coalesce(f"log_{name}", lit(0.0))
    return scored_df.select(
        "id", "actual_cost", exp(_clamp_log_cost(log_cost)).alias("expected_cost")
    )


def _fit_cost_factors(encounters: DataFrame) -> DataFrame:
    """Fit the cost factors and return one row per combination of inputs, with log_base and the log of each factor."""
    totals_df = encounters.groupBy(*PRICE_FACTORS).agg(
        count("*").alias("visits"),
        F.sum(_clamp_log_cost(log("actual_cost"))).alias("left_over"),
    )
    fitted_df = totals_df.withColumn(
        "log_base", totals_df.agg(F.sum("left_over") / F.sum("visits")).scalar()
    )
    factor_column = "log_base"
    for name in PRICE_FACTORS:
        fitted_df = fitted_df.withColumn(
            "left_over", col("left_over") - col("visits") * col(factor_column)
        )
        window = Window.partitionBy(name)
        factor_column = f"log_{name}"
        log_factor = F.sum("left_over").over(window) / (
            F.sum("visits").over(window) + PRIOR_VISITS
        )
        fitted_df = fitted_df.withColumn(factor_column, log_factor)
    return fitted_df


def _clamp_log_cost(log_cost: Column) -> Column:
    return greatest(least(log_cost, lit(_LOG_COST_LIMIT)), lit(-_LOG_COST_LIMIT))


def encounter_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of each 2025 encounter, for imputing unparseable costs and detecting outliers."""
    return expected_costs(Records.from_folder(spark, data_dir))
