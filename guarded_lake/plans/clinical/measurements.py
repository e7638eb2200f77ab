"""Standardize numeric measurements and estimate their quantiles."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    percentile_approx,
    regexp_extract,
    translate,
    when,
)

from guarded_lake.functions.parsing import parse_number
from guarded_lake.records import Records

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of each quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000

# A comma followed by three digits could be a thousands or decimal separator, so such values are not parsed.
_MEASUREMENT_PATTERN = r"\A *[<>]? *(-?[0-9]+(?:\.[0-9]+|,[0-9]{1,2})?) *\z"


class UnitConversion(NamedTuple):
    """A conversion to standard units, computed as (value + offset) * factor."""

    units: str
    factor: float
    offset: float = 0.0


# Metric conversions for the US customary units used by some source systems.
UNIT_CONVERSIONS = {
    "lb": UnitConversion("kg", 0.45359237),
    "in": UnitConversion("cm", 2.54),
    "°F": UnitConversion("°C", 5 / 9, offset=-32.0),
}


def standard_measurements(records: Records) -> DataFrame:
    """Parse observations into numeric values in metric units, excluding notes and the patient column.

    `handling` is the first match among 'no_number', 'limit' (e.g. '<0.1', with the operator stored in
    `comparator`), 'converted', 'reformatted' (padding or a decimal comma) and 'as_sent'.
    """
    columns = ("encounter", "code", "taken_at", "category", "obs_value", "units")
    measurements = records.current("observations", *columns).filter(
        "category IS DISTINCT FROM 'note'"
    )
    parsed = measurements.withColumn(
        "digits", regexp_extract("obs_value", _MEASUREMENT_PATTERN, 1)
    )
    parsed = parsed.withColumn(
        "number", translate("digits", ",", ".").try_cast("double")
    )

    value, units = col("number"), col("units")
    for source_unit, conversion in UNIT_CONVERSIONS.items():
        value = when(
            col("units") == source_unit,
            (col("number") + conversion.offset) * conversion.factor,
        ).otherwise(value)
        units = when(col("units") == source_unit, conversion.units).otherwise(units)
    comparator = expr("left(ltrim(obs_value), 1)")
    handling = (
        when(isnull("number"), "no_number")
        .when(comparator.isin("<", ">"), "limit")
        .when(col("units").isin(list(UNIT_CONVERSIONS)), "converted")
        .when(expr("digits != obs_value OR contains(digits, ',')"), "reformatted")
        .otherwise("as_sent")
    )
    return parsed.withColumn("handling", handling).select(
        "encounter",
        "code",
        "taken_at",
        when(col("handling") == "limit", comparator).alias("comparator"),
        value.alias("standard_value"),
        units.alias("units"),
        "handling",
    )


def measurement_ranges(records: Records) -> DataFrame:
    """Compute the count and approximate quantiles of numeric values per code and unit.

    Each task builds small mergeable sketches, which avoids shuffling all values for a code to one partition.
    """
    observations = records.current("observations", "code", "units", "obs_value")
    return (
        observations.withColumn("value", parse_number("obs_value"))
        .filter(isnotnull("value"))
        .groupBy("code", "units")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", list(QUANTILES.values()), RANK_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def standardize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw readings such as ' 72 ', '7,5', '<0.1' or weights in pounds into comparable numeric values."""
    return standard_measurements(Records.from_folder(spark, data_dir))


def approx_observation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 5th and 95th percentiles of every numeric measurement."""
    return measurement_ranges(Records.from_folder(spark, data_dir))
