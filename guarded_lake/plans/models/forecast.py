"""Forecast monthly encounter volume per encounter class."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from guarded_lake.plans.marts.visit_grid import (
    ENCOUNTER_CLASSES,
    GRID_KEY,
    REPORTED_MONTHS,
    visits_on_grid,
)
from guarded_lake.records import Records
from guarded_lake.session import create_local_df

HORIZON_MONTHS = 6
SEASONAL_HARMONICS = 2


def forecast_volume(
    records: Records,
    months: Sequence[str] = REPORTED_MONTHS,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return actual and forecast counts per class for the last `horizon` of `months`, which must be consecutive.

    The model is trained only on the earlier months. Spark aggregates the encounters to one count per month
    and class, so the data collected to the driver stays small regardless of input size.
    """
    counts_df = visits_on_grid(records, months).groupBy(*GRID_KEY).count()
    counts = np.zeros((len(months), len(ENCOUNTER_CLASSES)), dtype=np.int64)
    for month, encounter_class, count in counts_df.collect():
        counts[months.index(month), ENCOUNTER_CLASSES.index(encounter_class)] = count
    forecast = _extrapolate(counts[:-horizon], horizon)
    rows = [
        (month, encounter_class, int(actual), float(predicted))
        for month, actuals, forecasts in zip(
            months[-horizon:], counts[-horizon:], forecast
        )
        for encounter_class, actual, predicted in zip(
            ENCOUNTER_CLASSES, actuals, forecasts
        )
    ]
    schema = "month string, encounter_class string, actual_count bigint, forecast_count double"
    return create_local_df(counts_df.sparkSession, rows, schema)


def _extrapolate(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast total volume with a log-linear trend and yearly seasonality, then allocate it across classes.

    Allocation uses each class's share of the last 12 months, because low-volume classes are too noisy to fit
    their seasonality separately.
    """
    years = np.arange(len(history) + horizon) / 12
    fourier_terms = [
        fn(2 * np.pi * k * years)
        for k in range(1, SEASONAL_HARMONICS + 1)
        for fn in (np.sin, np.cos)
    ]
    design_matrix = np.column_stack([np.ones_like(years), years, *fourier_terms])
    coefficients = np.linalg.lstsq(
        design_matrix[:-horizon], np.log1p(history.sum(axis=1))
    )[0]
    totals = np.expm1(design_matrix[-horizon:] @ coefficients).clip(min=0)
    last_year_counts = history[-12:].sum(axis=0)
    return np.outer(totals, last_year_counts / max(last_year_counts.sum(), 1))


def encounter_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast encounter volume for July to December 2025 from the previous 30 months, alongside the actuals."""
    return forecast_volume(Records.from_folder(spark, data_dir))
