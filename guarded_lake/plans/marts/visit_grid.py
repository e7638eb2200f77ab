"""The fixed grid of months and encounter classes used to publish and forecast volumes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from guarded_lake.functions.parsing import month_label
from guarded_lake.records import Records

ENCOUNTER_CLASSES = (
    "ambulatory",
    "wellness",
    "outpatient",
    "urgentcare",
    "emergency",
    "inpatient",
)
REPORTED_MONTHS = tuple(
    f"{year}-{month:02d}" for year in range(2023, 2026) for month in range(1, 13)
)
GRID_KEY = ["month", "encounter_class"]


def visits_on_grid(records: Records, months: Sequence[str]) -> DataFrame:
    """Filter encounters to the given `months` and `ENCOUNTER_CLASSES`.

    Returns id, patient, month and the lower-cased encounter_class.
    """
    encounters = records.current(
        "encounters", "id", "patient", "start_at", "encounter_class"
    )
    keyed_df = encounters.withColumns(
        {"month": month_label("start_at"), "encounter_class": lower("encounter_class")}
    )
    is_on_grid = col("month").isin(list(months)) & col("encounter_class").isin(
        list(ENCOUNTER_CLASSES)
    )
    return keyed_df.filter(is_on_grid).drop("start_at")
