"""Visit counts with patient-level differential privacy."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from secrets import SystemRandom

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from guarded_lake.operators.dedupe import get_first_per_key
from guarded_lake.plans.marts.visit_grid import (
    ENCOUNTER_CLASSES,
    GRID_KEY,
    REPORTED_MONTHS,
    visits_on_grid,
)
from guarded_lake.policy import today
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import create_local_df, union_all

MAX_VISITS_PER_PATIENT = 10


def private_volume(
    records: Records,
    epsilon: float = 1.0,
    visits_per_patient: int = MAX_VISITS_PER_PATIENT,
    months: Sequence[str] = REPORTED_MONTHS,
) -> DataFrame:
    """Count encounters per month and class and add Laplace noise, including to empty cells.

    Each call consumes `epsilon` of the privacy budget. To bound sensitivity, only each patient's first
    `visits_per_patient` encounters by ID are counted. Noise comes from the operating system's random source
    because the seed of Spark's generator would be exposed in query plans and logs.
    """
    rng = SystemRandom()
    rate = epsilon / visits_per_patient
    capped_visits = get_first_per_key(
        visits_on_grid(records, months), ["patient"], ["id"], keep=visits_per_patient
    )
    grid = product(months, ENCOUNTER_CLASSES)
    noise_rows = [
        (*cell, rng.expovariate(rate) - rng.expovariate(rate)) for cell in grid
    ]
    noise = create_local_df(
        capped_visits.sparkSession,
        noise_rows,
        "month string, encounter_class string, noise double",
    )
    return (
        union_all([capped_visits, noise])
        .groupBy(*GRID_KEY)
        .agg((count("id") + F.sum("noise")).alias("noisy_count"))
    )


def noisy_encounter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish differentially private monthly visit counts by encounter class."""
    volume = private_volume(Records.from_folder(spark, data_dir))
    return create_sandbox_lake(spark).publish_mart(
        "private_encounter_volume", volume, today(), ["encounters"]
    )
