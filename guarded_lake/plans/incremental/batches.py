"""Split deliveries into batches for incremental processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from guarded_lake.policy import RUN_DATE


def split_initial_and_incremental(deliveries: DataFrame) -> list[DataFrame]:
    """Split deliveries into an initial load (all earlier run dates) and an incremental batch (the latest run date)."""
    latest_run_date = lit(deliveries.agg(F.max(RUN_DATE)).first()[0])
    return [
        deliveries.filter(col(RUN_DATE) < latest_run_date),
        deliveries.filter(col(RUN_DATE) == latest_run_date),
    ]
