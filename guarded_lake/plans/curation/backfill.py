"""Resumable backfill of deliveries. After an interruption, only the in-progress run dates are reprocessed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from guarded_lake.lake import Lake
from guarded_lake.operators.shaping import collect_run_dates
from guarded_lake.plans.curation.accounting import (
    RUN_DATES_PER_WRITE,
    count_stored_rows,
)
from guarded_lake.plans.curation.deliveries import store_deliveries
from guarded_lake.policy import RUN_DATE
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import create_local_df


class Backfill:
    """A named backfill that checkpoints its progress solely through marker files in the lake."""

    def __init__(self, lake: Lake, name: str = "default"):
        self._lake = lake
        self._attempts = lake.root.child("backfills", name, "attempts")
        self._finished = lake.root.child("backfills", name, "finished")

    def finished(self) -> dict[str, int]:
        """Map each run date completed for all tables to the attempt that completed it."""
        markers = [name.partition("-") for name in self._finished.names()]
        return {
            unquote(run_date): int(attempt)
            for attempt, _, run_date in markers
            if attempt.isdigit()
        }

    def pending(self, run_dates: Iterable[str]) -> list[str]:
        """Return the unfinished dates in `run_dates`, oldest first."""
        return sorted(set(run_dates) - self.finished().keys())

    def run(
        self,
        deliveries: Mapping[str, DataFrame],
        run_dates: Sequence[str],
        step: int = RUN_DATES_PER_WRITE,
    ) -> list[str]:
        """Curate the pending run dates in batches of `step`, oldest first, and return them.

        Run dates partially written by an earlier attempt are overwritten.
        """
        attempt = 1 + sum(name.isdigit() for name in self._attempts.names())
        self._attempts.add_file(str(attempt))
        pending = self.pending(run_dates)
        for start in range(0, len(pending), step):
            store_deliveries(self._lake, deliveries, pending[start : start + step])
            for run_date in pending[start : start + step]:
                self._finished.add_file(f"{attempt}-{quote(run_date, safe='')}")
        return pending

    def report(self, tables: Sequence[str]) -> DataFrame:
        """Return stored row counts per table and completed run date, with the attempt that completed it."""
        finished = self.finished()
        attempts = create_local_df(
            self._lake.spark, finished.items(), "run_date string, finished_by int"
        )
        counts = count_stored_rows(self._lake, tables, list(finished)).join(
            attempts, RUN_DATE
        )
        return counts.select(
            "table_name", RUN_DATE, "finished_by", "curated_rows", "rejected_rows"
        )


def backfill_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a backfill failing partway through a run date, resume it, and report the stored row counts.

    The first attempt completes half of the run dates and writes only the conditions table for the next one.
    """
    lake = create_sandbox_lake(spark)
    deliveries = Records.from_folder(spark, data_dir).deliveries(
        "conditions", "procedures"
    )
    run_dates = collect_run_dates(*deliveries.values())
    midpoint = len(run_dates) // 2
    Backfill(lake).run(deliveries, run_dates[:midpoint])
    store_deliveries(
        lake,
        {"conditions": deliveries["conditions"]},
        run_dates[midpoint : midpoint + 1],
    )

    resumed = Backfill(lake)
    resumed.run(deliveries, run_dates)
    return resumed.report(list(deliveries))
