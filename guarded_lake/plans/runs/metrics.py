"""Collect and store the duration and peak memory usage of each pipeline stage."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from guarded_lake.lake import Lake
from guarded_lake.policy import RUN_DATE
from guarded_lake.session import to_ddl, is_local, create_local_df
from guarded_lake.sources.tables import PartitionedTable

# Enable executor memory polling while tasks run, including the memory of Python workers.
SAMPLING_SETTINGS = {
    "spark.executor.metrics.pollingInterval": "1s",
    "spark.executor.processTreeMetrics.enabled": "true",
}

_MEMORY_METRICS = ("JVMHeapMemory", "JVMOffHeapMemory", "ProcessTreePythonRSSMemory")
_METRIC_TYPES = {
    RUN_DATE: "string",
    "attempt": "string",
    "population": "bigint",
    "stage": "string",
    "started_at": "timestamp",
    "seconds": "double",
    "peak_memory_kb": "bigint",
    "session_memory_kb": "bigint",
}


def stage_metrics(lake: Lake) -> PartitionedTable:
    """Return the metrics table: one row per completed stage, partitioned per attempt so reruns overwrite nothing."""
    return PartitionedTable(
        lake.root.child("stage_metrics"), _METRIC_TYPES, (RUN_DATE, "attempt")
    )


class StageMeter:
    """Collects stage metrics for a single run attempt.

    `peak_memory_kb` is the peak usage of any executor during the stage's jobs, as reported to the driver.
    It is null if no sample was taken; see `SAMPLING_SETTINGS`. `session_memory_kb` is the peak usage of the
    driver JVM. In local mode the driver is also the executor, so the two are equal.
    """

    def __init__(self, lake: Lake, run_date: str):
        self._lake = lake
        self._run_date = run_date
        self._measured: list[tuple[str, datetime, float, int | None, int]] = []
        self._pools = list(
            getattr(
                lake.spark._jvm, "java.lang.management.ManagementFactory"
            ).getMemoryPoolMXBeans()
        )

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        spark = self._lake.spark
        tag = f"{name}-{uuid.uuid4().hex}"
        for pool in self._pools:
            pool.resetPeakUsage()
        started_at = datetime.now(timezone.utc)
        start = time.perf_counter()
        spark.sparkContext.addJobTag(tag)
        try:
            yield
        finally:
            spark.sparkContext.removeJobTag(tag)
        elapsed_seconds = time.perf_counter() - start
        driver_peak_kb = (
            sum(pool.getPeakUsage().getUsed() for pool in self._pools) // 1024
        )
        peak_kb = driver_peak_kb if is_local(spark) else _executor_peak_kb(spark, tag)
        self._measured.append(
            (name, started_at, elapsed_seconds, peak_kb, driver_peak_kb)
        )

    def store(self, population: int | None) -> None:
        """Append the collected metrics. `population` is the run's patient count, or None if it failed before counting."""
        attempt_id = uuid.uuid4().hex
        rows = [
            (self._run_date, attempt_id, population, *stage) for stage in self._measured
        ]
        stage_metrics(self._lake).replace(
            create_local_df(self._lake.spark, rows, to_ddl(_METRIC_TYPES)).coalesce(1)
        )


def _executor_peak_kb(spark: SparkSession, tag: str) -> int | None:
    """Return the peak executor memory of the tagged jobs, from the samples retained in the driver's status store."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    peaks = []
    jobs = filter(
        None, map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    )
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        peak_metrics = (
            jvm_context.statusStore().lastStageAttempt(stage_id).peakExecutorMetrics()
        )
        if peak_metrics.isDefined():
            peaks.append(sum(map(peak_metrics.get().getMetricValue, _MEMORY_METRICS)))
    return max(peaks, default=0) // 1024 or None
