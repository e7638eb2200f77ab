"""The daily pipeline: ingest a bundle, curate it, check for plaintext leaks and build the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from guarded_lake.lake import Lake
from guarded_lake.plans.curation.accounting import curate_runs
from guarded_lake.plans.intake.landing import land_folder
from guarded_lake.plans.intake.reading import read_landed
from guarded_lake.plans.leaks.stored_cells import require_no_leaks
from guarded_lake.plans.marts.summaries import MARTS, build_marts
from guarded_lake.plans.runs.metrics import StageMeter
from guarded_lake.session import union_all


def run_pipeline(
    lake: Lake,
    source_dir: str,
    run_date: str,
    site_id: int = 0,
    known: DataFrame | None = None,
) -> DataFrame:
    """Run all stages on the CSV files in `source_dir` and return the `build_marts` report.

    If `known` values are given, the leak check also scans every column of the run for them.
    The run fails fast on the first stage error. Rerunning a date creates no duplicates. The duration and
    memory usage of completed stages are appended to the lake's stage metrics even if the run fails.
    """
    meter = StageMeter(lake, run_date)
    patient_count = None
    try:
        with meter.stage("ingestion"):
            land_folder(lake, source_dir, run_date, site_id)
        with meter.stage("curation"):
            deliveries = read_landed(lake, run_date)
            counts_df = curate_runs(lake, deliveries, [run_date])
            patient_count = sum(
                row.written_rows
                for row in counts_df.filter("table_name = 'patients'").collect()
            )
        with meter.stage("leak_check"):
            require_no_leaks(lake, known, run_date=run_date)
        with meter.stage("marts"):
            # Curation has just deduplicated this run, so duplicates can only come from other run dates.
            single_run_tables = [
                table
                for table in deliveries
                if lake.curated(table).partitions() == {(run_date,)}
            ]
            return build_marts(lake, run_date, deduplicated=single_run_tables)
    finally:
        meter.store(patient_count)


def read_combined_marts(lake: Lake, run_date: str) -> DataFrame:
    """Union a run's stored marts into one schema: mart, label (description or month), age_band and row_count."""
    return union_all(
        lake.mart(mart.name, mart.types)
        .read([(run_date,)])
        .select(
            lit(mart.name).alias("mart"),
            col(next(iter(mart.types))).alias("label"),
            (
                col("age_band") if "age_band" in mart.types else lit(None).cast("int")
            ).alias("age_band"),
            col(mart.measure).alias("row_count"),
        )
        for mart in MARTS.values()
    )
