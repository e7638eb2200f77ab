"""Condition reports: comorbidity pairs and approximate distinct patient counts from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from guarded_lake.catalog import MartEntry
from guarded_lake.lake import Lake
from guarded_lake.operators.cooccurrence import find_frequent_pairs
from guarded_lake.operators.validation import valid_rows
from guarded_lake.policy import RUN_DATE, MIN_PUBLISHED_COUNT
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.sources.tables import PartitionedTable

# 2^14 registers: at most about 8 KB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14
SKETCH_MART = MartEntry(
    "condition_patient_sketches", ["conditions"], {"code": "string", "sketch": "binary"}
)


def comorbidities(
    records: Records, min_patients: int = MIN_PUBLISHED_COUNT
) -> DataFrame:
    """Return pairs of condition codes that co-occur in at least `min_patients` patients, with their lift."""
    diagnoses = records.valid("conditions").select("patient", "code").distinct()
    pairs = find_frequent_pairs(diagnoses.toDF("basket", "item"), min_patients)
    patient_count = diagnoses.agg(count_distinct("patient")).scalar()
    lift = col("baskets_both") / col("baskets_a") * patient_count / col("baskets_b")
    return pairs.select("item_a", "item_b", "baskets_both", lift).toDF(
        "code_a", "code_b", "patients_both", "lift"
    )


def patient_sketch_table(lake: Lake) -> PartitionedTable:
    """Return the table that stores one HyperLogLog sketch of patient tokens per code and delivery."""
    return lake.mart(SKETCH_MART.name, SKETCH_MART.types)


def store_patient_sketches(lake: Lake, conditions: DataFrame) -> None:
    """Write a patient sketch per code and delivery. IDs are tokenized to prevent membership inference on known IDs."""
    sketch = hll_sketch_agg(lake.cipher.token("patient"), SKETCH_PRECISION).alias(
        "sketch"
    )
    grouped = valid_rows(conditions, lake.policies["conditions"]).groupBy(
        "code", RUN_DATE
    )
    lake.store_mart(SKETCH_MART, grouped.agg(sketch))


def estimate_distinct_patients(lake: Lake) -> DataFrame:
    """Estimate distinct patients per code and delivery from sketches alone. Per-code totals have a null run date."""
    grouped = (
        patient_sketch_table(lake)
        .read()
        .groupingSets([["code", RUN_DATE], ["code"]], "code", RUN_DATE)
    )
    return grouped.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patient_estimate")
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of conditions that occur in the same patients."""
    return comorbidities(Records.from_folder(spark, data_dir))


def approx_patients_per_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store patient sketches per condition and delivery, then use them to estimate distinct patient counts."""
    lake = create_sandbox_lake(spark)
    store_patient_sketches(
        lake, Records.from_folder(spark, data_dir).delivered("conditions")
    )
    return estimate_distinct_patients(lake)
