"""Cluster patients into segments by their condition codes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    expr,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.numbering import with_row_numbers
from guarded_lake.records import Records
from guarded_lake.session import materialize, materialize_with_total

NUM_SEGMENTS = 6


def build_patient_vectors(records: Records) -> DataFrame:
    """Return `patient`, `code_count` and `features`, an L2-normalized sparse vector with one dimension per code."""
    diagnoses = records.valid("conditions").select("patient", "code").distinct()
    indexed_codes = with_row_numbers(
        materialize(diagnoses.select("code").distinct()), xxhash64("code"), "dimension"
    )
    vocabulary, vocab_size = materialize_with_total(indexed_codes)
    indices = sort_array(collect_list("dimension")).alias("indices")
    patients = materialize(
        join_dimension(diagnoses, vocabulary, "code").groupBy("patient").agg(indices)
    )

    # Spark has no built-in function to create a sparse vector, so serialize its fields to JSON and parse as VectorUDT.
    values = expr("array_repeat(1 / sqrt(size(indices)), size(indices))").alias(
        "values"
    )
    vector_struct = struct(
        lit(0).alias("type"), lit(vocab_size).alias("size"), "indices", values
    ).alias("vector")
    features = from_json(
        to_json(struct(vector_struct)), StructType().add("vector", VectorUDT())
    )["vector"]
    return patients.select(
        "patient",
        size("indices").cast("bigint").alias("code_count"),
        features.alias("features"),
    )


def segment_patients(
    records: Records, segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Run k-means on L2-normalized condition vectors and return `patient`, `code_count` and `segment`."""
    vectors = build_patient_vectors(records)
    if vectors.isEmpty():
        return vectors.select("patient", "code_count", lit(0).alias("segment"))
    model = KMeans(k=segments, seed=seed, predictionCol="segment").fit(vectors)
    return model.transform(vectors).drop("features")


def patient_condition_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into six segments with similar sets of conditions."""
    return segment_patients(Records.from_folder(spark, data_dir))
