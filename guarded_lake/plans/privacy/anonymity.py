"""Measure re-identification risk from birth year, zip and gender, and generalize them to reach k-anonymity."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    nullif,
    struct,
    substring,
    when,
)

from guarded_lake.functions.parsing import floor_to_bin
from guarded_lake.operators.joins import join_dimension
from guarded_lake.policy import BIRTH_YEAR
from guarded_lake.records import Records
from guarded_lake.session import union_all

MIN_GROUP_SIZE = 5


class GeneralizationLevel(NamedTuple):
    """Quasi-identifier granularity: birth year bin width, zip prefix length and whether gender is included."""

    birth_years: int
    zip_characters: int
    with_gender: bool


GENERALIZATION_LEVELS = (
    GeneralizationLevel(1, 5, True),
    GeneralizationLevel(5, 3, True),
    GeneralizationLevel(10, 2, True),
    GeneralizationLevel(20, 1, True),
    GeneralizationLevel(20, 0, False),
)


def group_risks(records: Records, min_size: int = MIN_GROUP_SIZE) -> DataFrame:
    """Return the size and condition diversity of each patient group by gender, zip and birth decade.

    A group is at risk if it has fewer than `min_size` patients, or if all of them share a condition code, in
    which case group membership alone discloses the condition.
    """
    quasi_identifiers = ["gender", "zip", "birth_decade"]
    patients = records.current("patients", "id", "gender", "zip", BIRTH_YEAR).select(
        col("id").alias("patient"),
        "gender",
        "zip",
        floor_to_bin(col(BIRTH_YEAR)).alias("birth_decade"),
    )
    diagnoses = join_dimension(
        records.valid("conditions").select("patient", "code").distinct(),
        patients,
        "patient",
    )
    # Patient rows get a null code in the union, so the null-code count is the group size.
    code_counts = (
        union_all([diagnoses, patients]).groupBy(*quasi_identifiers, "code").count()
    )
    group_stats = code_counts.groupBy(*quasi_identifiers).agg(
        expr("max(count) FILTER (WHERE code IS NULL) AS patients"),
        count("code").alias("distinct_codes"),
        expr("coalesce(max(count) FILTER (WHERE code IS NOT NULL), 0) AS sharing"),
    )
    return group_stats.selectExpr(
        *quasi_identifiers,
        "patients",
        "distinct_codes",
        "sharing / patients AS top_code_share",
        f"patients < {min_size} OR sharing = patients AS at_risk",
    )


def generalize(records: Records, min_size: int = MIN_GROUP_SIZE) -> DataFrame:
    """Generalize quasi-identifiers to reach k-anonymity with k = `min_size`.

    Each patient is released at the first of `GENERALIZATION_LEVELS` where at least `min_size` unreleased patients
    share the same values. Any remaining patients are suppressed: their values are null and their level is
    `len(GENERALIZATION_LEVELS)`. Patients who match at the finest level always get the same result, so the levels
    are applied to counts per combination of values rather than to individual patients.
    """
    quasi_identifiers = struct(
        BIRTH_YEAR,
        _zip_prefix(col("zip"), GENERALIZATION_LEVELS[0]).alias("zip"),
        "gender",
    )
    patients = records.current("patients", "id", BIRTH_YEAR, "zip", "gender").select(
        "id", quasi_identifiers.alias("exact")
    )
    combinations = (
        patients.groupBy("exact")
        .count()
        .withColumns({"release": _generalize_to_level(0), "size": col("count")})
    )
    is_released = col("size") >= min_size
    for level_index in range(1, len(GENERALIZATION_LEVELS)):
        # Each released combination has its own window partition, so the coarse partitions hold only the few remaining.
        release = when(is_released, col("release")).otherwise(
            _generalize_to_level(level_index)
        )
        generalized = combinations.withColumn("release", release)
        group_window = Window.partitionBy("release", when(is_released, col("exact")))
        combinations = generalized.withColumn(
            "size", greatest("size", F.sum("count").over(group_window))
        )
    release_lookup = combinations.select(
        "exact", when(is_released, col("release")).alias("release")
    )
    return (
        join_dimension(patients, release_lookup, "exact")
        .select("id", "release.*")
        .fillna(len(GENERALIZATION_LEVELS), ["release_level"])
    )


def _generalize_to_level(level_index: int) -> Column:
    level = GENERALIZATION_LEVELS[level_index]
    quasi_identifiers = col("exact")
    return struct(
        lit(level_index).alias("release_level"),
        floor_to_bin(quasi_identifiers[BIRTH_YEAR], level.birth_years).alias(
            "birth_from"
        ),
        _zip_prefix(quasi_identifiers["zip"], level).alias("zip_prefix"),
        when(lit(level.with_gender), quasi_identifiers["gender"]).alias("gender"),
    )


def _zip_prefix(zip_code: Column, level: GeneralizationLevel) -> Column:
    return nullif(substring(zip_code, 1, level.zip_characters), lit(""))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the re-identification and condition disclosure risk of the columns visible to analysts."""
    return group_risks(Records.from_folder(spark, data_dir))


def generalize_to_k_anonymity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize birth year, zip and gender until every released patient is in a group of at least five."""
    return generalize(Records.from_folder(spark, data_dir))
