"""Referential integrity and plausibility checks for records that pass null validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    trim,
    when,
)

from guarded_lake.functions.parsing import parse_date, parse_number
from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.shaping import with_table_name, total
from guarded_lake.records import Records
from guarded_lake.session import create_local_df, union_all

# Failure predicate for each encounter rule. Comparisons with an unparseable date or unknown patient are not flagged.
PLAUSIBILITY_RULES = {
    "bad_start": "start_day IS NULL",
    "bad_stop": "stop_at IS NOT NULL AND stop_day IS NULL",
    "stop_before_start": "stop_day < start_day",
    "bad_cost": "total_cost IS NOT NULL AND (cost IS NULL OR cost < 0)",
    "before_birth": "start_day < birth_day",
    "after_death": "start_day > death_day",
}

# Predicates selecting the clinical rows counted in each column of the referential integrity report.
LINK_CHECKS = {
    "checked_rows": "true",
    "unknown_patient": "patient_known IS NULL",
    "unknown_encounter": "visit_patient IS NULL",
    "patient_mismatch": "visit_patient != patient",
    "sound_rows": "patient_known AND visit_patient = patient",
}


def broken_links(records: Records) -> DataFrame:
    """Count rows per clinical table that reference an unknown patient or encounter, or another patient's encounter."""
    tables = [
        table
        for table, policy in records.policies.items()
        if "encounter" in policy.columns
    ]
    references = union_all(
        with_table_name(records.current(table, "patient", "encounter"), table)
        for table in tables
    )
    reference_counts = references.groupBy("table_name", "patient", "encounter").count()
    patients = (
        records.valid("patients")
        .selectExpr("id AS patient")
        .distinct()
        .withColumn("patient_known", lit(True))
    )
    visits = records.current("encounters", "id", "patient").toDF(
        "encounter", "visit_patient"
    )
    joined = join_dimension(
        join_dimension(reference_counts, patients, "patient", "left"),
        visits,
        "encounter",
        "left",
    )
    table_spine = create_local_df(
        references.sparkSession, zip(tables), "table_name string"
    )
    count_exprs = [
        total(when(expr(check), col("count"))).alias(name)
        for name, check in LINK_CHECKS.items()
    ]
    return union_all([joined, table_spine]).groupBy("table_name").agg(*count_exprs)


def reference_repairs(records: Records) -> DataFrame:
    """Count patient references that match no valid patient, and the valid rows using them, per table and verdict.

    After trimming and lowercasing, a reference is 'repairable' if it matches exactly one patient ID, 'ambiguous'
    if it matches several, and 'unknown' otherwise. Rows are aggregated per reference before any join.
    """

    def normalize_id(column: str) -> Column:
        return lower(trim(column)).alias("folded")

    patient_ids = records.valid("patients").selectExpr("id AS patient").distinct()
    normalized_id_counts = patient_ids.groupBy(normalize_id("patient")).agg(
        count("*").alias("ids")
    )
    references = union_all(
        with_table_name(records.valid(table).select("patient"), table)
        for table, policy in records.policies.items()
        if policy.subject == "patient"
    )
    unmatched = (
        references.groupBy("table_name", "patient")
        .count()
        .join(patient_ids, "patient", "left_anti")
    )
    verdict = expr(
        "CASE WHEN ids = 1 THEN 'repairable' WHEN ids > 1 THEN 'ambiguous' ELSE 'unknown' END AS verdict"
    )
    return (
        join_dimension(
            unmatched.select("*", normalize_id("patient")),
            normalized_id_counts,
            "folded",
            "left",
        )
        .groupBy("table_name", verdict)
        .agg(count("*").alias("reference_count"), F.sum("count").alias("row_count"))
    )


def implausible_encounters(records: Records) -> DataFrame:
    """Return one row per encounter and failed rule in `PLAUSIBILITY_RULES`."""
    encounters = records.current(
        "encounters", "id", "patient", "start_at", "stop_at", "total_cost"
    ).withColumns(
        {
            "start_day": parse_date("start_at"),
            "stop_day": parse_date("stop_at"),
            "cost": parse_number("total_cost"),
        }
    )
    patient_dates = records.current("patients", "id", "birthdate", "deathdate").select(
        col("id").alias("patient"),
        parse_date("birthdate").alias("birth_day"),
        parse_date("deathdate").alias("death_day"),
    )
    failed_rules = array(
        *[when(expr(rule), name) for name, rule in PLAUSIBILITY_RULES.items()]
    )
    results = join_dimension(encounters, patient_dates, "patient", "left").select(
        "id", explode(failed_rules).alias("failed_rule")
    )
    return results.filter(isnotnull("failed_rule"))


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conditions, medications, observations and procedures with invalid foreign keys."""
    return broken_links(Records.from_folder(spark, data_dir))


def repairable_patient_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows fail to match a patient only due to case or padding, which is easy to fix upstream."""
    return reference_repairs(Records.from_folder(spark, data_dir))


def encounter_plausibility_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag encounters with unparseable or impossible dates or costs."""
    return implausible_encounters(Records.from_folder(spark, data_dir))
