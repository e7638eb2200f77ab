"""Encounter cost reports, including associated medication and procedure costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from guarded_lake.functions.parsing import parse_number
from guarded_lake.operators.shaping import total
from guarded_lake.records import Records


def visit_costs(records: Records) -> DataFrame:
    """Sum encounter, medication and procedure costs by organization and class. Unparseable costs count as zero.

    Costs are pre-aggregated per encounter, so the joins are one-to-one and share the same partitioning.
    """
    cost = parse_number("total_cost")
    encounters = records.current(
        "encounters", "id", "organization", "encounter_class", "total_cost"
    )
    encounters = encounters.withColumn("encounter_cost", cost)
    for table, name in {
        "medications": "medication_cost",
        "procedures": "procedure_cost",
    }.items():
        line_items = records.current(table, "encounter", "total_cost")
        encounters = encounters.join(
            line_items.groupBy(col("encounter").alias("id")).agg(
                F.sum(cost).alias(name)
            ),
            "id",
            "left",
        )
    return encounters.groupBy(
        "organization", lower("encounter_class").alias("encounter_class")
    ).agg(
        count("*").alias("encounter_count"),
        *[
            total(name).alias(name)
            for name in ("encounter_cost", "medication_cost", "procedure_cost")
        ],
    )


def encounter_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total encounter, medication and procedure costs by organization and encounter class."""
    return visit_costs(Records.from_folder(spark, data_dir))
