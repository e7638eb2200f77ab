"""Detect duplicate patients by fuzzy name matching and by deterministic matching on shared identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from guarded_lake.functions.parsing import parse_date
from guarded_lake.lake import Lake
from guarded_lake.operators.components import connected_components
from guarded_lake.operators.edit_distance import find_fuzzy_pairs
from guarded_lake.operators.joins import join_dimension
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.sources.tables import SnapshotTable


def similar_patients(records: Records) -> DataFrame:
    """Return all pairs (id_a < id_b) with the same birthdate and names within edit distance 2, ignoring case."""
    full_name = lower(concat_ws(" ", trim("first_name"), trim("last_name")))
    patients = records.current("patients", "id", "birthdate", "first_name", "last_name")
    normalized = patients.select(
        "id", parse_date("birthdate").alias("block"), full_name.alias("text")
    ).dropna()
    names = normalized.groupBy("block", "text").count()
    exact_matches = names.filter("count > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    pairs = find_fuzzy_pairs(names.drop("count")).unionByName(exact_matches)
    for side in "ab":
        pairs = join_dimension(
            normalized.toDF(f"id_{side}", "block", f"text_{side}"),
            pairs,
            ["block", f"text_{side}"],
        )
    return pairs.filter("distance > 0 OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "distance AS name_distance",
    )


def identity_clusters(records: Records) -> DataFrame:
    """Cluster patients by shared identifiers, and return each id with its cluster's minimum id and size.

    Patients are linked by SSN (excluding all zeros), by licence number, or by phone and birthdate combined.
    Edges connect each patient only to the minimum id sharing the identifier, rather than linking all pairs.
    """
    patients = records.current("patients", "id", "birthdate", "ssn", "drivers", "phone")
    ssn = _extract_digits("ssn")
    phone = _extract_digits("phone")
    identifiers = array(
        when((length(ssn) == 9) & (ssn != "0" * 9), concat(lit("ssn "), ssn)),
        when(trim("drivers") != "", concat(lit("licence "), "drivers")),
        when(length(phone) == 10, concat(lit("phone "), phone, "birthdate")),
    )
    match_keys = patients.select("id", explode(identifiers).alias("identifier")).filter(
        isnotnull("identifier")
    )
    key_stats = match_keys.groupBy("identifier").agg(
        F.min("id").alias("smallest"), count("*").alias("holders")
    )
    edges = join_dimension(
        match_keys, key_stats.filter("holders > 1"), "identifier"
    ).select("id", "smallest")

    non_master_ids = connected_components(edges).toDF("id", "master_id")
    sizes = non_master_ids.groupBy("master_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    mapping = (
        records.valid("patients")
        .select("id")
        .distinct()
        .join(non_master_ids, "id", "left")
    )
    mapping = mapping.withColumn("master_id", coalesce("master_id", "id"))
    return (
        join_dimension(mapping, sizes, "master_id", "left")
        .select("id", "master_id", "cluster_size")
        .fillna(1)
    )


def identity_map_table(lake: Lake) -> SnapshotTable:
    """Return the cluster mapping table. It stores patient ids, but none of the identifiers used to link them."""
    return SnapshotTable(
        lake.root.child("identity"),
        {"id": "string", "master_id": "string", "cluster_size": "bigint"},
    )


def _extract_digits(column: str) -> Column:
    return regexp_replace(column, "[^0-9]+", "")


def fuzzy_patient_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate patients with the same birthdate and similar names."""
    return similar_patients(Records.from_folder(spark, data_dir))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient ids that are transitively linked by shared identifiers, and store the mapping."""
    target = identity_map_table(create_sandbox_lake(spark))
    target.publish(identity_clusters(Records.from_folder(spark, data_dir)))
    return target.read()
