"""Detect identifiers in plaintext columns and redact them from care notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    upper,
    when,
)

from guarded_lake.functions.identifiers import (
    count_identifiers,
    mask_identifiers,
    may_contain_identifier,
)
from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.shaping import cells, with_table_name, total
from guarded_lake.operators.substrings import find_contained_values
from guarded_lake.policy import RUN_DATE, TablePolicy
from guarded_lake.records import Records
from guarded_lake.session import union_all

# Shorter values would cause false positives in ordinary text.
MIN_SEARCHED_LENGTH = 9
MIN_MASKED_LENGTH = 5


def pattern_hits(records: Records) -> DataFrame:
    """Count matching rows and total matches per identifier kind in every non-sensitive column."""

    def unpivot_plaintext_columns(policy: TablePolicy) -> DataFrame:
        columns = [name for name in policy.columns if name not in policy.sensitive]
        string_df = records.delivered(policy.name).selectExpr(
            *[f"string(`{name}`) AS `{name}`" for name in columns]
        )
        return with_table_name(cells(string_df, columns), policy.name)

    return (
        union_all(map(unpivot_plaintext_columns, records.policies.values()))
        .filter(may_contain_identifier(col("cell")))
        .select("table_name", "column_name", inline(count_identifiers(col("cell"))))
        .filter("matches > 0")
        .groupBy("table_name", "column_name", "kind")
        .agg(count("*").alias("matching_rows"), F.sum("matches").alias("match_count"))
    )


def exposed_patients(records: Records) -> DataFrame:
    """Count the observations that contain a patient's current or historical SSN or phone, per patient and kind.

    `foreign_rows` counts the matching observations that belong to a different patient.
    """
    owners = (
        cells(
            records.delivered("patients").filter(isnotnull("id")),
            ["ssn", "phone"],
            ["id"],
        )
        .toDF("id", "kind", "value")
        .filter(length("value") >= MIN_SEARCHED_LENGTH)
        .distinct()
    )
    owner_counts = owners.groupBy("kind", "value").agg(count("*").alias("owners"))

    # Deduplicate the few matches rather than the whole table, using a row hash rather than the full text.
    observations = records.valid("observations").drop(RUN_DATE)
    row_hash = sha2(to_json(array(*observations.columns)), 256).alias("observation")
    matches = find_contained_values(
        observations, "obs_value", owner_counts, carry=["patient", row_hash]
    )
    values_by_owner_count = sort_array(
        collect_set(struct("owners", "value")), asc=False
    )["value"]
    per_observation = join_dimension(matches, owner_counts, "value").groupBy(
        "observation", "patient", "kind"
    )
    leaks = per_observation.agg(values_by_owner_count.alias("values"))

    by_patient = leaks.select(
        col("patient").alias("id"),
        "kind",
        "observation",
        explode("values").alias("value"),
    )
    self_matches = (
        join_dimension(by_patient, owners, ["id", "kind", "value"], "left_semi")
        .drop("value")
        .distinct()
    )
    counts = union_all(
        [
            _count_leaks_per_owner(leaks, owners),
            self_matches.selectExpr("id", "kind", "1 AS own_rows"),
        ]
    )
    return counts.groupBy("id", "kind").agg(
        F.sum("rows").alias("leaking_rows"),
        (F.sum("rows") - total("own_rows")).alias("foreign_rows"),
    )


def _count_leaks_per_owner(leaks: DataFrame, owners: DataFrame) -> DataFrame:
    """Return partial counts per id and kind of the leaks containing any of the id's values, counting each once.

    A placeholder such as 000-00-0000 may have millions of owners and appear in millions of notes, so joining
    leaks directly to owners would explode the row count. Instead, leaks are pre-aggregated by their value with
    the most owners, and that count is joined to those owners. Only the owners of the remaining, rarer values
    are joined to the value sets that contain them.
    """
    value_sets = (
        leaks.groupBy("kind", "values")
        .agg(count("*").alias("rows"))
        .withColumn("lead", get("values", 0))
    )
    top_counts = value_sets.groupBy("kind", col("lead").alias("value")).agg(
        F.sum("rows").alias("rows")
    )
    rare_values = value_sets.select(
        "kind",
        "lead",
        "rows",
        sha2(to_json("values"), 256).alias("value_set"),
        F.slice("values", 2, size("values")).alias("value"),
    ).withColumn("value", explode("value"))
    rare_matches = (
        join_dimension(owners, rare_values, ["kind", "value"])
        .drop("value")
        .distinct()
        .withColumnRenamed("lead", "value")
    )
    rare_only_counts = join_dimension(
        rare_matches, owners, ["id", "kind", "value"], "left_anti"
    )
    return union_all(
        [join_dimension(owners, top_counts, ["kind", "value"]), rare_only_counts]
    ).select("id", "kind", "rows")


def notes_with_patients(records: Records) -> DataFrame:
    """Return each care note as `note` with its encounter and timestamp, left-joined to the patient's identifiers."""
    observations = records.current(
        "observations", "patient", "encounter", "taken_at", "category", "obs_value"
    )
    notes = (
        observations.filter("category = 'note'")
        .withColumnRenamed("obs_value", "note")
        .drop("category")
    )
    patients = records.current(
        "patients", "id", "birthdate", "first_name", "last_name", "address"
    )
    return join_dimension(
        notes, patients.withColumnRenamed("id", "patient"), "patient", "left"
    )


def redacted_note() -> Column:
    """Mask identifier patterns, then the patient's own identifiers, in the `note` column of `notes_with_patients`."""
    full_name = concat("first_name", lit(" "), "last_name")
    replacements = [
        (col("address"), "[ADDRESS]"),
        (col("birthdate"), "[DATE]"),
        (full_name, "[NAME]"),
        (upper(full_name), "[NAME]"),
    ]
    text = mask_identifiers(col("note"))
    for value, mask in replacements:
        # Null or short values become an empty search string, which makes the replacement a no-op.
        text = replace(
            text,
            when(length(value) >= MIN_MASKED_LENGTH, value).otherwise(""),
            lit(mask),
        )
    return text


def redact_notes(records: Records) -> DataFrame:
    """Return all care notes, redacted for use by analysts."""
    return notes_with_patients(records).select(
        "encounter", "taken_at", redacted_note().alias("redacted_text")
    )


def leak_pattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan unencrypted columns for SSN, phone, card number, IP address and email patterns."""
    return pattern_hits(Records.from_folder(spark, data_dir))


def leak_scan_all_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all observations for every patient's SSN and phone number."""
    return exposed_patients(Records.from_folder(spark, data_dir))


def redact_observation_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask identifiers in care notes, which the column-level policy alone would expose to analysts."""
    return redact_notes(Records.from_folder(spark, data_dir))
