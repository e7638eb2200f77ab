"""A de-identified export of encounters for research."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, conv, date_sub, substring, when

from guarded_lake.functions.parsing import age_band, parse_date, parse_year
from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.protection import Cipher
from guarded_lake.plans.access.gate import AccessGate
from guarded_lake.policy import BIRTH_YEAR, PATIENT_TOKEN
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.sources.tables import SnapshotTable

MAX_SHIFT_DAYS = 365
OLDEST_AGE_BAND = 90

EXTRACT_NAME = "extracts/encounters"
EXTRACT_SOURCES = ("patients", "encounters")
EXTRACT_TYPES = {
    "encounter_token": "string",
    PATIENT_TOKEN: "string",
    "shifted_date": "date",
    "age_band": "int",
    "gender": "string",
    "zip3": "string",
    "encounter_class": "string",
}


def deidentify_encounters(records: Records, cipher: Cipher) -> DataFrame:
    """Return encounters of known patients with tokenized IDs, generalized age and zip, and shifted dates.

    All of a patient's dates are shifted back by the same offset of 1 to 365 days, preserving the intervals.
    """
    patients = records.current("patients", "id", BIRTH_YEAR, "gender", "zip").select(
        col("id").alias("patient"),
        cipher.token("id").alias(PATIENT_TOKEN),
        BIRTH_YEAR,
        "gender",
        substring("zip", 1, 3).alias("zip3"),
    )
    encounters = records.current(
        "encounters", "id", "patient", "start_at", "encounter_class"
    )
    shift_days = (
        1 + conv(substring(PATIENT_TOKEN, 1, 8), 16, 10).cast("bigint") % MAX_SHIFT_DAYS
    )
    age = age_band(parse_year("start_at"), BIRTH_YEAR)
    extract = join_dimension(encounters, patients, "patient").withColumns(
        {
            "encounter_token": cipher.token("id"),
            "shifted_date": date_sub(parse_date("start_at"), shift_days.cast("int")),
            "age_band": when(age < 0, 0)
            .when(age > OLDEST_AGE_BAND, OLDEST_AGE_BAND)
            .otherwise(age),
        }
    )
    return extract.select(*EXTRACT_TYPES)


def export_encounters(
    gate: AccessGate, role: str, records: Records | None = None
) -> DataFrame:
    """Log the export, store it as a new version under `extracts/encounters`, and return it.

    Raises:
        AccessDenied: the role may not read patients or encounters.
    """
    lake = gate.lake
    gate.authorize_derived(
        role, EXTRACT_NAME, EXTRACT_SOURCES, list(EXTRACT_TYPES)
    ).raise_if_denied()
    extract_table = SnapshotTable(lake.root.child(EXTRACT_NAME), EXTRACT_TYPES)
    extract_table.publish(deidentify_encounters(records or lake.records(), lake.cipher))
    return extract_table.read()


def deidentified_encounter_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export de-identified encounters for research using the analyst role."""
    return export_encounters(
        AccessGate(create_sandbox_lake(spark)),
        "analyst",
        Records.from_folder(spark, data_dir),
    )
