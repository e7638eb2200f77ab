"""Export curated tables to systems that support Fernet but lack this lake's keys and ciphertext format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guarded_lake.keys import Keyring
from guarded_lake.operators.protection import Cipher
from guarded_lake.plans.access.gate import AccessGate
from guarded_lake.plans.curation.deliveries import store_curated
from guarded_lake.policy import PATIENTS
from guarded_lake.records import Records
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.sources.tables import PartitionedTable


def export_as_fernet(gate: AccessGate, role: str, table: str) -> PartitionedTable:
    """Write a curated table to `exports/fernet` with Fernet-encrypted sensitive columns and return the export.

    Only the delivered columns are exported. Anyone with the Fernet key can read the export, so the role must
    have access to every column.

    Raises:
        AccessDenied: If the role is not authorized to read every exported column.
    """
    lake = gate.lake
    policy = gate.lake.policies.get(table)
    gate.authorize(
        role, table, list(policy.delivered_types) if policy else None
    ).raise_if_denied()
    column_types = policy.delivered_types | dict.fromkeys(
        policy.sealed_columns, "string"
    )
    export = PartitionedTable(lake.root.child("exports", "fernet", table), column_types)
    export.replace(
        lake.cipher.seal_as_fernet(lake.records().delivered(table), policy),
        covering=export.partitions(),
    )
    return export


def export_fernet_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate patients, export them with Fernet encryption, and decrypt the export using only the Fernet key."""
    lake = create_sandbox_lake(spark)
    store_curated(
        lake, "patients", Records.from_folder(spark, data_dir).delivered("patients")
    )
    recipient_cipher = Cipher(spark, Keyring(fernet_keys=lake.keyring.fernet_keys[:1]))
    return recipient_cipher.try_unseal(
        export_as_fernet(AccessGate(lake), "clinician", "patients").read(), PATIENTS
    )
