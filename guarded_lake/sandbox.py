"""A temporary lake for running a job end to end on a folder of sample tables.

Every `(spark, data_dir)` function in this package runs in a sandbox lake. Production lakes load their keys
from a key file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession

from guarded_lake.keys import Keyring
from guarded_lake.lake import Lake
from guarded_lake.policy import HEALTH_TABLES, TablePolicy
from guarded_lake.session import new_scratch_folder
from guarded_lake.sources.inputs import input_path

# Passphrases for the synthetic sample tables, newest first. They are public and provide no security.
SAMPLE_FERNET_PHRASES = ("test key two", "test key one")
SAMPLE_TOKEN_PHRASE = "test token key"


def sample_keyring() -> Keyring:
    """Build a keyring with the sample tables' keys and a new random data key."""
    fernet_keys = tuple(
        hashlib.sha256(passphrase.encode()).digest()
        for passphrase in SAMPLE_FERNET_PHRASES
    )
    return Keyring(
        token_key=SAMPLE_TOKEN_PHRASE.encode(), fernet_keys=fernet_keys
    ).with_new_key("sandbox")


def create_sandbox_lake(
    spark: SparkSession, policies: Mapping[str, TablePolicy] = HEALTH_TABLES
) -> Lake:
    """Create an empty lake in shared scratch space."""
    return Lake(spark, new_scratch_folder(spark).path, sample_keyring(), policies)


def create_sandbox_with_encrypted_patients(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake in shared scratch space that reads patients from the `sealed_patients` table in `data_dir`."""
    fernet_tables = {"patients": input_path(data_dir, "sealed_patients")}
    return Lake(
        spark,
        new_scratch_folder(spark).path,
        sample_keyring(),
        fernet_tables=fernet_tables,
    )
