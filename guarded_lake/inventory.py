"""Inventory of all tables outside the curated zone that store encrypted rows.

Any job that stores its own encrypted rows must be listed here. Otherwise a purge would leave patient data behind,
and key rotation would skip the table, making it unreadable once the old key is deleted.
"""

from __future__ import annotations

from guarded_lake.lake import Lake, quarantine_policy
from guarded_lake.plans.incremental.appends import distinct_table
from guarded_lake.plans.incremental.history import patient_history_table
from guarded_lake.plans.incremental.upserts import current_table, encounters_by_month
from guarded_lake.sources.tables import EncryptedTable
from guarded_lake.streaming.jobs import STREAM_JOBS


def list_encrypted_copies(lake: Lake) -> list[EncryptedTable]:
    """List the lake's existing quarantine tables, merged tables (all versions) and streaming tables."""
    tables = []
    for name, policy in lake.policies.items():
        tables += [
            EncryptedTable(lake.quarantine(name), quarantine_policy(policy)),
            EncryptedTable(current_table(lake, name).all_versions(), policy),
            EncryptedTable(distinct_table(lake, name), policy),
        ]
    if "encounters" in lake.policies:
        tables.append(
            EncryptedTable(encounters_by_month(lake), lake.policies["encounters"])
        )
    if lake.root.child("history").exists():
        tables.append(
            EncryptedTable(
                patient_history_table(lake).all_versions(), lake.policies["patients"]
            )
        )
    for name in STREAM_JOBS.keys() & lake.root.child("streams").names():
        tables += STREAM_JOBS[name](lake).sealed_tables()
    return [table for table in tables if table.storage.folder.exists()]
