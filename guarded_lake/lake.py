"""A data lake, defined by its root folder, table policies and keyring."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from guarded_lake.catalog import Catalog, MartEntry
from guarded_lake.errors import ConfigError
from guarded_lake.keys import Keyring
from guarded_lake.operators.protection import Cipher
from guarded_lake.operators.validation import (
    MALFORMED_RECORD,
    MISSING_COLUMNS,
    REJECT_REASON,
)
from guarded_lake.policy import (
    BIRTH_YEAR,
    HEALTH_TABLES,
    PATIENT_TOKEN,
    RUN_DATE,
    TablePolicies,
    TablePolicy,
)
from guarded_lake.records import Records
from guarded_lake.session import to_ddl
from guarded_lake.sources.audit_log import AuditLog
from guarded_lake.sources.folders import Folder
from guarded_lake.sources.tables import PartitionedTable, SnapshotTable

# Quarantine column with a token for every field of a malformed record, since any field may be the patient id.
FIELD_TOKENS = "_field_tokens"
# Versions to retain: a replayed micro-batch reads the previous one, and a reader may still be on the one before that.
STREAM_VERSIONS = 3


class Lake:
    """Provides access to the data lake zones under a root folder.

        raw/<run date>/<site>/             unmodified source files with a manifest
        quarantine/<table>/run_date=.../   rejected rows as JSON lines, encrypted
        curated/<table>/run_date=.../      valid, deduplicated rows as Parquet, encrypted
        marts/<name>/run_date=.../         aggregates without patient identifiers
        catalog/                           mart metadata, added columns and policy changes
        audit/log/                         one JSON line per access decision

    `fernet_tables` maps table names to paths of externally curated Parquet data with Fernet-encrypted
    sensitive columns. These tables are read in place and never written to.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keyring: Keyring | None = None,
        policies: Mapping[str, TablePolicy] = HEALTH_TABLES,
        fernet_tables: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, str(root)).qualified()
        self.keyring = keyring or Keyring()
        self.catalog = Catalog(self.root.child("catalog"))
        added = self.catalog.added_columns()
        self.policies = TablePolicies(
            {
                name: policies[name].with_undeclared(added.get(name, ()))
                for name in policies
            }
        )
        self._changed_rules = {
            table: change.rules
            for table, change in self.catalog.policy_changes().items()
        }
        self.fernet_tables = fernet_tables or {}
        self.cipher = Cipher(spark, self.keyring)
        self.raw = self.root.child("raw")
        self.audit_log = AuditLog(self.root.child("audit", "log"))

    def under(self, policy: TablePolicy) -> Lake:
        """Return a view of this lake that treats the policy's table as already migrated to `policy`."""
        lake = Lake(
            self.spark,
            self.root.path,
            self.keyring,
            self.policies | {policy.name: policy},
            self.fernet_tables,
        )
        lake._changed_rules.pop(policy.name, None)
        return lake

    def sensitive_tables(self) -> list[str]:
        """Return the names of tables with sensitive columns, or raise `ConfigError` if there are none."""
        if tables := [
            table for table, policy in self.policies.items() if policy.sealed_columns
        ]:
            return tables
        raise ConfigError("no table has a sensitive column")

    def add_columns(self, table: str, columns: Sequence[str]) -> None:
        """Evolve a table's schema so future writes include source columns that its policy doesn't declare."""
        old_policy = self.policies[table]
        self.policies[table] = old_policy.with_undeclared(columns)
        self.catalog.add_columns(
            table, self.policies[table].undeclared[len(old_policy.undeclared) :]
        )

    def curated(self, table: str) -> PartitionedTable:
        return PartitionedTable(
            self.root.child("curated", table), self._stored_policy(table).stored_types
        )

    def quarantine(self, table: str) -> PartitionedTable:
        policy = self._stored_policy(table)
        types = quarantine_policy(policy).stored_types | (
            {FIELD_TOKENS: "array<binary>"} if policy.subject else {}
        )
        return PartitionedTable(
            self.root.child("quarantine", table), types, file_format="json"
        )

    def unopened_cells(self, table: str) -> PartitionedTable:
        """Return the table of values that key rotation failed to decrypt, with their rows' non-sensitive columns."""
        policy = self.policies[table]
        plaintext_types = {
            name: dtype
            for name, dtype in policy.stored_types.items()
            if name not in policy.sensitive
        }
        types = {
            **plaintext_types,
            "column_name": "string",
            "cell": "binary",
            "rotated_to": "string",
        }
        return PartitionedTable(
            self.root.child("quarantine", f"{table}_cells"),
            types,
            ("rotated_to", RUN_DATE),
        )

    def mart(self, name: str, types: Mapping[str, str]) -> PartitionedTable:
        return PartitionedTable(
            self.root.child("marts", name), {**types, RUN_DATE: "string"}
        )

    def publish_mart(
        self,
        name: str,
        df: DataFrame,
        run_date: str,
        sources: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a mart derived from `sources`, overwriting only the `run_date` partition, and read that partition back.

        Once published, roles can query the mart by name through the `AccessGate`.
        """
        entry = MartEntry(name, sources, dict(df.dtypes), order_by)
        self.store_mart(entry, df.withColumn(RUN_DATE, lit(run_date)), [run_date])
        return self.mart(name, entry.types).read([(run_date,)]).drop(RUN_DATE)

    def store_mart(
        self, entry: MartEntry, df: DataFrame, run_dates: Sequence[str] = ()
    ) -> None:
        """Write a mart in its sort order, overwriting the partitions present in `df` or listed in `run_dates`."""
        sorted_df = df.orderBy(RUN_DATE, *entry.sort_columns()) if entry.order else df
        self.mart(entry.name, entry.types).replace(sorted_df, covering=zip(run_dates))
        self.catalog.add_mart(entry)

    def stream_mart(self, entry: MartEntry) -> SnapshotTable:
        return SnapshotTable(
            self.root.child("streams", entry.stream, "mart"),
            entry.types,
            STREAM_VERSIONS,
        )

    def read_mart(self, entry: MartEntry) -> DataFrame:
        """Read all partitions of a batch mart, or the latest snapshot of a streaming mart."""
        return (
            self.stream_mart(entry).read()
            if entry.stream
            else self.mart(entry.name, entry.types).read()
        )

    def stored(self, table: str) -> DataFrame:
        """Read a table's curated rows without decrypting them."""
        if table not in self.fernet_tables:
            return self.curated(table).read()
        policy = self.policies[table]
        types = policy.delivered_types | dict.fromkeys(policy.sealed_columns, "string")
        aliases = {
            alias: column for alias, column in policy.aliases.items() if column in types
        }
        schema = to_ddl(
            types | {alias: types[column] for alias, column in aliases.items()}
        )
        df = self.spark.read.schema(schema).parquet(self.fernet_tables[table])
        for alias, column in aliases.items():
            df = df.withColumn(column, coalesce(column, alias)).drop(alias)
        return df

    def records(self) -> Records:
        """Return a decrypted view of the curated zone for trusted jobs. User access goes through an `AccessGate`."""

        def read_decrypted(table: str) -> DataFrame:
            policy = self.policies[table]
            decrypt = (
                self.cipher.try_unseal
                if table in self.fernet_tables
                else self.cipher.unseal
            )
            return decrypt(self.stored(table), policy).select(*policy.delivered_types)

        return Records(read_decrypted, self.policies, self.cipher)

    def pseudonymous_records(
        self, up_to: str | None = None, deduplicated: Collection[str] = ()
    ) -> Records:
        """Return a pseudonymized view of the curated zone, optionally limited to run dates through `up_to`.

        Patient ids are replaced with tokens, birthdates are generalized to `birth_year`, and all other
        sensitive columns are dropped. Plaintext ids are tokenized on read, which requires the token key.
        Only Fernet tables need decryption keys, because they store neither patient tokens nor birth years.
        `deduplicated` lists the tables that the caller knows contain no duplicate records.
        """

        def read_pseudonymized(table: str) -> DataFrame:
            policy = self.policies[table]
            df = self.stored(table)
            if table in self.fernet_tables:
                df = self.cipher.try_unseal(df, policy)
            df = self.cipher.with_links(df, policy)
            columns = [
                col(PATIENT_TOKEN).alias(column) if column == policy.subject else column
                for column in policy.delivered_types
                if column == policy.subject or column not in policy.sensitive
            ]
            df = (
                df.select(BIRTH_YEAR, *columns)
                if policy.birthdate
                else df.select(*columns)
            )
            return df if up_to is None else df.filter(col(RUN_DATE) <= up_to)

        def preserves_uniqueness(table: str) -> bool:
            # Without a primary key, rows that differ only in a dropped column become duplicates.
            policy = self.policies[table]
            return bool(policy.key) or set(policy.sealed_columns) <= {policy.subject}

        relaxed_policies = {
            name: replace(policy, required=()) for name, policy in self.policies.items()
        }
        return Records(
            read_pseudonymized,
            TablePolicies(relaxed_policies),
            deduplicated=set(filter(preserves_uniqueness, deduplicated)),
        )

    def _stored_policy(self, table: str) -> TablePolicy:
        """Return the table's policy. Raise if it is stale, as a job could write newly encrypted columns in plaintext."""
        policy = self.policies[table]
        if (
            table in self._changed_rules
            and self._changed_rules[table] != policy.storage_rules
        ):
            raise ConfigError(
                f"{table} has been changed to another policy than this one"
            )
        return policy


def quarantine_policy(policy: TablePolicy) -> TablePolicy:
    """Derive the policy for rejected rows. A malformed record's raw text may contain any field, so it is sensitive."""
    return replace(
        policy,
        columns=(*policy.columns, MALFORMED_RECORD, REJECT_REASON, MISSING_COLUMNS),
        sensitive=(
            (*policy.sensitive, MALFORMED_RECORD) if policy.sealed_columns else ()
        ),
        birthdate=None,
    )
