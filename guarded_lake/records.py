"""The input to every analysis: delivered rows and the deduplicated current records derived from them."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from guarded_lake.functions.parsing import parse_year
from guarded_lake.operators.dedupe import get_latest_per_key
from guarded_lake.operators.protection import Cipher
from guarded_lake.operators.validation import valid_rows
from guarded_lake.policy import BIRTH_YEAR, HEALTH_TABLES, RUN_DATE, TablePolicy
from guarded_lake.sources.inputs import read_input


class Records:
    """A set of tables, each containing rows from multiple deliveries.

    Gives analyses the same interface to raw deliveries (`from_folder`) and to a lake's curated
    zone (`Lake.records`, `Lake.pseudonymous_records`). Analyses that output tokens require a `cipher`.
    Tables in `deduplicated` are known to have no duplicates, so reading their current records needs no shuffle.
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        policies: Mapping[str, TablePolicy] = HEALTH_TABLES,
        cipher: Cipher | None = None,
        deduplicated: Collection[str] = (),
    ):
        self._read = cache(read_table)
        self.policies = policies
        self.cipher = cipher
        self._deduplicated = deduplicated

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, cipher: Cipher | None = None
    ) -> Records:
        """Load deliveries from a folder's `raw_<table>.parquet` tables."""
        return cls(
            lambda table: read_input(spark, data_dir, f"raw_{table}"), cipher=cipher
        )

    def delivered(self, table: str) -> DataFrame:
        """Return all rows with their run date, including invalid rows and duplicates."""
        return self._read(table)

    def deliveries(self, *tables: str) -> dict[str, DataFrame]:
        """Return the delivered rows of the given tables, or of all tables by default."""
        return {table: self.delivered(table) for table in tables or self.policies}

    def valid(self, table: str) -> DataFrame:
        """Return the rows that have every required value, including duplicates."""
        return valid_rows(self.delivered(table), self.policies[table])

    def current(self, table: str, *columns: str) -> DataFrame:
        """Return the given columns of each record, deduplicated across deliveries.

        Keyed tables keep the latest version per key, and keyless tables keep each distinct valid row.
        Tables with a birthdate also provide a derived `birth_year` column.
        """
        policy = self.policies[table]
        valid_df = self.valid(table)
        projection = {column: column for column in columns}
        needed_cols = {*columns, *policy.key}
        if BIRTH_YEAR in projection and BIRTH_YEAR not in valid_df.columns:
            projection[BIRTH_YEAR] = parse_year(policy.birthdate).alias(BIRTH_YEAR)
            needed_cols.add(policy.birthdate)
        if table in self._deduplicated:
            return valid_df.select(*projection.values())
        if not policy.key:
            return valid_df.drop(RUN_DATE).distinct().select(*projection.values())
        # Prune columns after the last needed one: they only break ties between rows with identical output.
        data_cols = [column for column in valid_df.columns if column != RUN_DATE]
        last_needed_index = max(
            index for index, column in enumerate(data_cols) if column in needed_cols
        )
        versions_df = valid_df.select(*data_cols[: last_needed_index + 1], RUN_DATE)
        return get_latest_per_key(versions_df, policy.key).select(*projection.values())
