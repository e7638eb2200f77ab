"""Test data builders and independent reference implementations. All patient data is synthetic."""

from __future__ import annotations

import base64
import csv
import hashlib
import hmac
import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from guarded_lake import HEALTH_TABLES, Records
from guarded_lake.plans.expected import (
    load_expected_sql,
    find_sql_files,
    prepend_shared_ctes,
)
from guarded_lake.session import to_ddl, create_local_df
from guarded_lake.sources.folders import Folder

RUN_DATE = "2024-01-01"

_CLINICAL_DEFAULTS = {"patient": "p1", "encounter": "e1", "code": "10"}
_DEFAULTS = {
    "patients": {
        "id": "p1",
        "birthdate": "1990-12-31",
        "ssn": "900-11-1111",
        "first_name": "Ann",
        "last_name": "Lee",
    },
    "encounters": {"id": "e1", "patient": "p1", "start_at": "2023-12-05T09:00:00Z"},
}


def make_delivery_df(
    spark: SparkSession, table: str, *overrides: Mapping[str, str | None]
) -> DataFrame:
    """Build a delivery DataFrame with one row per override, each applied to a valid default row."""
    column_types = HEALTH_TABLES[table].delivered_types
    rows = [
        {"run_date": RUN_DATE, **_DEFAULTS.get(table, _CLINICAL_DEFAULTS), **override}
        for override in overrides
    ]
    return create_local_df(
        spark,
        [[row.get(column) for column in column_types] for row in rows],
        to_ddl(column_types),
    )


def make_records(
    spark: SparkSession, **tables: Iterable[Mapping[str, str | None]]
) -> Records:
    return Records(lambda table: make_delivery_df(spark, table, *tables.get(table, ())))


def to_multiset(rows: DataFrame | pa.Table | Iterable, *columns: str) -> Counter:
    """Convert rows to a multiset of normalized tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*(columns or ["*"])).toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, datetime):
        return value.timestamp()
    return tuple(value) if isinstance(value, list) else value


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_sql_with_ctes(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query that may reference the shared CTEs."""
    return run_sql(data_dir, prepend_shared_ctes(query))


def assert_matches_sql(rows: DataFrame, data_dir: str, job_name: str) -> None:
    expected = run_sql(data_dir, load_expected_sql(find_sql_files()[job_name]))
    assert to_multiset(rows, *expected.column_names) == to_multiset(expected)


def deliver(folder: Path, files: Mapping[str, bytes]) -> str:
    """Write files under a directory and return its path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def table_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_parquet(path: Path, rows: list[dict], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema))), path
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of queries executed in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def run_marker_query() -> int:
        spark.range(0).collect()
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    plans, start_id = [], run_marker_query()
    yield plans
    executions = [
        status_store.execution(execution_id)
        for execution_id in range(start_id + 1, run_marker_query())
    ]
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def local(folder: Folder) -> Path:
    return Path(folder.path.removeprefix("file:"))


def read_data_files(folder: Folder) -> dict[str, bytes]:
    """Return the contents of all data files under a directory, keyed by relative path."""
    root = local(folder)
    paths = [
        path
        for path in root.rglob("*")
        if path.is_file() and path.name[0] != "." and path.name != "_SUCCESS"
    ]
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}


def plan_text(rows: DataFrame) -> str:
    """Return a DataFrame's logical and physical plans as they would appear in an event log."""
    return rows._jdf.queryExecution().toString()


def _aes_cbc(
    spark: SparkSession, encrypt: bool, key: bytes, iv: bytes, data: bytes
) -> bytes:
    crypto = spark._jvm.javax.crypto
    cipher = crypto.Cipher.getInstance("AES/CBC/PKCS5Padding")
    cipher.init(
        1 if encrypt else 2,
        crypto.spec.SecretKeySpec(key, "AES"),
        crypto.spec.IvParameterSpec(iv),
    )
    return bytes(cipher.doFinal(data))


def fernet_encrypt(spark: SparkSession, key: bytes, plaintext: str) -> str:
    iv = hashlib.md5(plaintext.encode()).digest()
    payload = (
        b"\x80"
        + (1_700_000_000).to_bytes(8)
        + iv
        + _aes_cbc(spark, True, key[16:], iv, plaintext.encode())
    )
    return base64.urlsafe_b64encode(
        payload + hmac.digest(key[:16], payload, "sha256")
    ).decode()


def fernet_decrypt(
    spark: SparkSession, keys: Iterable[bytes], token: str | None
) -> str | None:
    try:
        raw = base64.b64decode(token or "", altchars="-_", validate=True)
    except ValueError:
        return None
    for key in keys:
        if hmac.digest(key[:16], raw[:-32], "sha256") == raw[-32:]:
            return _aes_cbc(spark, False, key[16:], raw[9:25], raw[25:-32]).decode()
    return None


def parse_csv_records(content: bytes) -> list[list[str]] | None:
    """Parse non-empty records with Python's csv module. Return None if the content is not valid UTF-8."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]
