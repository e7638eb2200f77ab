"""Spark session utilities: scratch space, local DataFrames and concurrent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from guarded_lake.errors import LakeError
from guarded_lake.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder under the shared checkpoint directory. It is deleted when the application exits."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise LakeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="guarded-lake-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return Folder(spark, checkpoint_dir).new_temporary_child(
        f"guarded-lake-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing Parquet to shared storage and reading it back. The data survives executor loss."""
    path = new_scratch_folder(rows.sparkSession).child("rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_total(
    rows: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count or the sum of `weight`, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, F.sum(lit(1) if weight is None else weight).alias("total")
        )
    )
    return materialized_df, observation.get.get("total") or 0


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and their Spark SQL types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker and keeps values out of printed plans."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that small tables use the task slots a large one leaves idle.

    All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
