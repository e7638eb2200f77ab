"""Configuration-driven table curation, with support for typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from guarded_lake.config import table_policies
from guarded_lake.lake import Lake
from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.protection import filled_cells
from guarded_lake.operators.shaping import with_table_name, total
from guarded_lake.plans.curation.deliveries import store_deliveries
from guarded_lake.policy import RUN_DATE, today
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import union_all
from guarded_lake.sources.inputs import read_input

TRADE_TABLES = {
    "customer": {
        "required": ["c_custkey", "c_name"],
        "key": ["c_custkey"],
        "sensitive": ["c_name", "c_acctbal", "c_phone"],
    },
    "events": {
        "required": ["event_id", "ts", "user_id"],
        "sensitive": ["ts", "user_id", "props"],
    },
    "lineitem": {},
}


def reconcile_with_source(lake: Lake, table: str, source: DataFrame) -> DataFrame:
    """Return a single row comparing the source row count with the counts stored in the lake.

    `encrypted_cells` counts the stored sensitive cells that decrypt to the source value cast to string.
    """
    dfs = [
        source.selectExpr("1 AS read_rows", "0 AS encrypted_cells"),
        lake.quarantine(table).read().selectExpr("1 AS rejected_rows"),
        lake.stored(table).selectExpr("1 AS written_rows"),
    ]
    policy = lake.policies[table]
    if policy.sealed_columns:
        comparison_columns = dict.fromkeys(
            [*policy.key, *policy.required, *policy.sealed_columns]
        )
        join_key = array(
            *[col(column).cast("string") for column in comparison_columns]
        ).alias("texts")
        decrypted = lake.cipher.try_unseal(lake.stored(table), policy)
        decrypted = decrypted.select(
            join_key, filled_cells(policy.sealed_columns).alias("encrypted_cells")
        )
        dfs.append(
            join_dimension(
                decrypted, source.select(join_key).distinct(), "texts", "left_semi"
            ).drop("texts")
        )
    count_columns = ("read_rows", "rejected_rows", "written_rows", "encrypted_cells")
    return with_table_name(
        union_all(dfs).agg(*[total(name).alias(name) for name in count_columns]), table
    )


def curate_tables_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the three trade tables using only the `TRADE_TABLES` config, and reconcile each with its source."""
    sources = {table: read_input(spark, data_dir, table) for table in TRADE_TABLES}
    policies = table_policies(TRADE_TABLES)
    lake = create_sandbox_lake(
        spark,
        {
            table: policies[table].with_schema(df.schema)
            for table, df in sources.items()
        },
    )
    run_date = lit(today())
    store_deliveries(
        lake,
        {table: df.withColumn(RUN_DATE, run_date) for table, df in sources.items()},
    )
    return union_all(
        reconcile_with_source(lake, table, df) for table, df in sources.items()
    )
