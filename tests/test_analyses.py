"""Tests that run every registered analysis on a persisted lake with access control enforced."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql.functions import lit

from guarded_lake import DEFAULT_ROLES, Keyring, Lake, Records, RolePolicy
from guarded_lake.analyses import ANALYSES
from guarded_lake.errors import AccessDenied, ConfigError
from guarded_lake.plans.access.gate import AccessGate
from guarded_lake.plans.curation.deliveries import store_deliveries
from guarded_lake.plans.intake.landing import land_folder
from guarded_lake.plans.intake.reading import read_landed
from tests.support import RUN_DATE, to_multiset

# Columns that hold noise, estimates or fitted values, or tokens in place of the source IDs.
NON_COMPARABLE_COLUMNS = {
    "measurement-ranges": {"p05", "p50", "p95"},
    "expected-costs": {"expected_cost"},
    "readmission-risks": {"risk"},
    "segments": {"segment"},
    "private-volume": {"noisy_count"},
    "k-anonymous-patients": {"id"},
    "unlisted-identifiers": {"confidence"},
}


@pytest.fixture(scope="module")
def results(request, spark, sample_data, tmp_path_factory):
    """Yield a future per selected analysis, run on both a lake built from the smallest sample and its source records."""
    tmp_dir = tmp_path_factory.mktemp("analyses")
    sample_records = Records.from_folder(spark, str(sample_data / "sf0.001"))
    lake = Lake(spark, tmp_dir / "lake", Keyring.generate())
    source_records = Records(
        lambda table: sample_records.delivered(table)
        .replace("", None)
        .withColumn("run_date", lit(RUN_DATE)),
        cipher=lake.cipher,
    )
    for table, df in source_records.deliveries().items():
        df.drop("run_date").toPandas().to_csv(tmp_dir / f"{table}.csv", index=False)
    land_folder(lake, str(tmp_dir), RUN_DATE)
    store_deliveries(lake, read_landed(lake, RUN_DATE))

    def run_on_lake_and_source(name: str):
        analysis = ANALYSES[name]
        token_only_lake = Lake(spark, lake.root.path, lake.keyring.token_only())
        gate = AccessGate(
            token_only_lake if analysis.source is Lake.pseudonymous_records else lake
        )
        lake_result_df = analysis.run(
            gate, "clinician" if analysis.shows_phi else "analyst"
        )
        return lake_result_df.toArrow(), analysis.compute(source_records).toArrow()

    selected_names = [
        item.callspec.params["analysis"]
        for item in request.session.items
        if "analysis" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {name: pool.submit(run_on_lake_and_source, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("analysis", ANALYSES)
def test_analysis_results_match_on_lake_and_source_records(results, analysis):
    actual, expected = results[analysis].result()
    comparable_columns = [
        name
        for name in expected.column_names
        if name not in NON_COMPARABLE_COLUMNS.get(analysis, ())
    ]
    assert actual.column_names == expected.column_names
    assert to_multiset(actual.select(comparable_columns)) == to_multiset(
        expected.select(comparable_columns)
    )
    assert ANALYSES[analysis].shows_phi or not {"patient", "last_name"} & set(
        actual.column_names
    )


def test_analysis_requires_access_to_all_source_tables(lake):
    gate = AccessGate(
        lake, {**DEFAULT_ROLES, "billing": RolePolicy(allowed_tables=("encounters",))}
    )
    with pytest.raises(AccessDenied):
        ANALYSES["visit-costs"].run(gate, "billing")
    audit_df = lake.audit_log.fields("table string, allowed boolean")
    assert to_multiset(audit_df) == to_multiset(
        [("encounters", True), ("medications", False)]
    )


@pytest.mark.parametrize(
    "name, options",
    [
        ("publishable-prevalence", {"threshold": 10}),
        ("publishable-cases", {"threshold": 0}),
        ("comorbidities", {"min_patients": 1}),
        ("k-anonymous-patients", {"min_size": 4}),
        ("private-volume", {"epsilon": 1.5}),
        ("private-volume", {"epsilon": float("nan")}),
    ],
)
def test_privacy_limits_are_enforced_for_all_roles(lake, name, options):
    for role in DEFAULT_ROLES:
        with pytest.raises(AccessDenied, match="privacy limits"):
            ANALYSES[name].run(AccessGate(lake), role, **options)


def test_option_types_are_inferred_from_defaults():
    analysis = ANALYSES["readmission-risks"]
    options = analysis.parse_options(
        ["train_before=2025-12-01", "scored_period=2026-01-01,2026-06-30"]
    )
    assert options == {
        "train_before": date(2025, 12, 1),
        "scored_period": (date(2026, 1, 1), date(2026, 6, 30)),
    }
    assert ANALYSES["private-volume"].parse_options(["epsilon=0.5"]) == {"epsilon": 0.5}
    for invalid_option in ("train_before=soon", "records=all"):
        with pytest.raises(ConfigError):
            analysis.parse_options([invalid_option])
