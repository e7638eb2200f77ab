"""Tests for sketches, privacy noise and models: accuracy on held-out data and output shape on any dataset."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from guarded_lake import Records
from guarded_lake.plans.access.anomalies import access_anomaly_scores
from guarded_lake.plans.clinical.conditions import (
    approx_patients_per_condition,
    estimate_distinct_patients,
    patient_sketch_table,
    store_patient_sketches,
)
from guarded_lake.plans.clinical.measurements import (
    QUANTILES,
    approx_observation_quantiles,
)
from guarded_lake.plans.models.cost import encounter_cost_model, expected_costs
from guarded_lake.plans.models.forecast import encounter_volume_forecast
from guarded_lake.plans.models.readmission import (
    readmission_risk_model,
    build_stay_features,
)
from guarded_lake.plans.models.segments import (
    patient_condition_segments,
    build_patient_vectors,
)
from guarded_lake.plans.privacy.noise import noisy_encounter_volume, private_volume
from guarded_lake.plans.privacy.small_cells import complementary_cell_suppression
from tests.support import to_multiset, run_sql_with_ctes, make_delivery_df

GRID_COLUMNS = ["month", "encounter_class"]
GRID_SQL = """
    SELECT id, patient, left(start_at, 7) AS month, lower(encounter_class) AS encounter_class FROM encounters
    WHERE regexp_matches(start_at, '^202[345]-(0[1-9]|1[012])') AND lower(encounter_class)
        IN ('ambulatory', 'wellness', 'outpatient', 'urgentcare', 'emergency', 'inpatient')
"""


@pytest.fixture
def large(sample_data) -> str:
    return str(sample_data / "sf0.1")


def test_approx_patient_counts_are_within_tolerance(spark, data_dir):
    query = "SELECT code, run_date, count(DISTINCT patient) FROM valid_conditions GROUP BY code, ROLLUP (run_date)"
    exact = run_sql_with_ctes(data_dir, query)
    exact_counts = {
        (code, run_date): count for code, run_date, count in to_multiset(exact)
    }
    estimates = approx_patients_per_condition(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for code, run_date, estimate in estimates:
        assert estimate == pytest.approx(exact_counts[code, run_date], rel=0.05, abs=2)


def test_sketches_have_bounded_size_and_merge_across_deliveries(spark, lake):
    for run_date, start_id in (("a", 0), ("b", 100_000)):
        ids = explode(
            sequence(lit(start_id), lit(start_id + 199_999)).cast("array<string>")
        )
        store_patient_sketches(
            lake,
            make_delivery_df(spark, "conditions", {"run_date": run_date}).withColumn(
                "patient", ids
            ),
        )
    estimates = {
        run_date: estimate
        for _, run_date, estimate in estimate_distinct_patients(lake).collect()
    }
    assert estimates == pytest.approx(
        {"a": 200_000, "b": 200_000, None: 300_000}, rel=0.05
    )
    assert patient_sketch_table(lake).read().where("length(sketch) > 20000").isEmpty()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = "SELECT code, units, list(reading) FROM observations WHERE reading IS NOT NULL GROUP BY ALL"
    exact = run_sql_with_ctes(data_dir, query)
    groups = {
        (code, units): np.array(values) for code, units, values in to_multiset(exact)
    }
    estimates = approx_observation_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values, tolerance = groups[row.code, row.units], 0.01 * row.value_count + 1
        assert row.value_count == len(values) and row.p05 <= row.p50 <= row.p95
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            min_rank = (values < row[name]).sum() + 1
            max_rank = (values <= row[name]).sum()
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_noise_has_expected_scale_around_contribution_bounded_counts(spark, data_dir):
    bounded_query = f"SELECT * FROM ({GRID_SQL}) QUALIFY row_number() OVER (PARTITION BY patient ORDER BY id) <= 10"
    exact_counts = (
        run_sql_with_ctes(data_dir, bounded_query)
        .to_pandas()
        .groupby(GRID_COLUMNS)
        .size()
    )

    def compute_errors(noisy_df) -> pd.Series:
        return (
            noisy_df.toPandas()
            .set_index(GRID_COLUMNS)
            .noisy_count.sub(exact_counts, fill_value=0)
        )

    noise = compute_errors(noisy_encounter_volume(spark, data_dir))
    assert len(noise) == 216 and noise.abs().max() < 200
    assert 7 < noise.abs().mean() < 13.5 and abs(noise.mean()) < 4.5
    assert (
        compute_errors(
            private_volume(Records.from_folder(spark, data_dir), epsilon=1e9)
        )
        .abs()
        .max()
        < 1e-3
    )


def test_published_monthly_cases_are_exact_and_meet_minimum_cell_size(spark, data_dir):
    monthly_query = "SELECT code, left(start_at, 7) AS month FROM conditions WHERE start_day IS NOT NULL"
    query = f"SELECT code, month, count(*) FROM ({monthly_query}) GROUP BY CUBE (code, month) HAVING count(*) >= 11"
    exact = run_sql_with_ctes(data_dir, query)
    published = to_multiset(
        complementary_cell_suppression(spark, data_dir).where("cases > 0"),
        "code",
        "month",
        "cases",
    )
    assert published <= to_multiset(exact)
    assert len(published) >= 0.7 * exact.num_rows


def test_anomaly_score_is_finite_for_every_caller_and_day(spark, data_dir):
    scores = access_anomaly_scores(spark, data_dir).where("abs(anomaly_score) < 1e6")
    day_expr = "CAST(make_timestamp(epoch_us(requested_at)) AS DATE)"
    query = f"SELECT caller_id, {day_expr}, count(*) FROM requests WHERE caller_id IS NOT NULL GROUP BY ALL"
    expected = run_sql_with_ctes(data_dir, query)
    assert to_multiset(scores, "caller_id", "day", "requests") == to_multiset(expected)


def test_every_recent_stay_has_risk_score_and_correct_label(spark, data_dir):
    labels_query = """
        SELECT id,
            EXISTS (SELECT 1 FROM stays n WHERE n.patient = s.patient AND n.start_day - s.stop_day BETWEEN 1 AND 30)
        FROM stays s WHERE stop_day BETWEEN DATE '2025-01-01' AND DATE '2025-11-30'
    """
    scored = readmission_risk_model(spark, data_dir).where("risk BETWEEN 0 AND 1")
    assert to_multiset(scored, "id", "readmitted") == to_multiset(
        run_sql_with_ctes(data_dir, labels_query)
    )


def test_readmission_model_meets_minimum_auc(spark, large):
    scored = readmission_risk_model(spark, large).toPandas()
    positive_scores = scored.risk[scored.readmitted].to_numpy()
    negative_scores = scored.risk[~scored.readmitted].to_numpy()
    assert len(scored) >= 1_000
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.7


def test_stay_features_do_not_leak_future_data(spark, data_dirs):
    records = Records.from_folder(spark, data_dirs["sample"])
    encounters = records.current(
        "encounters", *records.policies["encounters"].delivered_types
    )
    tables_at_cutoff = {
        "patients": records.delivered("patients"),
        "encounters": encounters.where("start_at < '2024-07'"),
    }
    full_features, cutoff_features = (
        build_stay_features(source).where("stop_day < '2024-07-01'")
        for source in (records, Records(tables_at_cutoff.get))
    )
    assert to_multiset(full_features, "id", "features") == to_multiset(
        cutoff_features, "id", "features"
    )


def test_every_recent_encounter_has_positive_expected_cost(spark, data_dir):
    query = "SELECT id, CASE WHEN cost > 0 THEN cost END FROM encounters WHERE year(start_day) = 2025"
    expected = run_sql_with_ctes(data_dir, query)
    scored = encounter_cost_model(spark, data_dir).where(
        "expected_cost > 0 AND expected_cost < 1e9"
    )
    assert to_multiset(scored, "id", "actual_cost") == to_multiset(expected)


def test_cost_model_beats_class_mean_baseline_without_target_leakage(spark, large):
    baseline_query = """
        SELECT id, avg(cost) FILTER (WHERE cost > 0 AND year(start_day) < 2025)
            OVER (PARTITION BY lower(encounter_class)) AS class_mean
        FROM encounters
    """
    baseline = run_sql_with_ctes(large, baseline_query).to_pandas()
    scored = (
        encounter_cost_model(spark, large).toPandas().merge(baseline).set_index("id")
    )
    mae = (
        scored[["expected_cost", "class_mean"]]
        .sub(scored.actual_cost, axis=0)
        .abs()
        .mean()
    )
    assert mae.expected_cost <= 0.65 * mae.class_mean

    encounters = Records.from_folder(spark, large).delivered("encounters")
    masked_df = encounters.withColumn(
        "total_cost", expr("IF(start_at LIKE '2025%', '1', total_cost)")
    )
    masked_predictions = (
        expected_costs(Records(lambda _: masked_df)).toPandas().set_index("id")
    )
    assert (masked_predictions.expected_cost - scored.expected_cost).abs().max() < 1e-6


def test_forecast_covers_full_grid_and_includes_actual_counts(spark, data_dir):
    forecast = encounter_volume_forecast(spark, data_dir).where(
        "forecast_count BETWEEN 0 AND 1e9"
    )
    query = f"SELECT month, encounter_class, count(*) FROM ({GRID_SQL}) WHERE month >= '2025-07' GROUP BY ALL"
    actual = run_sql_with_ctes(data_dir, query)
    assert forecast.count() == 36
    assert to_multiset(
        forecast.where("actual_count > 0"), *GRID_COLUMNS, "actual_count"
    ) == to_multiset(actual)


def test_forecast_error_is_within_tolerance(spark, large):
    forecast = encounter_volume_forecast(spark, large).toPandas()
    assert (
        forecast.forecast_count - forecast.actual_count
    ).abs().sum() <= 0.1 * forecast.actual_count.sum()


def test_patients_with_identical_codes_share_a_segment(spark, data_dir):
    query = (
        "SELECT patient, list_sort(list(DISTINCT code)) FROM conditions GROUP BY ALL"
    )
    codes_by_patient = dict(to_multiset(run_sql_with_ctes(data_dir, query)).keys())
    segments = (
        patient_condition_segments(spark, data_dir)
        .where("segment BETWEEN 0 AND 5")
        .collect()
    )
    code_counts = [(patient, len(codes)) for patient, codes in codes_by_patient.items()]
    assert to_multiset(
        (row.patient, row.code_count) for row in segments
    ) == to_multiset(code_counts)
    assert len(
        {(codes_by_patient[row.patient], row.segment) for row in segments}
    ) == len(set(codes_by_patient.values()))


def test_each_code_has_unique_feature_index_at_high_cardinality(spark):
    df = spark.range(140_000).selectExpr(
        "string(id div 4) AS patient", "'e1' AS encounter", "string(id) AS code"
    )
    vectors = [
        row.features for row in build_patient_vectors(Records(lambda _: df)).collect()
    ]
    assert sorted(index for vector in vectors for index in vector.indices) == list(
        range(140_000)
    )
    assert {(vector.size, *vector.values) for vector in vectors} == {
        (140_000, 0.5, 0.5, 0.5, 0.5)
    }


def test_within_segment_variance_is_below_total_variance(spark, large):
    diagnoses = run_sql_with_ctes(
        large, "SELECT DISTINCT patient, code FROM conditions"
    ).to_pandas()
    flags = pd.crosstab(diagnoses.patient, diagnoses.code)
    vectors = flags.div(np.sqrt(flags.sum(axis=1)), axis=0)
    segment = (
        patient_condition_segments(spark, large).toPandas().set_index("patient").segment
    )
    segment_residuals = vectors - vectors.groupby(segment).transform("mean")
    global_residuals = vectors - vectors.mean()
    assert segment.nunique() == 6
    assert (segment_residuals**2).to_numpy().sum() <= 0.88 * (
        global_residuals**2
    ).to_numpy().sum()
