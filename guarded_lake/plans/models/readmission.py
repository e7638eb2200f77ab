"""Predict the risk of readmission within 30 days of discharge."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    unix_date,
    when,
    year,
)

from guarded_lake.operators.joins import join_dimension
from guarded_lake.plans.clinical.stays import (
    is_inpatient_stay,
    visits,
    with_readmission,
)
from guarded_lake.policy import BIRTH_YEAR
from guarded_lake.records import Records
from guarded_lake.session import materialize, union_all

# Avoid label leakage: training ends a month before scoring starts, so every training label is known by then.
TRAIN_BEFORE = date(2024, 12, 1)
SCORED_PERIOD = (date(2025, 1, 1), date(2025, 11, 30))
HISTORY_DAYS = 365

FEATURES = (
    "coalesce(age, 0) / 100",
    "double(age IS NULL)",
    "ln(1 + datediff(stop_day, start_day))",
    "ln(1 + recent_visits)",
    "ln(1 + recent_admissions)",
    "ln(1 + recent_emergencies)",
)


def build_stay_features(records: Records) -> DataFrame:
    """Return `id`, `stop_day`, `readmitted` and a `features` array per stay, with features as of discharge."""
    all_visits = visits(records)
    stays = all_visits.filter(is_inpatient_stay())
    birth_years = records.current("patients", "id", BIRTH_YEAR).toDF(
        "patient", BIRTH_YEAR
    )
    age = year("stop_day") - col(BIRTH_YEAR)
    with_history = join_dimension(
        with_readmission(stays),
        _count_recent_visits(all_visits),
        ["patient", "stop_day"],
    )
    enriched = join_dimension(with_history, birth_years, "patient", "left")
    features = array(*map(F.expr, FEATURES)).alias("features")
    return enriched.withColumn("age", when(age.between(0, 120), age)).select(
        "id", "stop_day", "readmitted", features
    )


def _count_recent_visits(all_visits: DataFrame) -> DataFrame:
    """Count visits that started in the trailing year, per patient and discharge date (`stop_day`).

    Visits are pre-aggregated to one row per patient and day before the window is applied.
    """
    visit_starts = all_visits.selectExpr(
        "patient", "start_day AS day", "id", "encounter_class"
    ).filter(isnotnull("day"))
    discharges = all_visits.filter(is_inpatient_stay()).selectExpr(
        "patient", "stop_day AS day", "stop_day"
    )
    count_exprs = {
        "recent_visits": count("id"),
        "recent_admissions": count_if(col("encounter_class") == "inpatient"),
        "recent_emergencies": count_if(col("encounter_class") == "emergency"),
    }
    lookback_window = (
        Window.partitionBy("patient")
        .orderBy(unix_date("day"))
        .rangeBetween(-HISTORY_DAYS, 0)
    )
    return (
        union_all([visit_starts, discharges])
        .groupBy("patient", "day")
        .agg(
            F.max("stop_day").alias("stop_day"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
        .withColumns({name: F.sum(name).over(lookback_window) for name in count_exprs})
        .filter(isnotnull("stop_day"))
    )


def readmission_risks(
    records: Records,
    train_before: date = TRAIN_BEFORE,
    scored_period: tuple[date, date] = SCORED_PERIOD,
) -> DataFrame:
    """Train on stays that ended before `train_before` and score those that end in `scored_period`."""
    stays = materialize(build_stay_features(records))
    risk = _fit_logistic_regression(stays.filter(col("stop_day") < train_before))
    return stays.filter(col("stop_day").between(*scored_period)).select(
        "id", "readmitted", risk.alias("risk")
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the Laplace-smoothed readmission rate if the training data has fewer than two classes.
    """
    stay_count, readmitted_count = train_df.agg(
        count("*"), count_if("readmitted")
    ).first()
    if readmitted_count in (0, stay_count):
        return lit((readmitted_count + 1) / (stay_count + 2))
    examples = train_df.select(
        col("readmitted").cast("double"), array_to_vector("features")
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(
        examples.toDF("label", "features")
    )
    terms = [
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted readmission risk and actual outcome for 2025 hospital stays."""
    return readmission_risks(Records.from_folder(spark, data_dir))
