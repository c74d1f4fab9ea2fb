"""Test that an extreme but valid value does not cause overflow or affect other airports."""

import numpy as np
import pytest

from gatehold.plans import (
    comparisons,
    examples,
    experiments,
    forecasting,
    profiles,
    training,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import make_flight, make_weather_report, write_tables


def write_with_outlier(data_dir, distance):
    """Write random flights and weather for two airports, plus an ORD flight with `distance`."""
    rng = np.random.default_rng(0)
    days = [
        f"{year}-{month:02d}-{month + 9}"
        for year in (2007, 2008)
        for month in range(1, 13)
    ]
    airport_days = [(day, airport) for day in days for airport in ("ORD", "JFK")]
    flights = [
        make_flight(
            n,
            day,
            origin=airport,
            dep_delay=str(rng.integers(25)),
            distance=str(100 + n % 7),
        )
        for n, (day, airport) in enumerate(airport_days * 12)
    ]
    weather = [
        make_weather_report(n, day, airport=airport, prcp=str(rng.integers(3)))
        for n, (day, airport) in enumerate(airport_days)
    ]
    flights.append(make_flight(-1, days[0], distance=distance))
    return write_tables(data_dir, flights=flights, weather=weather)


@pytest.fixture(scope="module")
def outlier_dir(tmp_path_factory):
    return write_with_outlier(tmp_path_factory.mktemp("outlier"), "1e200")


def test_outlier_does_not_affect_other_airport_models(spark, outlier_dir, tmp_path):
    outlier_df = experiments.logistic_per_airport(spark, outlier_dir)
    baseline_df = experiments.logistic_per_airport(
        spark, write_with_outlier(tmp_path, "100")
    )
    assert_same_rows(
        outlier_df.where("origin = 'JFK'"), baseline_df.where("origin = 'JFK'"), 1e-6
    )
    outlier_ord, baseline_ord = (
        df.where("origin = 'ORD'").first() for df in (outlier_df, baseline_df)
    )
    assert np.isfinite(outlier_ord.weights).all()
    assert outlier_ord.train_loss == pytest.approx(baseline_ord.train_loss, abs=0.01)


@pytest.mark.parametrize(
    ("job", "condition", "column"),
    [
        (training.fit_logistic, "true", "weight + train_loss"),
        (training.fit_svm_converged, "true", "weight + objective"),
        (comparisons.compare_weather, "true", "accuracy"),
        (experiments.weather_ablation, "true", "likelihood_ratio"),
        (experiments.weather_odds_ratios, "true", "weight"),
        (experiments.airport_holdout, "true", "train_loss"),
        (experiments.rolling_backtest, "true", "train_loss"),
        (examples.fit_scaler, "feature = 'distance'", "std"),
        (
            profiles.feature_correlations,
            "column_a = 'distance' AND column_b = 'label'",
            "correlation",
        ),
        (forecasting.regress_delay_minutes, "true", "train_rmse + test_rmse"),
    ],
)
def test_results_stay_finite(spark, outlier_dir, job, condition, column):
    values = job(spark, outlier_dir).where(condition).selectExpr(column).collect()
    assert values and np.isfinite(np.array(values, float)).all()
