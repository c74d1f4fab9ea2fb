"""Compare the logistic regression experiments with a single-machine reference fit per model."""

import numpy as np
import pytest
from pytest import approx

from gatehold.columns import (
    ALL_FEATURES,
    FEATURE_SETS,
    FLIGHT_FEATURES,
    WEATHER_MEASURES,
)
from gatehold.plans import examples_sql, experiments, inputs_sql
from tests.support.brute_force import Sample, best_logistic, log_loss, sigmoid
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import make_flight, make_weather_report, write_tables


def min_log_loss(sample):
    return log_loss(sample, best_logistic(sample))


def assert_fold_metrics(row, train, test):
    weights = best_logistic(train)
    y_true, y_pred = test.y == 1, test.x @ weights > 0
    assert (row.n_train, row.n_test, row.n_late) == (
        len(train),
        len(test),
        y_true.sum(),
    )
    assert row.train_loss == approx(log_loss(train, weights), rel=1e-6)
    assert (row.tp, row.tn) == approx(
        ((y_true & y_pred).sum(), (~y_true & ~y_pred).sum()), abs=1
    )


def test_ablation_minimises_loss_for_each_variant(spark, sample_dir, samples):
    rows = {
        row.variant: row
        for row in experiments.weather_ablation(spark, sample_dir).collect()
    }
    train = samples["weather"].train.rows.assign(one=1.0)
    excluded = {"all": (), "no_weather": WEATHER_MEASURES}
    excluded |= {f"no_{measure}": (measure,) for measure in WEATHER_MEASURES}
    assert rows.keys() == excluded.keys()
    for variant, row in rows.items():
        features = [name for name in ALL_FEATURES if name not in excluded[variant]]
        assert (row.n_features, row.n_train) == (len(features), len(train))
        assert row.train_loss == approx(
            min_log_loss(Sample(train, [*features, "one"])), rel=1e-7
        )
        loss_increase = row.train_loss - rows["all"].train_loss
        assert row.likelihood_ratio == approx(2 * len(train) * loss_increase)


def test_odds_ratio_standard_errors_are_clustered_by_airport_and_day(
    spark, sample_dir, samples
):
    train = Sample(
        samples["weather"].train.rows.assign(one=1.0), [*ALL_FEATURES, "one"]
    )
    weights = best_logistic(train)
    p = sigmoid(train.x @ weights)
    inv_hessian = np.linalg.inv(train.x.T * (p * (1 - p)) @ train.x)
    scores = train.rows[train.features].mul(train.y - p, axis=0)
    cluster_scores = (
        scores.groupby([train.rows.origin, train.rows.date_key]).sum().to_numpy()
    )
    std_errors = np.linalg.norm(cluster_scores @ inv_hessian, axis=0)
    expected = [
        (name, w, se, *np.exp([w, w - 1.96 * se, w + 1.96 * se]), abs(w) > 1.96 * se)
        for name, w, se in zip(ALL_FEATURES, weights, std_errors)
    ]
    assert_same_rows(
        experiments.weather_odds_ratios(spark, sample_dir), expected, tolerance=1e-2
    )


def test_constant_feature_has_null_standard_error(spark, tmp_path):
    days = [f"2007-01-{day:02d}" for day in range(1, 29)]
    data_dir = write_tables(
        tmp_path,
        flights=[
            make_flight(n, day, dep_delay=str(n % 3 * 10))
            for n, day in enumerate(days * 4)
        ],
        weather=[
            make_weather_report(n, day, prcp=str(n % 5)) for n, day in enumerate(days)
        ],
    )
    ratios = experiments.weather_odds_ratios(spark, data_dir).where(
        "std_error IS NOT NULL"
    )
    varying_features = {"day_of_month", "day_of_week", "days_to_holiday", "prcp"}
    assert {row.feature for row in ratios.collect()} == varying_features


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
def test_fits_optimal_model_per_airport(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    all_airports_sql = examples_sql.WEATHER_EXAMPLES.replace(
        f"IN {inputs_sql.STUDY_AIRPORTS}", "!= ''"
    )
    train_pdf = (
        run_sql(data_dir, all_airports_sql).to_pandas().query("flight_year == 2007")
    )
    airports = {
        name: rows
        for name, rows in train_pdf.groupby("origin")
        if rows.label.nunique() == 2
    }

    result = experiments.logistic_per_airport(spark, data_dir).collect()
    assert sorted(row.origin for row in result) == sorted(airports)
    assert len(result) > 5
    for row in result:
        train = Sample(airports[row.origin], ALL_FEATURES)
        assert (row.n_train, row.n_late) == (len(train), train.y.sum())
        assert row.train_loss == approx(log_loss(train, row.weights), abs=1e-9)
        assert row.train_loss <= min_log_loss(train) + 1e-4


def test_held_out_airport_is_excluded_from_training(spark, sample_dir, samples):
    result = experiments.airport_holdout(spark, sample_dir).collect()
    assert len({row[:2] for row in result}) == len(result) == 10
    for row in result:
        rows = samples["weather"].rows
        is_held_out = f"origin == '{row.held_out}'"
        sample = Sample(rows, FEATURE_SETS[row.feature_set])
        assert_fold_metrics(
            row,
            sample.train.where(f"not {is_held_out}"),
            sample.test.where(is_held_out),
        )


def test_rolling_backtest_trains_on_previous_twelve_months(spark, sample_dir, samples):
    result = experiments.rolling_backtest(spark, sample_dir).collect()
    rows = samples["weather"].rows.eval(
        "month = (flight_year - 2008) * 12 + flight_month"
    )
    assert len({row[:2] for row in result}) == len(result) == 24
    for row in result:
        sample = Sample(rows, FEATURE_SETS[row.feature_set])
        month = row.test_month
        train = sample.where(f"{month - 12} <= month < {month}")
        assert_fold_metrics(row, train, sample.where(f"month == {month}"))


def test_forecast_and_hindsight_use_the_same_flights(spark, sample_dir, samples):
    def query_measures(sql):
        joined = run_sql(sample_dir, sql).to_pandas().set_index("record_id")
        return joined[list(WEATHER_MEASURES)].dropna()

    prior_weather = query_measures(examples_sql.JOIN_PRIOR_WEATHER).add_prefix("prior_")
    weather = query_measures(examples_sql.JOIN_WEATHER_BY_DATE).join(
        prior_weather, how="inner"
    )
    rows = samples["flight"].rows.join(weather, on="record_id", how="inner")
    variants = {
        "flight": FLIGHT_FEATURES,
        "same_day": ALL_FEATURES,
        "prior": [*FLIGHT_FEATURES, *prior_weather.columns],
    }
    result = experiments.forecast_vs_hindsight(spark, sample_dir).collect()
    assert sorted(row.variant for row in result) == sorted(variants)
    for row in result:
        sample = Sample(rows, variants[row.variant])
        assert_fold_metrics(row, sample.train, sample.test)


def test_skips_folds_without_training_or_test_rows(spark, tmp_path):
    days = ["2007-02-01", "2008-02-01", "2006-12-31"]
    data_dir = write_tables(
        tmp_path,
        flights=[
            make_flight(n, day, dep_delay=str(n * 5)) for n, day in enumerate(days * 2)
        ],
        weather=[make_weather_report(n, day) for n, day in enumerate(days)],
    )
    sizes = experiments.rolling_backtest(spark, data_dir).select(
        "test_month", "n_train", "n_test"
    )
    assert sizes.collect() == [(2, 2, 2)] * 2
    assert experiments.airport_holdout(spark, data_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        experiments.weather_ablation,
        experiments.weather_odds_ratios,
        experiments.logistic_per_airport,
        experiments.forecast_vs_hindsight,
    ],
)
def test_empty_training_set_returns_no_rows(spark, no_flights_dir, job):
    assert job(spark, no_flights_dir).collect() == []
