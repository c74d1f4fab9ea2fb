"""Tests for forecasts, recent-delay features, weather imputation and additional delay models."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gatehold.columns import FEATURE_SETS, WEATHER_MEASURES
from gatehold.models.pipelines import fit_categorical_logistic, with_probability
from gatehold.plans import forecasting
from gatehold.plans.inputs_sql import CURRENT_WEATHER, DAYS_TO_HOLIDAY, FLOWN
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import make_flight, make_weather_report, write_tables


def test_outlook_allows_missing_outcomes_and_deduplicates_flights(spark, tmp_path):
    null_outcome = {"dep_delay": None, "cancelled": None}
    data_dir = write_tables(
        tmp_path,
        flights=[
            make_flight(1, "2007-01-05", **null_outcome),
            make_flight(2, "2007-01-06", flight_num="7", **null_outcome),
            make_flight(3, "2007-01-06", flight_num="7", cancelled="1"),
            make_flight(4, "2007-01-06", dep_time="1800", **null_outcome),
            make_flight(5, "2007-01-06", flight_num="9"),
            make_flight(6, "2007-01-06", flight_num="9", distance="NA"),
        ],
        weather=[
            make_weather_report(1),
            make_weather_report(2, received="2007-01-06 12:00", prcp="1"),
        ],
        linear_models=[("rain", -1.0, [0.0] * 7 + [2.0])],
    )
    outlook = forecasting.daily_delay_outlook(spark, data_dir, output=f"{tmp_path}/out")
    high_probability = brute_force.sigmoid(1.0)
    expected = [
        ("rain", "ORD", date(2007, 1, 5), 1, 0, 0, None, None),
        ("rain", "ORD", date(2007, 1, 6), 2, 2, 1, 1, high_probability),
    ]
    assert_same_rows(outlook, expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/days"), expected)
    flights = spark.read.parquet(f"{tmp_path}/out/flights").select(
        "record_id", "probability"
    )
    assert_same_rows(
        flights, [(1, None), (3, 1 - high_probability), (4, high_probability)]
    )


def test_history_includes_flights_from_receipt_until_lookback_expires(spark, tmp_path):
    def make_late_record(record_id, day, dep_time, **fields):
        return make_flight(record_id, day, "2009-01-01", dep_time=dep_time, **fields)

    data_dir = write_tables(
        tmp_path,
        flights=[
            make_flight(
                1, received="2007-01-05 11:00", dep_time="1000", dep_delay="20"
            ),
            make_flight(
                2, received="2007-01-05 11:00:00.000001", dep_time="1000", dep_delay="3"
            ),
            make_late_record(3, "2007-01-05", "1100"),
            make_late_record(4, "2007-01-06", "1000", carrier="NA"),
            make_late_record(5, "2007-01-06", "1001"),
            make_late_record(6, "2007-01-07", "1001", dest=None),
        ],
    )
    forecasting.recent_delay_features(
        spark, data_dir, output=f"{tmp_path}/out", carrier_period=timedelta(days=2)
    )
    no_history = (0, None, 0, None, 0, None, None)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [
            (1, 1, *no_history),
            (2, 0, *no_history),
            (3, 0, 1, 1, 1, 1, 1, 1, 20),
            (4, 0, 2, 0.5, 0, None, 2, 0.5, 3),
            (5, 0, 0, None, 2, 0.5, 2, 0.5, None),
            (6, 0, *no_history),
        ],
    )


def test_weather_measures_are_imputed_independently(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        flights=[
            make_flight(1, "2007-01-02"),
            make_flight(2, "2007-01-02", origin="ord"),
        ],
        weather=[
            make_weather_report(1, "2006-12-31", tmax="10", tmin="NA", snow=None),
            make_weather_report(
                2, "2007-01-03", airport=" ord ", tmax="40", prcp="3", snow=""
            ),
            make_weather_report(
                3, "2007-01-03", tmax="T", prcp="T", tmin="5", snow=" T"
            ),
        ],
    )
    period = {"first_day": date(2007, 1, 2), "last_day": date(2007, 1, 4)}
    series = forecasting.repair_weather_series(
        spark, data_dir, output=f"{tmp_path}/out", **period
    )
    assert_same_rows(
        series,
        [
            ("ORD", date(2007, 1, 2), 9.5, 0, None, 30, 5, 4, 1),
            ("ORD", date(2007, 1, 3), 9.5, 0, None, 40, 5, 0, 0),
            ("ORD", date(2007, 1, 4), 9.5, 0, None, 40, 5, 4, 0),
        ],
    )
    filled_flags = spark.read.parquet(f"{tmp_path}/out").select(
        "tmax_filled", "snow_filled"
    )
    assert_same_rows(filled_flags, [(True, False), (False, False), (True, False)])


def test_categorical_model_converges_to_regularised_optimum(spark, small_dir):
    sql = f"""SELECT *, {DAYS_TO_HOLIDAY} AS days_to_holiday FROM ({FLOWN})
              JOIN (SELECT * EXCLUDE (received_at) FROM ({CURRENT_WEATHER}))
                  ON origin = airport AND flight_date = obs_date
              WHERE flight_year IN (2007, 2008) ORDER BY record_id"""
    rows = run_sql(small_dir, sql).to_pandas()
    is_train = (rows.flight_year == 2007).to_numpy()
    labels = rows.label.to_numpy()
    one_hot = pd.get_dummies(
        rows[list(forecasting.CATEGORICAL_FEATURES)].fillna("").astype(str)
    )
    result = forecasting.categorical_delay_model(spark, small_dir).toPandas()
    for name, measures in (("flight", []), ("weather", WEATHER_MEASURES)):
        numeric = rows[["distance", "days_to_holiday", *measures]]
        scaled = (numeric - numeric[is_train].mean()) / numeric[is_train].std()
        x = np.column_stack([np.ones(len(rows)), one_hot, scaled])
        weights = np.zeros(x.shape[1])
        penalty = np.diag([0] + [0.001] * (x.shape[1] - 1))
        for _ in range(12):
            p = brute_force.sigmoid(x[is_train] @ weights)
            hessian = (x[is_train].T * p * (1 - p)) @ x[
                is_train
            ] / is_train.sum() + penalty
            gradient = (p - labels[is_train]) @ x[
                is_train
            ] / is_train.sum() + penalty @ weights
            weights -= np.linalg.solve(hessian, gradient)
        scored = result[result.feature_set == name].sort_values("record_id")
        assert scored.record_id.tolist() == rows.record_id[~is_train].tolist()
        assert (
            np.abs(
                scored.probability - brute_force.sigmoid(x[~is_train] @ weights)
            ).mean()
            < 5e-4
        )
        assert scored.prediction.eq(scored.probability > 0.5).all()


def make_skewed_counts() -> pd.DataFrame:
    """Build count-weighted rows for about 100 million flights, with 40 very rare origins."""
    rng = np.random.default_rng(0)
    rows = pd.DataFrame({name: rng.integers(0, 20, 800) for name in ("origin", "dest")})
    rows["distance"] = rng.normal(size=len(rows))
    margins = rows.origin / 10 - rows.dest / 7 + rows.distance
    rows["label"] = (rng.random(len(rows)) < brute_force.sigmoid(margins)).astype(float)
    rows["copies"] = 130_000
    rows.loc[:39, "origin"] = np.arange(100, 140)
    rows.loc[:39, "copies"] = np.geomspace(1, 1000, 40).astype(int)
    return rows


def assert_fit_is_optimal(spark, rows):
    sample_weight = (rows.copies / rows.copies.sum()).to_numpy()
    centred = rows.distance - sample_weight @ rows.distance
    scaled = centred / np.sqrt(rows.copies @ centred**2 / (rows.copies.sum() - 1))
    one_hot = pd.get_dummies(rows[["origin", "dest"]].astype(str))
    x = np.column_stack([np.ones(len(rows)), one_hot, scaled])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0] + [0.001] * (x.shape[1] - 1))
    for _ in range(12):
        p = brute_force.sigmoid(x @ weights)
        gradient = (sample_weight * (p - rows.label.to_numpy())) @ x + penalty @ weights
        weights -= np.linalg.solve(
            (x.T * sample_weight * p * (1 - p)) @ x + penalty, gradient
        )

    train = spark.createDataFrame(pa.Table.from_pandas(rows.reset_index())).coalesce(1)
    model = fit_categorical_logistic(train, ["origin", "dest"], ["distance"])
    scored = with_probability(train, model).toPandas().sort_values("index")
    assert np.abs(scored.probability - brute_force.sigmoid(x @ weights)).max() < 1e-5


def test_categorical_fit_converges_with_rare_categories(spark):
    assert_fit_is_optimal(spark, make_skewed_counts())


def test_categorical_fit_converges_with_categories_outside_full_hessian(
    spark, monkeypatch
):
    monkeypatch.setattr("gatehold.models.categorical.MAX_COUPLED_INPUTS", 42)
    assert_fit_is_optimal(spark, make_skewed_counts().assign(copies=1))


def test_delay_regression_matches_least_squares(spark, sample_dir, samples):
    rows = forecasting.regress_delay_minutes(spark, sample_dir).collect()
    assert [row.feature_set for row in rows] == list(FEATURE_SETS)
    for row in rows:
        sample = brute_force.Sample(
            samples["weather"].rows, FEATURE_SETS[row.feature_set]
        )
        train, test = sample.train, sample.test
        design = np.column_stack([np.ones(len(train)), train.x])
        intercept, *weights = np.linalg.lstsq(design, train.rows.dep_delay)[0].tolist()
        train_resid, test_resid = (
            split.rows.dep_delay - intercept - split.x @ weights
            for split in (train, test)
        )
        baseline_resid = test.rows.dep_delay - train.rows.dep_delay.mean()
        train_rmse, test_rmse, baseline_rmse = (
            np.sqrt(np.mean(e**2)) for e in (train_resid, test_resid, baseline_resid)
        )
        metrics = (train_rmse, test_rmse, test_resid.abs().mean(), baseline_rmse)
        assert_same_rows(
            [row[1:]], [(len(train), len(test), intercept, weights, *metrics)], 1e-7
        )


def test_regression_fits_exactly_with_constant_and_collinear_features(spark, tmp_path):
    days = [f"2007-01-0{day_of_month}" for day_of_month in range(2, 8)]
    flights = [
        make_flight(n, day, dep_delay=str(1000 * n - 7)) for n, day in enumerate(days)
    ]
    weather = [make_weather_report(n, day) for n, day in enumerate(days)]
    data_dir = write_tables(tmp_path, flights=flights, weather=weather)
    result = forecasting.regress_delay_minutes(spark, data_dir).drop(
        "intercept", "weights"
    )
    assert_same_rows(
        result, [(name, 6, 0, 0, None, None, None) for name in FEATURE_SETS]
    )


def test_boosted_trees_match_exact_greedy_boosting(spark, sample_dir, samples):
    result = forecasting.predict_boosted_trees(spark, sample_dir).toPandas()
    for run in FEATURE_SETS:
        train = samples[run].train
        test = samples[run].test
        scored = result[result.run == run].sort_values(["record_id", "obs_id"])
        assert scored.record_id.tolist() == test.rows.record_id.tolist()
        assert scored.probability.between(0, 1, inclusive="neither").all()
        margins = brute_force.boosted_margins(train, test)
        reference_loss = np.mean(np.logaddexp(0, margins) - test.y * margins)
        assert (
            -np.log(np.abs(1 - scored.label - scored.probability)).mean()
            < reference_loss + 0.015
        )


@pytest.mark.parametrize(
    "job", [forecasting.categorical_delay_model, forecasting.predict_boosted_trees]
)
def test_single_class_training_set_returns_no_predictions(spark, tmp_path, job):
    flights = [make_flight(1), make_flight(2, "2008-01-05", dep_delay="99")]
    weather = [make_weather_report(1), make_weather_report(2, "2008-01-05")]
    result = job(spark, write_tables(tmp_path, flights=flights, weather=weather))
    assert result.collect() == [] and result.columns[-2:] == [
        "probability",
        "prediction",
    ]


def test_regression_returns_no_rows_for_empty_training_set(spark, no_flights_dir):
    assert forecasting.regress_delay_minutes(spark, no_flights_dir).collect() == []
