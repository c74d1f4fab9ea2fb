"""Tests for the study's model comparison tables and model publishing."""

import numpy as np
import pytest
from pytest import approx

from gatehold import Settings
from gatehold.columns import ALL_FEATURES, FLIGHT_FEATURES
from gatehold.models.linear import LinearModel
from gatehold.models.store import ModelStore
from gatehold.plans import comparisons
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.failures import SimulatedCrash, stop_at_commit
from tests.support.tables import make_flight, make_weather_report, write_tables


def make_small_tables(*years):
    days = list(
        enumerate(f"{year}-03-{day:02d}" for year in years for day in range(1, 25))
    )
    return {
        "flights": [make_flight(n, day, dep_delay=str(n % 4 * 6)) for n, day in days],
        "weather": [make_weather_report(n, day, prcp=str(n % 4)) for n, day in days],
    }


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return {
        row[:3]: row for row in comparisons.compare_models(spark, sample_dir).collect()
    }


def test_every_run_is_evaluated_on_full_test_set(results, samples):
    assert len(results) == 11
    for row in results.values():
        train = samples[row.feature_set].train
        test = samples[row.feature_set].test
        assert (row.n_train, row.n_test, row.n_late) == (
            len(train),
            len(test),
            test.y.sum(),
        )
        assert (row.tp + row.fn, row.tn + row.fp) == (
            row.n_late,
            row.n_test - row.n_late,
        )


@pytest.mark.parametrize("run", ["flight", "weather", "flight_scaled"])
def test_accuracies_match_reference_models(results, samples, run):
    train = samples[run].train
    test = samples[run].test
    key = (run.removesuffix("_scaled"), run.endswith("_scaled"))

    def compute_accuracy(weights):
        return np.mean((test.x @ weights > 0) == test.y)

    assert results["svm", *key].accuracy == compute_accuracy(
        brute_force.svm_steps(train)[0]
    )
    assert results["logistic", *key].accuracy == approx(
        compute_accuracy(brute_force.best_logistic(train)), abs=0.002
    )
    assert results["tree", *key].accuracy == approx(
        brute_force.greedy_tree_accuracy(train, test, 10),
        abs=0.01 + 2 * len(test) ** -0.5,
    )


@pytest.mark.parametrize(
    ("job", "n_runs"),
    [(comparisons.compare_weather, 8), (comparisons.compare_scaling, 6)],
)
def test_accuracy_gain_is_relative_to_unscaled_flight_baseline(
    spark, sample_dir, results, job, n_runs
):
    rows = job(spark, sample_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == n_runs
    for row in rows:
        baseline = results[row.model, "flight", False]
        assert row[:-1] == results[row[:3]]
        assert row.accuracy_gain == (
            None if row[:-1] == baseline else row.accuracy - baseline.accuracy
        )


def test_matched_comparison_scores_both_runs_on_joined_rows(
    spark, sample_dir, results, samples
):
    matched_df = comparisons.compare_weather_matched(spark, sample_dir)
    rows_by_model = {row.model: row for row in matched_df.collect()}
    assert len(rows_by_model) == 4
    for model, row in rows_by_model.items():
        assert row.n_test == len(samples["weather"].test)
        assert row.weather_accuracy == results[model, "weather", False].accuracy
        assert row.accuracy_gain == approx(row.weather_accuracy - row.flight_accuracy)

    def compute_correct_mask(features):
        sample = brute_force.Sample(samples["weather"].rows, features)
        return (
            sample.test.x @ brute_force.best_logistic(sample.train) > 0
        ) == sample.test.y

    flight_correct = compute_correct_mask(FLIGHT_FEATURES)
    weather_correct = compute_correct_mask(ALL_FEATURES)
    assert rows_by_model["logistic"].only_flight == approx(
        np.sum(flight_correct & ~weather_correct), abs=3
    )
    assert rows_by_model["logistic"].only_weather == approx(
        np.sum(weather_correct & ~flight_correct), abs=3
    )
    assert rows_by_model["logistic"].significant


def test_train_and_test_years_can_be_swapped(spark, sample_dir, samples):
    swapped_settings = Settings(train_year=2008, test_year=2007)
    sizes_df = comparisons.compare_scaling(spark, sample_dir, swapped_settings).select(
        "n_train", "n_test"
    )
    assert set(sizes_df.collect()) == {
        (len(samples["flight"].test), len(samples["flight"].train))
    }


def test_runs_without_training_rows_are_skipped(spark, tmp_path):
    flights = make_small_tables(2007)["flights"]
    result_df = comparisons.compare_weather(
        spark, write_tables(tmp_path, flights=flights)
    )
    assert_same_rows(
        result_df.select("model", "feature_set", "n_test", "accuracy"),
        [(model, "flight", 0, None) for model in ("logistic", "svm", "tree", "forest")],
    )


def test_nothing_is_compared_or_published_without_flights(spark, no_flights_dir):
    assert comparisons.compare_weather(spark, no_flights_dir).collect() == []
    published = comparisons.publish_models(spark, no_flights_dir).collect()
    assert len(published) == 12
    assert {row[2:] for row in published} == {("kept", None, None, None)}


def test_publish_upserts_models_by_kind_and_name(spark, tmp_path):
    tables = make_small_tables(2007, 2008) | {
        "linear_models": [
            ("svm_flight", 1.0, [1.0]),
            ("tree_flight", 2.0, [None, np.inf]),
        ],
        "tree_nodes": [
            ("tree_weather", 7, 1, None, None, 1.0),
            ("Tree_flight", 0, 1, 3, 9.0, 0.0),
        ],
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "out")
    rows = comparisons.publish_models(spark, data_dir, output=output_dir).collect()

    assert len(rows) == 10
    assert {row[:3] for row in rows if row.status != "added"} == {
        ("linear", "svm_flight", "replaced"),
        ("linear", "tree_flight", "kept"),
        ("tree", "tree_weather", "replaced"),
        ("tree", "Tree_flight", "kept"),
    }
    comparison_df = comparisons.compare_weather(spark, data_dir)
    assert_same_rows(
        [(row.model_name, *row[3:]) for row in rows if row.status != "kept"],
        comparison_df.selectExpr(
            "concat(model, '_', feature_set)", "n_test", "0", "accuracy"
        ),
    )
    store = ModelStore.published_at(spark, output_dir)
    assert tables["linear_models"][1] in store.linear_models.collect()
    assert {node.tree_no for node in store.trees()["tree_weather"].nodes} == {0}


def test_crash_during_publish_leaves_previous_release_readable(
    spark, messy_dir, tmp_path
):
    old_store = ModelStore.in_tables(spark, messy_dir).publish(str(tmp_path))
    new_store = old_store.merged_with(
        {"flight": LinearModel(FLIGHT_FEATURES, (1.0,) * 6)}
    )
    with pytest.raises(SimulatedCrash), stop_at_commit(1):
        new_store.publish(str(tmp_path))
    assert ModelStore.published_at(spark, str(tmp_path)).linear() == old_store.linear()
    assert new_store.publish(str(tmp_path)).linear()["flight"].weights == (1.0,) * 6


def test_store_rejects_model_with_scaled_features(spark, messy_dir):
    scaled_model = LinearModel(("(flight_month - 6.5) / 3.4",), (1.0,))
    with pytest.raises(ValueError, match="unscaled"):
        ModelStore.in_tables(spark, messy_dir).merged_with({"scaled": scaled_model})
