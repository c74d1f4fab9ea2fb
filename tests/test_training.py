"""Test the training jobs against single-machine reference implementations."""

import numpy as np
import pytest
from pytest import approx

from gatehold.columns import ALL_FEATURES, WEATHER_MEASURES
from gatehold.plans import training
from tests.support import brute_force
from tests.support.brute_force import (
    greedy_tree_accuracy,
    compute_node_masks,
    tree_predictions,
)
from tests.support.compare import assert_same_rows
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_tables

UNSCALED_RUNS = ["flight", "weather"]
RUNS = [*UNSCALED_RUNS, "flight_scaled"]


def split_by_run(df, runs=RUNS):
    frames = dict(iter(df.toPandas().groupby("run")))
    assert sorted(frames) == sorted(runs)
    return frames


def extract_weights(rows, sample):
    return rows.set_index("feature").weight[sample.features].to_numpy()


def align_predictions(test, predictions):
    rows = predictions.sort_values(["record_id", "obs_id"])
    columns = ["record_id", "obs_id", "label"]
    assert rows[columns].values.tolist() == test.rows[columns].values.tolist()
    return rows


def count_votes(nodes, sample):
    return sum(tree_predictions(tree, sample) for _, tree in nodes.groupby("tree_no"))


@pytest.fixture(scope="module")
def trees(spark, sample_dir):
    return split_by_run(training.fit_decision_tree(spark, sample_dir))


@pytest.fixture(scope="module")
def forests(spark, sample_dir):
    return split_by_run(training.fit_random_forest(spark, sample_dir), UNSCALED_RUNS)


def test_logistic_weights_minimize_log_loss(spark, sample_dir, samples):
    for run, rows in split_by_run(training.fit_logistic(spark, sample_dir)).items():
        train = samples[run].train
        loss = brute_force.log_loss(train, extract_weights(rows, train))
        assert set(rows.n_train) == {len(train)}
        assert rows.train_loss.to_numpy() == approx(loss, rel=1e-9)
        assert loss == approx(
            brute_force.log_loss(train, brute_force.best_logistic(train)), 1e-5
        )


def test_logistic_predictions_match_reference_model(spark, sample_dir, samples):
    for run, rows in split_by_run(training.predict_logistic(spark, sample_dir)).items():
        test = samples[run].test
        weights = brute_force.best_logistic(samples[run].train)
        rows = align_predictions(test, rows)
        assert (
            np.abs(rows.probability - brute_force.sigmoid(test.x @ weights)).mean()
            < 1e-3
        )
        assert (rows.prediction == (rows.probability > 0.5)).all()


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_svm_matches_reference_subgradient_descent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples = brute_force.load_samples(data_dir)
    for run, rows in split_by_run(training.fit_svm(spark, data_dir)).items():
        weights, n_steps = brute_force.svm_steps(samples[run].train)
        assert extract_weights(rows, samples[run]) == approx(weights, rel=1e-8)
        assert set(rows.n_steps) == {n_steps}


def test_svm_predictions_match_margin_sign(spark, sample_dir, samples):
    for run, rows in split_by_run(training.predict_svm(spark, sample_dir)).items():
        test, (weights, _) = samples[run].test, brute_force.svm_steps(
            samples[run].train
        )
        rows = align_predictions(test, rows)
        assert rows.margin.to_numpy() == approx(test.x @ weights, rel=1e-7)
        assert (rows.prediction == (rows.margin > 0)).all()


@pytest.mark.filterwarnings("error:.* did not ")
@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
def test_converged_svm_objective_is_near_minimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples = brute_force.load_samples(data_dir)
    for run, rows in split_by_run(
        training.fit_svm_converged(spark, data_dir), UNSCALED_RUNS
    ).items():
        train = samples[run].train
        objective = brute_force.svm_objective(train, extract_weights(rows, train))
        assert rows.objective.to_numpy() == approx(objective, rel=1e-9)
        assert objective == approx(brute_force.min_svm_objective(train), rel=3e-3)


@pytest.mark.parametrize("run", RUNS)
def test_tree_node_statistics_match_training_data(trees, samples, run):
    nodes = trees[run].set_index("node_no")
    train = samples[run].train
    for node_no, mask in compute_node_masks(trees[run], train).items():
        assert (nodes.n_rows[node_no], nodes.n_late[node_no]) == (
            mask.sum(),
            train.y[mask].sum(),
        )
    assert (nodes.prediction == (2 * nodes.n_late > nodes.n_rows)).all()
    assert nodes.index.max() < 2**11
    assert nodes.groupby("feature").threshold.nunique().max() <= 99
    impurity = brute_force.gini_impurity(nodes.n_rows, nodes.n_late)
    for parent in nodes.dropna().index:
        assert impurity[2 * parent] + impurity[2 * parent + 1] < impurity[parent]


@pytest.mark.parametrize("run", RUNS)
def test_binned_tree_accuracy_is_comparable_to_exact_tree(trees, samples, run):
    train = samples[run].train
    accuracy = np.mean(tree_predictions(trees[run], train) == train.y)
    assert (
        accuracy >= greedy_tree_accuracy(train, train, 10) - 0.01 - len(train) ** -0.5
    )


def test_tree_predictions_match_fitted_nodes(spark, sample_dir, trees, samples):
    for run, rows in split_by_run(
        training.predict_decision_tree(spark, sample_dir)
    ).items():
        train = samples[run].train
        test = samples[run].test
        predictions = align_predictions(test, rows).prediction.to_numpy()
        assert (predictions == tree_predictions(trees[run], test)).all()
        assert np.mean(predictions == test.y) == approx(
            greedy_tree_accuracy(train, test, 10), abs=0.01 + 2 * len(test) ** -0.5
        )


@pytest.mark.parametrize("run", UNSCALED_RUNS)
def test_forest_has_ten_diverse_shallow_trees_and_fits_training_data(
    forests, samples, run
):
    nodes, train = forests[run], samples[run].train
    assert set(nodes.tree_no) == set(range(10))
    assert nodes.node_no.max() < 2**5
    assert nodes.groupby("feature").threshold.nunique().max() <= 31
    assert nodes.query("node_no == 1").feature.nunique() > 1
    accuracy = np.mean((count_votes(nodes, train) > 5) == train.y)
    assert (
        accuracy
        >= greedy_tree_accuracy(train, train, 4) - 0.03 - 2 * len(train) ** -0.5
    )


def test_forest_predicts_by_majority_vote(spark, sample_dir, forests, samples):
    predictions = split_by_run(
        training.predict_random_forest(spark, sample_dir), UNSCALED_RUNS
    )
    for run, rows in predictions.items():
        train = samples[run].train
        test = samples[run].test
        rows = align_predictions(test, rows)
        assert (rows.late_votes == count_votes(forests[run], test)).all()
        assert (rows.prediction == (rows.late_votes > 5)).all()
        min_accuracy = (
            greedy_tree_accuracy(train, test, 4) - 0.03 - 2 * len(test) ** -0.5
        )
        assert np.mean(rows.prediction == test.y) >= min_accuracy


def test_feature_importance_is_normalized_impurity_decrease(
    spark, sample_dir, forests, samples
):
    train = samples["weather"].train
    gains = {name: [] for name in ALL_FEATURES}
    for _, tree in forests["weather"].groupby("tree_no"):
        impurity = {
            node_no: brute_force.gini_impurity(mask.sum(), train.y[mask].sum())
            for node_no, mask in compute_node_masks(tree, train).items()
        }
        for n, feature in tree.dropna()[["node_no", "feature"]].values:
            gains[feature].append(impurity[n] - impurity[2 * n] - impurity[2 * n + 1])
    total = sum(map(sum, gains.values()))
    assert_same_rows(
        training.forest_feature_importance(spark, sample_dir),
        [
            (name, name in WEATHER_MEASURES, len(g), sum(g) / total)
            for name, g in gains.items()
        ],
    )


def test_tuning_evaluates_only_best_candidate_on_test_set(spark, sample_dir, samples):
    rows = training.tune_tree_models(spark, sample_dir).collect()
    full_train = samples["weather"].train
    test = samples["weather"].test
    train = full_train.where("flight_month <= 9")
    valid = full_train.where("flight_month > 9")
    assert len({row[:3] for row in rows}) == 8
    assert {(row.n_train, row.n_valid) for row in rows} == {(len(train), len(valid))}
    for row in rows:
        reference_accuracy = greedy_tree_accuracy(train, valid, row.max_depth)
        assert row.valid_accuracy >= reference_accuracy - 0.03 - 2 * len(valid) ** -0.5
    best = min(rows, key=lambda row: (-row.valid_accuracy, row.n_trees, row.max_depth))
    assert [row for row in rows if row.chosen or row.test_accuracy is not None] == [
        best
    ]
    reference_accuracy = greedy_tree_accuracy(full_train, test, best.max_depth)
    assert (
        best.chosen
        and best.test_accuracy >= reference_accuracy - 0.03 - 2 * len(test) ** -0.5
    )


def test_forest_is_invariant_to_row_order_partitioning_and_test_data(
    spark, request, messy_dir, tmp_path
):
    expected = training.fit_random_forest(spark, messy_dir)
    tables = generate_messy_tables()
    flights = [
        row | {"dep_delay": "99"} if row["flight_year"] == "2008" else row
        for row in reversed(tables["flights"])
    ]
    modified_dir = write_tables(
        tmp_path, flights=flights, weather=tables["weather"][::-1]
    )
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        training.fit_random_forest(spark, modified_dir), expected, tolerance=0
    )


@pytest.mark.parametrize(
    "job",
    [
        training.fit_logistic,
        training.fit_decision_tree,
        training.predict_svm,
        training.predict_random_forest,
        training.tune_tree_models,
    ],
)
def test_empty_training_set_returns_no_rows(spark, no_flights_dir, job):
    assert job(spark, no_flights_dir).collect() == []


def test_feature_importance_is_zero_for_empty_training_set(spark, no_flights_dir):
    importance_df = training.forest_feature_importance(spark, no_flights_dir).drop(
        "is_weather"
    )
    assert_same_rows(importance_df, [(name, 0, 0.0) for name in ALL_FEATURES])
