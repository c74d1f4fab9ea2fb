"""Test the trainers on edge-case datasets and against the MLlib implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.mllib.classification import LogisticRegressionWithLBFGS, SVMWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, spark_partition_id
from pytest import approx

from gatehold.models import newton, svm
from gatehold.models.logistic import fit_logistic
from gatehold.models.newton import FitSpec, fit_models
from gatehold.models.svm import fit_svm, fit_svm_converged
from gatehold.models.training_set import TrainingSet, count_duplicates
from gatehold.models.trees import fit_decision_tree, fit_random_forest, from_mllib
from gatehold.operators.features import assemble_features
from gatehold.operators.scaling import fit_scaler_on_counts
from gatehold.sources.tables import create_local_dataframe
from tests.support import brute_force
from tests.support.compare import assert_same_rows

FEATURES = ("a", "b")
SCHEMA = "a double, b double, label double"


def prepare_training_data(spark, rows):
    """Return the rows as both a count-weighted TrainingSet and an in-memory Sample."""
    counts_df = count_duplicates(create_local_dataframe(spark, rows, SCHEMA), FEATURES)
    train_df = create_local_dataframe(
        spark, counts_df.collect(), f"{SCHEMA}, copies bigint"
    ).coalesce(2)
    sample = brute_force.Sample(
        pd.DataFrame(rows, columns=[*FEATURES, "label"]), FEATURES
    )
    return TrainingSet.of(train_df, FEATURES), sample


def make_noisy_rows(b_values, n_rows=600):
    rng = np.random.default_rng(1)
    a = rng.integers(0, 24, n_rows)
    b = rng.choice(b_values, n_rows)
    labels = rng.random(n_rows) < brute_force.sigmoid(0.25 * a - 4)
    return np.column_stack([a, b, labels]).astype(float).tolist()


def test_linear_trainers_match_mllib_rdd_trainers(spark):
    rows = make_noisy_rows([80, 733, 2475])
    training, _ = prepare_training_data(spark, rows)
    points = spark.sparkContext.parallelize(
        [LabeledPoint(row[2], row[:2]) for row in rows], 1
    )
    mllib_svm = SVMWithSGD.train(points, iterations=100, step=1.0, regParam=1.0)
    mllib_logistic = LogisticRegressionWithLBFGS.train(points)
    assert fit_svm(training).weights == approx(mllib_svm.weights.toArray(), rel=1e-9)
    assert fit_logistic(training).weights == approx(
        mllib_logistic.weights.toArray(), rel=1e-3
    )


def test_constant_feature_acts_as_intercept(spark):
    training, sample = prepare_training_data(spark, make_noisy_rows([7]))
    min_loss = brute_force.log_loss(sample, brute_force.best_logistic(sample))
    assert fit_logistic(training).loss == approx(min_loss, rel=1e-6)
    assert fit_logistic(training, fit_intercept=True).loss == approx(min_loss, rel=1e-6)
    assert fit_svm_converged(training).loss == approx(
        brute_force.min_svm_objective(sample), rel=3e-3
    )


def test_logistic_fit_converges_with_extreme_outlier(spark):
    training, sample = prepare_training_data(
        spark, [*make_noisy_rows([80, 733, 2475]), [3.0, 1e12, 0.0]]
    )
    inliers = sample.where("b < 1e12")
    min_loss = brute_force.log_loss(sample, brute_force.best_logistic(inliers))
    assert fit_logistic(training).loss == approx(min_loss, rel=1e-6)


@pytest.mark.parametrize("label", [0.0, 1.0])
@pytest.mark.parametrize("trainer", [fit_logistic, fit_svm, fit_decision_tree])
def test_trainer_fits_single_example(spark, trainer, label):
    training, _ = prepare_training_data(spark, [(9.0, 733.0, label)])
    assert training.rows.select(trainer(training).prediction()).collect() == [(label,)]


def test_converged_svm_finds_minimum_norm_weights_on_separable_data(spark):
    training, _ = prepare_training_data(
        spark, [(3.0, 4.0, 1.0), (30.0, 40.0, 1.0), (-6.0, -8.0, 0.0)]
    )
    assert fit_svm_converged(training).loss == approx(0.5 / 25, rel=3e-3)


def test_fit_models_handles_separable_collinear_and_empty_segments(spark):
    rows = [(*row, "noisy") for row in make_noisy_rows([1, 2])]
    rows += [(a, 1000.0, float(a > 11), "separable") for a in map(float, range(24))]
    rows += [(0.0, 0.0, label, "zeros") for label in (0.0, 1.0, 1.0)]
    train_df = create_local_dataframe(spark, rows, f"{SCHEMA}, part string").selectExpr(
        "*", "1 AS copies"
    )
    fit_specs = {
        segment: FitSpec(("a", "b", "a + b"), [segment])
        for segment in ("noisy", "separable", "zeros", "absent")
    }
    models = fit_models(train_df.coalesce(3), fit_specs, segment="part")

    _, noisy_sample = prepare_training_data(spark, make_noisy_rows([1, 2]))
    min_loss = brute_force.log_loss(
        noisy_sample, brute_force.best_logistic(noisy_sample)
    )
    losses = {segment: model.loss for segment, model in models.items()}
    assert losses == approx(
        {"noisy": min_loss, "separable": 0, "zeros": math.log(2)}, abs=1e-6
    )
    assert np.isfinite([model.weights for model in models.values()]).all()


def test_heavily_duplicated_example_is_spread_across_partitions(spark):
    rows = [(1.0, 1.0, 1.0, 3_000_001), (2.0, 2.0, 0.0, 4096), (3.0, 3.0, 0.0, 1)]
    training = TrainingSet.of(
        create_local_dataframe(spark, rows, f"{SCHEMA}, copies bigint"), FEATURES
    )
    weighted_df = training.in_bundles(1_000_000)
    assert_same_rows(count_duplicates(weighted_df, FEATURES), rows)
    partition_stats_df = weighted_df.groupBy(spark_partition_id()).agg(
        F.sum("copies"), F.max("copies")
    )
    for _, n_rows, max_weight in partition_stats_df.collect():
        assert n_rows < training.n_rows / 10 and max_weight == 4


def test_tree_node_counts_are_exact_for_a_trillion_examples(spark):
    rows = [(1.0, 0.0, 1.0, 10**12 + 1), (1.0, 0.0, 0.0, 7), (2.0, 0.0, 0.0, 10**11)]
    training = TrainingSet.of(
        create_local_dataframe(spark, rows, f"{SCHEMA}, copies bigint"), FEATURES
    )
    root, left, right = fit_decision_tree(training).nodes
    assert (root.feature_no, root.threshold) == (0, 1.5)
    assert (left.n_rows, left.n_late) == (10**12 + 8, 10**12 + 1)
    assert (right.n_rows, right.n_late) == (10**11, 0)


def test_scaler_fitted_on_counts_matches_raw_row_statistics(spark):
    training, sample = prepare_training_data(spark, make_noisy_rows([0.1]))
    scaler = fit_scaler_on_counts(training.rows, FEATURES)
    assert scaler.means == approx(sample.x.mean(axis=0), rel=1e-12)
    assert scaler.stds == (approx(sample.x[:, 0].std(ddof=1), rel=1e-12), 0)


def test_forest_votes_match_mllib_tree_predictions(spark):
    training, _ = prepare_training_data(spark, make_noisy_rows([80, 733, 2475]))
    vectors_df = assemble_features(training.rows, FEATURES, as_vector=True)
    mllib_forest = RandomForestClassifier(numTrees=4, maxDepth=4, seed=3).fit(
        vectors_df
    )
    forest = from_mllib(spark, mllib_forest, FEATURES)
    for row in vectors_df.withColumns(forest.scores()).collect():
        assert row.late_votes == sum(
            tree.predict(row.features) for tree in mllib_forest.trees
        )
        assert row.prediction == (row.late_votes > 2)


def test_truncated_tree_matches_shallow_tree_predictions(spark):
    training, _ = prepare_training_data(spark, make_noisy_rows([80, 733, 2475]))
    truncated = fit_decision_tree(training, max_depth=8).truncated(
        n_trees=1, max_depth=3
    )
    shallow = fit_decision_tree(training, max_depth=3)
    assert (
        training.rows.where(truncated.prediction() != shallow.prediction()).count() == 0
    )


def test_forest_trained_on_single_class_predicts_that_class(spark):
    training, _ = prepare_training_data(
        spark, [(float(a), 1.0, 0.0) for a in range(50)]
    )
    forest = fit_random_forest(training)
    assert forest.n_trees == 10
    assert training.rows.select(forest.late_votes()).distinct().collect() == [(0,)]


def test_forest_on_weighted_rows_is_as_accurate_as_greedy_tree(spark, samples):
    train = samples["weather"].train
    df = spark.createDataFrame(train.rows[[*train.features, "label"]])
    training = TrainingSet.of(
        df.withColumn("copies", lit(1000).cast("long")), train.features
    )
    forest = fit_random_forest(training, n_bundles=10_000)
    accuracy = df.select(
        avg((forest.prediction() == col("label")).cast("int"))
    ).first()[0]
    assert accuracy >= brute_force.greedy_tree_accuracy(train, train, 4) - 0.03
    assert training.in_bundles(10_000).count() < 20_000


def test_disabling_bundling_yields_unit_weight_rows(spark):
    df = create_local_dataframe(
        spark, [(1.0, 2.0, 1.0, 1_200_000)], f"{SCHEMA}, copies bigint"
    )
    training = TrainingSet.of(df, FEATURES)
    assert training.in_bundles(None).agg(count("*"), F.max("copies")).first() == (
        1_200_000,
        1,
    )


def test_unconverged_fit_raises_convergence_error(spark, monkeypatch):
    training, _ = prepare_training_data(
        spark, [(1.0, 2.0, 1.0)] * 3 + [(2.0, 1.0, 0.0), (1.0, 2.0, 0.0)]
    )
    monkeypatch.setattr(svm, "_SOFTNESS_STAGES", (0.3,))
    with pytest.raises(newton.ConvergenceError):
        fit_svm_converged(training)
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    with pytest.raises(newton.ConvergenceError):
        fit_models(training.rows, {"all": FitSpec(FEATURES)})
