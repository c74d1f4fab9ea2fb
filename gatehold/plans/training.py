"""Jobs that train classifiers on one year and return the models or their test-year predictions.

Each job trains its classifier in several runs: ``flight`` on the six flight features, ``weather``
on all eleven, and ``flight_scaled`` on the standardised flight features. A run without training
data produces no output rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatehold.columns import ALL_FEATURES, WEATHER_MEASURES
from gatehold.functions.shapes import stack_rows
from gatehold.models import tuning
from gatehold.models.importance import feature_importance
from gatehold.models.runs import FittedRun, Run, fit_runs
from gatehold.models.trees import TreeModel
from gatehold.operators.features import filter_years
from gatehold.plans.inputs import (
    read_counted_feature_sets,
    read_examples,
    read_joined_examples,
)
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.tables import create_local_dataframe

LAST_TUNING_MONTH = 9

_WEIGHT_COLUMNS = ("run", "feature", "weight", "n_train")


def fit_logistic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit unregularised, no-intercept logistic regressions; return weights and mean log-loss."""
    weights_df = _build_weights_table(
        spark, _train(spark, data_dir, settings, _unscaled_and_scaled_runs("logistic"))
    )
    return weights_df.select(*_WEIGHT_COLUMNS, col("loss").alias("train_loss"))


def fit_svm(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit linear SVMs by subgradient descent and return their weights and iteration counts."""
    weights_df = _build_weights_table(
        spark, _train(spark, data_dir, settings, _unscaled_and_scaled_runs("svm"))
    )
    return weights_df.select(*_WEIGHT_COLUMNS, "n_steps")


def fit_svm_converged(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit SVMs to convergence on unscaled features; return their weights and objective values."""
    weights_df = _build_weights_table(
        spark, _train(spark, data_dir, settings, _unscaled_runs("svm_converged"))
    )
    return weights_df.select(*_WEIGHT_COLUMNS, col("loss").alias("objective"))


def fit_decision_tree(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit Gini decision trees (default depth 10); return their nodes with training row counts."""
    return _build_nodes_table(
        spark, _train(spark, data_dir, settings, _unscaled_and_scaled_runs("tree"))
    ).drop("tree_no")


def fit_random_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit forests on unscaled features (default: 10 Gini trees, depth 4, 32 bins); return nodes."""
    nodes_df = _build_nodes_table(
        spark, _train(spark, data_dir, settings, _unscaled_runs("forest"))
    )
    return nodes_df.drop("n_rows", "n_late")


def predict_logistic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the delay probability and prediction per test flight and ``fit_logistic`` run."""
    return _predict(
        spark,
        data_dir,
        settings,
        _unscaled_and_scaled_runs("logistic"),
        probability="double",
    )


def predict_svm(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the margin and prediction per test flight and ``fit_svm`` run."""
    return _predict(
        spark, data_dir, settings, _unscaled_and_scaled_runs("svm"), margin="double"
    )


def predict_decision_tree(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the prediction per test flight and ``fit_decision_tree`` run."""
    return _predict(spark, data_dir, settings, _unscaled_and_scaled_runs("tree"))


def predict_random_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return late votes and the majority class per test flight and ``fit_random_forest`` run."""
    return _predict(
        spark, data_dir, settings, _unscaled_runs("forest"), late_votes="int"
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return feature importances for the ``weather`` run of ``fit_random_forest``."""
    train_sets = read_counted_feature_sets(
        spark, data_dir, settings, [settings.train_year]
    )
    fitted = fit_runs(train_sets, [Run("forest", "weather")], settings.models)
    forest = fitted[0].model if fitted else TreeModel(ALL_FEATURES, ())
    is_weather = col("feature").isin(*WEATHER_MEASURES).alias("is_weather")
    importance_df = feature_importance(forest, train_sets["weather"])
    return importance_df.select("feature", is_weather, "n_splits", "importance")


def tune_tree_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune tree depth and forest size, using the training year's last quarter for validation.

    Returns one row per candidate. Only the ``chosen`` candidate is refit on the full year and gets
    a ``test_accuracy``, so the test year never influences model selection.
    """
    years = [settings.train_year, settings.test_year]
    examples_df = read_counted_feature_sets(spark, data_dir, settings, years)["weather"]
    return tuning.tune_trees(
        filter_years(examples_df, settings.train_year),
        col("flight_month") > LAST_TUNING_MONTH,
        filter_years(examples_df, settings.test_year),
        ALL_FEATURES,
        models=settings.models,
    )


def _unscaled_runs(model: str) -> list[Run]:
    return [Run(model, "flight"), Run(model, "weather")]


def _unscaled_and_scaled_runs(model: str) -> list[Run]:
    return [*_unscaled_runs(model), Run(model, "flight", scaled=True)]


def _train(
    spark: SparkSession, data_dir: str, settings: Settings, runs: Sequence[Run]
) -> list[FittedRun]:
    train_sets = read_counted_feature_sets(
        spark, data_dir, settings, [settings.train_year]
    )
    return fit_runs(train_sets, runs, settings.models)


def _build_weights_table(spark: SparkSession, fitted: Sequence[FittedRun]) -> DataFrame:
    rows = [
        (
            fit.run.examples_name,
            feature,
            weight,
            fit.n_train,
            fit.model.loss,
            fit.model.n_steps,
        )
        for fit in fitted
        for feature, weight in zip(fit.run.features, fit.model.weights, strict=True)
    ]
    schema = "run string, feature string, weight double, n_train bigint, loss double, n_steps int"
    return create_local_dataframe(spark, rows, schema)


def _build_nodes_table(spark: SparkSession, fitted: Sequence[FittedRun]) -> DataFrame:
    rows = [
        (
            fit.run.examples_name,
            node.tree_no,
            node.node_no,
            None if node.feature_no is None else fit.run.features[node.feature_no],
            node.threshold,
            node.n_rows,
            node.n_late,
            node.node_class,
        )
        for fit in fitted
        for node in fit.model.nodes
    ]
    schema = (
        "run string, tree_no bigint, node_no bigint, feature string,"
        " threshold double, n_rows bigint, n_late bigint, prediction double"
    )
    return create_local_dataframe(spark, rows, schema)


def _predict(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    runs: Sequence[Run],
    **score_types: str,
) -> DataFrame:
    """Fit each run and score the test year, using a single scan per feature set."""
    fitted = _train(spark, data_dir, settings, runs)
    score_types["prediction"] = "double"
    schema = ", ".join(
        ["run string", *[f"{name} {dtype}" for name, dtype in score_types.items()]]
    )
    examples_by_feature_set = {
        "flight": read_examples(spark, data_dir, settings).selectExpr(
            "*", "0L AS obs_id"
        ),
        "weather": read_joined_examples(spark, data_dir, settings),
    }
    prediction_dfs = []
    for feature_set, examples_df in examples_by_feature_set.items():
        matching_fits = [fit for fit in fitted if fit.run.feature_set == feature_set]
        score_rows = [
            (fit.run.examples_name, *map(fit.model.scores().get, score_types))
            for fit in matching_fits
        ]
        scored_df = filter_years(examples_df, settings.test_year).select(
            "*", stack_rows(score_rows, schema)
        )
        prediction_dfs.append(
            scored_df.select("run", "record_id", "obs_id", "label", *score_types)
        )
    return reduce(DataFrame.unionByName, prediction_dfs)
