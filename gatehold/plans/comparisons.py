"""Compare classifiers, feature sets and scaling for delay prediction on the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from gatehold.columns import FEATURE_SETS
from gatehold.functions.shapes import stack_rows
from gatehold.models.runs import (
    SCALING_RUNS,
    STUDY_RUNS,
    WEATHER_RUNS,
    FeatureSets,
    FittedRun,
    compare_runs,
    build_counted_feature_sets,
    fit_runs,
    filter_feature_sets,
)
from gatehold.models.store import ModelStore, get_model_kind
from gatehold.operators.features import filter_years
from gatehold.operators.paired import mcnemar_tests
from gatehold.plans.inputs import read_examples, read_study_reports
from gatehold.runtime import make_temp_path
from gatehold.settings import DEFAULTS, Settings


def compare_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return dataset sizes and test-year confusion counts and metrics for all eleven study runs."""
    return compare_runs(
        *_read_train_test_sets(spark, data_dir, settings), STUDY_RUNS, settings.models
    )


def compare_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much weather features improve each of the four classifiers on the test year.

    ``accuracy_gain`` is a weather run's accuracy minus that of the same model without weather. The
    join drops and duplicates flights, so the two are scored on slightly different rows; ``n_test``
    shows the difference in row count.
    """
    train, test = _read_train_test_sets(spark, data_dir, settings)
    results = compare_runs(train, test, WEATHER_RUNS, settings.models)
    return _with_accuracy_gain(results, treated="feature_set = 'weather'")


def compare_weather_matched(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Repeat ``compare_weather`` on identical rows, with McNemar's test of each classifier's gain.

    Both runs of a classifier train and test on the joined examples, so only the features differ.
    ``only_flight`` and ``only_weather`` count the test rows that only that run predicts correctly.
    """
    train, test = (
        split["weather"] for split in _read_train_test_sets(spark, data_dir, settings)
    )
    fitted_runs = fit_runs(
        dict.fromkeys(FEATURE_SETS, train), WEATHER_RUNS, settings.models
    )
    results = mcnemar_tests(
        test, {fit.run.name: fit.model.prediction() for fit in fitted_runs}
    )
    return results.where(
        "model_b = replace(model_a, '_flight', '_weather')"
    ).selectExpr(
        "replace(model_a, '_flight', '') AS model",
        "both_right + only_a + only_b + both_wrong AS n_test",
        "(both_right + only_a) / n_test AS flight_accuracy",
        "(both_right + only_b) / n_test AS weather_accuracy",
        "(only_b - only_a) / n_test AS accuracy_gain",
        "only_a AS only_flight",
        "only_b AS only_weather",
        "chi_square",
        "significant",
    )


def compare_scaling(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how standardising the flight features affects the logistic, SVM and tree models.

    ``accuracy_gain`` is a scaled run's accuracy minus the unscaled run's. It can be negative: once
    the features are centred, none of them can compensate for the missing intercept.
    """
    train, test = _read_train_test_sets(spark, data_dir, settings, with_weather=False)
    results = compare_runs(train, test, SCALING_RUNS, settings.models)
    return _with_accuracy_gain(results, treated="scaled")


def publish_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Train the eight unscaled runs and publish them to ``output`` along with the stored models.

    Returns one row per published model, with a ``status`` of ``added``, ``replaced`` or ``kept``.
    New models are reloaded and scored on the test year; ``n_changed`` counts the predictions that
    differ from the trained model's and must be 0.
    """
    train, test = _read_train_test_sets(spark, data_dir, settings)
    fitted_runs = fit_runs(train, WEATHER_RUNS, settings.models)
    existing = ModelStore.in_tables(spark, data_dir)
    merged = existing.merged_with({fit.run.name: fit.model for fit in fitted_runs})
    published = merged.publish(output or make_temp_path(spark, "models"))

    join_keys = ["kind", "model_name"]
    status = "CASE WHEN n_test IS NULL THEN 'kept' WHEN existed THEN 'replaced' ELSE 'added' END"
    return (
        published.names()
        .join(existing.names().withColumn("existed", lit(True)), join_keys, "left")
        .join(_verify_reloaded_runs(test, fitted_runs, published), join_keys, "left")
        .selectExpr(
            *join_keys, f"{status} AS status", "n_test", "n_changed", "accuracy"
        )
    )


def _read_train_test_sets(
    spark: SparkSession, data_dir: str, settings: Settings, with_weather: bool = True
) -> tuple[FeatureSets, FeatureSets]:
    years = (settings.train_year, settings.test_year)
    examples = filter_years(read_examples(spark, data_dir, settings), *years)
    reports = read_study_reports(spark, data_dir, settings) if with_weather else None
    feature_sets = build_counted_feature_sets(examples, reports)
    train, test = (
        filter_feature_sets(feature_sets, f"flight_year = {year}") for year in years
    )
    return train, test


def _with_accuracy_gain(results: DataFrame, treated: str) -> DataFrame:
    baseline = expr(f"max(IF({treated}, NULL, accuracy))").over(
        Window.partitionBy("model")
    )
    gain = when(expr(treated), col("accuracy") - baseline)
    return results.withColumn("accuracy_gain", gain)


def _verify_reloaded_runs(
    test: FeatureSets, fitted_runs: Sequence[FittedRun], published: ModelStore
) -> DataFrame:
    reloaded_models = published.where(
        col("model_name").isin([fit.run.name for fit in fitted_runs])
    ).all()

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("copies"))), lit(0))

    def build_verification_row(fit: FittedRun) -> tuple:
        key = (get_model_kind(fit.model), fit.run.name)
        prediction = reloaded_models[key].prediction()
        n_test = count_where(lit(True))
        accuracy = try_divide(count_where(prediction == col("label")), n_test)
        return (
            *key,
            n_test,
            count_where(prediction != fit.model.prediction()),
            accuracy,
        )

    schema = "kind string, model_name string, n_test bigint, n_changed bigint, accuracy double"
    results = []
    for feature_set, examples in test.items():
        rows = [
            build_verification_row(fit)
            for fit in fitted_runs
            if fit.run.feature_set == feature_set
        ]
        results.append(examples.agg(stack_rows(rows, schema)))
    return reduce(DataFrame.unionByName, results)
