"""Scoring and evaluation jobs for the stored classifiers, run on joined examples from all years."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gatehold.models import scoring
from gatehold.models.store import ModelStore
from gatehold.models.training_set import count_flight_examples
from gatehold.operators import paired, ranking
from gatehold.operators.metrics import (
    METRICS,
    confusion_by_model,
    format_report,
    with_ratios,
)
from gatehold.operators.weather import join_weather
from gatehold.plans.inputs import (
    read_examples,
    read_joined_examples,
    read_study_reports,
)
from gatehold.settings import DEFAULTS, Settings

_MODEL_KEY = ("kind", "model_name")
_EXAMPLE_COLUMNS = ("record_id", "obs_id", "label")


def score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stored classifier's prediction and the true label for every example."""
    examples = read_joined_examples(spark, data_dir, settings)
    store = ModelStore.in_tables(spark, data_dir)
    scored = store.apply(lambda batch: scoring.score(examples, batch.all()))
    return scored.select(*_MODEL_KEY, *_EXAMPLE_COLUMNS, "prediction")


def score_linear_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stored linear classifier's margin, probability and prediction per example."""
    examples = read_joined_examples(spark, data_dir, settings)
    store = ModelStore.in_tables(spark, data_dir)
    scored = store.apply(lambda batch: scoring.score_linear(examples, batch.linear()))
    return scored.select(
        "model_name", *_EXAMPLE_COLUMNS, "margin", "probability", "prediction"
    )


def score_tree_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the votes and majority prediction of each stored tree and forest per example."""
    examples = read_joined_examples(spark, data_dir, settings)
    store = ModelStore.in_tables(spark, data_dir)
    scored = store.apply(lambda batch: scoring.score_trees(examples, batch.trees()))
    return scored.select(
        "model_name", *_EXAMPLE_COLUMNS, "n_trees", "late_votes", "prediction"
    )


def confusion_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion matrix counts for each stored classifier and ``by`` group."""
    examples = _read_counted_examples(spark, data_dir, settings, by)

    def evaluate_batch(batch: ModelStore) -> DataFrame:
        predictions = {key: model.prediction() for key, model in batch.all().items()}
        return confusion_by_model(
            examples, predictions, "kind string, model_name string", by
        )

    return ModelStore.in_tables(spark, data_dir).apply(evaluate_batch)


def classification_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and accuracy for each stored classifier."""
    return with_ratios(confusion_counts(spark, data_dir, settings))


def metrics_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format ``classification_metrics`` to two decimals, as both percentages and fractions."""
    return format_report(confusion_counts(spark, data_dir, settings), _MODEL_KEY)


def metrics_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each stored classifier's metrics per airport and month.

    ``baseline_accuracy`` is the accuracy of always predicting the segment's majority class.
    """
    segment_cols = ("origin", "flight_year", "flight_month")
    metrics = with_ratios(confusion_counts(spark, data_dir, settings, by=segment_cols))
    baseline = expr(
        "greatest(tp + fn, tn + fp) / (tp + tn + fp + fn) AS baseline_accuracy"
    )
    typed_metrics = metrics.withColumn("flight_month", col("flight_month").cast("int"))
    return typed_metrics.select(*_MODEL_KEY, *segment_cols, *METRICS, baseline)


def ranking_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ROC AUC and average precision for each linear classifier.

    Flights are ranked by the weighted sum without the intercept. It shifts all margins equally, so
    adding it could only introduce ties through floating-point rounding.
    """
    examples = _read_counted_examples(spark, data_dir, settings)

    def evaluate_batch(batch: ModelStore) -> DataFrame:
        models = {
            name: replace(model, intercept=0.0)
            for name, model in batch.linear().items()
        }
        return ranking.compute_ranking_metrics(scoring.score_linear(examples, models))

    return ModelStore.in_tables(spark, data_dir).apply(evaluate_batch)


def decision_threshold_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision and recall per linear classifier and probability threshold (in percent)."""
    examples = _read_counted_examples(spark, data_dir, settings)
    return ModelStore.in_tables(spark, data_dir).apply(
        lambda batch: ranking.compute_threshold_curve(
            scoring.score_linear(examples, batch.linear())
        )
    )


def calibration_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each linear classifier's predicted probabilities with the observed late rates."""
    examples = _read_counted_examples(spark, data_dir, settings)
    return ModelStore.in_tables(spark, data_dir).apply(
        lambda batch: ranking.compute_calibration(
            scoring.score_linear(examples, batch.linear())
        )
    )


def paired_model_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run McNemar's test on every pair of stored classifiers, identified as ``<kind>:<name>``."""
    return ModelStore.in_tables(spark, data_dir).apply_to_pairs(
        lambda batch: {
            ":".join(key): model.prediction() for key, model in batch.all().items()
        },
        partial(
            paired.mcnemar_tests, _read_counted_examples(spark, data_dir, settings)
        ),
    )


def accuracy_gain_bootstrap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the accuracy gain and its uncertainty for each pair of linear classifiers.

    Uses a block bootstrap because flights from the same airport and day share weather and are not
    independent. Resampling individual flights would understate the uncertainty.
    """
    examples = read_joined_examples(spark, data_dir, settings)
    return ModelStore.in_tables(spark, data_dir).apply_to_pairs(
        lambda batch: {
            name: model.prediction() for name, model in batch.linear().items()
        },
        partial(paired.bootstrap_gains, examples, block=["origin", "date_key"]),
    )


def _read_counted_examples(
    spark: SparkSession, data_dir: str, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the joined examples pre-aggregated with counts, so trees score duplicates only once."""
    example_counts = count_flight_examples(
        read_examples(spark, data_dir, settings), keep
    )
    return join_weather(example_counts, read_study_reports(spark, data_dir, settings))
