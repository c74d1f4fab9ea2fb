"""Train and evaluate a grid of runs, each a classifier, a feature set and a scaling option."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatehold.columns import FEATURE_SETS
from gatehold.models.logistic import fit_logistic
from gatehold.models.store import Model
from gatehold.models.svm import fit_svm, fit_svm_converged
from gatehold.models.training_set import TrainingSet, count_flight_examples
from gatehold.models.trees import fit_decision_tree, fit_random_forest
from gatehold.operators.metrics import (
    METRICS,
    confusion_by_model,
    with_ratios,
    with_test_size,
)
from gatehold.operators.scaling import Scaler, fit_scaler_on_counts
from gatehold.operators.weather import join_weather
from gatehold.runtime import cached, cut_lineage, map_concurrently
from gatehold.settings import DEFAULTS, ModelSettings

Trainer = Callable[[TrainingSet], Model]
FeatureSets = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Run:
    model: str
    feature_set: str
    scaled: bool = False

    @property
    def examples_name(self) -> str:
        return f"{self.feature_set}_scaled" if self.scaled else self.feature_set

    @property
    def name(self) -> str:
        return f"{self.model}_{self.examples_name}"

    @property
    def features(self) -> tuple[str, ...]:
        return FEATURE_SETS[self.feature_set]


RUN_KEY = ("model", "feature_set", "scaled")
WEATHER_RUNS = tuple(
    Run(model, feature_set)
    for model in ("logistic", "svm", "tree", "forest")
    for feature_set in FEATURE_SETS
)
SCALING_RUNS = tuple(
    Run(model, "flight", scaled)
    for model in ("logistic", "svm", "tree")
    for scaled in (False, True)
)
STUDY_RUNS = tuple(dict.fromkeys(WEATHER_RUNS + SCALING_RUNS))


@dataclass(frozen=True)
class FittedRun:
    """A trained run. Its model takes unscaled examples and applies any scaling itself."""

    run: Run
    model: Model
    n_train: int
    scaler: Scaler | None = None


def build_counted_feature_sets(
    examples_df: DataFrame,
    reports_df: DataFrame | None,
    year: str = "flight_year",
    also_on: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build frequency-weighted examples for each feature set, keeping the ``year`` column.

    The flights are scanned once. Weather is joined after aggregation, so only to distinct examples.
    If ``reports_df`` is None, only the flight feature set is returned.
    """
    weighted_df = cut_lineage(count_flight_examples(examples_df, keep=[year]))
    if reports_df is None:
        return {"flight": weighted_df}
    return {
        "flight": weighted_df,
        "weather": join_weather(weighted_df, reports_df, also_on),
    }


def filter_feature_sets(
    feature_sets: FeatureSets, condition: str
) -> dict[str, DataFrame]:
    return {
        name: examples_df.where(condition) for name, examples_df in feature_sets.items()
    }


def fit_runs(
    train: FeatureSets, runs: Sequence[Run], settings: ModelSettings = DEFAULTS.models
) -> list[FittedRun]:
    """Train the runs concurrently on cached data, skipping runs without training rows."""
    spark = next(iter(train.values())).sparkSession
    trainers = _build_trainers(settings)
    feature_set_names = sorted({run.feature_set for run in runs})
    with ExitStack() as stack:
        cached_dfs = {
            name: stack.enter_context(cached(train[name])) for name in feature_set_names
        }
        loaded_sets = map_concurrently(
            spark,
            lambda name: TrainingSet.of(cached_dfs[name], FEATURE_SETS[name]),
            feature_set_names,
        )
        training_sets = dict(zip(feature_set_names, loaded_sets, strict=True))
        return map_concurrently(
            spark,
            lambda run: _fit_run(
                run, training_sets[run.feature_set], trainers[run.model]
            ),
            [run for run in runs if training_sets[run.feature_set].n_rows],
        )


def evaluate_runs(test: FeatureSets, fitted_runs: Iterable[FittedRun]) -> DataFrame:
    """Return row counts, confusion counts and metrics per run, in one pass per feature set."""
    predictions_by_set: dict[str, dict] = {name: {} for name in test}
    for fit in fitted_runs:
        key = (fit.run.model, fit.run.feature_set, fit.run.scaled, fit.n_train)
        predictions_by_set[fit.run.feature_set][key] = fit.model.prediction()
    key_schema = "model string, feature_set string, scaled boolean, n_train bigint"
    confusion_dfs = [
        confusion_by_model(test[name], predictions_by_set[name], key_schema)
        for name in test
    ]
    metrics_df = with_ratios(
        with_test_size(reduce(DataFrame.unionByName, confusion_dfs))
    )
    return metrics_df.select(
        *RUN_KEY, col("n_train").cast("bigint"), "n_test", "n_late", *METRICS
    )


def compare_runs(
    train: FeatureSets,
    test: FeatureSets,
    runs: Sequence[Run] = STUDY_RUNS,
    settings: ModelSettings = DEFAULTS.models,
) -> DataFrame:
    """Fit every run, including its scaler, on ``train`` and evaluate it on the held-out ``test``."""
    return evaluate_runs(test, fit_runs(train, runs, settings))


def _build_trainers(settings: ModelSettings) -> dict[str, Trainer]:
    return {
        "logistic": fit_logistic,
        "svm": partial(
            fit_svm,
            max_steps=settings.svm_steps,
            penalty=settings.svm_penalty,
            step_size=settings.svm_step_size,
        ),
        "svm_converged": partial(fit_svm_converged, penalty=settings.svm_penalty),
        "tree": partial(
            fit_decision_tree,
            max_depth=settings.tree_depth,
            max_bins=settings.tree_bins,
            n_bundles=settings.tree_bundles,
        ),
        "forest": partial(
            fit_random_forest,
            n_trees=settings.forest_trees,
            max_depth=settings.forest_depth,
            max_bins=settings.forest_bins,
            n_bundles=settings.tree_bundles,
        ),
    }


def _fit_run(run: Run, training: TrainingSet, trainer: Trainer) -> FittedRun:
    if not run.scaled:
        return FittedRun(run, trainer(training), training.n_rows)
    scaler = fit_scaler_on_counts(training.rows, training.features)
    model = replace(trainer(training.scaled(scaler)), inputs=scaler.expressions())
    return FittedRun(run, model, training.n_rows, scaler)
