"""Hyperparameter tuning for tree models on a validation set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from gatehold.models.training_set import TrainingSet
from gatehold.models.trees import TreeModel, fit_decision_tree, fit_random_forest
from gatehold.operators.metrics import confusion_by_model, with_ratios
from gatehold.runtime import cached, map_concurrently
from gatehold.settings import DEFAULTS, ModelSettings
from gatehold.sources.tables import create_local_dataframe


class Candidate(NamedTuple):
    model: str
    n_trees: int
    max_depth: int

    def fit(self, training: TrainingSet, models: ModelSettings) -> TreeModel:
        if self.model == "tree":
            params = (self.max_depth, models.tree_bins)
            return fit_decision_tree(training, *params, n_bundles=models.tree_bundles)
        params = (self.n_trees, self.max_depth, models.forest_bins)
        return fit_random_forest(training, *params, n_bundles=models.tree_bundles)


CANDIDATES = (
    *[Candidate("tree", 1, depth) for depth in (4, 6, 8, 10)],
    *[Candidate("forest", n_trees, depth) for n_trees in (10, 50) for depth in (4, 8)],
)

_CANDIDATE_SCHEMA = "model string, n_trees int, max_depth int"
_RESULT_SCHEMA = (
    f"{_CANDIDATE_SCHEMA}, n_train bigint, n_valid bigint,"
    " valid_accuracy double, chosen boolean, test_accuracy double"
)


def tune_trees(
    train_valid: DataFrame,
    is_validation: Column,
    test: DataFrame,
    features: Sequence[str],
    candidates: Sequence[Candidate] = CANDIDATES,
    models: ModelSettings = DEFAULTS.models,
) -> DataFrame:
    """Select the best candidate on the validation split, refit it on ``train_valid`` and test it.

    Candidates are ranked by validation accuracy, with ties broken by fewest trees, then lowest
    depth. Returns an empty DataFrame if the training or validation split is empty.
    """
    spark = train_valid.sparkSession
    with cached(train_valid):
        full_training = TrainingSet.of(train_valid, features)
        training = TrainingSet.of(train_valid.where(~is_validation), features)
        n_train = training.n_rows
        n_valid = full_training.n_rows - training.n_rows
        if not (n_train and n_valid):
            return create_local_dataframe(spark, [], _RESULT_SCHEMA)
        fitted_models = _fit_nested_candidates(training, candidates, models)
        valid_accuracy = _compute_accuracies(
            train_valid.where(is_validation), fitted_models
        )
        best = min(
            candidates, key=lambda c: (-valid_accuracy[c], c.n_trees, c.max_depth)
        )
        test_accuracy = _compute_accuracies(
            test, {best: best.fit(full_training, models)}
        )
    rows = [
        (*c, n_train, n_valid, valid_accuracy[c], c == best, test_accuracy.get(c))
        for c in candidates
    ]
    return create_local_dataframe(spark, rows, _RESULT_SCHEMA)


def _fit_nested_candidates(
    training: TrainingSet, candidates: Sequence[Candidate], settings: ModelSettings
) -> dict[Candidate, TreeModel]:
    """Fit only the largest tree and forest, then truncate them to get the other candidates."""

    def fit_largest(model_type: str) -> TreeModel:
        _, n_trees, depths = zip(*[c for c in candidates if c.model == model_type])
        return Candidate(model_type, max(n_trees), max(depths)).fit(training, settings)

    model_types = sorted({c.model for c in candidates})
    largest = dict(
        zip(
            model_types,
            map_concurrently(training.rows.sparkSession, fit_largest, model_types),
        )
    )
    return {c: largest[c.model].truncated(c.n_trees, c.max_depth) for c in candidates}


def _compute_accuracies(
    examples: DataFrame, models: Mapping[Candidate, TreeModel]
) -> dict[Candidate, float | None]:
    predictions = {candidate: model.prediction() for candidate, model in models.items()}
    metrics = with_ratios(confusion_by_model(examples, predictions, _CANDIDATE_SCHEMA))
    return {Candidate(*row[:3]): row.accuracy for row in metrics.collect()}
