"""Linear support vector classifiers without an intercept.

Both trainers minimise the mean hinge loss plus ``penalty / 2`` times the squared L2 norm of the
weights.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import Row
from pyspark.sql.functions import expr

from gatehold.functions.numbers import double_literal
from gatehold.models.linear import LinearModel
from gatehold.models.newton import ConvergenceError, Objective, FitSpec, fit_model
from gatehold.models.training_set import TrainingSet
from gatehold.settings import ModelSettings

_SIGN = "(2 * label - 1)"
_SOFTNESS_STAGES = tuple(0.3 / 5**stage for stage in range(10))


def fit_svm(
    training: TrainingSet,
    max_steps: int = ModelSettings.svm_steps,
    penalty: float = ModelSettings.svm_penalty,
    step_size: float = ModelSettings.svm_step_size,
    tolerance: float = 1e-3,
) -> LinearModel:
    """Fit a linear SVM by full-batch subgradient descent, starting from zero weights.

    The learning rate is ``step_size / sqrt(step)``. From the second step on, training stops when
    the update norm is below ``tolerance * max(1, norm(weights))``. This reproduces MLlib's
    ``SVMWithSGD``, which has no DataFrame API and would pass every row through Python. It does not
    converge on unscaled features; use ``fit_svm_converged`` for those.
    """
    class_summaries = _summarise_classes(training)
    weights = np.zeros(len(training.features))
    step = 0
    for step in range(1, max_steps + 1):
        rate = step_size / math.sqrt(step)
        neg_gradient = (
            _sum_inside_margin(training, class_summaries, weights) / training.n_rows
        )
        prev_weights = weights
        weights = (1 - rate * penalty) * weights + rate * neg_gradient
        update_norm = math.hypot(*(weights - prev_weights))
        if step > 1 and update_norm < tolerance * max(1, math.hypot(*weights)):
            break
    return LinearModel(training.features, tuple(weights.tolist()), n_steps=step)


def fit_svm_converged(
    training: TrainingSet,
    penalty: float = ModelSettings.svm_penalty,
    tolerance: float = 3e-3,
) -> LinearModel:
    """Fit a linear SVM until its objective (``loss``) is within ``tolerance`` of the minimum.

    Runs Newton's method on a smoothed hinge loss, reducing the smoothing in stages until the
    duality gap is within tolerance. This takes about 15 passes. MLlib's ``LinearSVC`` is still
    over 1% above the minimum after 100 iterations on unscaled weather features.
    """
    model = LinearModel(training.features, (0.0,) * len(training.features), loss=1.0)
    for softness in _SOFTNESS_STAGES:
        objective = Objective(
            1.0, softness, penalty, tolerance=1e-3 * tolerance * model.loss
        )
        model = fit_model(
            training.rows, FitSpec(training.features, start=model.weights), objective
        )
        hinge_loss, duality_gap = _hinge_loss_and_gap(training, model, softness)
        model = replace(
            model, loss=hinge_loss + penalty / 2 * math.hypot(*model.weights) ** 2
        )
        if duality_gap + objective.tolerance <= tolerance * model.loss:
            return model
    raise ConvergenceError("the support vector fit did not reach its tolerance")


def _signed_feature_agg_sql(training: TrainingSet, agg_template: str) -> str:
    """Build a SQL array that applies ``agg_template`` to each feature times the label sign."""
    agg_exprs = (
        agg_template.format(f"{_SIGN} * {feature}") for feature in training.features
    )
    return f"array({', '.join(agg_exprs)})"


def _summarise_classes(training: TrainingSet) -> list[Row]:
    summary = training.rows.groupBy("label").agg(
        expr(_signed_feature_agg_sql(training, "sum(copies * {})")).alias("total"),
        expr(_signed_feature_agg_sql(training, "min({})")).alias("low"),
        expr(_signed_feature_agg_sql(training, "max({})")).alias("high"),
    )
    return summary.collect()


def _sum_inside_margin(
    training: TrainingSet, class_summaries: list[Row], weights: np.ndarray
) -> np.ndarray:
    """Sum the signed features of the examples whose signed margin is below 1.

    In most steps each class's bounding box lies entirely on one side of the margin, so the class
    totals give the exact result. The rows are scanned only when the margin intersects a box.
    """
    total = np.zeros_like(weights)
    for summary in class_summaries:
        weighted_bounds = weights * np.array([summary.low, summary.high])
        if weighted_bounds.max(axis=0).sum() < 1:
            total += summary.total
        elif weighted_bounds.min(axis=0).sum() < 1:
            margin = LinearModel(training.features, tuple(weights)).margin_sql()
            violations = training.rows.where(f"{_SIGN} * {margin} < 1")
            sums = violations.selectExpr(
                _signed_feature_agg_sql(training, "coalesce(sum(copies * {}), 0D)")
            )
            return np.array(sums.collect()[0][0])
    return total


def _hinge_loss_and_gap(
    training: TrainingSet, model: LinearModel, softness: float
) -> tuple[float, float]:
    """Return the mean hinge loss and the duality gap at an optimum of the smoothed objective.

    The gap bounds the distance to the true minimum. The slopes of the smoothed hinge form a
    feasible dual point, and only rows near the margin contribute to the gap.
    """
    shortfall = expr(f"1 - {_SIGN} * {model.margin_sql()}")
    sums = training.rows.withColumn("shortfall", shortfall).selectExpr(
        "sum(copies * greatest(shortfall, 0D))",
        f"sum(copies * abs(shortfall) / (1 + exp(abs(shortfall) / {double_literal(softness)})))",
    )
    hinge_sum, gap_sum = sums.collect()[0]
    return hinge_sum / training.n_rows, gap_sum / training.n_rows
