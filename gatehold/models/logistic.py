"""Logistic regression with MLlib's L-BFGS trainer. To fit many models at once, see ``newton``."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression

from gatehold.functions.statistics import safe_scale_factor
from gatehold.models.linear import LinearModel
from gatehold.models.newton import INTERCEPT, FitSpec, fit_model
from gatehold.models.training_set import TrainingSet
from gatehold.operators.features import assemble_features


def fit_logistic(training: TrainingSet, fit_intercept: bool = False) -> LinearModel:
    """Fit an unregularised logistic regression. The model's ``loss`` is the mean log-loss.

    L-BFGS can stall on an extreme outlier, and MLlib ignores a constant feature even when it could
    act as an intercept. The pass that computes the loss therefore also checks for convergence and
    refines the fit with Newton steps if needed. If a value is large enough to overflow MLlib's
    variances, only Newton's method is used.
    """
    inputs = (*training.features, INTERCEPT) if fit_intercept else training.features
    initial_weights = None
    if safe_scale_factor(training.peak) == 1:
        estimator = LogisticRegression(
            family="binomial", fitIntercept=fit_intercept, weightCol="copies"
        )
        mllib_model = estimator.fit(
            assemble_features(training.rows, training.features, as_vector=True)
        )
        initial_weights = (*mllib_model.coefficients.toArray(), mllib_model.intercept)[
            : len(inputs)
        ]

    model = fit_model(training.rows, FitSpec(inputs, start=initial_weights))
    if not fit_intercept:
        return model
    return LinearModel(
        training.features, model.weights[:-1], model.weights[-1], model.loss
    )
