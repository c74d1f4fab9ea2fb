"""Least-squares regression on frequency-weighted rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from gatehold.models.linear import LinearModel
from gatehold.operators.moments import gram_matrix
from gatehold.operators.scaling import fit_scaler_on_counts


def fit_least_squares(
    train_df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearModel:
    """Fit a linear model whose margin is the least-squares estimate of ``target_col``.

    ``train_df`` must be non-empty with a ``copies`` column, and should be cached. Spark aggregates
    the normal equations of the standardised columns. They are solved by SVD to handle constant and
    collinear features, for which MLlib would fall back to an approximate iterative solver.
    """
    scaler = fit_scaler_on_counts(train_df, [*feature_cols, target_col])
    gram = gram_matrix(scaler.transform(train_df), scaler.features, weight="copies")
    standardised_weights = np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=1e-14)[
        0
    ]

    means = np.array(scaler.means)
    stds = np.array(scaler.stds)
    weights = standardised_weights * (
        stds[-1] / np.where(stds[:-1] > 0, stds[:-1], np.inf)
    )
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(tuple(feature_cols), tuple(weights.tolist()), intercept)
