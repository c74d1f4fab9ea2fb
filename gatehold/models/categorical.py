"""L2-regularised logistic regression on categorical features, fitted with Newton's method.

MLlib divides every feature by its standard deviation, even when the penalty applies to the unscaled
weights. A category value seen in one row out of millions then gets a penalty millions of times
steeper than the others, so L-BFGS needs more passes as the table grows. Newton's method is scale
invariant. As in ``newton``, the training rows are not shuffled, but here the updates are sparse:
each row contributes only to the sums for its own category values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, posexplode

from gatehold.functions.statistics import sigmoid
from gatehold.models import kernels
from gatehold.models.linear import LinearModel
from gatehold.models.newton import INTERCEPT, MAX_PASSES, ConvergenceError

# The full Hessian is computed for this many inputs, most frequent values first. For rarer values
# the penalty dominates, so a diagonal approximation reaches the same optimum, though in more steps.
MAX_COUPLED_INPUTS = 1_000
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CategoricalModel:
    """A ``linear`` model of numeric inputs, plus a weight per category value seen in training."""

    linear: LinearModel
    categories: tuple[str, ...]
    vocabulary: kernels.Vocabulary
    weights: np.ndarray

    def probability(self) -> Column:
        vocabulary = self.vocabulary
        weights = np.append(self.weights, 0.0)

        @arrow_udf("double")
        def sum_category_weights(*columns: pa.Array) -> pa.Array:
            return pa.array(
                weights[kernels.lookup_feature_indices(columns, vocabulary)].sum(axis=0)
            )

        return sigmoid(
            self.linear.margin()
            + sum_category_weights(*_cast_to_strings(self.categories))
        )


def fit_with_categories(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    penalty: float,
) -> CategoricalModel:
    """Minimise the mean log-loss plus ``penalty / 2`` times the squared weights, with an intercept.

    ``train_df`` must have ``label`` and ``copies`` columns and should be cached. ``numeric_cols``
    are column names or SQL expressions. Raises ``ConvergenceError`` if the fit does not converge.
    """
    dense_inputs = (INTERCEPT, *numeric_cols)
    vocabulary = _build_vocabulary(train_df, categorical_cols, len(dense_inputs))
    numeric_exprs = enumerate(["label", "copies", *dense_inputs])
    features_df = train_df.select(
        *_cast_to_strings(categorical_cols),
        *[F.expr(f"double({expr}) AS number_{i}") for i, expr in numeric_exprs],
    )
    penalties = np.full(
        len(dense_inputs) + sum(len(values) for values, _ in vocabulary), float(penalty)
    )
    penalties[0] = 0
    weights = _minimise(features_df, vocabulary, penalties)
    linear = LinearModel(dense_inputs, tuple(weights[: len(dense_inputs)].tolist()))
    return CategoricalModel(linear, tuple(categorical_cols), vocabulary, weights)


def _cast_to_strings(categorical_cols: Sequence[str]) -> list[Column]:
    return [F.expr(f"coalesce(string({name}), '')") for name in categorical_cols]


def _build_vocabulary(
    df: DataFrame, categorical_cols: Sequence[str], start_index: int
) -> kernels.Vocabulary:
    """Index all category values by descending frequency, starting at ``start_index``."""
    exploded_df = df.select(
        posexplode(array(*_cast_to_strings(categorical_cols))), "copies"
    )
    value_counts = (
        exploded_df.groupBy("pos", "col").agg(F.sum("copies").alias("n")).toArrow()
    )
    ranked = value_counts.sort_by(
        [("n", "descending"), ("pos", "ascending"), ("col", "ascending")]
    )
    ranks_by_column = [
        np.flatnonzero(ranked["pos"].to_numpy() == pos)
        for pos in range(len(categorical_cols))
    ]
    return [
        (ranked["col"].take(ranks).combine_chunks(), start_index + ranks)
        for ranks in ranks_by_column
    ]


def _minimise(
    features_df: DataFrame, vocabulary: kernels.Vocabulary, penalties: np.ndarray
) -> np.ndarray:
    n_coupled = min(len(penalties), max(MAX_COUPLED_INPUTS, len(features_df.columns)))
    best_weights = step = np.zeros(len(penalties))
    best_loss = expected_gain = math.inf
    for _ in range(MAX_PASSES):
        trial_weights = best_weights - step
        loss, gradient, diagonal, hessian = _mean_derivatives(
            features_df, vocabulary, trial_weights, n_coupled
        )
        loss += penalties @ trial_weights**2 / 2
        if not math.isfinite(loss):
            raise ConvergenceError("the loss is not finite")
        if loss < best_loss:
            best_weights = trial_weights
            best_loss = loss
            gradient = gradient + penalties * trial_weights
            hessian = hessian + np.diag(penalties[:n_coupled])
            step = gradient / (diagonal + penalties)
            step[:n_coupled] = np.linalg.lstsq(
                hessian, gradient[:n_coupled], rcond=1e-13
            )[0]
            expected_gain = gradient @ step / 2
        else:
            step, expected_gain = step / 2, expected_gain / 2
        if expected_gain < _TOLERANCE:
            return best_weights - step
    raise ConvergenceError(f"the fit did not converge in {MAX_PASSES} passes")


def _mean_derivatives(
    features_df: DataFrame,
    vocabulary: kernels.Vocabulary,
    weights: np.ndarray,
    n_coupled: int,
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    aggregate_partition = partial(
        kernels.sum_category_derivatives,
        vocabulary=vocabulary,
        weights=weights,
        n_coupled=n_coupled,
    )
    partial_sums_df = features_df.mapInArrow(
        aggregate_partition, "slot bigint, total double"
    )
    slot_totals = (
        partial_sums_df.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    )
    totals, (count_and_loss, gradient, diagonal, off_diagonal) = (
        kernels.allocate_category_accumulators(len(weights), n_coupled)
    )
    totals[slot_totals["slot"].to_numpy()] = slot_totals["total"].to_numpy()
    totals /= count_and_loss[0]
    return (
        count_and_loss[1],
        gradient,
        diagonal,
        (off_diagonal + off_diagonal.T)[:-1, :-1] + np.diag(diagonal[:n_coupled]),
    )
