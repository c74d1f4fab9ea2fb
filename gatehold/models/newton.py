"""Fit many linear models with Newton's method, sharing a few passes over one table.

MLlib fits one model per call, in dozens of passes. A model per airport or per month would repeat
that hundreds of times, and grouping each airport's rows into one task would fail on skewed keys
such as hub airports. Here the training rows are not shuffled: in each pass, every task computes
partial sums of the loss, gradient and Hessian for all models that use its rows, Spark aggregates
those sums, and each model takes one Newton step.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.statistics import safe_scale_factor
from gatehold.models import kernels
from gatehold.models.linear import LinearModel

# The constant input whose weight is a model's intercept.
INTERCEPT = "1D"
MAX_PASSES = 300
_LEAP = 6.0
# Loss changes smaller than this are lost to floating-point rounding in the sums.
_NOISE_FLOOR = 1e-15

Key = TypeVar("Key")


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class Objective:
    """The mean of ``softness * ln(1 + exp(violation / softness))``, plus an L2 penalty.

    A row's violation is ``target_margin`` minus its signed margin (positive when correctly
    classified). The defaults give the log-loss; a target margin of 1 approaches the hinge loss as
    ``softness`` approaches 0. A fit stops when the expected loss decrease is below ``tolerance``.
    """

    target_margin: float = 0.0
    softness: float = 1.0
    penalty: float = 0.0
    tolerance: float = 1e-8


LOG_LOSS = Objective()


@dataclass(frozen=True)
class FitSpec:
    """The inputs, training segments and optional initial weights of one model to fit.

    An input is a column name, a SQL expression or ``INTERCEPT``.
    """

    inputs: tuple[str, ...]
    segments: Collection[Hashable] = (0,)
    start: Sequence[float] | None = None


def fit_models(
    rows: DataFrame,
    specs: Mapping[Key, FitSpec],
    segment: str = "0",
    objective: Objective = LOG_LOSS,
) -> dict[Key, LinearModel]:
    """Fit one model per spec by minimising ``objective``. Specs without training rows are omitted.

    ``rows`` must have ``label`` and ``copies`` columns and should be cached. ``segment`` is a SQL
    expression for the non-null key that assigns a row to specs. Raises ``ConvergenceError`` if any
    fit does not converge.
    """
    inputs = sorted({name for spec in specs.values() for name in spec.inputs})
    features_df = rows.selectExpr(
        f"{segment} AS segment",
        "label",
        "double(copies) AS copies",
        *[f"double({name}) AS input_{i}" for i, name in enumerate(inputs)],
    )
    fits = {key: _FitState(spec, inputs, objective) for key, spec in specs.items()}
    active_fits = list(fits.values())
    for _ in range(MAX_PASSES):
        if not active_fits:
            break
        for fit, sums in zip(
            active_fits,
            _aggregate_derivatives(features_df, active_fits, objective),
            strict=True,
        ):
            fit.advance(sums)
        active_fits = [fit for fit in active_fits if not fit.done]
    if active_fits:
        raise ConvergenceError(
            f"{len(active_fits)} fits did not converge in {MAX_PASSES} passes"
        )
    return {key: fit.model() for key, fit in fits.items() if fit.loss < math.inf}


def fit_model(
    rows: DataFrame, spec: FitSpec, objective: Objective = LOG_LOSS
) -> LinearModel:
    """Fit a single model on all of ``rows``, which must not be empty. See ``fit_models``."""
    return fit_models(rows, {"only": spec}, objective=objective)["only"]


class _FitState:
    """Optimiser state for one model: the best weights so far and the next step to try."""

    def __init__(
        self, spec: FitSpec, all_inputs: list[str], objective: Objective
    ) -> None:
        n_inputs = len(spec.inputs)
        self.problem = spec
        self.objective = objective
        self.inputs = [all_inputs.index(name) for name in spec.inputs]
        self.n_sums = 2 + (3 + n_inputs) * n_inputs
        self.units = np.ones(n_inputs)
        self.best = np.array(spec.start or [0.0] * n_inputs)
        self.step = np.zeros(n_inputs)
        self.step_length = 1.0
        self.loss = self.promised_gain = math.inf
        self.done = False

    @property
    def trial(self) -> np.ndarray:
        return self.best - self.step_length * self.step

    def advance(self, sums: np.ndarray) -> None:
        """Accept the trial weights and compute the next step, or backtrack if the loss is no lower."""
        (n_rows, total_loss), vectors = sums[:2], sums[2:].reshape(-1, len(self.inputs))
        if n_rows == 0:
            self.done = True
            return
        scale_factors = np.array(
            [safe_scale_factor(root * root) for root in vectors[0].tolist()]
        )
        if (scale_factors > self.units).any():
            # The sums may have overflowed, so repeat this pass with larger scale factors.
            self.units = scale_factors
            return
        squared_maxima = vectors[1]
        gradient = vectors[2] / n_rows
        hessian = vectors[3:] / n_rows
        weights = self.trial
        penalty = self.objective.penalty
        tolerance = self.objective.tolerance
        loss = total_loss / n_rows + penalty / 2 * weights @ weights
        if not loss < self.loss:
            self.step_length = min(self.step_length / 2, 1.0)
            self.done = self.promised_gain * self.step_length < _NOISE_FLOOR
            return

        gradient = gradient + penalty * weights / self.units
        scaled_step = _solve_newton_step(
            hessian + penalty * np.diag(self.units**-2), gradient
        )
        self.step, expected_gain = scaled_step / self.units, gradient @ scaled_step / 2
        # The loss of separable rows shrinks only by a factor of e per step, so take a longer step.
        converging_slowly = (
            self.step_length == 1
            and expected_gain < 1e-3
            and 0.3 < expected_gain / self.promised_gain < 0.45
        )
        self.step_length = _LEAP if converging_slowly else 1.0
        self.best, self.loss, self.promised_gain = weights, float(loss), expected_gain

        # One outlier can dominate the Hessian and mask possible improvement on the other rows, so a
        # small expected gain counts as convergence only if the step barely changes any row's margin.
        max_margin_change = np.abs(scaled_step) @ np.sqrt(squared_maxima)
        self.done = (
            (expected_gain < tolerance and max_margin_change < 0.5)
            or expected_gain < _NOISE_FLOOR
            or loss < tolerance
        )

    def model(self) -> LinearModel:
        return LinearModel(
            self.problem.inputs, tuple(self.best.tolist()), loss=self.loss
        )


def _aggregate_derivatives(
    features_df: DataFrame, fits: list[_FitState], objective: Objective
) -> list[np.ndarray]:
    end_offsets = np.cumsum([fit.n_sums for fit in fits]).tolist()
    fits_by_segment: dict[Hashable, list] = {}
    for fit, end_offset in zip(fits, end_offsets, strict=True):
        for segment in fit.problem.segments:
            entry = (end_offset - fit.n_sums, fit.inputs, fit.trial, fit.units)
            fits_by_segment.setdefault(segment, []).append(entry)
    aggregate_partition = partial(
        kernels.sum_derivatives,
        fits_by_segment=fits_by_segment,
        target_margin=objective.target_margin,
        softness=objective.softness,
    )
    partial_sums_df = features_df.mapInArrow(
        aggregate_partition, "slot bigint, total double"
    )
    slot_totals = (
        partial_sums_df.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(end_offsets[-1])
    totals[slot_totals["slot"].to_numpy()] = slot_totals["total"].to_numpy()
    return np.split(totals, end_offsets[:-1])


def _solve_newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, handling badly scaled or collinear inputs."""
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1
    step = np.linalg.lstsq(
        hessian / scale / scale[:, None], gradient / scale, rcond=1e-13
    )[0]
    return step / scale
