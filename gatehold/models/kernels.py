"""NumPy kernels that run on executors, one Arrow batch at a time."""

from __future__ import annotations

import sys
from collections.abc import Hashable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAFE_LEAD = 22

# For each categorical column, its known values and their one-hot feature indices.
Vocabulary = Sequence[tuple[pa.Array, np.ndarray]]


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns as the rows of a NumPy matrix."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def walk_trees(
    values: np.ndarray,
    roots: Sequence[tuple[int, int]],
    feature: np.ndarray,
    threshold: np.ndarray,
    children: np.ndarray,
) -> np.ndarray:
    """Return the leaf index of each example (a column of ``values``), with one row per tree.

    ``roots`` holds each tree's root index and depth. From node ``i`` an example moves to
    ``children[2 * i]`` or ``children[2 * i + 1]``; a terminal node points to itself.
    """
    n_examples = values.shape[1]
    flat_values = values.ravel()
    offsets = feature * n_examples
    example_indices = np.arange(n_examples)
    leaf_indices = np.empty((len(roots), n_examples), dtype=np.intp)
    for tree, (root, depth) in enumerate(roots):
        nodes = np.full(n_examples, root, dtype=np.intp)
        for _ in range(depth):
            nodes = children[
                2 * nodes
                + (flat_values[offsets[nodes] + example_indices] > threshold[nodes])
            ]
        leaf_indices[tree] = nodes
    return leaf_indices


def sum_derivatives(
    batches: Iterator[pa.RecordBatch],
    fits_by_segment: Mapping[
        Hashable, Sequence[tuple[int, list[int], np.ndarray, np.ndarray]]
    ],
    target_margin: float,
    softness: float,
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial sums for a Newton step of multiple linear models.

    The batch columns are segment, label, copies and then the inputs. Each fit is a tuple of its
    output slot offset, input indices, weights and input scale factors. The result has a
    ``(slot, total)`` row for each of a fit's sums: row count, loss and the square roots of the
    inputs' absolute maxima, then the squared maxima, gradient and Hessian for the scaled inputs.
    """
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        segments = batch.column(0).dictionary_encode()
        codes = segments.indices.to_numpy()
        matrix = as_matrix(batch.columns[1:])[:, np.argsort(codes, kind="stable")]
        blocks = np.split(matrix, np.cumsum(np.bincount(codes))[:-1], axis=1)
        for segment, block in zip(segments.dictionary.to_pylist(), blocks):
            sample_weights = block[1]
            signed_inputs = block[2:] * (2 * block[0] - 1)
            for offset, input_indices, *fit_params in fits_by_segment.get(segment, ()):
                with np.errstate(over="ignore", invalid="ignore"):
                    sums = _compute_derivatives(
                        signed_inputs[input_indices],
                        sample_weights,
                        *fit_params,
                        target_margin,
                        softness,
                    )
                    totals[offset] = totals.get(offset, 0) + sums
    if totals:
        slots = [offset + np.arange(len(sums)) for offset, sums in totals.items()]
        yield pa.record_batch(
            {
                "slot": np.concatenate(slots),
                "total": np.concatenate(list(totals.values())),
            }
        )


def lookup_feature_indices(
    columns: Sequence[pa.Array], vocabulary: Vocabulary
) -> np.ndarray:
    """Map category values to one-hot feature indices (-1 if unseen), one row per input column."""
    return np.stack(
        [
            np.append(indices, -1)[pc.index_in(column, values).fill_null(-1).to_numpy()]
            for column, (values, indices) in zip(columns, vocabulary, strict=True)
        ]
    )


def allocate_category_accumulators(
    n_inputs: int, n_coupled: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a zeroed buffer and views into it for a categorical model's accumulators.

    The views are row count and loss, the gradient, the Hessian diagonal, and a square matrix that
    holds each off-diagonal term once, in either triangle. Inputs beyond the first ``n_coupled``
    share its last row and column.
    """
    totals = np.zeros(2 + 2 * n_inputs + (n_coupled + 1) ** 2)
    *vectors, off_diagonal = np.split(totals, np.cumsum([2, n_inputs, n_inputs]))
    return totals, [*vectors, off_diagonal.reshape(n_coupled + 1, -1)]


def sum_category_derivatives(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    weights: np.ndarray,
    n_coupled: int,
) -> Iterator[pa.RecordBatch]:
    """Sum the log-loss and its derivatives over one partition, as ``(slot, total)`` rows.

    Slots follow the layout of ``allocate_category_accumulators``. The batch columns are the
    categories, label, copies and then the numeric inputs, which come first in ``weights``.
    """
    totals, (count_and_loss, gradient, diagonal, off_diagonal) = (
        allocate_category_accumulators(len(weights), n_coupled)
    )
    for batch in batches:
        active_indices = lookup_feature_indices(
            batch.columns[: len(vocabulary)], vocabulary
        )
        (label, sample_weights), dense_inputs = np.split(
            as_matrix(batch.columns[len(vocabulary) :]), [2]
        )
        n_dense = len(dense_inputs)
        margin = weights[:n_dense] @ dense_inputs + weights[active_indices].sum(axis=0)
        negative_class_loss = np.logaddexp(0, margin)
        slope = sample_weights * (np.exp(margin - negative_class_loss) - label)
        curvature = sample_weights * np.exp(margin - 2 * negative_class_loss)
        weighted_inputs = dense_inputs * curvature
        dense_hessian = weighted_inputs @ dense_inputs.T
        count_and_loss += sample_weights.sum(), sample_weights @ (
            negative_class_loss - label * margin
        )
        gradient[:n_dense] += dense_inputs @ slope
        diagonal[:n_dense] += dense_hessian.diagonal()
        off_diagonal[:n_dense, :n_dense] += np.triu(dense_hessian, 1)
        clipped_indices = np.minimum(active_indices, n_coupled)
        for i, (input_indices, hessian_cols) in enumerate(
            zip(active_indices, clipped_indices)
        ):
            np.add.at(gradient, input_indices, slope)
            np.add.at(diagonal, input_indices, curvature)
            for sums, terms in zip(off_diagonal, weighted_inputs):
                np.add.at(sums, hessian_cols, terms)
            for hessian_rows in clipped_indices[:i]:
                np.add.at(
                    off_diagonal.ravel(),
                    hessian_rows * len(off_diagonal) + hessian_cols,
                    curvature,
                )
    slots = np.flatnonzero(totals)
    yield pa.record_batch({"slot": slots, "total": totals[slots]})


def _compute_derivatives(
    signed_inputs: np.ndarray,
    sample_weights: np.ndarray,
    weights: np.ndarray,
    scale_factors: np.ndarray,
    target_margin: float,
    softness: float,
) -> np.ndarray:
    violation = (target_margin - weights @ signed_inputs) / softness
    exp_term = np.exp(-np.abs(violation))
    loss = softness * (np.maximum(violation, 0) + np.log1p(exp_term))
    # Zero the derivatives of rows far beyond the target margin. Their loss is negligible, but an
    # outlier's curvature alone could stall every step. They stay in the loss used to accept steps.
    exp_term[violation < -_SAFE_LEAD] = 0
    slope = np.where(violation > 0, 1, exp_term) / (1 + exp_term)
    curvature = exp_term / (1 + exp_term) ** 2 / softness
    scaled_inputs = signed_inputs / scale_factors[:, None]
    max_abs = np.abs(signed_inputs).max(axis=1)
    gradient = -(scaled_inputs @ (sample_weights * slope))
    hessian = (scaled_inputs * (sample_weights * curvature)) @ scaled_inputs.T
    stats = [
        [sample_weights.sum(), sample_weights @ loss],
        np.sqrt(max_abs),
        (max_abs / scale_factors) ** 2,
    ]
    return np.concatenate([*stats, gradient, hessian.ravel()])
