"""Gram and correlation matrices aggregated over a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from gatehold.functions.numbers import double_literal
from gatehold.functions.statistics import safe_scale_factor


def gram_matrix(df: DataFrame, exprs: Sequence[str], weight: str = "1D") -> np.ndarray:
    """Sum ``weight * a * b`` for every pair of SQL expressions a and b in a single aggregation."""
    upper = np.triu_indices(len(exprs))
    cells = [
        f"coalesce(sum({weight} * {exprs[i]} * {exprs[j]}), 0D)" for i, j in zip(*upper)
    ]
    matrix = np.zeros((len(exprs), len(exprs)))
    matrix[upper] = matrix.T[upper] = df.selectExpr(
        f"array({', '.join(cells)})"
    ).collect()[0][0]
    return matrix


def rescale_to_avoid_overflow(
    df: DataFrame, exprs: Sequence[str]
) -> tuple[list[str], np.ndarray]:
    """Return SQL expressions rescaled so their products cannot overflow, and the scale factors."""
    max_abs = df.selectExpr(
        *[f"coalesce(max(abs({expr})), 0D)" for expr in exprs]
    ).collect()[0]
    scales = np.array([safe_scale_factor(magnitude) for magnitude in max_abs])
    return [
        f"({expr} / {double_literal(scale)})" for expr, scale in zip(exprs, scales)
    ], scales


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray]:
    """Return the row count and Pearson correlation matrix, with NaN for constant columns.

    One pass is enough because the first row is subtracted from every row. This shift avoids
    catastrophic cancellation and makes the sums of a constant column exactly 0.
    """
    offsets = df.select(*columns).first() or [0.0] * len(columns)
    shifted_df = df.selectExpr(
        *[
            f"{name} - {double_literal(offset)} AS {name}"
            for name, offset in zip(columns, offsets)
        ]
    )
    gram = gram_matrix(shifted_df, ["1D", *columns])
    if not np.abs(gram).max() < 1e280:
        gram = gram_matrix(
            shifted_df, ["1D", *rescale_to_avoid_overflow(shifted_df, columns)[0]]
        )
    n_rows = gram[0, 0]
    sums = gram[0, 1:]
    products = gram[1:, 1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        scatter_matrix = products - np.outer(sums, sums) / n_rows
        norms = np.sqrt(np.diag(scatter_matrix))
        return int(n_rows), np.clip(scatter_matrix / np.outer(norms, norms), -1, 1)
