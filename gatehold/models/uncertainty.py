"""Cluster-robust standard errors for logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gatehold.models.linear import LinearModel
from gatehold.operators.moments import gram_matrix, rescale_to_avoid_overflow


def compute_clustered_standard_errors(
    model: LinearModel, weighted_examples: DataFrame, cluster_columns: Sequence[str]
) -> list[float | None]:
    """Compute the sandwich standard error of each weight from the model's training rows.

    Examples with the same ``cluster_columns`` values may be arbitrarily correlated. Returns
    ``None`` for a weight that is not identifiable, such as that of a constant feature.
    """
    scored = weighted_examples.withColumn("p", model.probability())
    inputs, input_scales = rescale_to_avoid_overflow(weighted_examples, model.inputs)
    information = gram_matrix(scored, inputs, weight="copies * p * (1 - p)")
    score_columns = [f"score_{index}" for index in range(len(model.inputs))]
    scores = scored.groupBy(*cluster_columns).agg(
        *[
            expr(f"sum(copies * (label - p) * {input_sql}) AS {name}")
            for name, input_sql in zip(score_columns, inputs, strict=True)
        ]
    )
    score_cov = gram_matrix(scores, score_columns)

    scale = np.sqrt(np.diag(information))
    scale[scale == 0] = 1
    information, score_cov = (
        matrix / np.outer(scale, scale) for matrix in (information, score_cov)
    )
    inverse = np.linalg.pinv(information, rcond=1e-12, hermitian=True)
    errors = (
        np.sqrt(np.diag(inverse @ score_cov @ inverse).clip(min=0))
        / scale
        / input_scales
    )
    identifiable = np.isclose(np.diag(inverse @ information), 1)
    return [
        float(error) if is_identifiable else None
        for error, is_identifiable in zip(errors, identifiable)
    ]
