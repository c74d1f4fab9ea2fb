"""Feature standardisation using training set statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from gatehold.functions.numbers import double_literal
from gatehold.functions.shapes import stack_rows
from gatehold.functions.statistics import safe_scale_factor, sample_std

_STATISTICS_SCHEMA = (
    "feature string, feature_no int, n_rows bigint,"
    " mean double, std double, min_value double, max_value double"
)


@dataclass(frozen=True)
class Scaler:
    """Maps each feature to ``(value - mean) / std``, or to 0 if it was constant in training."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float, ...]

    def expressions(self) -> tuple[str, ...]:
        """Return a SQL expression for each scaled feature."""
        return tuple(
            (
                f"({feature} - {double_literal(mean)}) / {double_literal(std)}"
                if std
                else "0D"
            )
            for feature, mean, std in zip(
                self.features, self.means, self.stds, strict=True
            )
        )

    def transform(self, examples: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values."""
        return examples.withColumns(
            dict(zip(self.features, map(expr, self.expressions())))
        )


def feature_statistics(
    examples: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per feature and ``by`` group.

    Uses a single aggregation, so it also supports streaming DataFrames.
    """
    rows = [
        (name, i, count("*"), avg(name), sample_std(name), F.min(name), F.max(name))
        for i, name in enumerate(features)
    ]
    return examples.groupBy(*by).agg(stack_rows(rows, _STATISTICS_SCHEMA))


def fit_scaler(train_df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler in one pass. ``train_df`` must exclude test rows to avoid data leakage."""
    stats = {
        row.feature: row for row in feature_statistics(train_df, features).collect()
    }
    return Scaler(
        tuple(features),
        tuple(stats[name].mean for name in features),
        tuple(stats[name].std for name in features),
    )


def fit_scaler_on_counts(train_df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler on a cached, non-empty DataFrame whose rows are weighted by ``copies``.

    Squared deviations are taken from an integer near the mean. For integer-valued features, all
    sums are then exact, so the scaler does not depend on row order.
    """
    agg_exprs = [
        f"array(sum(copies * {name}), min({name}), max({name}))" for name in features
    ]
    n_rows, *stats = train_df.selectExpr("sum(copies)", *agg_exprs).collect()[0]
    sums, mins, maxs = np.array(stats).T
    means = np.clip(sums / n_rows, mins, maxs)
    centres = np.clip(means.round(), mins, maxs)

    scales = np.array(
        [safe_scale_factor(magnitude) for magnitude in np.maximum(-mins, maxs)]
    )
    deviations = [
        f"(({name} - {double_literal(centre)}) / {double_literal(scale)})"
        for name, centre, scale in zip(features, centres, scales, strict=True)
    ]
    sum_sq = train_df.selectExpr(
        *[f"sum(copies * {d} * {d})" for d in deviations]
    ).collect()[0]
    variances = (np.array(sum_sq) - n_rows * ((means - centres) / scales) ** 2) / max(
        n_rows - 1, 1
    )
    stds = np.sqrt(variances.clip(min=0)) * scales
    return Scaler(tuple(features), tuple(means.tolist()), tuple(stds.tolist()))
