"""Score the same examples with many models in one pass, without a join or a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gatehold.functions.shapes import stack_rows
from gatehold.functions.statistics import sigmoid
from gatehold.models.linear import LinearModel
from gatehold.models.runs import FeatureSets, FittedRun
from gatehold.models.store import Model
from gatehold.models.trees import TreeModel


def score(examples_df: DataFrame, models: Mapping[tuple[str, str], Model]) -> DataFrame:
    """Return one row per example and model, adding ``kind``, ``model_name`` and ``prediction``."""
    rows = [(*key, model.prediction()) for key, model in models.items()]
    schema = "kind string, model_name string, prediction double"
    return examples_df.select("*", stack_rows(rows, schema))


def score_linear(
    examples_df: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction``, one row per example and ``model_name``."""
    rows = [(name, model.margin()) for name, model in models.items()]
    scored_df = examples_df.select(
        "*", stack_rows(rows, "model_name string, margin double")
    )
    return scored_df.withColumns(
        {
            "probability": sigmoid(col("margin")),
            "prediction": expr("double(margin > 0)"),
        }
    )


def score_trees(examples_df: DataFrame, models: Mapping[str, TreeModel]) -> DataFrame:
    """Add ``n_trees``, ``late_votes`` and ``prediction``, one row per example and ``model_name``."""
    rows = [
        (name, model.n_trees, *model.scores().values())
        for name, model in models.items()
    ]
    schema = "model_name string, n_trees int, late_votes int, prediction double"
    return examples_df.select("*", stack_rows(rows, schema))


def score_runs(
    feature_sets: FeatureSets,
    fitted_runs: Sequence[FittedRun],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Score each run on its feature set, returning ``passthrough_cols``, run key and ``prediction``."""
    schema = "model string, feature_set string, scaled boolean, prediction double"
    scored_dfs = []
    for name, examples_df in feature_sets.items():
        matching_runs = [fit for fit in fitted_runs if fit.run.feature_set == name]
        rows = [(*astuple(fit.run), fit.model.prediction()) for fit in matching_runs]
        scored_dfs.append(
            examples_df.select(*passthrough_cols, stack_rows(rows, schema))
        )
    return reduce(DataFrame.unionByName, scored_dfs)
