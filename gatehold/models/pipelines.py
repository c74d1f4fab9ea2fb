"""Classifiers with built-in preprocessing: categorical logistic regression and boosted trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from gatehold.models.categorical import CategoricalModel, fit_with_categories
from gatehold.models.training_set import TrainingSet
from gatehold.operators.scaling import fit_scaler_on_counts
from gatehold.settings import ModelSettings

# With MLlib's scaling of labels and margins, this rate adds each tree's mean residual to the logit.
_BOOSTING_LEARNING_RATE = 0.125


def has_both_labels(examples_df: DataFrame) -> bool:
    return bool(examples_df.selectExpr("min(label) < max(label)").collect()[0][0])


def fit_categorical_logistic(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    penalty: float = 0.001,
) -> CategoricalModel:
    """Minimise the mean log-loss plus ``penalty / 2`` times the squared weights, with an intercept.

    ``train_df`` must have a ``copies`` column and both labels, and should be cached.
    ``categorical_cols`` are one-hot encoded, with null treated as the empty string and values
    unseen in training ignored. ``numeric_cols`` are standardised.
    """
    scaled_exprs = fit_scaler_on_counts(train_df, numeric_cols).expressions()
    return fit_with_categories(train_df, categorical_cols, scaled_exprs, penalty)


def fit_boosted_trees(
    training: TrainingSet,
    n_trees: int = 20,
    max_depth: int = 5,
    n_bundles: int | None = ModelSettings.tree_bundles,
) -> PipelineModel:
    """Fit a gradient-boosted tree classifier that minimises the log-loss."""
    assembler = VectorAssembler(inputCols=list(training.features), outputCol="features")
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=5,
        stepSize=_BOOSTING_LEARNING_RATE,
        weightCol="copies",
        seed=0,
    )
    return Pipeline(stages=[assembler, classifier]).fit(training.in_bundles(n_bundles))


def with_probability(
    examples_df: DataFrame, model: CategoricalModel | PipelineModel
) -> DataFrame:
    """Add the ``probability`` of a late departure and a ``prediction`` thresholded at 0.5."""
    if isinstance(model, CategoricalModel):
        scored_df = examples_df.withColumn("probability", model.probability())
    else:
        late_probability = vector_to_array("probability")[1]
        scored_df = model.transform(examples_df).select(
            *examples_df.columns, late_probability.alias("probability")
        )
    return scored_df.selectExpr("*", "double(probability > 0.5) AS prediction")
