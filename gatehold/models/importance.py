"""Impurity-based feature importance for tree models."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from gatehold.models.trees import TreeModel
from gatehold.sources.tables import create_local_dataframe


def feature_importance(model: TreeModel, weighted_df: DataFrame) -> DataFrame:
    """Return each feature's ``n_splits`` and its share of the total decrease in Gini impurity.

    The decrease is measured on all of ``weighted_df``, not on each tree's bootstrap sample. One
    pass counts the rows per leaf. The rest is exact arithmetic on the model's few nodes.
    """
    leaf_counts_df = (
        weighted_df.select(explode(model.stops()).alias("place"), "label", "copies")
        .groupBy("place")
        .agg(F.sum("copies"), expr("sum(IF(label = 1, copies, 0))"))
    )
    row_counts, late_counts = Counter(), Counter()
    for leaf_index, n_rows, n_late in leaf_counts_df.collect():
        leaf = model.nodes[leaf_index]
        for levels_up in range(leaf.depth + 1):
            ancestor = (leaf.tree_no, leaf.node_no >> levels_up)
            row_counts[ancestor] += n_rows
            late_counts[ancestor] += n_late

    def weighted_gini(*node: int) -> Fraction:
        return Fraction(
            2 * late_counts[node] * (row_counts[node] - late_counts[node]),
            row_counts[node] or 1,
        )

    gains_by_feature: dict[str, list[Fraction]] = {
        feature: [] for feature in model.inputs
    }
    for tree_no, node_no, feature_no, *_ in model.nodes:
        if feature_no is not None:
            child_impurity = weighted_gini(tree_no, 2 * node_no) + weighted_gini(
                tree_no, 2 * node_no + 1
            )
            gains_by_feature[model.inputs[feature_no]].append(
                weighted_gini(tree_no, node_no) - child_impurity
            )
    total_gain = sum(map(sum, gains_by_feature.values())) or 1
    return create_local_dataframe(
        weighted_df.sparkSession,
        [
            (feature, len(gains), float(sum(gains) / total_gain))
            for feature, gains in gains_by_feature.items()
        ],
        "feature string, n_splits int, importance double",
    )
