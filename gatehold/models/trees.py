"""Decision trees and random forests, trained with MLlib and stored and scored as node tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from gatehold.models.kernels import as_matrix, walk_trees
from gatehold.models.training_set import TrainingSet
from gatehold.operators.features import assemble_features
from gatehold.runtime import scratch_folder
from gatehold.settings import ModelSettings

# Information gain below this is floating-point noise rather than a useful split.
_MIN_GAIN = 1e-14


class Node(NamedTuple):
    """A tree node. The root is 1; node n routes values <= threshold to 2n and others to 2n + 1."""

    tree_no: int
    node_no: int
    feature_no: int | None
    threshold: float | None
    node_class: float
    n_rows: int | None = None
    n_late: int | None = None

    @property
    def depth(self) -> int:
        return self.node_no.bit_length() - 1


@dataclass(frozen=True)
class TreeModel:
    """An ensemble of one or more trees that predicts a late departure by strict majority vote.

    Traversal stops at a node that lacks a known feature, a finite threshold or the required child,
    so a malformed model still returns predictions. ``inputs`` holds a column name or SQL expression
    per feature index.

    Traversal runs in an Arrow UDF. As nested CASE expressions, a few hundred nodes would already
    exceed the JVM's method size limit for compilation.
    """

    inputs: tuple[str, ...]
    nodes: tuple[Node, ...]

    @property
    def n_trees(self) -> int:
        return sum(node.node_no == 1 for node in self.nodes)

    def late_votes(self) -> Column:
        traverse = self._walk()
        is_late = np.array([node.node_class == 1 for node in self.nodes])

        def count_votes(*columns):
            return pa.array(
                is_late[traverse(as_matrix(columns))].sum(axis=0), pa.int32()
            )

        return arrow_udf(count_votes, "int")(*self._used_inputs())

    def prediction(self) -> Column:
        return self.scores()["prediction"]

    def scores(self) -> dict[str, Column]:
        """Return the model's output columns, keyed by name."""
        votes = self.late_votes()
        return {
            "late_votes": votes,
            "prediction": (votes > self.n_trees // 2).cast("double"),
        }

    def stops(self) -> Column:
        """Return the index in ``nodes`` of the example's terminal node in each tree."""
        traverse, n_trees = self._walk(), self.n_trees

        def find_terminal_nodes(*columns):
            node_indices = traverse(as_matrix(columns)).T.ravel()
            offsets = np.arange(len(columns[0]) + 1) * n_trees
            return pa.ListArray.from_arrays(offsets, pa.array(node_indices, pa.int32()))

        return arrow_udf(find_terminal_nodes, "array<int>")(*self._used_inputs())

    def truncated(self, n_trees: int, max_depth: int) -> TreeModel:
        """Return the first ``n_trees`` trees, pruned to ``max_depth``.

        Trees are grown greedily, so this gives a smaller model without retraining.
        """
        retained = (
            node
            for node in self.nodes
            if node.tree_no < n_trees and node.depth <= max_depth
        )
        leaf_fields = {"feature_no": None, "threshold": None}
        nodes = (
            node._replace(**leaf_fields) if node.depth == max_depth else node
            for node in retained
        )
        return replace(self, nodes=tuple(nodes))

    def _walk(self) -> Callable[[np.ndarray], np.ndarray]:
        node_indices = {
            (node.tree_no, node.node_no): index for index, node in enumerate(self.nodes)
        }
        feature = np.zeros(len(self.nodes), np.intp)
        threshold = np.zeros(len(self.nodes))
        children = np.arange(len(self.nodes)).repeat(2)
        depths: dict[int, int] = {}
        for index, node in enumerate(self.nodes):
            depths[node.tree_no] = max(depths.get(node.tree_no, 0), node.depth)
            if self._splits(node):
                feature[index], threshold[index] = node.feature_no, node.threshold
                for side in (0, 1):
                    child_key = (node.tree_no, 2 * node.node_no + side)
                    children[2 * index + side] = node_indices.get(child_key, index)
        roots = [
            (node_indices[tree, 1], depth)
            for tree, depth in depths.items()
            if (tree, 1) in node_indices
        ]
        return partial(
            walk_trees,
            roots=roots,
            feature=feature,
            threshold=threshold,
            children=children,
        )

    def _used_inputs(self) -> list[Column]:
        """Return the inputs up to the last one used in a split.

        A model that never splits on weather therefore does not require the weather columns.
        """
        last_index = max(
            (node.feature_no for node in self.nodes if self._splits(node)), default=0
        )
        return [expr(input_sql) for input_sql in self.inputs[: last_index + 1]]

    def _splits(self, node: Node) -> bool:
        has_threshold = node.threshold is not None and math.isfinite(node.threshold)
        return has_threshold and node.feature_no in range(len(self.inputs))


def fit_decision_tree(
    training: TrainingSet,
    max_depth: int = ModelSettings.tree_depth,
    max_bins: int = ModelSettings.tree_bins,
    seed: int = 0,
    n_bundles: int | None = ModelSettings.tree_bundles,
) -> TreeModel:
    """Fit a Gini decision tree on continuous features. For ``n_bundles``, see ``ModelSettings``."""
    tree = DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, seed=seed)
    return _fit_tree_model(tree, training, n_bundles)


def fit_random_forest(
    training: TrainingSet,
    n_trees: int = ModelSettings.forest_trees,
    max_depth: int = ModelSettings.forest_depth,
    max_bins: int = ModelSettings.forest_bins,
    seed: int = 42,
    n_bundles: int | None = ModelSettings.tree_bundles,
) -> TreeModel:
    """Fit Gini trees on bootstrap samples, considering ``sqrt(n_features)`` features per split.

    With more than ``n_bundles`` examples, the bootstrap draws bundles of duplicates. With ``None``
    it always draws individual examples.
    """
    forest = RandomForestClassifier(
        numTrees=n_trees, featureSubsetStrategy="auto", seed=seed
    )
    return _fit_tree_model(
        forest.setParams(maxDepth=max_depth, maxBins=max_bins), training, n_bundles
    )


def from_mllib(
    spark: SparkSession,
    mllib_model: DecisionTreeClassificationModel | RandomForestClassificationModel,
    features: tuple[str, ...],
) -> TreeModel:
    """Convert a binary MLlib tree or forest classifier to a ``TreeModel``.

    PySpark exposes the nodes only in the saved model, so it is written out and read back.
    """
    with scratch_folder(spark, "trees") as folder:
        mllib_model.save(f"{folder}/model")
        node_rows = spark.read.parquet(f"{folder}/model/data").collect()
    trees: dict[int, dict[int, Row]] = {}
    for row in node_rows:
        tree_no, node = (row.treeID, row.nodeData) if "treeID" in row else (0, row)
        trees.setdefault(tree_no, {})[node.id] = node
    nodes = [
        node for tree_no, tree in trees.items() for node in _number_nodes(tree_no, tree)
    ]
    return TreeModel(features, tuple(sorted(nodes)))


def _fit_tree_model(
    estimator: DecisionTreeClassifier | RandomForestClassifier,
    training: TrainingSet,
    n_bundles: int | None,
) -> TreeModel:
    vectors = assemble_features(
        training.in_bundles(n_bundles), training.features, as_vector=True
    )
    estimator.setParams(impurity="gini", minInfoGain=_MIN_GAIN, weightCol="copies")
    return from_mllib(vectors.sparkSession, estimator.fit(vectors), training.features)


def _number_nodes(
    tree_no: int, mllib_nodes: dict[int, Row], mllib_id: int = 0, node_no: int = 1
) -> Iterator[Node]:
    node = mllib_nodes[mllib_id]
    n_rows = int(sum(node.impurityStats))
    n_late = int(sum(node.impurityStats[1:]))
    leaf = Node(
        tree_no, node_no, None, None, float(2 * n_late > n_rows), n_rows, n_late
    )
    if node.leftChild < 0:
        yield leaf
        return
    (threshold,) = node.split.leftCategoriesOrThreshold
    yield leaf._replace(feature_no=node.split.featureIndex, threshold=threshold)
    yield from _number_nodes(tree_no, mllib_nodes, node.leftChild, 2 * node_no)
    yield from _number_nodes(tree_no, mllib_nodes, node.rightChild, 2 * node_no + 1)
