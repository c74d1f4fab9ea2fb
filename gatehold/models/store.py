"""Persist classifiers as rows of the ``linear_models`` and ``tree_nodes`` tables."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from gatehold.columns import ALL_FEATURES
from gatehold.models.linear import LinearModel
from gatehold.models.trees import Node, TreeModel
from gatehold.operators.parts import collect_bounded, iter_key_chunks, run_in_key_chunks
from gatehold.runtime import cut_lineage
from gatehold.sources.stored_table import StoredTable
from gatehold.sources.tables import SCHEMAS, create_local_dataframe, read_table

Model = LinearModel | TreeModel

# Models are sent to every task, so jobs process larger tables in chunks of at most this size.
MAX_LINEAR_MODELS = 1_000
MAX_TREE_NODES = 1_000_000

_TABLES = ("linear_models", "tree_nodes")


def get_model_kind(model: Model) -> str:
    return "linear" if isinstance(model, LinearModel) else "tree"


@dataclass(frozen=True)
class ModelStore:
    """The two model tables. All stored models take unscaled features, in ``ALL_FEATURES`` order."""

    linear_models: DataFrame
    tree_nodes: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> ModelStore:
        return cls(
            *(create_local_dataframe(spark, [], SCHEMAS[name]) for name in _TABLES)
        )

    @classmethod
    def in_tables(cls, spark: SparkSession, data_dir: str) -> ModelStore:
        """Load the store from the input tables in ``data_dir``."""
        return cls(*(read_table(spark, data_dir, name) for name in _TABLES))

    @classmethod
    def published_at(cls, spark: SparkSession, folder: str) -> ModelStore:
        """Load the store most recently published to ``folder``."""
        return cls(*(StoredTable(spark, f"{folder}/{name}").read() for name in _TABLES))

    def linear(self) -> dict[str, LinearModel]:
        """Return linear models by name. Missing weights are 0; non-finite models are skipped."""
        models = {}
        rows = collect_bounded(self.linear_models, MAX_LINEAR_MODELS, "linear models")
        for row in sorted(rows, key=lambda row: row.model_name):
            weights = tuple(weight or 0.0 for weight in row.weights)
            if all(map(math.isfinite, (row.intercept, *weights))):
                inputs = ALL_FEATURES[: len(weights)]
                models[row.model_name] = LinearModel(
                    inputs, weights[: len(inputs)], row.intercept
                )
        return models

    def trees(self) -> dict[str, TreeModel]:
        """Return decision trees and forests by name."""
        columns = [
            "model_name",
            "tree_no",
            "node_no",
            "feature_no",
            "threshold",
            "node_class",
        ]
        rows = collect_bounded(
            self.tree_nodes.select(*columns), MAX_TREE_NODES, "tree nodes"
        )
        nodes_by_model: dict[str, dict[tuple[int, int], Node]] = {}
        for name, *fields in rows:
            node = Node(*fields)
            nodes_by_model.setdefault(name, {})[node.tree_no, node.node_no] = node
        return {
            name: TreeModel(ALL_FEATURES, tuple(sorted(nodes_by_model[name].values())))
            for name in sorted(nodes_by_model)
        }

    def all(self) -> dict[tuple[str, str], Model]:
        """Return all valid models, keyed and sorted by kind (``linear`` or ``tree``) and name."""
        models = [*self.linear().items(), *self.trees().items()]
        return {(get_model_kind(model), name): model for name, model in models}

    def where(self, condition: Column) -> ModelStore:
        """Filter both tables by a condition on ``model_name``."""
        return ModelStore(
            self.linear_models.where(condition), self.tree_nodes.where(condition)
        )

    def apply(self, job: Callable[[ModelStore], DataFrame]) -> DataFrame:
        """Run ``job`` on all models, in chunks if needed. It must treat each model independently."""
        return run_in_key_chunks(
            lambda chunk_filter: job(self.where(chunk_filter)), "model_name"
        )

    def apply_to_pairs(
        self,
        load_models: Callable[[ModelStore], dict],
        job: Callable[[dict], DataFrame],
    ) -> DataFrame:
        """Run a pairwise ``job`` that returns one row per ``model_a`` and ``model_b``.

        If ``load_models`` cannot load all models at once, the job runs on every pair of chunks and
        the results are deduplicated.
        """
        result_dfs, previous_filters = [], []
        for chunk_filter, models in iter_key_chunks(
            lambda chunk_filter: load_models(self.where(chunk_filter)), "model_name"
        ):
            if chunk_filter is None:
                return job(models)
            result_dfs += [
                cut_lineage(job(load_models(self.where(other_filter)) | models))
                for other_filter in previous_filters
            ]
            previous_filters.append(chunk_filter)
        return reduce(DataFrame.unionByName, result_dfs).dropDuplicates(
            ["model_a", "model_b"]
        )

    def names(self) -> DataFrame:
        """Return the ``kind`` and ``model_name`` of every stored model, including invalid ones."""
        linear_names_df = self.linear_models.selectExpr(
            "'linear' AS kind", "model_name"
        )
        return linear_names_df.union(
            self.tree_nodes.selectExpr("'tree' AS kind", "model_name")
        ).distinct()

    def merged_with(self, models: Mapping[str, Model]) -> ModelStore:
        """Return a store with ``models`` upserted, fully replacing any of the same kind and name."""
        linear_rows, node_rows = [], []
        for name, model in models.items():
            if model.inputs != ALL_FEATURES[: len(model.inputs)]:
                raise ValueError(
                    f"{name} does not read the unscaled features in their usual order"
                )
            if isinstance(model, LinearModel):
                linear_rows.append((name, model.intercept, list(model.weights)))
            else:
                node_rows.extend((name, *node[:5]) for node in model.nodes)
        return ModelStore(
            _upsert_models(self.linear_models, linear_rows, SCHEMAS["linear_models"]),
            _upsert_models(self.tree_nodes, node_rows, SCHEMAS["tree_nodes"]),
        )

    def publish(self, folder: str) -> ModelStore:
        """Write both tables and return the store reloaded from ``folder``.

        Each table is committed atomically and each model is stored in a single table, so an
        interrupted publish never leaves a model partially updated.
        """
        spark = self.linear_models.sparkSession
        release_id = f"release-{uuid.uuid4().hex}"
        for name, df in zip(
            _TABLES, (self.linear_models, self.tree_nodes), strict=True
        ):
            StoredTable(spark, f"{folder}/{name}", SCHEMAS[name]).overwrite(
                df, release_id
            )
        return self.published_at(spark, folder)


def _upsert_models(existing_df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    unchanged_df = existing_df.where(
        ~col("model_name").isin(sorted({row[0] for row in rows}))
    )
    return unchanged_df.unionByName(
        create_local_dataframe(existing_df.sparkSession, rows, schema).coalesce(1)
    )
