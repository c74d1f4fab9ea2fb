"""Distributed connected components for graphs that may not fit on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from gatehold.llm.arrays import splitmix64_finalize
from gatehold.llm.corpus import Materializer

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, materialize: Materializer, depth: int = 0
) -> DataFrame:
    """Map each ``node`` of the materialized edges ``(a, b)`` to a ``component`` representative.

    Each task runs union-find on a bounded partition of the edges, regardless of node degree. Nodes
    that appear in multiple partitions link the local components into a smaller graph, which is
    solved recursively. Representative nodes are chosen pseudo-randomly, so even a long chain
    shrinks by a constant fraction at each level.
    """
    n_partitions = max(math.ceil(edges.count() / EDGES_PER_TASK), 1)
    partition_id = pmod(xxhash64("a", "b", lit(depth)), lit(n_partitions)).cast("int")
    local_components = materialize(
        edges.repartitionById(n_partitions, partition_id).mapInArrow(
            partial(_merge_nodes, seed=depth), "node long, component long"
        )
    )
    if n_partitions == 1:
        return local_components

    parents = materialize(
        local_components.groupBy("node").agg(F.min("component").alias("parent"))
    )
    links = local_components.join(parents, "node").where("component != parent")
    contracted = materialize(
        links.selectExpr("parent AS a", "component AS b").distinct()
    )
    roots = connected_components(contracted, materialize, depth + 1).withColumnRenamed(
        "node", "parent"
    )
    joined = parents.join(roots, "parent", "left")
    return materialize(
        joined.select("node", coalesce("component", "parent").alias("component"))
    )


def _merge_nodes(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays, axis=1).ravel()
    hashes = splitmix64_finalize(splitmix64_finalize(endpoints) + np.uint64(seed))
    _, first_idx, inverse_idx = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    left, right = inverse_idx.reshape(2, -1)
    roots = np.arange(len(first_idx))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    yield pa.record_batch(
        {"node": endpoints[first_idx], "component": endpoints[first_idx[roots]]}
    )
