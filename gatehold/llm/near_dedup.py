"""Near-duplicate clustering using MinHash LSH with tensored banding.

Standard banding computes new MinHash values for every hash table. Here each document gets ``m``
half-keys of four values, and every pair of half-keys forms the key of one table (Andoni and Indyk,
2006). This way 80 values cover 190 tables, where standard banding would need 1,520.

The pipeline avoids enumerating all pairs within a bucket:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is verified against the most central node of each of its buckets, and the edges are
   merged into connected components. This resolves a bucket of near-duplicates in linear time.
3. Nodes in buckets that still span several components go through an exact prefix filter, which
   emits only cross-component candidate pairs that can still reach the similarity threshold.

Every edge is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    row_number,
    size,
    struct,
    xxhash64,
)

from gatehold.llm.arrays import chunks, counts_to_offsets, splitmix64_finalize
from gatehold.llm.components import connected_components
from gatehold.llm.corpus import (
    DOC_FIELD,
    Materializer,
    doc_id_column,
    join_documents,
    doc_key_column,
    scratch_tables,
    text_column,
)
from gatehold.llm.groups import (
    replicate_aggregates_per_salt,
    with_group_aggregates,
    with_salt,
)
from gatehold.llm.minhash import (
    compute_half_keys,
    required_half_key_count,
    intersection_size,
    compute_shingle_sets,
)
from gatehold.operators.lookup import broadcast_if_small
from gatehold.runtime import cut_lineage

SKETCH_LONGS = 8
SIZE_BAND_RATIO = 1.02
# Filter thresholds are relaxed by this margin so that rounding never drops a valid pair.
TOLERANCE = 1e-9

Batches = Iterator[pa.RecordBatch]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and compared by 64-bit hash.
    A shorter text is a single shingle. A pair exactly at the threshold shares no LSH bucket with
    probability at most ``miss_rate``; more similar pairs are missed far less often.

    Rows with no words or a null id are never matched and always kept. Rows with the same id are
    treated as one document, which matches if any of its texts does.

    Returns ``doc``, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether that is the row's own id) for each input row.
    """
    if shingle_words < 1 or not 0 < similarity <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "need shingle_words >= 1, 0 < similarity <= 1 and 0 < miss_rate < 1"
        )
    signature_fn = partial(
        _compute_signatures,
        shingle_words=shingle_words,
        n_keys=required_half_key_count(similarity, miss_rate),
    )
    with scratch_tables(docs.sparkSession, "near-copies") as materialize:
        signatures = materialize(
            docs.select(doc_key_column(docs), text_column(docs)).mapInArrow(
                signature_fn,
                f"{DOC_FIELD}, n_shingles long, set_digest binary, half_keys array<long>",
            )
        )
        valid_signatures = signatures.where("n_shingles > 0 AND doc.doc_id IS NOT NULL")
        doc_nodes = materialize(
            with_group_aggregates(
                valid_signatures.select("doc.doc_id", "set_digest", "half_keys"),
                ["set_digest"],
                {"node": F.min("doc_id")},
                ["doc_id"],
            )
        )
        buckets = _build_lsh_buckets(doc_nodes.where("doc_id = node"), materialize)
        shingle_sets = materialize(
            _compute_node_shingles(
                docs, materialize(buckets.select("node").distinct()), shingle_words
            )
        )

        centre_pairs = buckets.where("node != centre").selectExpr(
            "node AS a", "centre AS b"
        )
        centre_edges = materialize(
            _verify_candidate_pairs(centre_pairs, shingle_sets, similarity)
        )
        unresolved_nodes = _find_unresolved_nodes(
            buckets, connected_components(centre_edges, materialize)
        )
        prefix_pairs = _generate_prefix_candidates(
            materialize(shingle_sets.join(unresolved_nodes, "node")),
            similarity,
            materialize,
        )

        duplicate_edges = doc_nodes.where("doc_id != node").selectExpr(
            "doc_id AS a", "node AS b"
        )
        edges = materialize(
            _verify_candidate_pairs(prefix_pairs, shingle_sets, similarity)
            .union(centre_edges)
            .union(duplicate_edges)
        )
        clusters = with_group_aggregates(
            connected_components(edges, materialize),
            ["component"],
            {"least": F.min("node")},
            ["node"],
        )
        doc_rows = signatures.select("doc", "doc.doc_id", "n_shingles")
        component_id = coalesce("least", "doc_id")
        return cut_lineage(
            doc_rows.join(
                clusters.hint("merge"), col("doc_id") == col("node"), "left"
            ).select(
                *doc_rows.columns,
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping one document per ``find_near_duplicates`` cluster."""
    clusters = find_near_duplicates(docs, shingle_words, similarity)
    return join_documents(docs, clusters.where("NOT kept").select("doc"), "anti")


def _compute_signatures(batches: Batches, shingle_words: int, n_keys: int) -> Batches:
    for chunk in chunks(batches):
        shingle_sets = compute_shingle_sets(chunk["text"], shingle_words)
        half_keys = compute_half_keys(
            [
                shingles if len(shingles) else np.zeros(1, np.uint64)
                for shingles in shingle_sets
            ],
            n_keys,
        )
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "half_keys": _to_list_array(list(half_keys)),
            }
        )


def _build_lsh_buckets(nodes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one row per ``node`` of each multi-node ``bucket``, with ``size`` and ``centre``.

    Two table keys match only if both halves do, so only half-keys shared with another node are
    paired. A node's centrality grows with the number of nodes that share its half-keys, because
    the original of many edited copies overlaps most with all of them.
    """
    half_keys = nodes.select("node", explode("half_keys").alias("half_key"))
    shared_half_keys = with_group_aggregates(
        half_keys, ["half_key"], {"n": F.count("*")}, ["node"], "n > 1"
    )
    keys_by_node = shared_half_keys.groupBy("node").agg(
        collect_set("half_key").alias("half_keys"), F.sum("n").alias("centrality")
    )
    bucket_entries = materialize(
        keys_by_node.where("size(half_keys) > 1").mapInArrow(
            _compute_lsh_keys, "bucket long, node long, centrality long"
        )
    )
    # Pack centrality and node id into one decimal so Spark can use its fast hash aggregation.
    packed_rank = expr(
        f"CAST(centrality AS decimal(16, 0)) * {2**64}BD + (node + {2**63}BD)"
    )
    aggregates = {"size": F.count("*"), "best": F.max(packed_rank)}
    multi_node_buckets = with_group_aggregates(
        bucket_entries, ["bucket"], aggregates, ["node"], "size > 1"
    )
    centre_expr = f"CAST(best % {2**64}BD - {2**63}BD AS long) AS centre"
    return materialize(
        multi_node_buckets.selectExpr("bucket", "node", "size", centre_expr)
    )


def _compute_lsh_keys(batches: Batches) -> Batches:
    """Yield a bucket per pair of a node's half-keys, whose encoded positions identify the table."""
    for batch in (
        input_batch.slice(offset, 1000)
        for input_batch in batches
        for offset in range(0, len(input_batch), 1000)
    ):
        half_keys = batch["half_keys"].flatten().to_numpy()
        counts = batch["half_keys"].value_lengths().to_numpy()
        offsets = counts_to_offsets(counts)
        for count in np.unique(counts):
            row_indices = np.flatnonzero(counts == count)
            hashes = splitmix64_finalize(
                half_keys[offsets[row_indices, None] + np.arange(count)]
            )
            left, right = np.triu_indices(count, 1)
            node_rows = batch.select(["node", "centrality"]).take(
                np.repeat(row_indices, len(left))
            )
            buckets = (hashes[:, left] + hashes[:, right]).view(np.int64).ravel()
            yield node_rows.add_column(0, "bucket", pa.array(buckets))


def _compute_node_shingles(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            shingle_sets = compute_shingle_sets(chunk["text"], shingle_words)
            yield pa.record_batch(
                {"node": chunk["node"], "shingles": _to_list_array(shingle_sets)}
            )

    texts = docs.select(doc_id_column(docs).alias("node"), text_column(docs))
    node_texts = texts.join(broadcast_if_small(nodes), "node", "semi").distinct()
    return node_texts.mapInArrow(shingle_batches, "node long, shingles array<long>")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    """Return distinct pairs ``(a, b)`` that meet the Jaccard threshold, using exact arithmetic."""
    threshold = Fraction(str(similarity))

    def filter_similar_pairs(batches: Batches) -> Batches:
        for batch in batches:
            is_similar = []
            for shingles_a, shingles_b in zip(
                _to_numpy_arrays(batch["of_a"]),
                _to_numpy_arrays(batch["of_b"]),
                strict=True,
            ):
                overlap = intersection_size(shingles_a, shingles_b)
                union_size = len(shingles_a) + len(shingles_b) - overlap
                is_similar.append(
                    overlap * threshold.denominator >= union_size * threshold.numerator
                )
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    # AQE handles skew in the join on `b`, where a bucket centre is joined to all its candidates.
    return (
        pairs.distinct()
        .join(shingle_sets.toDF("a", "of_a").hint("merge"), "a")
        .join(shingle_sets.toDF("b", "of_b").hint("merge"), "b")
        .mapInArrow(filter_similar_pairs, "a long, b long")
    )


def _find_unresolved_nodes(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes of buckets that still contain unverified cross-component pairs.

    Each row includes the node's ``component`` and ``weight`` (the component's node count).
    """
    weighted_components = with_group_aggregates(
        components, ["component"], {"weight": F.count("*")}, ["node"]
    )
    bucket_components = (
        buckets.where("size > 2")
        .join(weighted_components.hint("merge"), "node", "left")
        .selectExpr(
            "bucket",
            "node",
            "coalesce(component, node) AS component",
            "coalesce(weight, 1) AS weight",
        )
    )
    aggregates = {"is_mixed": F.min("component") != F.max("component")}
    unresolved_buckets = with_group_aggregates(
        bucket_components, ["bucket"], aggregates, ["node"], "is_mixed"
    )
    return (
        unresolved_buckets.select("node", "component", "weight")
        .distinct()
        .hint("merge")
    )


def _generate_prefix_candidates(
    nodes: DataFrame, similarity: float, materialize: Materializer
) -> DataFrame:
    """Return candidate pairs ``(a, b)`` that cover every match between different components.

    Shingles are ordered by ascending frequency. If one set has ``remaining`` shingles from the
    first shared shingle onwards, the overlap cannot exceed that, which bounds the size of a
    matching set (Xiao et al., 2008). Boilerplate sorts last and so is rarely a join key, and a
    copy with too many unique edits has no candidates within the size bounds.

    Only the smaller component of a pair probes the index, so members of a large cluster are never
    paired with each other. The index is partitioned by shingle, size band and salt, and a probe
    reads only the feasible size bands. Parity sketches prune most remaining pairs within the join,
    as their Hamming distance is a lower bound on the size of the sets' symmetric difference.
    """
    threshold = similarity - TOLERANCE
    nodes_with_size = nodes.withColumn("size", size("shingles"))
    node_shingles = nodes_with_size.select(
        "node", xxhash64("shingles").alias("set_no"), "shingles"
    ).select("node", "set_no", explode("shingles").alias("shingle"))
    shared_shingles = with_group_aggregates(
        node_shingles, ["shingle"], {"n": F.count("*")}, ["node"], "n > 1"
    )
    set_metadata = nodes_with_size.select(
        "node",
        xxhash64("shingles").alias("set_no"),
        "size",
        struct("weight", "component").alias("rank"),
        _parity_sketch("shingles").alias("sketch"),
    )
    frequency_window = Window.partitionBy("node", "set_no").orderBy(
        desc("n"), desc("shingle")
    )
    prefixes = materialize(
        shared_shingles.withColumn("remaining", row_number().over(frequency_window))
        .join(set_metadata.hint("merge"), ["node", "set_no"])
        .where(col("remaining") >= threshold * col("size"))
        .withColumn(
            "reach", col("remaining") * ((1 + threshold) / threshold) - col("size")
        )
        .select("shingle", "node", "rank", "size", "reach", "sketch")
    )

    def size_band_sql(size_expr: str) -> str:
        return f"CAST(log({SIZE_BAND_RATIO}, greatest({size_expr}, 1)) AS int)"

    aggregates = {
        "lightest": F.min("rank"),
        "heaviest": F.max("rank"),
        "smallest": F.min("size"),
    }
    probes = (
        with_group_aggregates(
            prefixes, ["shingle"], aggregates, ["node"], "lightest != heaviest"
        )
        .where("rank != heaviest AND reach >= smallest")
        .selectExpr(
            "shingle",
            f"explode(sequence({size_band_sql(f'{threshold} * size')}, {size_band_sql('reach')})) AS band",
            "struct(node, rank, size, reach, sketch) AS seeker",
        )
    )
    prefix_index = with_salt(
        prefixes.withColumn("band", expr(size_band_sql("size"))), ["node"]
    )
    salted_keys = replicate_aggregates_per_salt(prefix_index, ["shingle", "band"], {})
    hamming_distance = " + ".join(
        f"bit_count(sketch[{i}] ^ seeker.sketch[{i}])" for i in range(SKETCH_LONGS)
    )
    return (
        probes.join(salted_keys.hint("merge"), ["shingle", "band"])
        .join(prefix_index.hint("merge"), ["shingle", "band", "salt"])
        .where("seeker.rank < rank AND size <= seeker.reach AND seeker.size <= reach")
        .where(
            f"{hamming_distance} <= (size + seeker.size) * {(1 - threshold) / (1 + threshold)}D"
        )
        .selectExpr("seeker.node AS a", "node AS b")
    )


def _parity_sketch(column: str) -> Column:
    """Build a bitmap in which a bit is set if an odd number of the set's shingles hash to it."""

    @arrow_udf("array<long>")
    def sketch(shingle_sets: pa.Array) -> pa.Array:
        n_bits = 64 * SKETCH_LONGS
        counts = (
            np.bincount(shingles.view(np.int64) % n_bits, minlength=n_bits)
            for shingles in _to_numpy_arrays(shingle_sets)
        )
        return _to_list_array(
            [np.packbits(count & 1).view(np.int64) for count in counts]
        )

    return sketch(column)


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = counts_to_offsets(np.array([len(array) for array in arrays])).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _to_numpy_arrays(column: pa.ListArray) -> list[np.ndarray]:
    offsets = counts_to_offsets(column.value_lengths().to_numpy())
    return np.split(column.flatten().to_numpy().view(np.uint64), offsets[1:-1])
