"""Mix sources to target weights using Efraimidis-Spirakis weighted sampling."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from gatehold.llm.arrays import chunks
from gatehold.llm.corpus import (
    DOC_FIELD,
    null_safe_group_key,
    join_documents,
    doc_key_column,
    scratch_tables,
    text_column,
)
from gatehold.llm.words import Words
from gatehold.operators.lookup import lookup_join
from gatehold.operators.running import running_totals
from gatehold.runtime import cut_lineage

MIN_QUALITY = 1e-6

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute copies per document for a mix of ``budget_share`` times the corpus word count.

    ``weights`` is either a mapping from ``source`` to weight (0 for unlisted sources) or a sequence
    cycled over the sources in code point order. Null counts as a source and sorts last.
    The budget is allocated by weight. Each target is capped at ``max_epochs`` times the source's
    size, and the excess is redistributed to the other sources.

    Each source first contributes as many full epochs as fit in its target. The remainder is sampled
    without replacement: each document gets the key ``-ln(u) / quality``, and documents are selected
    in key order while that brings their total size closer to the remainder. Documents are never
    split, so a source misses its target by at most half a document.

    If ``quality`` is omitted or null, it defaults to the fraction of letters in the words times the
    fraction of words that differ from the previous word. Values are clamped to at least
    ``MIN_QUALITY``. Duplicate rows all count and are selected or skipped together. A source with no
    words contributes nothing.

    Returns per row ``doc``, ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (copies times size).
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "a mix needs weights and a budget of 0 or more, and at least one epoch"
        )
    input_quality = lit(None) if quality is None else quality
    texts = docs.select(
        doc_key_column(docs),
        null_safe_group_key(docs["source"]).alias("source_key"),
        input_quality.cast("double").alias("quality"),
        text_column(docs),
    )
    schema = f"{DOC_FIELD}, source_key struct<is_null: boolean, name: string>"
    with scratch_tables(docs.sparkSession, "mix") as materialize:
        doc_stats = materialize(
            texts.mapInArrow(
                _compute_document_stats, f"{schema}, size long, quality double"
            )
        )
        sources = doc_stats.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        targets = cut_lineage(
            _allocate_source_budgets(
                materialize(_assign_source_weights(sources, weights)),
                budget_share,
                max_epochs,
            )
        )
        keyed_docs = doc_stats.withColumn(
            "turn", struct(_sampling_key(seed).alias("key"), "doc")
        )
        cumulative_sizes = running_totals(keyed_docs, ["source_key"], "turn", ["size"])

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    copies = epochs + (col("running_size") - col("size") / 2 < remainder).cast("long")
    return lookup_join(cumulative_sizes, targets, {"source_key": "source_key"}).select(
        "doc",
        "doc.doc_id",
        col("source_key.name").alias("source"),
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by the number of copies that ``plan_mix`` assigned to it."""
    selected = cut_lineage(plan.where("copies > 0").select("doc", "copies").distinct())
    copy_no = explode(sequence(lit(1), selected["copies"]))
    return (
        join_documents(docs, selected, "inner")
        .select(docs["*"], copy_no)
        .select(docs["*"])
    )


def _compute_document_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    is_letter = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        hashes = words.hashes()
        differs_from_prev = hashes != np.roll(hashes, 1)
        differs_from_prev[words.offsets[:-1][words.counts > 0]] = True
        letter_counts = np.add.reduceat(
            is_letter[words.data], words.byte_offsets[:-1], dtype=np.int64
        )
        default_quality = letter_counts / np.maximum(
            words.sum_by_text(words.ends - words.starts), 1
        )
        default_quality *= words.sum_by_text(differs_from_prev) / np.maximum(
            words.counts, 1
        )
        input_quality = chunk["quality"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "source_key": chunk["source_key"],
                "size": words.counts,
                "quality": np.maximum(
                    np.where(np.isnan(input_quality), default_quality, input_quality),
                    MIN_QUALITY,
                ),
            }
        )


def _sampling_key(seed: int) -> Column:
    """Return an exponential variate with rate ``quality``.

    The value is derived from a hash, so it is deterministic across retries and reruns.
    """
    bits = shiftrightunsigned(xxhash64(lit(seed).cast("long"), "doc"), 12)
    return -log((bits + 0.5) / 2.0**52) / col("quality")


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())).cast("array<double>"),
        )
        weight = when(col("source_key.is_null"), float(weights.get(None, 0))).otherwise(
            coalesce(try_element_at(weight_map, "source_key.name"), lit(0.0))
        )
    else:
        sources = running_totals(
            sources.withColumn("rank", lit(1)), [], "source_key", ["rank"]
        )
        weight_index = (col("running_rank") - 1) % len(weights)
        weight = get(lit([float(value) for value in weights]), weight_index.cast("int"))
    return sources.select("source_key", "source_size", weight.alias("weight"))


def _allocate_source_budgets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each target is weight times a shared level, up to a cap.

    Sources reach their caps in order of size-to-weight ratio. Each candidate number of capped
    sources gives a lower bound on the level, and the correct one attains it, so take the maximum.
    """
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sort_key = struct((col("source_size") / col("weight")).alias("room"), "source_key")
    weighted_sources = sources.where("weight > 0").withColumn("order", sort_key)
    cumulative_totals = running_totals(
        weighted_sources, [], "order", ["source_size", "weight"]
    )
    remaining_budget = budget - max_epochs * (
        col("running_source_size") - col("source_size")
    )
    remaining_weight = col("total_weight") - col("running_weight") + col("weight")
    level = (
        cumulative_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0]
        or 0.0
    )
    target = least(level * col("weight"), float(max_epochs) * col("source_size"))
    return sources.select("source_key", "source_size", target.alias("target"))
