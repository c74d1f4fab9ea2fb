"""Substring deduplication using seed-and-extend matching.

1. *Seed.* Winnowing selects one anchor per window of ``min_words`` words: the n-gram of
   ``seed_words`` words with the smallest hash. Identical windows have the same anchor at the same
   offset, and adjacent windows usually share one, so a few anchors per text find every duplicate.
2. *Join.* Anchors whose seed occurs only once are dropped. The rest are joined to their
   surrounding text and repartitioned by seed.
3. *Extend.* Seed matches are extended word by word in both directions. Matches that reach
   ``min_words`` are duplicates, and overlapping duplicates are merged into maximal spans.

To handle skew, a hot seed (one too frequent for a single task) is split: each of its windows
becomes its own seed, which is already long enough and only needs to be counted. Nearly all of these
windows are duplicates, so only the unique ones are joined back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, struct

from gatehold.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    chunks,
    duplicate_mask,
    counts_to_offsets,
    run_offsets,
    splitmix64_finalize,
    align_batches_to_groups,
)
from gatehold.llm.corpus import DOC_FIELD, doc_key_column, scratch_tables, text_column
from gatehold.llm.groups import with_group_aggregates
from gatehold.llm.words import Words, window_hashes
from gatehold.runtime import cut_lineage

# An anchor's windows span word positions [`start`, `end`). `lead` is the seed's offset in the span.
_ANCHOR_SCHEMA = f"seed long, {DOC_FIELD}, start int, end int, lead int"
_CONTEXT_SCHEMA = f"seed long, {DOC_FIELD}, start int, lead int, context binary"
_WINDOW_SCHEMA = f"hash_a long, hash_b long, n long, {DOC_FIELD}, start long"
# Windows starting at word positions `first` through `last` are duplicates.
_MATCH_SCHEMA = f"{DOC_FIELD}, first long, last long"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " repeats array<struct<start: long, end: long>>, text string"
)

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    seed_words: int = 12,
    matches_per_seed: int = 500,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that occurs more than once.

    Duplicates within a document count, and all occurrences are removed, including the first.
    Duplicate rows therefore end up with empty text unless they are shorter than ``min_words``.
    ``seed_words`` and ``matches_per_seed`` (the threshold above which a seed is split) affect
    performance but never the result. Words are compared by 64-bit hashes.

    Returns one row per input row with ``doc_id`` (nulls preserved), ``n_words``, ``n_removed``,
    ``repeats`` (the maximal removed spans as zero-based, end-exclusive word positions) and ``text``
    (the remaining words, joined by single spaces).
    """
    if min_words < 1 or seed_words < 1:
        raise ValueError("min_words and seed_words must be positive")
    window_sizes = {"min_words": min_words, "seed_words": min(seed_words, min_words)}
    texts = docs.select(doc_key_column(docs), text_column(docs))

    with scratch_tables(docs.sparkSession, "repeats") as materialize:
        anchors = materialize(
            texts.mapInArrow(partial(_winnow, **window_sizes), _ANCHOR_SCHEMA)
        )
        candidate_anchors = with_group_aggregates(
            anchors, ["seed"], {"n": count("*")}, ["doc", "start"], having="n > 1"
        )
        anchors_by_doc = cut_lineage(
            candidate_anchors.groupBy(
                "doc", (col("n") > matches_per_seed).alias("is_crowded")
            ).agg(collect_set(struct("seed", "start", "end", "lead")).alias("anchors"))
        )

    # The three joins with `texts` are in the same query plan, so they reuse one shuffle of it.
    extended_matches = (
        texts.join(anchors_by_doc.where("NOT is_crowded").hint("merge"), "doc")
        .mapInArrow(_extract_anchor_contexts, _CONTEXT_SCHEMA)
        .repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(partial(_extend_matches, **window_sizes), _MATCH_SCHEMA)
    )
    hot_anchors = anchors_by_doc.where("is_crowded")
    assumed_matches = hot_anchors.selectExpr("doc", "inline(anchors)").selectExpr(
        "doc", "start", f"end - {min_words}"
    )
    location_aggs = [F.min(name).alias(name) for name in ("doc_id", "digest", "start")]
    unique_windows = (
        texts.join(hot_anchors.hint("merge"), "doc")
        .mapInArrow(partial(_hash_anchor_windows, min_words=min_words), _WINDOW_SCHEMA)
        .selectExpr("hash_a", "hash_b", "n", "doc.*", "start")
        .groupBy("hash_a", "hash_b")
        .agg(F.sum("n").alias("n"), *location_aggs)
        .where("n = 1")
    )
    signed_ranges = (
        extended_matches.union(assumed_matches)
        .withColumn("sign", lit(1))
        .union(
            unique_windows.selectExpr("struct(doc_id, digest)", "start", "start", "-1")
        )
        .groupBy("doc")
        .agg(collect_set(struct("first", "last", "sign")).alias("marks"))
    )
    texts_with_ranges = texts.join(signed_ranges.hint("merge"), "doc", "left")
    return texts_with_ranges.mapInArrow(
        partial(_remove_duplicate_spans, min_words=min_words), _RESULT_SCHEMA
    )


def _winnow(batches: Batches, min_words: int, seed_words: int) -> Batches:
    position_mask = np.uint64(0xFFFFFFFF)
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        seeds = window_hashes(words.hashes(), seed_words)
        # Pack the position into the low bits so the minimum also gives the leftmost argmin.
        packed = (seeds & ~position_mask) | np.arange(len(seeds), dtype=np.uint64)
        starts, row_indices = words.window_starts(min_words)
        window_minima = _sliding_minimum(packed, min_words - seed_words + 1)
        seed_positions = (window_minima[starts] & position_mask).view(np.int64)
        runs = run_offsets(seed_positions)
        first, last = runs[:-1], runs[1:] - 1
        doc_offsets = words.offsets[row_indices[first]]
        yield pa.record_batch(
            {
                "seed": seeds[seed_positions[first]].view(np.int64),
                "doc": chunk["doc"].take(row_indices[first]),
                "start": (starts[first] - doc_offsets).astype(np.int32),
                "end": (starts[last] + min_words - doc_offsets).astype(np.int32),
                "lead": (seed_positions[first] - starts[first]).astype(np.int32),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_anchor_contexts(batches: Batches) -> Batches:
    """Emit one row per anchor with the text spanned by its windows."""
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        anchors, row_indices = _explode_lists(chunk["anchors"])
        doc_offsets, data = words.offsets[row_indices], words.data.tobytes()
        byte_starts = words.starts[doc_offsets + anchors.field("start").to_numpy()]
        byte_ends = words.ends[doc_offsets + anchors.field("end").to_numpy() - 1]
        for batch_start in range(0, len(anchors), 10_000):
            batch_slice = slice(batch_start, batch_start + 10_000)
            byte_ranges = zip(
                byte_starts[batch_slice].tolist(),
                byte_ends[batch_slice].tolist(),
                strict=True,
            )
            yield pa.record_batch(
                {
                    "seed": anchors.field("seed")[batch_slice],
                    "doc": chunk["doc"].take(row_indices[batch_slice]),
                    "start": anchors.field("start")[batch_slice],
                    "lead": anchors.field("lead")[batch_slice],
                    "context": pa.array(
                        [data[start:end] for start, end in byte_ranges], pa.binary()
                    ),
                }
            )


def _extend_matches(batches: Batches, min_words: int, seed_words: int) -> Batches:
    """Find each anchor's first and last window that matches another occurrence of its seed.

    All occurrences of a seed are extended together rather than pairwise. Each keeps a running hash
    of the words consumed so far, and two occurrences match as long as their hashes are equal.
    """
    extension_length = min_words - seed_words
    for batch in align_batches_to_groups(chunks(batches, "context"), "seed"):
        words = Words(batch["context"])
        hashes = words.hashes()
        n_before = batch["lead"].to_numpy()
        n_after = words.counts - n_before - seed_words
        seed_starts = words.offsets[:-1] + n_before
        left_hashes = _extend_hashes(hashes, seed_starts - 1, -1, extension_length)
        right_hashes = _extend_hashes(hashes, seed_starts, 1, min_words)[seed_words:]

        # A match is long enough once its left and right extensions add up to `extension_length`.
        steps = np.arange(extension_length + 1)
        rows, n_left = np.nonzero(
            (steps <= n_before[:, None])
            & (extension_length - steps <= n_after[:, None])
        )
        is_match = duplicate_mask(
            splitmix64_finalize(left_hashes[n_left, rows])
            + right_hashes[extension_length - n_left, rows]
        )
        rows, n_left = rows[is_match], n_left[is_match]

        runs = run_offsets(rows)
        matched_rows = rows[runs[:-1]]
        seed_positions = (batch["start"].to_numpy() + n_before)[matched_rows]
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(matched_rows),
                "first": seed_positions - n_left[runs[1:] - 1],
                "last": seed_positions - n_left[runs[:-1]],
            }
        )


def _extend_hashes(
    hashes: np.ndarray, starts: np.ndarray, direction: int, n_steps: int
) -> np.ndarray:
    """Return running hashes per occurrence, where row ``n`` covers ``n`` words from ``starts``."""
    running_hashes = np.zeros((n_steps + 1, len(starts)), np.uint64)
    for step in range(n_steps):
        word_hashes = hashes.take(starts + direction * step, mode="clip")
        running_hashes[step + 1] = running_hashes[step] * GOLDEN_RATIO + word_hashes
    return running_hashes


def _hash_anchor_windows(batches: Batches, min_words: int) -> Batches:
    """Emit a 128-bit hash, a count and one location for each distinct anchor window in a batch."""
    for contexts in _extract_anchor_contexts(batches):
        words = Words(contexts["context"])
        hashes = words.hashes()
        starts, row_indices = words.window_starts(min_words)
        hash_a, hash_b = (
            window_hashes(variant, min_words)[starts].view(np.int64)
            for variant in (hashes, splitmix64_finalize(hashes))
        )
        order = np.argsort(hash_a)
        runs = np.union1d(run_offsets(hash_a[order]), run_offsets(hash_b[order]))
        distinct_indices = order[runs[:-1]]
        position_shifts = contexts["start"].to_numpy() - words.offsets[:-1]
        yield pa.record_batch(
            {
                "hash_a": hash_a[distinct_indices],
                "hash_b": hash_b[distinct_indices],
                "n": np.diff(runs),
                "doc": contexts["doc"].take(row_indices[distinct_indices]),
                "start": position_shifts[row_indices[distinct_indices]]
                + starts[distinct_indices],
            }
        )


def _remove_duplicate_spans(batches: Batches, min_words: int) -> Batches:
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        signed_ranges, row_indices = _explode_lists(chunk["marks"])
        first, last, sign = (field.to_numpy() for field in signed_ranges.flatten())
        deltas = np.zeros(min_words + len(words.starts) + 1, np.int64)
        np.add.at(deltas[min_words:], words.offsets[row_indices] + first, sign)
        np.add.at(deltas[min_words:], words.offsets[row_indices] + last + 1, -sign)
        cumulative_duplicates = np.cumsum(np.cumsum(deltas[:-1]))
        is_removed = (
            cumulative_duplicates[min_words:] > cumulative_duplicates[:-min_words]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc"].field("doc_id"),
                "n_words": words.counts,
                "n_removed": words.sum_by_text(is_removed),
                "repeats": _find_maximal_spans(words, is_removed),
                "text": _join_words(words, ~is_removed),
            }
        )


def _find_maximal_spans(words: Words, mask: np.ndarray) -> pa.Array:
    row_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    runs = run_offsets(np.where(mask, row_indices, -1))
    run_mask = mask[runs[:-1]]
    starts = runs[:-1][run_mask]
    ends = runs[1:][run_mask]
    doc_offsets = words.offsets[row_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    offsets = np.searchsorted(starts, words.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, spans)


def _join_words(words: Words, keep_mask: np.ndarray) -> pa.Array:
    """Rebuild each text from the words selected by ``keep_mask``, joined by single spaces."""
    starts = words.starts[keep_mask]
    ends = words.ends[keep_mask]
    offsets = counts_to_offsets(words.sum_by_text(keep_mask))
    data = words.data.copy()
    data[ends] = ord(" ")
    ends = ends + 1
    ends[offsets[1:][np.diff(offsets) > 0] - 1] -= 1
    deltas = np.zeros(len(data) + 1, np.int8)
    deltas[starts] = 1
    deltas[ends] -= 1
    byte_mask = np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
    return to_binary_array(
        data[byte_mask], counts_to_offsets(ends - starts)[offsets]
    ).view(pa.string())


def _explode_lists(lists: pa.ListArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return the flattened list elements and the parent row index of each."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), counts)
