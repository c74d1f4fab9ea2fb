"""Compute shingle sets and their MinHash half-keys."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatehold.llm.arrays import counts_to_offsets, run_offsets, splitmix64_finalize
from gatehold.llm.words import Words, window_hashes

HASHES_PER_HALF_KEY = 4


def required_half_key_count(similarity: float, miss_rate: float) -> int:
    """Return the minimum number of half-keys for a false negative rate of at most ``miss_rate``.

    A false negative is a pair of sets with the given similarity that share fewer than two keys.
    """
    collision_prob = similarity**HASHES_PER_HALF_KEY
    return next(
        n
        for n in itertools.count(2)
        if (1 - collision_prob) ** n
        + n * collision_prob * (1 - collision_prob) ** (n - 1)
        <= miss_rate
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text.

    A text shorter than ``shingle_words`` yields one shingle, and a text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, shingle_words)
    shingle_sets = []
    for start, count in zip(
        words.offsets.tolist(), words.counts.tolist(), strict=False
    ):
        if count >= shingle_words:
            doc_shingles = np.sort(shingles[start : start + count - shingle_words + 1])
            shingle_sets.append(doc_shingles[run_offsets(doc_shingles)[:-1]])
        else:
            shingle_sets.append(window_hashes(hashes[start : start + count], count)[:1])
    return shingle_sets


def compute_half_keys(shingle_sets: list[np.ndarray], n_keys: int) -> np.ndarray:
    """Return ``n_keys`` half-keys per non-empty set, each hashing its own band of MinHash values."""
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    starts = counts_to_offsets(
        np.array([len(doc_shingles) for doc_shingles in shingle_sets])
    )[:-1]
    hash_params = (
        splitmix64_finalize(np.arange(2 * n_keys * HASHES_PER_HALF_KEY)).astype(
            np.uint32
        )
        | 1
    )
    keys = np.empty((len(shingle_sets), n_keys), np.uint64)
    permuted = np.empty_like(shingles)
    for key_index, permutations in enumerate(hash_params.reshape(n_keys, -1, 2)):
        key = splitmix64_finalize(np.full(len(shingle_sets), key_index))
        for mask, factor in permutations:
            np.bitwise_xor(shingles, mask, out=permuted)
            permuted *= factor
            key = splitmix64_finalize(key ^ np.minimum.reduceat(permuted, starts))
        keys[:, key_index] = key
    return keys.view(np.int64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
