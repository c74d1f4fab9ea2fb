"""Passage splitting and per-passage feature extraction."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from gatehold.llm.arrays import duplicate_mask, counts_to_offsets, splitmix64_finalize
from gatehold.llm.words import Words, window_hashes

# An extra catch-all class covers the bytes not listed here, such as those of non-ASCII letters.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".",
    ",;:",
    "!?",
    "|",
    "#*$%&<>",
    "()[]{}",
    "\"'`",
    "+-/=\\^_~@",
)
WORD_LENGTHS = 12
WORD_BUCKETS = 32
N_FEATURES = len(BYTE_CLASSES) + 1 + WORD_LENGTHS + WORD_BUCKETS + 4

_BYTE_CLASS_LOOKUP = np.full(256, len(BYTE_CLASSES), np.uint8)
for _kind, _members in enumerate(BYTE_CLASSES):
    _BYTE_CLASS_LOOKUP[list(_members.encode())] = _kind


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``passage_words`` words; a text with no words
    yields one empty passage. Features are the square roots of relative frequencies: byte classes,
    word lengths, word hash buckets, and words that repeat the previous word, recur in the passage,
    or start a trigram that recurs anywhere in the text. The last feature measures passage length
    relative to ``passage_words``.
    """
    words = Words(texts)
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    passage_offsets = counts_to_offsets(passage_counts)
    n_passages = passage_offsets[-1]
    text_ids = np.repeat(np.arange(len(passage_counts)), words.counts)
    word_positions = np.arange(len(text_ids)) - words.offsets[text_ids]
    word_passage_ids = (
        passage_offsets[text_ids]
        + word_positions * passage_counts[text_ids] // words.counts[text_ids]
    )
    passage_lengths = np.bincount(word_passage_ids, minlength=n_passages)

    def compute_frequencies(
        passage_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            passage_ids * n_bins + bin_ids, minlength=n_passages * n_bins
        )
        histogram = histogram.reshape(n_passages, n_bins)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    passage_byte_offsets = np.append(words.starts, len(words.data))[
        counts_to_offsets(passage_lengths)
    ]
    passage_byte_offsets[passage_offsets] = words.byte_offsets
    byte_passage_ids = np.repeat(np.arange(n_passages), np.diff(passage_byte_offsets))

    hashes = words.hashes()
    trigram_starts, trigram_text_ids = words.window_starts(3)
    repetitions = [
        word_passage_ids[(hashes == np.roll(hashes, 1)) & (word_positions > 0)],
        word_passage_ids[
            duplicate_mask(hashes ^ splitmix64_finalize(word_passage_ids))
        ],
        word_passage_ids[
            trigram_starts[
                duplicate_mask(
                    window_hashes(hashes, 3)[trigram_starts]
                    ^ splitmix64_finalize(trigram_text_ids)
                )
            ]
        ],
    ]
    features = np.column_stack(
        [
            compute_frequencies(
                byte_passage_ids, _BYTE_CLASS_LOOKUP[words.data], len(BYTE_CLASSES) + 1
            ),
            compute_frequencies(
                word_passage_ids,
                np.minimum(words.ends - words.starts, WORD_LENGTHS) - 1,
                WORD_LENGTHS,
            ),
            compute_frequencies(
                word_passage_ids, hashes.view(np.int64) % WORD_BUCKETS, WORD_BUCKETS
            ),
            *[
                np.bincount(passage_ids, minlength=n_passages)
                / passage_lengths.clip(min=1)
                for passage_ids in repetitions
            ],
            passage_lengths / passage_words,
        ]
    )
    return np.sqrt(features, dtype=np.float32), passage_counts
