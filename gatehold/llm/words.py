"""Vectorized word splitting and hashing for text batches, without per-word Python objects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gatehold.llm.arrays import (
    GOLDEN_RATIO,
    counts_to_offsets,
    concat_ranges,
    splitmix64_finalize,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """An index of the whitespace-delimited words in an Arrow array of texts.

    ``data`` holds the UTF-8 bytes of all texts, each followed by a space. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        texts = texts.cast(pa.large_binary()).fill_null(empty)
        _, offsets_buffer, data_buffer = pc.binary_join_element_wise(
            texts, empty, space
        ).buffers()
        self.byte_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
        self.data = np.frombuffer(data_buffer, np.uint8, self.byte_offsets[-1])
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across batches and processes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64_finalize(prefixes + lengths.view(np.uint64) * GOLDEN_RATIO)
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining_bytes = lengths[pending_indices] - offset
            block = (
                uint64_view[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = splitmix64_finalize(
                hashes[pending_indices] ^ block
            )
            pending_indices = pending_indices[remaining_bytes > 8]
        for i in pending_indices:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def window_starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of each ``length``-word window in a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(word_values)[self.offsets])


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-word window starting at each word, ignoring text boundaries."""
    combined = hashes.copy()
    for step in range(1, length):
        combined *= GOLDEN_RATIO
        combined[:-step] += hashes[step:]
    return splitmix64_finalize(combined)
