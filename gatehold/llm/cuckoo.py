"""A cuckoo filter over 64-bit digests, and an exact digest counter built on it."""

from __future__ import annotations

import numpy as np

from gatehold.llm.arrays import splitmix64_finalize

SLOTS_PER_ROW = 4
MAX_KICKS = 200
LOAD_AFTER_RESIZE = 0.8


class CuckooFilter:
    """A set of 16-bit fingerprints, each in one of two candidate rows (Fan et al., CoNEXT 2014).

    There are no false negatives, and the false positive rate is about 1 in 10,000.
    All operations are vectorized over arrays of digests.
    """

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots.reshape(-1, SLOTS_PER_ROW)

    @classmethod
    def with_capacity(cls, n_slots: int) -> CuckooFilter:
        n_rows = 1 << (max(n_slots - 1, 0) // SLOTS_PER_ROW).bit_length()
        return cls(np.zeros(n_rows * SLOTS_PER_ROW, np.uint16))

    def contains(self, digests: np.ndarray) -> np.ndarray:
        fingerprints, rows = self._locate(digests)
        in_primary = self.slots[rows] == fingerprints[:, None]
        in_alternate = (
            self.slots[self._other_rows(rows, fingerprints)] == fingerprints[:, None]
        )
        return (in_primary | in_alternate).any(axis=1)

    def insert(self, digests: np.ndarray) -> bool:
        """Insert digests. Return ``False`` on overflow, after which the filter must be rebuilt."""
        if np.count_nonzero(self.slots) + len(digests) > self.slots.size:
            return False
        fingerprints, rows = self._locate(digests)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                break
            row, idx = np.unique(rows, return_index=True)
            is_free = self.slots[row] == 0
            victim_slot = rng.integers(SLOTS_PER_ROW, size=len(row))
            slot = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victim_slot)
            self.slots[row, slot], fingerprints[idx] = (
                fingerprints[idx],
                self.slots[row, slot],
            )
            fingerprints, rows = self._move_on(fingerprints, rows)
        return not len(fingerprints)

    def delete(self, digests: np.ndarray) -> None:
        """Delete digests. Deleting one that was never inserted may remove another's fingerprint."""
        fingerprints, rows = self._locate(digests)
        for _ in range(2):
            for slot in range(SLOTS_PER_ROW):
                matches = np.flatnonzero(
                    (self.slots[rows, slot] == fingerprints) & (fingerprints != 0)
                )
                row, idx = np.unique(rows[matches], return_index=True)
                self.slots[row, slot] = fingerprints[matches[idx]] = 0
            fingerprints, rows = self._move_on(fingerprints, rows)

    def _locate(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64_finalize(digests)
        fingerprints = np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16)
        return fingerprints, hashes.view(np.int64) & (len(self.slots) - 1)

    def _other_rows(self, rows: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return rows ^ (
            splitmix64_finalize(fingerprints).view(np.int64) & (len(self.slots) - 1)
        )

    def _move_on(
        self, fingerprints: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pending (nonzero) fingerprints and their alternate rows."""
        pending = fingerprints != 0
        return fingerprints[pending], self._other_rows(
            rows[pending], fingerprints[pending]
        )


class DigestCounter:
    """Exact counts of live documents per digest, stored by sorted key.

    A cuckoo filter prefilters lookups, so only digests that pass it are searched for in the keys.
    """

    def __init__(
        self, slots: bytes = b"", keys: bytes = b"", counts: bytes = b""
    ) -> None:
        stored_slots = np.frombuffer(slots, np.uint16).copy()
        self.filter = (
            CuckooFilter(stored_slots) if slots else CuckooFilter.with_capacity(64)
        )
        self.keys = np.frombuffer(keys, np.int64)
        self.counts = np.frombuffer(counts, np.int64).copy()

    def to_bytes(self) -> dict[str, bytes]:
        arrays = {"slots": self.filter.slots, "keys": self.keys, "counts": self.counts}
        return {name: values.tobytes() for name, values in arrays.items()}

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Return the index of each digest in the stored keys, or -1 if it is absent."""
        indices = np.full(len(digests), -1)
        hits = np.flatnonzero(self.filter.contains(digests))
        nearest = np.minimum(
            np.searchsorted(self.keys, digests[hits]), len(self.keys) - 1
        )
        indices[hits] = np.where(self.keys[nearest] == digests[hits], nearest, -1)
        return indices

    def change(self, digests: np.ndarray, deltas: np.ndarray) -> None:
        """Apply signed deltas to the counts. A digest is deleted when its count reaches 0."""
        digests, inverse = np.unique(digests, return_inverse=True)
        deltas = np.bincount(inverse, deltas, len(digests)).astype(np.int64)
        indices = self.find(digests)
        self.counts[indices[indices >= 0]] += deltas[indices >= 0]

        is_live = self.counts > 0
        self.filter.delete(self.keys[~is_live])
        is_new = (indices < 0) & (deltas > 0)
        insert_indices = np.searchsorted(self.keys[is_live], digests[is_new])
        self.keys = np.insert(self.keys[is_live], insert_indices, digests[is_new])
        self.counts = np.insert(self.counts[is_live], insert_indices, deltas[is_new])

        inserted = self.filter.insert(digests[is_new])
        while not inserted:
            capacity = max(
                2 * self.filter.slots.size, int(len(self.keys) / LOAD_AFTER_RESIZE)
            )
            self.filter = CuckooFilter.with_capacity(capacity)
            inserted = self.filter.insert(self.keys)
