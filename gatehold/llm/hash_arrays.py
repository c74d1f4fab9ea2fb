"""Lookup tables from 64-bit hashes to a few integers, as sorted arrays that workers memory-map."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from gatehold.llm.arrays import (
    iter_cache_blocks,
    downcast_integers,
    counts_to_offsets,
    fast_mod,
    argsort_high_bits,
    run_offsets,
    splitmix64_finalize,
)

SUFFIXES_PER_PREFIX = 16
# Sized so that the entries a search accesses stay in the CPU cache between binary search steps.
KEYS_PER_SEARCH = 6_000


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one hash per column of equal-length integer rows, independent of their dtypes."""
    keys = np.empty(len(columns[0]), np.uint64)
    for block in iter_cache_blocks(len(keys)):
        hashes = splitmix64_finalize(columns[0][block])
        for row in columns[1:]:
            hashes ^= row[block].astype(np.uint64)
            hashes = splitmix64_finalize(hashes)
        keys[block] = hashes
    return keys


def is_local_path(folder: str) -> bool:
    return urlparse(folder).scheme in ("", "file")


@dataclass(frozen=True)
class Shard:
    """Sorted, prefix-compressed hashes with dictionary-encoded values.

    Counts repeat often, so ``codes`` maps each hash to a distinct column of ``values``.
    Adjacent hashes share their leading bits, so those are not stored. Hashes with prefix ``b``
    begin at offset ``starts[b]``, and ``tails`` holds their suffixes.
    """

    values: np.ndarray
    tails: np.ndarray
    starts: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, tail_bytes: int) -> Shard:
        codes, uniques = pd.factorize(hash_columns(values))
        unique_indices = np.empty(len(uniques), np.int64)
        unique_indices[codes] = np.arange(len(keys))
        prefix_bits = 1 + (len(keys) // (2 * SUFFIXES_PER_PREFIX)).bit_length()
        prefixes, suffixes = _split_prefix_suffix(
            keys, np.uint64(prefix_bits), tail_bytes
        )
        offsets = counts_to_offsets(
            np.bincount(prefixes, minlength=1 << prefix_bits)
        ).astype(np.uint32)
        downcast_codes = codes.astype(np.min_scalar_type(len(uniques)))
        return cls(
            values[:, unique_indices].astype(np.int64),
            suffixes,
            offsets,
            downcast_codes,
        )

    @classmethod
    def from_buffer(cls, buffer: pa.Buffer, width: int) -> Shard:
        """Deserialize the output of ``to_bytes`` as zero-copy views."""
        header = np.frombuffer(buffer, np.int64, 8)
        arrays, offset = [], header.nbytes
        for size, item_bytes in header.reshape(4, 2).tolist():
            arrays.append(np.frombuffer(buffer, f"u{item_bytes}", size, offset))
            offset += size * item_bytes
        return cls(arrays[0].view(np.int64).reshape(width, -1), *arrays[1:])

    def to_bytes(self) -> bytes:
        arrays = [self.values, self.tails, self.starts, self.codes]
        header = np.array([(array.size, array.itemsize) for array in arrays], np.int64)
        return b"".join(array.tobytes() for array in [header, *arrays])

    @property
    def searchable(self) -> tuple[np.ndarray, ...]:
        """The four arrays. An empty shard gets an unreachable dummy entry so indexing is safe."""
        if len(self.tails):
            return self.values, self.tails, self.starts, self.codes
        dummy_values = np.zeros((len(self.values), 1), np.int64)
        return (
            dummy_values,
            np.zeros(1, self.tails.dtype),
            self.starts,
            np.zeros(1, np.uint8),
        )


def search(shards: Sequence[Shard], keys: Sequence[np.ndarray]) -> np.ndarray:
    """Look up each shard's keys and return one column of values per key, with zeros if absent.

    The binary search is vectorized across all shards, so a shard with few keys adds little cost.
    """
    sizes = [len(shard_keys) for shard_keys in keys]
    spans = [slice(*bounds) for bounds in pairwise(counts_to_offsets(sizes).tolist())]

    def gather(arrays: Sequence[np.ndarray], indices: np.ndarray) -> np.ndarray:
        parts = [
            array.take(indices[span], -1, mode="clip")
            for array, span in zip(arrays, spans)
        ]
        return np.concatenate(parts, axis=-1)

    values, suffixes, offsets, codes = zip(
        *(shard.searchable for shard in shards), strict=True
    )
    prefix_bits = np.array(
        [len(array).bit_length() - 1 for array in offsets], np.uint64
    )
    prefixes, target_suffixes = _split_prefix_suffix(
        np.concatenate(keys), prefix_bits.repeat(sizes), suffixes[0].itemsize
    )
    indices = gather(offsets, prefixes).astype(int)
    last = gather(offsets, prefixes + 1).astype(int) - 1
    found = indices <= last
    for power in reversed(range(int((last - indices).max()).bit_length())):
        probes = np.minimum(indices + (1 << power), last)
        probes *= gather(suffixes, probes) <= target_suffixes
        np.maximum(indices, probes, out=indices)
    found &= gather(suffixes, indices) == target_suffixes
    results = gather(values, gather(codes, indices).astype(int))
    results[:, np.flatnonzero(~found)] = 0
    return results


def _split_prefix_suffix(
    keys: np.ndarray, prefix_bits: np.ndarray | np.uint64, tail_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    suffixes = keys << prefix_bits >> np.uint64(64 - 8 * tail_bytes)
    return (keys >> (np.uint64(64) - prefix_bits)).view(np.int64), suffixes.astype(
        f"u{tail_bytes}"
    )


class ShardedHashTable:
    """A hash table stored in ``<folder>/<name>-<shard>`` files, sharded by ``key % n_shards``.

    The folder must be accessible to every executor. On a mounted file system the files are
    memory-mapped, so workers on a machine share one copy and load only the pages they access. Other
    storage must be supported by PyArrow, and its shards are read into memory.

    With ``tail_bytes=8``, full hashes are compared. With 4, an entry takes about six bytes in total
    and about 1 in 300 million lookups returns another key's entry, regardless of table size.
    """

    def __init__(
        self, folder: str, name: str, n_shards: int, width: int, tail_bytes: int
    ) -> None:
        self.folder = folder
        self.name = name
        self.n_shards = n_shards
        self.width = width
        self.tail_bytes = tail_bytes
        self._mapped: dict[int, Shard] = {}

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = np.empty(len(keys), np.min_scalar_type(self.n_shards))
        for block in iter_cache_blocks(len(keys)):
            shard_ids[block] = fast_mod(keys[block], self.n_shards)
        return shard_ids

    def shard_order(self, keys: np.ndarray, secondary_keys: np.ndarray) -> np.ndarray:
        """Argsort keys by shard, then by the leading bits of the integer ``secondary_keys``."""
        shard_bits = self.n_shards.bit_length()
        used_bits = int(
            secondary_keys.view(f"u{secondary_keys.itemsize}").max(initial=1)
        ).bit_length()
        sort_keys = np.empty(len(keys), np.uint64)
        for block in iter_cache_blocks(len(keys)):
            high_bits = secondary_keys[block].astype(np.uint64) << np.uint64(
                64 - used_bits
            )
            shard_ids = fast_mod(keys[block], self.n_shards)
            sort_keys[block] = shard_ids << np.uint64(
                64 - shard_bits
            ) | high_bits >> np.uint64(shard_bits)
        return argsort_high_bits(sort_keys)

    def by_shard(self, keys: np.ndarray) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """Return the keys grouped by shard, and each input key's index in the concatenated groups.

        Keys are deduplicated, unless a different key in the same shard has the same leading bits.
        """
        order = self.shard_order(keys, keys)
        keys = keys.take(order)
        is_first = np.concatenate([[True], keys[1:] != keys[:-1]])
        inverse = np.empty(len(keys), np.min_scalar_type(len(keys)))
        inverse[order] = is_first.astype(inverse.dtype).cumsum(dtype=inverse.dtype) - 1
        lookup_keys = keys.compress(is_first)
        shard_ids = self.shard_of(lookup_keys)
        runs = pairwise(run_offsets(shard_ids).tolist())
        return {
            int(shard_ids[start]): lookup_keys[start:end] for start, end in runs
        }, inverse

    def get(
        self, keys: np.ndarray, ask: Callable[[int], np.ndarray] | None = None
    ) -> np.ndarray:
        """Return one column of ``width`` values per key, with zeros for missing keys.

        Shards are opened in this process unless ``ask`` is given. That callback takes a shard id
        and returns the values for the shard's ``by_shard`` keys.
        """
        shard_keys, inverse = self.by_shard(keys)
        if ask:
            results = [ask(shard_id) for shard_id in shard_keys]
        else:
            self._mapped |= {
                n: self.open(n) for n in set(shard_keys) - set(self._mapped)
            }
            shards_per_search = max(
                KEYS_PER_SEARCH * len(shard_keys) // sum(map(len, shard_keys.values())),
                1,
            )
            results = [
                downcast_integers(
                    search(
                        [self._mapped[n] for n in shard_ids],
                        [shard_keys[n] for n in shard_ids],
                    )
                )
                for shard_ids in batched(shard_keys, shards_per_search)
            ]
        return np.concatenate(results, axis=1).take(inverse, axis=1)

    def write(self, shard_id: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard from sorted keys. The write is atomic, so task retries are safe."""
        file_system, path = self._locate(shard_id)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(Shard.of(keys, values, self.tail_bytes).to_bytes())
        file_system.move(temp_path, path)

    def open(self, shard_id: int) -> Shard:
        """Open a shard. A shard that received no keys has no file and is returned empty."""
        file_system, path = self._locate(shard_id)
        if file_system.get_file_info(path).type == fs.FileType.NotFound:
            if (
                file_system.get_file_info(path.rpartition("/")[0]).type
                == fs.FileType.NotFound
            ):
                raise FileNotFoundError(f"this machine does not see {self.folder}")
            empty_values = np.empty((self.width, 0), np.int64)
            return Shard.of(np.empty(0, np.uint64), empty_values, self.tail_bytes)
        with file_system.open_input_file(path) as stream:
            return Shard.from_buffer(stream.read_buffer(), self.width)

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each shard's distinct values and entry counts, for ``mapInArrow`` on shard ids."""
        column_names = [*(f"value_{row}" for row in range(self.width)), "n_entries"]
        for batch in batches:
            for shard_id in batch[0].to_pylist():
                shard = self.open(shard_id)
                yield pa.record_batch(
                    [*shard.values, np.bincount(shard.codes)], column_names
                )

    def _locate(self, shard_id: int) -> tuple[fs.FileSystem, str]:
        if is_local_path(self.folder):
            file_system = fs.LocalFileSystem(use_mmap=True)
            folder = urlparse(self.folder).path
        else:
            file_system, folder = fs.FileSystem.from_uri(self.folder)
        return file_system, f"{folder}/{self.name}-{shard_id:06d}"
