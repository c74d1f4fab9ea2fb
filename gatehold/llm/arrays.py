"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
# What a row counts besides its text, so that a chunk of empty texts is bounded too.
ROW_BYTES = 64
# So many 64-bit values and a few temporaries of their size stay in a core's own cache.
CACHE_BLOCK_SIZE = 1 << 14
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The ``slices`` of a task's batches. After the last, the worker returns its spare memory."""
    for batch in batches:
        yield from split_batch(batch, column, max_bytes)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_batch(
    batch: pa.RecordBatch, column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold at most ``max_bytes`` of ``column``, or else a single row."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    reached = counts_to_offsets(sizes + ROW_BYTES)
    start = 0
    while start < len(batch):
        fitting = np.searchsorted(reached, reached[start] + max_bytes, "right") - 1
        end = max(int(fitting), start + 1)
        yield batch.slice(start, end - start)
        start = end


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut non-empty batches that are sorted by ``key`` so that no group is divided."""
    waiting = None
    for batch in batches:
        batch = batch if waiting is None else pa.concat_batches([waiting, batch])
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group:
            yield batch.slice(0, last_group)
        waiting = batch.slice(last_group)
    if waiting is not None:
        yield waiting


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def iter_cache_blocks(size: int) -> Iterator[slice]:
    """Parts of ``size`` values, so short that a chain of operations on one stays in the cache."""
    return (
        slice(start, start + CACHE_BLOCK_SIZE)
        for start in range(0, size, CACHE_BLOCK_SIZE)
    )


def smallest_int_dtype(largest: int) -> np.dtype:
    """The smallest type for 0 to ``largest``. The widest is signed, so mixes stay integers."""
    return np.min_scalar_type(largest) if largest < 1 << 32 else np.dtype(np.int64)


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """The same integers in their ``narrow_type``, unless some are negative."""
    if values.dtype.kind == "i" and values.min(initial=0) < 0:
        return values
    return values.astype(smallest_int_dtype(int(values.max(initial=0))), copy=False)


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """``values % divisor`` for hashes. NumPy divides by one number far faster than it does that."""
    return values - values // np.uint64(divisor) * np.uint64(divisor)


def argsort_high_bits(keys: np.ndarray) -> np.ndarray:
    """The stable order of unsigned 64-bit keys by all but their last ``log2(len(keys))`` bits.

    Those bits carry each key's place through a plain sort, which is several times faster than
    ``argsort``.
    """
    place_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    tagged = keys & ~place_mask
    tagged |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    tagged.sort()
    tagged &= place_mask
    return tagged.view(np.int64)


def sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned 64-bit keys sorted by all their bits, and where each came from."""
    order = argsort_high_bits(keys)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        exact = np.argsort(keys, kind="stable")
        return keys.take(exact), order.take(exact)
    return keys, order


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Which values have an equal elsewhere in the array."""
    order = np.argsort(values)
    counts = np.diff(run_offsets(values[order]))
    repeated = np.empty(len(values), bool)
    repeated[order] = np.repeat(counts > 1, counts)
    return repeated


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of each segment of ``values``, one segment to a row."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def strings_of(texts: pa.Array) -> list[str]:
    """Texts without nulls as Python strings, with U+FFFD for bytes that are not UTF-8."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """``strings_of``, converting only a chunk at a time."""
    for chunk in split_batch(pa.record_batch({"text": texts})):
        yield from strings_of(chunk["text"])
