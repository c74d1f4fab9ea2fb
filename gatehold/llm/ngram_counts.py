"""N-gram count aggregation using a Spark shuffle of compressed blocks.

*Records* are stored as equal-length integer arrays, one per field. The first ``n_ids`` fields
identify an n-gram and the rest are counts. Each field uses the smallest dtype that fits, because
data movement dominates the cost. Each task pre-aggregates its records and emits one compressed
block per shard, which takes about four bytes per n-gram compared with thirty for a Spark row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from gatehold.llm.arrays import (
    iter_cache_blocks,
    downcast_integers,
    smallest_int_dtype,
    fast_mod,
    run_offsets,
    splitmix64_finalize,
    sort_hashes,
)
from gatehold.llm.hash_arrays import ShardedHashTable, hash_columns

BLOCK_SCHEMA = "shard int, block binary"
RECORDS_PER_MERGE = 1_000_000
# Smaller byte planes are not worth the overhead of a separate entropy coding table.
MIN_PLANE_BYTES = 512

Records = Sequence[np.ndarray]


def ngram_keys(ids: Records, n_shards: int) -> np.ndarray:
    """Hash each n-gram to a key such that ``key % n_shards`` is its shard.

    N-grams are partitioned by their second-to-last word, so those sharing a prefix or suffix mostly
    land in one task, which pre-aggregates them for the next lower order. Word ids follow frequency
    rank, and the word of rank r makes up at most 1/r of the text, so it is salted across twice
    that fraction of the shards. This prevents skew however frequent a word or phrase is.
    """
    keys = hash_columns(ids)
    if len(ids) == 1:
        return keys
    shard_count = np.uint64(n_shards)
    max_quotient = ~np.uint64(0) // shard_count - np.uint64(1)
    n_salts = 2 * shard_count // np.arange(2 * n_shards + 1, dtype=np.uint64).clip(
        1
    ) + np.uint64(1)
    for span in iter_cache_blocks(len(keys)):
        hashes = keys[span]
        word_ids = ids[-2][span].astype(np.uint64)
        frequent_indices = np.flatnonzero(word_ids < len(n_salts))
        salted_ids = word_ids << np.uint64(24)
        salted_ids[frequent_indices] ^= hashes.take(frequent_indices) % n_salts.take(
            ids[-2][span].take(frequent_indices)
        )
        shard_ids = fast_mod(splitmix64_finalize(salted_ids), n_shards)
        keys[span] = (
            np.minimum(hashes // shard_count, max_quotient) * shard_count + shard_ids
        )
    return keys


def aggregate_counts(
    records: Records, n_ids: int, n_shards: int
) -> tuple[np.ndarray, Records]:
    """Sum counts by n-gram and return the sorted distinct keys with one record per key."""
    records = [downcast_integers(field) for field in records]
    return _sum_by_key(ngram_keys(records[:n_ids], n_shards), records, n_ids)


def aggregate_and_partition(
    records: Records, n_ids: int, table: ShardedHashTable
) -> pa.RecordBatch:
    """Sum counts by n-gram and pack them into ``BLOCK_SCHEMA`` rows by shard of ``table``."""
    return partition_records(
        *aggregate_counts(records, n_ids, table.n_shards), n_ids, table
    )


def partition_records(
    keys: np.ndarray, records: Records, n_ids: int, table: ShardedHashTable
) -> pa.RecordBatch:
    """Pack pre-aggregated records with the given keys into ``BLOCK_SCHEMA`` rows by shard."""
    # The partitioning word has low cardinality within a block, so sorting by it compresses well.
    sort_field = max(n_ids - 2, 0)
    order = table.shard_order(keys, records[sort_field])
    shard_ids = table.shard_of(keys).take(order)
    runs = run_offsets(shard_ids)
    blocks = _pack_blocks([field.take(order) for field in records], sort_field, runs)
    return pa.record_batch(
        {
            "shard": shard_ids[runs[:-1]].astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def aggregate_shard_blocks(
    batches: Iterator[pa.RecordBatch], n_ids: int, table: ShardedHashTable
) -> tuple[np.ndarray, np.ndarray] | None:
    """Sum counts over a shard's blocks (None if empty). Memory scales with the distinct keys."""
    keys = np.empty(0, np.uint64)
    partial_counts = []
    n_pending = 0
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for block in batch["block"]:
            if n_pending > RECORDS_PER_MERGE:
                keys = _merge_partial_counts(
                    keys, partial_counts, n_ids, table.n_shards
                )
                n_pending = 0
            partial_counts.append(_unpack_block(block.as_py(), decompressor))
            n_pending += len(partial_counts[-1][0])
    return (
        (
            _merge_partial_counts(keys, partial_counts, n_ids, table.n_shards),
            np.stack(partial_counts[0]),
        )
        if partial_counts
        else None
    )


def _sum_by_key(
    keys: np.ndarray, records: Records, n_ids: int
) -> tuple[np.ndarray, Records]:
    keys, order = sort_hashes(keys)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    group_starts = np.flatnonzero(is_first)
    duplicate_positions = np.flatnonzero(~is_first)
    first_indices = order.take(group_starts)
    duplicate_indices = order.take(duplicate_positions)
    group_ids = duplicate_positions - np.arange(1, len(duplicate_positions) + 1)
    aggregated = [field.take(first_indices) for field in records[:n_ids]]
    for field in records[n_ids:]:
        totals = field.take(first_indices).astype(smallest_int_dtype(int(field.sum())))
        np.add.at(totals, group_ids, field.take(duplicate_indices).astype(totals.dtype))
        aggregated.append(downcast_integers(totals))
    return keys.take(group_starts), aggregated


def _merge_partial_counts(
    keys: np.ndarray, partial_counts: list[Records], n_ids: int, n_shards: int
) -> np.ndarray:
    """Merge ``partial_counts`` in place and return the new keys, reusing the last merge's keys."""
    records = [
        np.concatenate(field_chunks)
        for field_chunks in zip(*partial_counts, strict=True)
    ]
    partial_counts.clear()
    new_ids = [field[len(keys) :] for field in records[:n_ids]]
    keys, aggregated = _sum_by_key(
        np.concatenate([keys, ngram_keys(new_ids, n_shards)]), records, n_ids
    )
    partial_counts.append(aggregated)
    return keys


def _pack_blocks(
    records: list[np.ndarray], sort_field: int, runs: np.ndarray
) -> list[bytes]:
    """Encode each run as a header (sort field, field byte widths) and compressed byte planes."""
    # The field is sorted only by its leading bits, so deltas may be negative.
    deltas = records[sort_field].astype(np.int64)
    deltas[1:] -= records[sort_field][:-1]
    deltas[runs[:-1]] = records[sort_field][runs[:-1]]
    records[sort_field] = downcast_integers(deltas)
    max_values = [
        int(field.view(f"u{field.itemsize}").max(initial=1)) for field in records
    ]
    widths = [(value.bit_length() + 7) // 8 for value in max_values]
    planes = np.stack(
        [
            field.view(np.uint8)[byte :: field.itemsize]
            for field, width in zip(records, widths, strict=True)
            for byte in range(width)
        ]
    )
    header = bytes([sort_field, len(widths), *widths])
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        header + _compress(planes[:, start:end], compressor)
        for start, end in pairwise(runs.tolist())
    ]


def _compress(planes: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    if planes.shape[1] < MIN_PLANE_BYTES:
        return compressor.compress(planes.tobytes())
    stream = compressor.compressobj(planes.size)
    parts = []
    for plane in planes:
        parts += stream.compress(plane), stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return b"".join([*parts, stream.flush()])


def _unpack_block(block: bytes, decompressor: zstandard.ZstdDecompressor) -> Records:
    sort_field = block[0]
    widths = block[2 : 2 + block[1]]
    payload = decompressor.decompress(block[2 + len(widths) :])
    planes = iter(np.frombuffer(payload, np.uint8).reshape(sum(widths), -1))
    records = []
    for width in widths:
        field = next(planes).astype(smallest_int_dtype((1 << 8 * width) - 1))
        for byte in range(1, width):
            field.view(np.uint8)[byte :: field.itemsize] = next(planes)
        records.append(field)
    records[sort_field] = downcast_integers(records[sort_field].cumsum(dtype=np.int64))
    return records
