"""Map over texts with lookups into ``ShardedHashTable`` tables of any size.

When the tables fit on one machine, every worker memory-maps them and no shuffle is needed.
Otherwise, keys are shuffled to the tasks that map their shards, and the values are shuffled
back. Both strategies return the same results.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from gatehold.llm.arrays import counts_to_offsets, split_batch
from gatehold.llm.hash_arrays import ShardedHashTable, search
from gatehold.runtime import cut_lineage

# Intermediate state for a chunk of texts, as named arrays.
WorkItem = dict[str, np.ndarray]
# A table and its key function. Results are stored in the work item under the table's name.
Lookup = tuple[ShardedHashTable, Callable[[WorkItem], np.ndarray]]
Batches = Iterator[pa.RecordBatch]

_WORK_ITEM_SCHEMA = "work_no long, work binary"
_MESSAGE_SCHEMA = "work_no long, lookup_no long, shard long, numbers binary"


def map_with_lookups(
    df: DataFrame,
    prepare: Callable[[Batches], Iterator[WorkItem]],
    steps: Sequence[Sequence[Lookup]],
    finalize: Callable[[WorkItem], pa.RecordBatch],
    schema: str,
    mmap_all: bool,
) -> DataFrame:
    """Run the lookups on each work item, then ``finalize`` it. Steps may use earlier results."""

    def run_local_lookups(batches: Batches) -> Batches:
        for work in prepare(batches):
            for lookups in steps:
                work |= {
                    table.name: table.get(key_fn(work)) for table, key_fn in lookups
                }
            yield finalize(work)

    def prepare_and_serialize(batches: Batches) -> Batches:
        for work in prepare(batches):
            yield pa.record_batch({"work": [_serialize_work_item(work)]})

    if mmap_all:
        return df.mapInArrow(run_local_lookups, schema)
    pending = df.mapInArrow(prepare_and_serialize, "work binary")
    pending = pending.withColumn("work_no", monotonically_increasing_id())
    for lookups in steps[:-1]:
        pending = _run_shuffle_lookups(
            pending, lookups, _to_pending_batch, _WORK_ITEM_SCHEMA
        )
    return _run_shuffle_lookups(
        pending, steps[-1], lambda _, work: finalize(work), schema
    )


def _run_shuffle_lookups(
    pending: DataFrame,
    lookups: Sequence[Lookup],
    emit: Callable[[int, WorkItem], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def merge_responses(work_rows: pa.Table, responses: pa.Table) -> pa.Table:
        work = _deserialize_work_item(work_rows["work"][0].as_py())
        values: list[dict[int, np.ndarray]] = [{} for _ in lookups]
        for row in responses.to_pylist():
            lookup_no = row["lookup_no"]
            shard_values = np.frombuffer(row["numbers"], np.int64)
            values[lookup_no][row["shard"]] = shard_values.reshape(
                lookups[lookup_no][0].width, -1
            )
        for (table, key_fn), values_by_shard in zip(lookups, values, strict=True):
            work[table.name] = table.get(key_fn(work), ask=values_by_shard.pop)
        return pa.Table.from_batches([emit(work_rows["work_no"][0].as_py(), work)])

    pending = cut_lineage(pending)
    responses = (
        pending.mapInArrow(
            partial(_build_lookup_requests, lookups=lookups), _MESSAGE_SCHEMA
        )
        .repartition("lookup_no", "shard")
        .sortWithinPartitions("lookup_no", "shard")
        .mapInArrow(partial(_serve_lookup_requests, lookups=lookups), _MESSAGE_SCHEMA)
    )
    cogrouped = pending.groupBy("work_no").cogroup(responses.groupBy("work_no"))
    return cogrouped.applyInArrow(merge_responses, schema)


def _build_lookup_requests(batches: Batches, lookups: Sequence[Lookup]) -> Batches:
    for batch in batches:
        for work_no, serialized in zip(
            batch["work_no"].to_pylist(), batch["work"], strict=True
        ):
            work = _deserialize_work_item(serialized.as_py())
            for lookup_no, (table, key_fn) in enumerate(lookups):
                header = {"work_no": work_no, "lookup_no": lookup_no}
                requests = [
                    header | {"shard": shard, "numbers": keys.tobytes()}
                    for shard, keys in table.by_shard(key_fn(work))[0].items()
                ]
                yield pa.RecordBatch.from_pylist(requests)


def _serve_lookup_requests(batches: Batches, lookups: Sequence[Lookup]) -> Batches:
    """Serve a batch's requests with one search per shard, since each request may have few keys."""
    open_shard_key = shard = None
    for batch in batches:
        for sub_batch in split_batch(batch, "numbers"):
            messages = sub_batch.to_pylist()
            for shard_key, group in groupby(messages, itemgetter("lookup_no", "shard")):
                if open_shard_key != shard_key:
                    open_shard_key = shard_key
                    shard = lookups[shard_key[0]][0].open(shard_key[1])
                requests = list(group)
                keys = [
                    np.frombuffer(request["numbers"], np.uint64) for request in requests
                ]
                values = search([shard], [np.concatenate(keys)])
                bounds = pairwise(
                    counts_to_offsets(
                        [len(request_keys) for request_keys in keys]
                    ).tolist()
                )
                for request, (start, end) in zip(requests, bounds, strict=True):
                    request["numbers"] = values[:, start:end].tobytes()
            yield pa.RecordBatch.from_pylist(messages)


def _to_pending_batch(work_no: int, work: WorkItem) -> pa.RecordBatch:
    return pa.record_batch({"work_no": [work_no], "work": [_serialize_work_item(work)]})


def _serialize_work_item(work: WorkItem) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **work)
    return buffer.getvalue()


def _deserialize_work_item(serialized: bytes) -> WorkItem:
    return dict(np.load(io.BytesIO(serialized)))
