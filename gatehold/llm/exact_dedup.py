"""Exact deduplication with an index of cuckoo filters.

Every text digest is inserted into the index. A document whose digest occurs only once is unique.
The remaining documents are duplicate candidates. Only these are bucketed by digest and compared
on their full text, so a hash collision never merges different texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, pmod, sha2, struct

from gatehold.llm.corpus import (
    doc_id_column,
    join_documents,
    doc_key_column,
    scratch_tables,
    get_shuffle_partitions,
    text_column,
)
from gatehold.llm.cuckoo import DigestCounter
from gatehold.llm.groups import with_group_aggregates
from gatehold.runtime import cut_lineage
from gatehold.sources.folder import Folder

DIGESTS_PER_BUCKET = 1_000_000
DIGESTS_PER_STEP = 1 << 14

_BUCKET_SCHEMA = "bucket long, slots binary, keys binary, counts binary"
_BUCKET_COUNT_FILE = "_n_buckets"


@dataclass(frozen=True)
class DigestIndex:
    """An index of live document digests, stored as a table with one cuckoo filter per hash bucket.

    The index is immutable: ``insert`` and ``delete`` return a new one, so task retries are
    idempotent. A filter that overflows is rebuilt from its stored keys with a larger capacity.
    """

    buckets: DataFrame
    n_buckets: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int) -> DigestIndex:
        min_buckets = math.ceil(expected_documents / DIGESTS_PER_BUCKET)
        empty_df = spark.range(0).selectExpr(
            f"inline(from_json('[]', 'array<struct<{_BUCKET_SCHEMA}>>'))"
        )
        return cls(empty_df, max(min_buckets, get_shuffle_partitions(spark)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        n_buckets = int(Folder(spark, path).read_text(_BUCKET_COUNT_FILE))
        return cls(spark.read.schema(_BUCKET_SCHEMA).parquet(path), n_buckets)

    def save(self, path: str) -> None:
        """Write the index to a new folder."""
        self.buckets.write.parquet(path)
        folder = Folder(self.buckets.sparkSession, path)
        folder.publish_text(_BUCKET_COUNT_FILE, str(self.n_buckets))

    def insert(self, digests: DataFrame) -> DigestIndex:
        """Increment the live document count for each row of ``compute_digests(docs)``."""
        return self._changed(digests, 1)

    def delete(self, digests: DataFrame) -> DigestIndex:
        """Decrement the live document count for each row. Unknown digests are ignored."""
        return self._changed(digests, -1)

    def lookup(self, digests: DataFrame) -> DataFrame:
        """Return ``digest`` and ``n_live`` for each given digest that is in the index."""
        return self._by_bucket(digests, 1).applyInArrow(
            _lookup_digest_counts, "digest long, n_live long"
        )

    def repeated(self) -> DataFrame:
        """Return each ``digest`` shared by more than one live document."""
        return self.buckets.select("keys", "counts").mapInArrow(
            _find_duplicate_digests, "digest long"
        )

    def _changed(self, digests: DataFrame, sign: int) -> DigestIndex:
        buckets = self._by_bucket(digests, sign).applyInArrow(
            _apply_changes, _BUCKET_SCHEMA
        )
        return DigestIndex(cut_lineage(buckets), self.n_buckets)

    def _by_bucket(self, digests: DataFrame, sign: int):
        """Cogroup digests with their buckets, pre-aggregating each batch to limit hot-key skew."""

        def pre_aggregate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values, counts = np.unique(
                    batch["digest"].to_numpy(), return_counts=True
                )
                yield pa.record_batch({"digest": values, "amount": sign * counts})

        deltas_df = digests.select("digest").mapInArrow(
            pre_aggregate, "digest long, amount long"
        )
        bucketed_df = deltas_df.withColumn(
            "bucket", pmod("digest", lit(self.n_buckets))
        )
        return bucketed_df.groupBy("bucket").cogroup(self.buckets.groupBy("bucket"))


def compute_digests(docs: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each row's text, in the format ``DigestIndex`` expects."""
    return docs.select(doc_key_column(docs)).select("doc.digest")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical text and mark the largest ``doc_id`` in each group as kept.

    Null and empty texts are treated as equal, and a null id ranks lowest. Duplicate rows all count
    towards their group's size and produce identical output rows.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.
    """
    keys_df = cut_lineage(
        docs.select(
            doc_key_column(docs), sha2(text_column(docs), 256).alias("text_sha256")
        )
    )
    candidates_df = join_documents(docs, _find_duplicate_doc_keys(keys_df), "semi")
    with scratch_tables(docs.sparkSession, "copies") as materialize:
        texts_df = materialize(
            candidates_df.select(
                doc_key_column(candidates_df), text_column(candidates_df)
            ).select("doc.digest", "doc", "text")
        )
        aggregates = {"keep_id": F.max("doc.doc_id"), "group_size": count("*")}
        verified_df = with_group_aggregates(
            texts_df, ["digest", "text"], aggregates, ["doc"]
        )
        groups_df = cut_lineage(verified_df.select("doc", *aggregates).distinct())

    keep_id = coalesce("keep_id", "doc.doc_id")
    return keys_df.join(groups_df.hint("merge"), "doc", "left").select(
        "doc.doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc.doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the largest id. Ties break arbitrarily."""
    candidate_keys = _find_duplicate_doc_keys(
        cut_lineage(docs.select(doc_key_column(docs)))
    )
    candidates_df = join_documents(docs, candidate_keys, "semi")
    deduplicated_df = candidates_df.groupBy(text_column(candidates_df)).agg(
        max_by(struct(candidates_df["*"]), struct(doc_id_column(candidates_df))).alias(
            "row"
        )
    )
    return join_documents(docs, candidate_keys, "anti").union(
        deduplicated_df.select("row.*")
    )


def _find_duplicate_doc_keys(df: DataFrame) -> DataFrame:
    """Return the ``doc`` key of each row that shares its digest with another row."""
    keys_df = df.select("doc", "doc.digest")
    index = DigestIndex.empty(df.sparkSession, df.count()).insert(keys_df)
    # Adaptive query execution splits skewed partitions of this join if a digest is a hot key.
    return cut_lineage(
        keys_df.join(index.repeated().hint("merge"), "digest", "semi").select("doc")
    )


def _load_bucket(stored: pa.Table) -> DigestCounter:
    rows = stored.select(["slots", "keys", "counts"]).to_pylist()
    return DigestCounter(**rows[0]) if rows else DigestCounter()


def _apply_changes(key: tuple, changes: pa.Table, stored: pa.Table) -> pa.Table:
    counter = _load_bucket(stored)
    for batch in changes.combine_chunks().to_batches(DIGESTS_PER_STEP):
        counter.change(batch["digest"].to_numpy(), batch["amount"].to_numpy())
    return pa.Table.from_pylist([{"bucket": key[0].as_py(), **counter.to_bytes()}])


def _lookup_digest_counts(wanted: pa.Table, stored: pa.Table) -> pa.Table:
    counter = _load_bucket(stored)
    digests = np.unique(wanted["digest"].to_numpy())
    indices = counter.find(digests)
    return pa.table(
        {
            "digest": digests[indices >= 0],
            "n_live": counter.counts[indices[indices >= 0]],
        }
    )


def _find_duplicate_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, counts in zip(batch["keys"], batch["counts"], strict=True):
            is_duplicate = np.frombuffer(counts.as_buffer(), np.int64) > 1
            yield pa.record_batch(
                {"digest": np.frombuffer(keys.as_buffer(), np.int64)[is_duplicate]}
            )
