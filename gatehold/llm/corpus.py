"""Shared utilities for corpus operators: document keys, labels, folds and intermediate tables."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from gatehold.operators.lookup import broadcast_if_small
from gatehold.runtime import scratch_folder
from gatehold.sources.tables import write_table

DOC_FIELD = "doc struct<doc_id: long, digest: long>"
# Limit the batch size: each batch of texts is copied off-heap several times on its way to Python.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Clean up shuffle files eagerly; otherwise they stay on disk until the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]
T = TypeVar("T")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``: ``documents``, ``labels`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id_column(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("long").alias("doc_id")


def text_column(docs: DataFrame) -> Column:
    return coalesce(docs["text"].cast("string"), lit("")).alias("text")


def digest(text: Column) -> Column:
    """Return a 64-bit hash of the text. Collisions are possible in a large corpus."""
    return xxhash64(text)


def doc_key_column(docs: DataFrame) -> Column:
    """Build the ``doc`` join key from id and text digest, to distinguish documents sharing an id.

    The struct is never null and its fields compare null-safely, so nulls drop no rows in a join.
    """
    return struct(doc_id_column(docs), digest(text_column(docs)).alias("digest")).alias(
        "doc"
    )


def null_safe_group_key(name: Column) -> Column:
    """Wrap a name in a non-null grouping key that sorts by code point, nulls last."""
    return struct(name.isNull().alias("is_null"), name.cast("string").alias("name"))


def join_documents(docs: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a table on ``doc``. A small table is broadcast to avoid shuffling text."""
    keyed_df = broadcast_if_small(keyed_df)
    return docs.join(keyed_df, doc_key_column(docs) == keyed_df["doc"], how)


def held_out(n_folds: int) -> Column:
    """Flag rows whose ``doc_id`` is null or in the first of ``n_folds`` deterministic folds."""
    fold = crc32(col("doc_id").cast("string")) % n_folds
    return coalesce(fold == 0, lit(True)).alias("held_out")


def resolve_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Only 0 and 1 are valid, and conflicts resolve to 1."""
    typed_df = labels.select(
        doc_id_column(labels), labels[label_col].cast("int").alias("label")
    )
    valid_df = typed_df.where("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_with_code(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of this package together with its class. Each worker loads it once."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for actions in the block. The settings must not affect results."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared folder and reads it back.

    The tables survive executor loss and are deleted when the context exits.
    """
    settings = SMALL_BATCH_CONF | SHUFFLE_CLEANUP_CONF
    with scratch_folder(spark, purpose) as folder, configured(spark, settings):
        table_ids = itertools.count()
        yield lambda df: write_table(df, f"{folder}/{next(table_ids)}")
