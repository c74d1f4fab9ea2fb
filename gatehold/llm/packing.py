"""Sequence packing for training data, ordered along a space-filling curve.

Each document's hashed token counts are projected to a few dimensions and mapped to a Hilbert
curve index. Documents are concatenated in that order and split into sequences, so each sequence
contains similar documents and only the last one needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from gatehold.llm.arrays import to_binary_array, chunks, splitmix64_finalize
from gatehold.llm.corpus import (
    DOC_FIELD,
    SMALL_BATCH_CONF,
    broadcast_with_code,
    configured,
    doc_key_column,
    text_column,
)
from gatehold.llm.groups import with_rank_in_group
from gatehold.llm.hilbert import hilbert_keys
from gatehold.llm.tokens import TokenEncoder
from gatehold.operators.lookup import broadcast_if_small
from gatehold.operators.running import running_totals
from gatehold.runtime import cut_lineage, make_temp_path

FEATURE_BITS = 10
DIMENSIONS = 6
BITS_PER_DIMENSION = 10
BYTES_PER_ID = 4
CHUNK_BYTES = 2_200_000
VECTOR_BATCH_SIZE = 1024
ROW_GROUP_BYTES = 16 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4096,
    tokens_dir: str | None = None,
) -> DataFrame:
    """Tokenise documents and split them into segments that fill ``sequence_length`` sequences.

    Every document ends with ``end_id``, so an empty document is a single token. Documents with the
    same Hilbert key are ordered by id, nulls first. Duplicate rows, such as extra epochs of a data
    mix, are all packed: ``copy_no`` numbers them from 0, and each copy number gets a separate pass
    along the curve, so that a document is not followed by its own duplicate.

    Texts are tokenised once and written to the new directory ``tokens_dir`` (by default under the
    shared directory), which the result reads from. Only keys and lengths are sorted.

    Returns one row per segment: ``doc_id``, ``copy_no``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence), ``curve_key`` and
    ``token_ids`` (little-endian unsigned 32-bit integers).
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    encoder = broadcast_with_code(spark, TokenEncoder(tokenizer_file, end_id))
    encoded = docs.select(doc_key_column(docs), text_column(docs)).mapInArrow(
        partial(_encode_documents, encoder=encoder),
        f"{DOC_FIELD}, doc_tokens long, curve_key long, token_ids binary",
    )
    with_row_ids = encoded.withColumn("row_no", monotonically_increasing_id())
    tokens_dir = tokens_dir or make_temp_path(spark, "tokens")
    with configured(spark, SMALL_BATCH_CONF):
        writer = with_row_ids.write.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet(tokens_dir, compression="zstd")
    tokens = spark.read.schema(with_row_ids.schema).parquet(tokens_dir)

    with_offsets = tokens.join(
        broadcast_if_small(cut_lineage(_compute_token_offsets(tokens))), "row_no"
    )
    sequence_ids_expr = (
        f"sequence(position div {sequence_length},"
        f" (position + doc_tokens - 1) div {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest("position", sequence_start)
    segment_end = least(
        col("position") + col("doc_tokens"), sequence_start + sequence_length
    )
    offset_in_doc = segment_start - col("position")
    length = segment_end - segment_start
    token_ids = col("token_ids").substr(
        (offset_in_doc * BYTES_PER_ID + 1).cast("int"),
        (length * BYTES_PER_ID).cast("int"),
    )
    return with_offsets.withColumn(
        "sequence_id", explode(expr(sequence_ids_expr))
    ).select(
        "doc.doc_id",
        "copy_no",
        offset_in_doc.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        "curve_key",
        token_ids.alias("token_ids"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate the segments from ``pack_documents`` into one row per sequence.

    A short sequence is padded with ``pad_id`` unless its length is a power of two. Returns
    ``sequence_id``, ``n_tokens`` (excluding padding), ``piece_offsets`` and ``token_ids``.
    """
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "token_ids"))).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    pad_hex = lit(pad_id.to_bytes(BYTES_PER_ID, "little").hex())
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, segment: concat(acc, segment)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        concat(token_ids, unhex(repeat(pad_hex, pad_length.cast("int")))).alias(
            "token_ids"
        ),
    )


def compute_document_hilbert_keys(
    token_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each document's Hilbert key from its slice of token ids, which must be non-empty."""
    n_docs = len(offsets) - 1
    n_features = 1 << FEATURE_BITS
    feature_indices = (token_ids * np.uint32(0x9E3779B1)) >> np.uint32(
        32 - FEATURE_BITS
    )
    flat_indices = (
        np.repeat(np.arange(n_docs) * n_features, np.diff(offsets)) + feature_indices
    )
    counts = np.bincount(flat_indices, minlength=n_docs * n_features).reshape(
        n_docs, n_features
    )
    # Square-rooted frequencies form a unit vector, so a random sign projection has variance 1.
    vectors = np.sqrt(counts / np.diff(offsets)[:, None])
    signs = np.sign(
        splitmix64_finalize(np.arange(n_features * DIMENSIONS)).view(np.int64)
    ).astype(float)
    projected = np.einsum("df,kf->dk", vectors, signs.reshape(DIMENSIONS, n_features))
    uniform_coords = 1 / (1 + np.exp(-1.7 * projected))
    grid_coords = (uniform_coords * ((1 << BITS_PER_DIMENSION) - 1)).astype(np.int64)
    return hilbert_keys(grid_coords, BITS_PER_DIMENSION)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast[TokenEncoder]
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, so stop the tokenizer from starting a thread per machine core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    for chunk in chunks(batches, max_bytes=CHUNK_BYTES):
        for start in range(0, len(chunk), VECTOR_BATCH_SIZE):
            batch = chunk.slice(start, VECTOR_BATCH_SIZE)
            token_ids, offsets = encoder.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "doc_tokens": np.diff(offsets),
                    "curve_key": compute_document_hilbert_keys(token_ids, offsets),
                    "token_ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), offsets
                    ),
                }
            )


def _compute_token_offsets(tokens: DataFrame) -> DataFrame:
    """Return the ``copy_no`` and global token offset, in curve order, for each ``row_no``."""
    keys = tokens.select("doc", "row_no", "curve_key", "doc_tokens")
    with_sort_key = with_rank_in_group(keys, ["doc"], "row_no", "copy_no").select(
        struct("copy_no", "curve_key", "doc", "row_no").alias("turn"), "doc_tokens"
    )
    return running_totals(with_sort_key, [], "turn", ["doc_tokens"]).selectExpr(
        "turn.row_no", "turn.copy_no", "running_doc_tokens - doc_tokens AS position"
    )
