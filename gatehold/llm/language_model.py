"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Follows Chen and Goodman (1998), without pruning. Each text is tokenized into ASCII-lowercased words
followed by an end token. Contexts at the start of a text are padded with start tokens. All
out-of-vocabulary words map to one unknown token, which gets a share of the uniform distribution.

Training makes two passes over the texts: one for the vocabulary and one for the highest-order
n-grams. Each lower order is derived from the order above with one more shuffle. Every task writes
its shard as a sorted hash array, and scoring looks up n-grams in those files. For models up to
``spark.gatehold.mappedModelLimitBytes``, every worker memory-maps all shards; for larger models,
it maps only the shards it serves.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gatehold.llm.arrays import (
    iter_cache_blocks,
    chunks,
    downcast_integers,
    counts_to_offsets,
    split_batch,
)
from gatehold.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    configured,
    doc_id_column,
    get_shuffle_partitions,
    text_column,
)
from gatehold.llm.hash_arrays import ShardedHashTable, hash_columns, is_local_path
from gatehold.llm.lookups import WorkItem, map_with_lookups
from gatehold.llm.ngram_counts import (
    BLOCK_SCHEMA,
    Records,
    aggregate_counts,
    partition_records,
    ngram_keys,
    aggregate_shard_blocks,
    aggregate_and_partition,
)
from gatehold.llm.words import Words
from gatehold.runtime import make_temp_path
from gatehold.sources.folder import Folder

END_HASH = 1
UNKNOWN_ID, START_ID, FIRST_WORD_ID = 0, 1, 2
TRAINING_CHUNK_BYTES = 6 << 20
SCORING_CHUNK_BYTES = 2 << 20
MMAP_LIMIT_CONF_KEY = "spark.gatehold.mappedModelLimitBytes"
DEFAULT_MMAP_LIMIT_BYTES = 8 << 30
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
UNIGRAM_SMOOTHING = 0.1

# Statistics stored per n-gram: its count and, below the highest order, the total count of its
# successors and the number of successors with a count of 1, 2 and 3+.
STATISTICS = ("count", "total", "n_once", "n_twice", "n_more")
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_METADATA_FILE = "model.json"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: the location of its hash tables and its global parameters.

    ``discounts`` has three values per order. ``root`` holds the statistics of the empty context.
    """

    folder: str
    order: int
    vocabulary_shards: int
    ngram_shards: int
    n_tokens: int
    n_types: int
    discounts: Sequence[Sequence[float]]
    root: Sequence[int]


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    tokens_per_shard: int = 1_000_000,
) -> NgramModel:
    """Count the n-grams of all rows, including duplicates, and save the model to a new ``folder``.

    ``folder`` defaults to a path in the shared folder. ``tokens_per_shard`` bounds task memory. A
    model trained on no documents has only the unknown token and assigns every text probability 1.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    model_dir = _qualify_folder(
        spark, folder or make_temp_path(spark, "language-model")
    )
    if model_dir.names():
        raise FileExistsError(f"{model_dir.location} is not empty")
    model_dir.file_system.mkdirs(model_dir.path)
    folder = model_dir.location
    texts = docs.select(doc_id_column(docs), text_column(docs))

    vocabulary = _vocabulary_table(folder, get_shuffle_partitions(spark))
    token_counts = texts.mapInArrow(
        partial(_count_tokens, vocabulary=vocabulary), BLOCK_SCHEMA
    )
    _force_execution(
        _map_shards(
            token_counts, vocabulary, partial(_store_vocabulary, vocabulary=vocabulary)
        )
    )
    n_types, n_tokens, *_ = _compute_counts_of_counts(spark, vocabulary)

    n_shards = max(
        math.ceil(n_tokens / tokens_per_shard), spark.sparkContext.defaultParallelism
    )
    tables = _ngram_tables(folder, order, n_shards)
    blocks = map_with_lookups(
        texts,
        partial(_prepare_work_items, max_bytes=TRAINING_CHUNK_BYTES, order=order),
        [[(vocabulary, itemgetter("tokens"))]],
        partial(_count_ngrams, tables=tables),
        BLOCK_SCHEMA,
        _can_memory_map(spark, folder),
    )
    for length in range(order, 0, -1):
        write_shard = partial(_store_ngrams, tables=tables[:length])
        blocks = _map_shards(blocks, tables[length - 1], write_shard)
    _force_execution(blocks)

    summaries = [_compute_counts_of_counts(spark, table) for table in tables]
    n_unigrams, total, n_once, n_twice, *_ = summaries[0]
    model = NgramModel(
        folder=folder,
        order=order,
        vocabulary_shards=vocabulary.n_shards,
        ngram_shards=n_shards,
        n_tokens=n_tokens,
        n_types=n_types,
        discounts=[estimate_discounts(*summary[2:]) for summary in summaries],
        root=[total, n_once, n_twice, n_unigrams - n_once - n_twice],
    )
    model_dir.publish_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def load_language_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model saved by ``train_language_model`` from ``folder``, even if it was moved there."""
    model_dir = _qualify_folder(spark, folder)
    return NgramModel(
        **json.loads(model_dir.read_text(_METADATA_FILE))
        | {"folder": model_dir.location}
    )


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score every row, including duplicates and null ids. An empty text is a single end token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (the log10
    probability), ``perplexity`` and ``base_score``, the log10 probability under a unigram baseline
    with additive smoothing of 0.1.
    """
    tables = _ngram_tables(model.folder, model.order, model.ngram_shards)
    token_lookup = _vocabulary_table(model.folder, model.vocabulary_shards), itemgetter(
        "tokens"
    )
    ngram_lookups = [
        (table, partial(_ngram_keys, length=length, model=model))
        for length, table in enumerate(tables, 1)
    ]
    scores = map_with_lookups(
        docs.select(doc_id_column(docs), text_column(docs)),
        partial(_prepare_work_items, max_bytes=SCORING_CHUNK_BYTES, order=model.order),
        [[token_lookup], ngram_lookups],
        partial(_score_texts, model=model),
        _SCORE_SCHEMA,
        _can_memory_map(docs.sparkSession, model.folder),
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate an order's three discounts from the number of n-grams with counts 1 to 4."""
    if all(counts_of_counts):
        ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            count
            - (count + 1)
            * ratio
            * counts_of_counts[count]
            / counts_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def _qualify_folder(spark: SparkSession, location: str) -> Folder:
    """Return the folder with a fully qualified URI, since workers do not know the default scheme."""
    folder = Folder(spark, location)
    return Folder(spark, folder.file_system.makeQualified(folder.path).toString())


def _can_memory_map(spark: SparkSession, folder: str) -> bool:
    model_dir = Folder(spark, folder)
    limit = int(spark.conf.get(MMAP_LIMIT_CONF_KEY, str(DEFAULT_MMAP_LIMIT_BYTES)))
    return (
        is_local_path(folder)
        and model_dir.file_system.getContentSummary(model_dir.path).getLength() <= limit
    )


def _vocabulary_table(folder: str, n_shards: int) -> ShardedHashTable:
    """Return the table that maps each token to its count and id."""
    return ShardedHashTable(folder, "vocabulary", n_shards, width=2, tail_bytes=8)


def _ngram_tables(folder: str, order: int, n_shards: int) -> list[ShardedHashTable]:
    widths = [len(STATISTICS)] * (order - 1) + [1]
    return [
        ShardedHashTable(folder, f"order{length}", n_shards, width, tail_bytes=4)
        for length, width in enumerate(widths, 1)
    ]


def _map_shards(blocks: DataFrame, table: ShardedHashTable, write_shard) -> DataFrame:
    return blocks.repartitionById(table.n_shards, "shard").mapInArrow(
        write_shard, BLOCK_SCHEMA
    )


def _force_execution(blocks: DataFrame) -> None:
    with configured(blocks.sparkSession, SHUFFLE_CLEANUP_CONF):
        blocks.write.format("noop").mode("append").save()


def _compute_counts_of_counts(
    spark: SparkSession, table: ShardedHashTable
) -> list[int]:
    """Return the number of nonzero counts, their sum, and how many equal 1, 2, 3 and 4."""
    fields = "".join(f"value_{row} long, " for row in range(table.width))
    shard_stats = spark.range(table.n_shards).mapInArrow(
        table.describe, f"{fields}n_entries long"
    )
    sums = shard_stats.where("value_0 > 0").selectExpr(
        "sum(n_entries)",
        "sum(n_entries * value_0)",
        *[f"sum(n_entries) FILTER (WHERE value_0 = {count})" for count in (1, 2, 3, 4)],
    )
    return [total or 0 for total in sums.first()]


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count of each text."""
    hashes, counts = [], []
    for sub_batch in split_batch(pa.record_batch({"text": texts})):
        words = Words(pc.ascii_lower(sub_batch["text"]))
        hashes.append(np.insert(words.hashes(), words.offsets[1:], END_HASH))
        counts.append(words.counts + 1)
    return np.concatenate(hashes).view(np.int64), np.concatenate(counts)


def _prepare_work_items(
    batches: Batches, max_bytes: int, order: int
) -> Iterator[WorkItem]:
    """Tokenize and dictionary-encode each chunk, so each distinct token is looked up once.

    ``sequence`` holds 1-based indices into ``tokens``. Each text is left-padded with ``order``
    zeros as start tokens.
    """
    for chunk in chunks(batches, max_bytes=max_bytes):
        hashes, counts = _tokenise(chunk["text"])
        codes, unique_hashes = pd.factorize(hashes, size_hint=len(hashes) // 4)
        pad_positions = counts_to_offsets(counts)[:-1].repeat(order)
        yield {
            "doc_id": chunk["doc_id"].fill_null(0).to_numpy(),
            "lacks_id": chunk["doc_id"].is_null().to_numpy(zero_copy_only=False),
            "tokens": hash_columns([unique_hashes]),
            "sequence": np.insert(downcast_integers(codes + 1), pad_positions, 0),
            "counts": counts,
        }


def _ids(work: WorkItem) -> np.ndarray:
    """Return an array that maps the codes in ``sequence`` to vocabulary ids."""
    return np.insert(work["vocabulary"][1], 0, START_ID)


def _extract_ngrams(work: WorkItem, order: int) -> np.ndarray:
    """Return the sequence's n-grams as columns, including those ending in a start token."""
    return np.lib.stride_tricks.sliding_window_view(
        _ids(work).take(work["sequence"]), order
    ).T


def _ngram_keys(work: WorkItem, length: int, model: NgramModel) -> np.ndarray:
    ngrams = (
        _extract_ngrams(work, model.order)[-length:] if length > 1 else [_ids(work)]
    )
    return ngram_keys(ngrams, model.ngram_shards)


def _count_tokens(batches: Batches, vocabulary: ShardedHashTable) -> Batches:
    for chunk in chunks(batches, max_bytes=4 * TRAINING_CHUNK_BYTES):
        token_counts = np.unique(_tokenise(chunk["text"])[0], return_counts=True)
        yield aggregate_and_partition(token_counts, 1, vocabulary)


def _store_vocabulary(batches: Batches, vocabulary: ShardedHashTable) -> Batches:
    """Write a vocabulary shard. Frequent tokens get small ids, which pack into fewer bytes."""
    if aggregated := aggregate_shard_blocks(batches, 1, vocabulary):
        keys = aggregated[0]
        counts = aggregated[1][1].astype(np.int64)
        shard = int(vocabulary.shard_of(keys[:1])[0])
        ids = np.empty(len(keys), np.int64)
        ids[np.argsort(-counts, kind="stable")] = (
            np.arange(len(keys)) * vocabulary.n_shards
        )
        vocabulary.write(shard, keys, np.stack([counts, ids + shard + FIRST_WORD_ID]))
    yield from ()


def _count_ngrams(work: WorkItem, tables: list[ShardedHashTable]) -> pa.RecordBatch:
    order = len(tables)
    ends_in_token = work["sequence"][order - 1 :] > 0
    ids = [row[ends_in_token] for row in _extract_ngrams(work, order)]
    return aggregate_and_partition(
        [*ids, np.ones(len(ids[0]), np.uint8)], order, tables[-1]
    )


def _store_ngrams(batches: Batches, tables: list[ShardedHashTable]) -> Batches:
    """Write a shard of the last table and yield the counts derived for the next lower order."""
    length = len(tables)
    if aggregated := aggregate_shard_blocks(batches, length, tables[-1]):
        keys, records = aggregated
        tables[-1].write(int(tables[-1].shard_of(keys[:1])[0]), keys, records[length:])
        if length > 1:
            # Zero-count n-grams are contexts that end in a start token.
            observed = records[: length + 1].compress(records[length] > 0, axis=1)
            del aggregated, keys, records
            lower_table = tables[-2]
            yield partition_records(
                *_derive_lower_order_counts(
                    observed[:-1], observed[-1], lower_table.n_shards
                ),
                length - 1,
                lower_table,
            )


def _derive_lower_order_counts(
    ngrams: np.ndarray, counts: np.ndarray, n_shards: int
) -> tuple[np.ndarray, Records]:
    """Compute continuation counts for n-gram suffixes and successor statistics for prefixes.

    The two share no statistic, so they are aggregated separately and merged in the target shard.
    """
    length = len(ngrams) - 1
    successor_stats = [counts, counts == 1, counts == 2, counts > 2]
    suffix_keys, suffixes = aggregate_counts(
        [*ngrams[1:], np.ones(len(counts), np.uint8)], length, n_shards
    )
    prefix_keys, prefixes = aggregate_counts(
        [*ngrams[:-1], *successor_stats], length, n_shards
    )
    suffixes = [
        *suffixes,
        *np.zeros((len(successor_stats), len(suffix_keys)), np.uint8),
    ]
    prefixes = [
        *prefixes[:length],
        np.zeros(len(prefix_keys), np.uint8),
        *prefixes[length:],
    ]
    records = [np.concatenate(rows) for rows in zip(suffixes, prefixes, strict=True)]
    return np.concatenate([suffix_keys, prefix_keys]), records


def _compute_probabilities(work: WorkItem, model: NgramModel) -> np.ndarray:
    """Return the probability of each n-gram from ``_extract_ngrams`` except the first.

    Each n-gram's context statistics come from the preceding n-gram.
    """
    stats_by_order = [work[f"order{length}"] for length in range(1, model.order + 1)]
    stats_by_order[0] = stats_by_order[0].take(
        work["sequence"][model.order - 1 :], axis=1
    )
    probabilities = np.full(stats_by_order[0].shape[1] - 1, 1 / (model.n_types + 1))
    for span in iter_cache_blocks(len(probabilities)):
        context = np.array(model.root)[:, None]
        for stats, discounts in zip(stats_by_order, model.discounts, strict=True):
            counts = stats[0, 1:][span]
            probabilities[span] = _interpolate(
                counts, context, discounts, probabilities[span]
            )
            context = stats[1:, :-1][:, span]
    return probabilities


def _score_texts(work: WorkItem, model: NgramModel) -> pa.RecordBatch:
    frequencies = work["vocabulary"][0]
    sequence = work["sequence"][model.order :]
    tokens = sequence[sequence > 0].astype(int) - 1
    probabilities = _compute_probabilities(work, model)[sequence > 0]

    smoothed_total = model.n_tokens + UNIGRAM_SMOOTHING * (model.n_types + 1)
    unigram_probs = (frequencies + UNIGRAM_SMOOTHING) / smoothed_total
    starts = counts_to_offsets(work["counts"])[:-1]
    return pa.record_batch(
        {
            "doc_id": pa.array(work["doc_id"], mask=work["lacks_id"]),
            "n_tokens": work["counts"],
            "n_known": np.add.reduceat(
                (frequencies > 0).take(tokens), starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(np.log10(unigram_probs).take(tokens), starts),
            "score": np.add.reduceat(np.log10(probabilities), starts),
        }
    )


def _interpolate(
    counts: np.ndarray,
    context: np.ndarray,
    discounts: Sequence[float],
    lower_order_probs: np.ndarray,
) -> np.ndarray:
    """Interpolate discounted counts with lower-order probabilities weighted by the backoff mass."""
    total, *successor_counts = context
    backoff_mass = sum(
        discount * n for discount, n in zip(discounts, successor_counts, strict=True)
    )
    discounted = counts - np.array([0.0, *discounts]).take(np.minimum(counts, 3))
    return np.divide(
        discounted + backoff_mass * lower_order_probs,
        total,
        out=lower_order_probs.copy(),
        where=total > 0,
    )
