"""A multiple-instance quality classifier that learns passage attention from document labels."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from gatehold.llm.arrays import to_binary_array, chunks, counts_to_offsets
from gatehold.llm.attention import GatedAttention
from gatehold.llm.corpus import (
    doc_id_column,
    resolve_labels,
    scratch_tables,
    text_column,
)
from gatehold.llm.passages import N_FEATURES, extract_passage_features
from gatehold.operators.lookup import broadcast_if_small
from gatehold.sources.folder import Folder

_MODEL_FILE = "quality_classifier.json"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class QualityClassifier:
    """A trained network of about two thousand weights and its expected passage length."""

    network: GatedAttention
    passage_words: int

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> QualityClassifier:
        payload = json.loads(Folder(spark, model_dir).read_text(_MODEL_FILE))
        return cls(
            GatedAttention.from_plain(payload["network"]), payload["passage_words"]
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the classifier as JSON for later scoring. Never overwrites an existing model."""
        payload = {
            "network": self.network.to_plain(),
            "passage_words": self.passage_words,
        }
        Folder(spark, model_dir).publish_text(_MODEL_FILE, json.dumps(payload))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    max_documents: int = 20_000,
    max_passages: int = 200_000,
    steps: int = 1_500,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on the documents that have a ``quality`` label of 0 or 1.

    Passage features are extracted on the executors. The network is then fitted on the driver using
    whole documents, sampled by id hash up to the ``max_documents`` and ``max_passages`` limits.
    Rows with the same id are deduplicated by keeping the maximum text. Unless both classes are
    present, every text scores the smoothed positive label rate, or 0.5 if there are no labels.
    """
    with scratch_tables(docs.sparkSession, "classifier") as materialize:
        matched_labels = resolve_labels(labels, "quality").join(
            docs.select(doc_id_column(docs)), "doc_id", "semi"
        )
        sampled_labels = materialize(
            _sample_by_hash(materialize(matched_labels), max_documents, seed)
        )
        labelled_texts = docs.select(doc_id_column(docs), text_column(docs)).join(
            broadcast_if_small(sampled_labels), "doc_id"
        )
        bags = materialize(
            labelled_texts.groupBy("turn", "label")
            .agg(F.max("text").alias("text"))
            .mapInArrow(
                partial(_encode_bags, passage_words=passage_words),
                "turn long, label int, n_passages long, features binary",
            )
            .where(col("n_passages") <= max_passages)
        )
        bag_sizes = bags.select("turn", "n_passages").toArrow().sort_by("turn")
        sample_keys, n_passages = (column.to_numpy() for column in bag_sizes.columns)
        selected_keys = sample_keys[np.cumsum(n_passages) <= max_passages]
        within_budget = (
            col("turn") <= int(selected_keys[-1]) if len(selected_keys) else lit(False)
        )
        sample = bags.where(within_budget).toArrow().sort_by("turn")

    features = np.frombuffer(
        b"".join(bag.as_buffer() for bag in sample["features"]), np.float32
    )
    network = GatedAttention.fit(
        features.reshape(-1, N_FEATURES),
        sample["n_passages"].to_numpy(),
        sample["label"].to_numpy(),
        steps,
        seed,
    )
    return QualityClassifier(network, passage_words)


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Score every row from all of its passages, including duplicates and rows with a null id.

    An empty text is one empty passage. Returns ``doc_id``, ``score`` (the probability of good
    quality) and ``attention`` (the weight of each passage, in text order). Requires no shuffle.
    """
    # Capture only these fields in the closure: the classifier's I/O code cannot ship to executors.
    network = classifier.network
    passage_words = classifier.passage_words

    def score_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            features, passage_counts = extract_passage_features(
                chunk["text"], passage_words
            )
            scores, attention = network.predict(features, passage_counts)
            attention_weights = pa.ListArray.from_arrays(
                counts_to_offsets(passage_counts).astype(np.int32),
                attention.astype(np.float32),
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "score": scores,
                "attention": attention_weights,
            }
            yield pa.record_batch(columns)

    texts = docs.select(doc_id_column(docs), text_column(docs))
    return texts.mapInArrow(
        score_batches, "doc_id long, score double, attention array<float>"
    )


def _sample_by_hash(df: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Return the rows with the lowest hash (``turn``). A loose prefilter limits the sort input."""
    sample_key = shiftrightunsigned(xxhash64(lit(seed).cast("long"), "doc_id"), 1)
    fraction = (2 * n_rows + 100) / max(df.count(), 1)
    return (
        df.withColumn("turn", sample_key)
        .where(sample_key < fraction * 2**63)
        .orderBy("turn")
        .limit(n_rows)
    )


def _encode_bags(batches: Batches, passage_words: int) -> Batches:
    for chunk in chunks(batches):
        features, passage_counts = extract_passage_features(
            chunk["text"], passage_words
        )
        yield pa.record_batch(
            {
                "turn": chunk["turn"],
                "label": chunk["label"],
                "n_passages": passage_counts,
                "features": to_binary_array(
                    features.ravel(), counts_to_offsets(passage_counts) * N_FEATURES
                ),
            }
        )
