"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gatehold.llm import jobs
from gatehold.llm.attention import GatedAttention
from gatehold.llm.passages import N_FEATURES, extract_passage_features
from gatehold.llm.quality_classifier import (
    QualityClassifier,
    fit_quality_classifier,
    score_quality,
)
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    make_labels_df,
    generate_text,
    read_rows,
)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 5))
    counts = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    network = GatedAttention(np.zeros(5), np.ones(5), 0.5, 0)
    network.weights["output"] += rng.normal(size=network.weights["output"].shape)

    def compute_loss():
        return -np.mean(
            np.log(np.abs(1 - labels - network.predict(features, counts)[0]))
        )

    for name, gradient in network.gradients(features, counts, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * delta), rel=1e-3
        )


def test_passage_features_are_independent_of_batching():
    texts = ["", " a a", "a b c a b c", generate_text(1, 129), "\n", "a b c"]
    features, counts = extract_passage_features(pa.array(texts), 64)
    assert counts.tolist() == [1, 1, 1, 3, 1, 1] and features.shape == (8, N_FEATURES)
    unbatched_features = [
        extract_passage_features(pa.array([text]), 64)[0] for text in texts
    ]
    assert np.array_equal(features, np.concatenate(unbatched_features))


def test_attention_localizes_low_quality_passage_from_document_labels(spark):
    def make_text(doc_id):
        words = generate_text(doc_id, 640).split()
        if doc_id % 2 == 0:
            start = 64 * (doc_id // 2 % 10)
            words[start : start + 64] = [
                f"{word}$$$" for word in words[start : start + 64]
            ]
        return " ".join(words)

    docs_df = make_documents_df(spark, [Doc(n, make_text(n)) for n in range(400)])
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(300)], "quality")
    training_limits = {"max_documents": 250, "max_passages": 2000}
    classifier = fit_quality_classifier(
        docs_df, labels_df, steps=300, **training_limits
    )
    held_out = [
        row for row in score_quality(docs_df, classifier).collect() if row.doc_id >= 300
    ]
    assert all((row.score > 0.5) == row.doc_id % 2 for row in held_out)
    low_quality_rows = [row for row in held_out if row.doc_id % 2 == 0]
    assert all(
        np.argmax(row.attention) == row.doc_id // 2 % 10 for row in low_quality_rows
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = jobs.quality_scores(spark, sample_dir).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[0, 0]
        >= 0.85 * (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0
    )
    assert confusion_matrix[1, 0] <= 0.02 * confusion_matrix[1, 1]


def test_fits_and_scores_edge_case_rows(spark, awkward, awkward_docs):
    labels = [(1, 0), (7, 1), (9, 1), (9, 0), (None, 0), (4, None), (99, 0)]
    classifier = fit_quality_classifier(
        awkward_docs, make_labels_df(spark, labels, "quality"), steps=50
    )
    rows = score_quality(awkward_docs, classifier).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc.doc_id for doc in awkward)
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1) for row in rows
    )
    scores = {row.doc_id: row.score for row in rows}
    assert scores[1] == pytest.approx(scores[2]) and scores[1] < 0.5 < scores[8]


def test_save_and_load_preserves_scores(spark, tmp_path):
    texts = [generate_text(1, 100), "$$$ " * 70, ""]
    features_and_counts = extract_passage_features(pa.array(texts), 32)
    classifier = QualityClassifier(
        GatedAttention.fit(*features_and_counts, np.array([1, 0, 0]), 20, 0), 32
    )
    classifier.save(spark, f"{tmp_path}/model")
    loaded = QualityClassifier.load(spark, f"{tmp_path}/model")
    docs_df = make_documents_df(spark, [Doc(n, text) for n, text in enumerate(texts)])
    assert (
        score_quality(docs_df, loaded).collect()
        == score_quality(docs_df, classifier).collect()
    )


def test_score_defaults_to_prior_without_training_data(spark, no_docs):
    classifier = fit_quality_classifier(no_docs, make_labels_df(spark, [], "quality"))
    assert score_quality(no_docs, classifier).collect() == []
    assert (
        score_quality(make_documents_df(spark, [Doc(1, "a b")]), classifier)
        .first()
        .score
        == 0.5
    )
