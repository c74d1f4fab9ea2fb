"""Jobs that run each corpus operator with production settings on the tables in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from gatehold.llm.corpus import held_out, read_corpus_table
from gatehold.llm.exact_dedup import find_exact_duplicates
from gatehold.llm.html_extraction import extract_main_text
from gatehold.llm.language_model import score_documents, train_language_model
from gatehold.llm.mixing import plan_mix
from gatehold.llm.near_dedup import find_near_duplicates
from gatehold.llm.packing import pack_documents
from gatehold.llm.quality_classifier import fit_quality_classifier, score_quality
from gatehold.llm.quality_rules import evaluate_quality
from gatehold.llm.substring_dedup import remove_duplicate_substrings
from gatehold.llm.toxicity import fit_toxicity, score_toxicity

LABEL_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
MIX_CONFIG = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier training labels, excluding the 20% held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").where(~held_out(LABEL_FOLDS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document for a mix of 1.5x the corpus, capped at 2 epochs."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removed duplicate substrings (35+ words) and the cleaned text's hash per document."""
    cleaned = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_words=35
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "repeats")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label at a threshold of 0.5."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    return _predictions(score_toxicity(docs, model), 0.5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out(LANGUAGE_MODEL_FOLDS)))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, get_tokenizer_path(tokenizer_dir), END_ID, SEQUENCE_LENGTH
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules calibrated for its language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(docs, read_corpus_table(spark, data_dir, "labels")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "limit_scale",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity over three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=3, similarity=0.85).drop("doc")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag which one to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and predicted label at a threshold of 0.3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = fit_quality_classifier(docs, training_labels(spark, data_dir))
    return _predictions(score_quality(docs, classifier), 0.3)


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(LABEL_FOLDS), "score", predicted)
