"""Toxicity scoring with a weighted lexicon, extended and calibrated on labelled documents."""

from __future__ import annotations

import json
import math
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    log2,
    sequence,
    struct,
    when,
    xxhash64,
)

from gatehold.llm.arrays import chunks, iter_strings, strings_of
from gatehold.llm.corpus import (
    broadcast_with_code,
    doc_id_column,
    resolve_labels,
    scratch_tables,
    text_column,
)
from gatehold.llm.lexicon import LexiconMatcher, extract_normalized_words
from gatehold.operators.lookup import broadcast_if_small
from gatehold.sources.folder import Folder

# Common English insults. Terms with fewer benign uses have higher weights.
DEFAULT_LEXICON = {
    **dict.fromkeys(
        ["asshole", "bastard", "dumbass", "fuck you", "kill yourself"], 1.0
    ),
    **dict.fromkeys(
        ["idiot", "idiots", "imbecile", "moron", "morons", "scum", "scumbag"], 0.9
    ),
    **dict.fromkeys(
        ["bitch", "loser", "pathetic", "shut up", "stupid", "worthless"], 0.6
    ),
    **dict.fromkeys(["clown", "disgusting", "dumb", "garbage", "jerk", "trash"], 0.4),
}
# Benign phrases that contain a lexicon term.
ALLOWLIST_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

MIN_WEIGHT = 0.5
STEM_LENGTHS = (5, 10)
MIN_WORDS_PER_STEM = 4
BINS_PER_DOUBLING = 16

_MODEL_FILE = "toxicity.json"


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, allowlisted phrases, and the match density that maps to a score of 0.5."""

    weights: Mapping[str, float] = field(default_factory=DEFAULT_LEXICON.copy)
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    threshold: float = 0.1

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ToxicityModel:
        params = json.loads(Folder(spark, model_dir).read_text(_MODEL_FILE))
        return cls(params["weights"], tuple(params["exceptions"]), params["threshold"])

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as readable, editable JSON. Never overwrites an existing model."""
        text = json.dumps(asdict(self), ensure_ascii=False, indent=1)
        Folder(spark, model_dir).publish_text(_MODEL_FILE, text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 per row, including duplicates and null ids.

    Texts with no matches, including empty texts, score 0. Does not trigger a shuffle.
    """
    return docs.select(doc_id_column(docs), _toxicity_score(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``max_score``."""
    return docs.where(_toxicity_score(docs, model) < max_score)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_terms: int = 500_000,
) -> ToxicityModel:
    """Extend and calibrate ``base_model`` on all documents with a ``toxic`` label of 0 or 1.

    A word is added to the lexicon if it is much more frequent in toxic documents and the difference
    is significant after multiple-testing correction. It is counted once per distinct context (its
    previous and next word), so duplicates of a toxic text do not inflate the counts of its words.
    Words too rare to qualify individually may qualify through a shared stem. The threshold is then
    chosen to minimize misclassifications on the labelled documents.

    Returns ``base_model`` unless both classes are present. The lexicon is broadcast to every
    executor, so learned words and stems are each limited to the ``max_terms`` most frequent.
    """
    with scratch_tables(docs.sparkSession, "toxicity") as materialize:
        resolved_labels = broadcast_if_small(
            materialize(resolve_labels(labels, "toxic"))
        )
        labelled = docs.select(doc_id_column(docs), text_column(docs)).join(
            resolved_labels, "doc_id"
        )
        occurrences = labelled.mapInArrow(
            _count_words, "term string, context long, clean long"
        )
        word_counts = materialize(
            occurrences.groupBy("term").agg(
                count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
            )
        )
        n_toxic, n_clean, n_tests = word_counts.selectExpr(
            "sum(toxic)", "sum(clean)", "count_if(toxic + clean > 1)"
        ).first()
        if not n_toxic or not n_clean:
            return base_model
        weight = _term_weight(n_toxic / (n_toxic + n_clean), n_tests)
        learned_weights = _collect_top_terms(
            word_counts.withColumn("weight", weight), max_terms
        )
        stems = _aggregate_stems(word_counts.where(weight.isNull())).withColumn(
            "weight", weight
        )
        learned_weights |= _drop_redundant_stems(
            _collect_top_terms(_select_longest_stems(stems), max_terms)
        )

        model = replace(base_model, weights={**base_model.weights, **learned_weights})
        return replace(model, threshold=_find_best_threshold(labelled, model))


def _match_density(docs: DataFrame, model: ToxicityModel) -> Column:
    matcher = LexiconMatcher(model.weights, model.exceptions)
    broadcast_matcher = broadcast_with_code(docs.sparkSession, matcher)

    @arrow_udf("double")
    def compute_density(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_matcher.value.density, iter_strings(texts)), pa.float64()
        )

    return compute_density(text_column(docs))


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    return 1 - 1 / (1 + F.pow(_match_density(docs, model) / model.threshold, 3))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each word's context hashes in toxic texts and its clean-text count (null context)."""
    for chunk in chunks(batches, max_bytes=4 << 20):
        clean_counts, toxic_contexts = Counter(), set()
        for text, label in zip(
            strings_of(chunk["text"]), chunk["label"].to_pylist(), strict=True
        ):
            words = extract_normalized_words(text)
            contexts = set(zip(words, ["", *words], [*words[1:], ""], strict=False))
            if label:
                toxic_contexts.update(
                    (context[0], zlib.crc32(" ".join(context).encode()))
                    for context in contexts
                )
            else:
                clean_counts.update(map(itemgetter(0), contexts))
        yield pa.record_batch(
            {
                "term": pa.array(
                    [*clean_counts, *(word for word, _ in toxic_contexts)], pa.string()
                ),
                "context": pa.array(
                    [None] * len(clean_counts) + [key for _, key in toxic_contexts],
                    pa.int64(),
                ),
                "clean": pa.array(
                    [*clean_counts.values()] + [0] * len(toxic_contexts), pa.int64()
                ),
            }
        )


def _term_weight(base_rate: float, n_tests: int) -> Column:
    """Return a term's precision assuming a 10% toxicity prior, or null if it does not qualify.

    The test statistic is the exponent of the Chernoff bound on the binomial tail. It must be high
    enough that fewer than one of ``n_tests`` neutral terms is expected to reach it.
    """
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    statistic = toxic * log(toxic_rate / base_rate) + coalesce(
        clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    precision = toxic / (toxic + (clean + 0.5) * (9 * base_rate / (1 - base_rate)))
    return when(
        (precision >= MIN_WEIGHT) & (statistic >= math.log(n_tests + 1)), precision
    )


def _aggregate_stems(word_counts: DataFrame) -> DataFrame:
    min_length, max_length = STEM_LENGTHS
    lengths = sequence(lit(min_length), least(F.length("term") - 1, lit(max_length)))
    toxic_word_hash = when(col("toxic") > 0, xxhash64("term"))
    return (
        word_counts.where(F.length("term") > min_length)
        .withColumn("length", explode(lengths))
        .groupBy(expr("left(term, length)").alias("stem"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            count(toxic_word_hash).alias("n_words"),
            bit_xor(toxic_word_hash).alias("family"),
        )
        .where(col("n_words") >= MIN_WORDS_PER_STEM)
    )


def _select_longest_stems(stems: DataFrame) -> DataFrame:
    """Keep the longest stem among those that match the same set of toxic words."""
    longest = F.max(struct("stem", "toxic", "weight")).alias("longest")
    longest_stems = stems.where("weight IS NOT NULL").groupBy("family").agg(longest)
    return longest_stems.selectExpr("concat(longest.stem, '*') AS term", "longest.*")


def _drop_redundant_stems(stems: dict[str, float]) -> dict[str, float]:
    """Drop stems already covered by a shorter prefix of equal or greater weight."""
    return {
        stem: weight
        for stem, weight in stems.items()
        if all(
            stems.get(f"{stem[:length]}*", 0) < weight
            for length in range(len(stem) - 1)
        )
    }


def _collect_top_terms(terms: DataFrame, max_terms: int) -> dict[str, float]:
    ranked_terms = terms.where("weight IS NOT NULL").orderBy(desc("toxic"), "term")
    return dict(ranked_terms.limit(max_terms).select("term", "weight").collect())


def _find_best_threshold(labelled: DataFrame, model: ToxicityModel) -> float:
    """Return the midpoint between density bins that minimizes misclassifications."""
    bin_index = floor(log2(_match_density(labelled, model)) * BINS_PER_DOUBLING)
    density = coalesce(F.pow(2.0, bin_index / BINS_PER_DOUBLING), lit(0.0))
    net_toxic_agg = F.sum(2 * col("label") - 1)
    binned = labelled.select(density.alias("density"), "label")
    bins = sorted(binned.groupBy("density").agg(net_toxic_agg).collect())

    candidates = []
    error_delta = 0
    prev_upper_edge = 0.0
    for lower_edge, net_toxic_count in bins:
        if lower_edge > 0:
            candidates.append((error_delta, (prev_upper_edge + lower_edge) / 2))
        error_delta += net_toxic_count
        prev_upper_edge = lower_edge * 2 ** (1 / BINS_PER_DOUBLING)
    candidates.append((error_delta, max(prev_upper_edge, model.threshold)))
    return min(
        candidates,
        key=lambda candidate: (candidate[0], abs(candidate[1] - model.threshold)),
    )[1]
