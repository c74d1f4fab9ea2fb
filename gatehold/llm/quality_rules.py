"""Quality rules with cutoffs calibrated to bound the false rejection rate.

This follows Learn then Test (Angelopoulos et al., 2021). Candidate cutoffs are the nominal limits
of all rules, scaled together in fixed steps. For each stratum, an exact binomial test on labelled
documents identifies the steps that satisfy the false rejection bound. Of those, the step with the
fewest misclassifications is selected. All logic is implemented as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    ceil,
    col,
    collect_list,
    count_if,
    exp,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    log2,
    regexp_count,
    regexp_extract_all,
    rlike,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gatehold.llm.corpus import (
    null_safe_group_key,
    doc_id_column,
    resolve_labels,
    text_column,
)
from gatehold.llm.words import WORD_PATTERN
from gatehold.operators.lookup import lookup_join
from gatehold.runtime import cut_lineage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Step n scales the nominal limits by 2 ** (n / STEPS_PER_DOUBLING).
STEPS_PER_DOUBLING = 4
STRICTEST_STEP, LOOSEST_STEP = -8, 24


@dataclass(frozen=True)
class Rule:
    """A SQL ``signal`` over the ``compute_quality_metrics`` columns and its nominal ``limit``."""

    signal: str
    limit: float


DEFAULT_RULES = {
    "symbols": Rule("try_divide(n_symbols, n_words)", 0.1),
    "capitals": Rule("try_divide(n_capitals, word_chars)", 0.3),
    "repeated_lines": Rule("try_divide(n_dup_lines, n_lines)", 0.4),
    "repeated_words": Rule("try_divide(n_repeat_words, n_words)", 0.4),
}


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum_key``, the quality metrics and ``base_failed`` for each row.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in
    ``#*$%&|<>``), ``n_capitals`` (A to Z), ``n_lines`` (non-blank lines), ``n_dup_lines``
    (duplicates of an earlier line) and ``n_repeat_words`` (words in a repeated trigram).
    ``base_failed`` flags texts with fewer than 50 words or with over half of their words in
    repeated trigrams. A null ``stratum`` forms its own stratum, and rows are not deduplicated.
    """
    pattern = lit(WORD_PATTERN)
    texts = docs.select(
        doc_id_column(docs),
        null_safe_group_key(docs[stratum]).alias("stratum_key"),
        text_column(docs),
    )
    tokenized = texts.select(
        "*",
        regexp_extract_all("text", pattern, 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: rlike(line, pattern)).alias("lines"),
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("text", lit("[A-Z]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _let(
            _trigram_hashes(col("words")), _count_words_in_repeated_trigrams
        ),
    }
    metrics = tokenized.select(
        "doc_id",
        "stratum_key",
        *[expr.cast("long").alias(name) for name, expr in metric_exprs.items()],
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics.withColumn("base_failed", F.expr(base_failed_sql))


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Rule] = DEFAULT_RULES,
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
    min_good_labels: int = 300,
) -> DataFrame:
    """Select a cutoff step for each stratum from the ``quality`` labels (1 good, 0 bad).

    With probability ``1 - error_level``, the rules reject at most ``max_false_rejection`` of the
    good documents that pass the base checks, in all strata simultaneously. The labelled documents
    must be an independent sample that was not used to choose ``rules``. The error level is split
    equally across strata (Bonferroni correction). Steps are nested, so p-values are non-decreasing
    from loosest to strictest, and fixed-sequence testing needs no further correction.

    Strata with fewer than ``min_good_labels`` good labels are pooled under a null ``stratum_key``,
    and the guarantee holds for the pool as a whole. Ties go to the step closest to 0, then to the
    looser one. If no step passes, the stratum gets a null ``step`` and its rules reject nothing.

    Returns ``stratum_key``, ``n_good``, ``step``, ``n_false_rejections`` and ``p_value``.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_level < 0.5):
        raise ValueError(
            "max_false_rejection must lie in (0, 1) and error_level in (0, 0.5)"
        )
    labelled = metrics.where("NOT base_failed").join(
        resolve_labels(labels, "quality"), "doc_id"
    )
    histogram = labelled.groupBy(
        "stratum_key", _strictest_passing_step(rules).alias("needed")
    ).agg(
        count_if(col("label") == 1).alias("good"),
        count_if(col("label") == 0).alias("bad"),
    )
    calibration_key = when(col("n_good") >= min_good_labels, col("stratum_key"))
    pooled = (
        _group_bins_by_stratum(histogram)
        .select(calibration_key.alias("stratum_key"), inline("bins"))
        .groupBy("stratum_key", "needed")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    strata = cut_lineage(_group_bins_by_stratum(pooled))
    corrected_alpha = error_level / max(strata.count(), 1)

    def evaluate_step(step: Column) -> Column:
        false_rejections = _array_sum(
            "bins", lambda row: when(row.needed > step, row.good).otherwise(0)
        )
        false_acceptances = _array_sum(
            "bins", lambda row: when(row.needed <= step, row.bad).otherwise(0)
        )
        return struct(
            (false_rejections + false_acceptances).alias("n_mistakes"),
            F.abs(step - 0.25).alias("distance"),
            step.alias("step"),
            false_rejections.alias("n_false_rejections"),
            when(
                false_rejections < max_false_rejection * col("n_good"),
                binomial_cdf(false_rejections, col("n_good"), max_false_rejection),
            ).alias("p_value"),
        )

    step_results = transform(
        sequence(lit(STRICTEST_STEP), lit(LOOSEST_STEP)), evaluate_step
    )
    best = array_min(
        F.filter(step_results, lambda result: result.p_value <= corrected_alpha)
    )
    return strata.withColumn("best", best).select(
        "stratum_key", "n_good", "best.step", "best.n_false_rejections", "best.p_value"
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Mapping[str, Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``stratum``, ``limit_scale``, ``failed_rules`` and ``kept`` to the document metrics.

    A signal equal to its cutoff passes. Strata without their own cutoffs use the pooled cutoffs.
    """
    pooled_step = cutoffs.where("stratum_key IS NULL").agg(F.max("step")).first()[0]
    stratum_cutoffs = cutoffs.where("stratum_key IS NOT NULL").select(
        "stratum_key", "n_good", "step"
    )
    step = when(col("n_good").isNull(), lit(pooled_step).cast("int")).otherwise(
        col("step")
    )
    failed_rules = [
        when(_strictest_passing_step({name: rules[name]}) > step, name)
        for name in rules
    ]
    evaluated = lookup_join(
        metrics, stratum_cutoffs, {"stratum_key": "stratum_key"}, "left"
    ).select(
        *[name for name in metrics.columns if name != "stratum_key"],
        col("stratum_key.name").alias("stratum"),
        F.pow(2.0, step / STEPS_PER_DOUBLING).alias("limit_scale"),
        array_compact(array(*failed_rules)).alias("failed_rules"),
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Compute metrics, then calibrate and apply cutoffs with the defaults. Scans the texts once."""
    metrics = cut_lineage(compute_quality_metrics(docs, stratum))
    return apply_cutoffs(metrics, cut_lineage(calibrate_cutoffs(metrics, labels)))


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes``, summing the terms in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc.term + log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        log_cdf = greatest(acc.total, log_pmf) + log1p(exp(-F.abs(acc.total - log_pmf)))
        return struct(log_pmf.alias("term"), log_cdf.alias("total"))

    log_pmf_zero = trials * log1p(lit(-probability))
    return aggregate(
        array_remove(sequence(lit(0), successes), 0),
        struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total")),
        add_term,
        lambda acc: exp(acc.total),
    )


def _strictest_passing_step(rules: Mapping[str, Rule]) -> Column:
    """Return the strictest step at which a document passes all ``rules``."""
    min_scale = lit(2.0 ** (STRICTEST_STEP / STEPS_PER_DOUBLING))
    required_scale = greatest(
        min_scale, *[F.expr(rule.signal) / rule.limit for rule in rules.values()]
    )
    step = ceil(log2(required_scale) * STEPS_PER_DOUBLING - 1e-9)
    return least(step, lit(LOOSEST_STEP + 1)).cast("int")


def _group_bins_by_stratum(histogram: DataFrame) -> DataFrame:
    """Collect each stratum's bins. There is at most one per step, regardless of document count."""
    return histogram.groupBy("stratum_key").agg(
        F.sum("good").alias("n_good"),
        collect_list(struct("needed", "good", "bad")).alias("bins"),
    )


def _trigram_hashes(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return transform(
        first_words, lambda word, i: xxhash64(word, words[i + 1], words[i + 2])
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to find duplicates in O(n log n)."""

    def find_duplicate_positions(sorted_trigrams: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_item = get(sorted_trigrams, i - 1)
            next_item = get(sorted_trigrams, i + 1)
            return (item.trigram == prev_item.trigram) | (
                item.trigram == next_item.trigram
            )

        return sort_array(F.filter(sorted_trigrams, is_duplicate).place)

    def count_covered_words(positions: Column) -> Column:
        gaps = transform(
            positions, lambda position, i: position - get(positions, i - 1)
        )
        return _array_sum(gaps, lambda gap: least(gap, lit(3)))

    indexed_trigrams = transform(
        trigrams, lambda trigram, i: struct(trigram.alias("trigram"), i.alias("place"))
    )
    all_distinct = size(array_distinct(trigrams)) == size(trigrams)
    return when(all_distinct, 0).otherwise(
        _let(
            _let(sort_array(indexed_trigrams), find_duplicate_positions),
            count_covered_words,
        )
    )


def _array_sum(items: Column | str, value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0).cast("long"), lambda acc, item: acc + value_fn(item))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
