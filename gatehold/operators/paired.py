"""Paired comparisons of classifiers on the same examples.

``predictions`` maps each model's name to its prediction column. Each row is scored by all models at
once and then aggregated, which avoids joining predictions. Model pairs are formed only after
aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from gatehold.functions.numbers import double_literal
from gatehold.functions.shapes import stack_rows
from gatehold.functions.statistics import is_significant
from gatehold.operators.features import row_weight_sql

# CDF of Poisson(1), truncated where it reaches 1 to within floating-point precision.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))


def mcnemar_tests(examples: DataFrame, predictions: Mapping[str, Column]) -> DataFrame:
    """Compute the contingency table and McNemar's test for each pair of models.

    Rows are weighted by ``copies`` if that column is present.
    """
    flagged_df, flag_cols = _with_correctness_flags(examples, predictions)
    counts_df = flagged_df.groupBy(*flag_cols.values()).agg(
        expr(f"sum({row_weight_sql(examples)}) AS n")
    )
    pairs_df = _with_model_pairs(counts_df, flag_cols)
    contingency_df = pairs_df.groupBy("model_a", "model_b").agg(
        expr("sum(n * right_a * right_b) AS both_right"),
        expr("sum(n * right_a * (1 - right_b)) AS only_a"),
        expr("sum(n * (1 - right_a) * right_b) AS only_b"),
        expr("sum(n * (1 - right_a) * (1 - right_b)) AS both_wrong"),
    )
    chi_square = expr("try_divide(pow(only_a - only_b, 2), only_a + only_b)")
    result_df = contingency_df.withColumn("chi_square", chi_square)
    return result_df.withColumn("significant", is_significant("chi_square"))


def bootstrap_gains(
    examples: DataFrame,
    predictions: Mapping[str, Column],
    block: Sequence[str],
    n_resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Estimate each model pair's accuracy gain, with a standard error and 95% confidence interval.

    Uses a Poisson block bootstrap: examples that share the ``block`` columns are resampled
    together, and a block's weight in each resample is drawn from a hash of its key. This needs no
    coordination between tasks and is deterministic across runs and retries.
    """
    flagged_df, flag_cols = _with_correctness_flags(examples, predictions)
    blocks = flagged_df.groupBy(*block).agg(
        expr("count(*) AS n"), *[F.sum(name).alias(name) for name in flag_cols.values()]
    )
    # Resample 0 gives every block a weight of 1, reproducing the observed data.
    weighted_df = (
        blocks.withColumn("resample", expr(f"explode(sequence(0, {n_resamples}))"))
        .withColumn("draw", _hash_to_uniform([*block, "resample", str(seed)]))
        .withColumn(
            "times",
            when(col("resample") == 0, 1).otherwise(_poisson_inverse_cdf("draw")),
        )
    )
    resamples = weighted_df.groupBy("resample").agg(
        expr("sum(times) AS n_blocks"),
        *[
            expr(f"sum(times * {name}) AS {name}")
            for name in ("n", *flag_cols.values())
        ],
    )
    gains = _with_model_pairs(resamples, flag_cols).withColumn(
        "gain", expr("try_divide(right_b - right_a, n)")
    )
    # Sum each pair's few resamples in a fixed order so floating-point results are reproducible.
    pair_cols = ["model_a", "model_b"]
    sorted_df = gains.repartition(*pair_cols).sortWithinPartitions("resample")
    return sorted_df.groupBy(*pair_cols).agg(
        expr("max(n_blocks) FILTER (WHERE resample = 0) AS n_blocks"),
        expr("max(gain) FILTER (WHERE resample = 0) AS gain"),
        expr("stddev_samp(gain) FILTER (WHERE resample > 0) AS std_error"),
        expr("percentile(gain, 0.025) FILTER (WHERE resample > 0) AS low"),
        expr("percentile(gain, 0.975) FILTER (WHERE resample > 0) AS high"),
    )


def _with_correctness_flags(
    examples: DataFrame, predictions: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, str]]:
    """Add a 0/1 correctness column per model. Also return a model-to-column map sorted by model."""
    flag_cols = {name: f"right_{i}" for i, name in enumerate(sorted(predictions))}
    label = col("label")
    flags = {
        flag_cols[name]: (pred == label).cast("bigint")
        for name, pred in predictions.items()
    }
    return examples.withColumns(flags), flag_cols


def _with_model_pairs(totals: DataFrame, flag_cols: Mapping[str, str]) -> DataFrame:
    """Expand each aggregated row to one row per model pair, with ``right_a`` and ``right_b``."""
    models = [(name, col(column)) for name, column in flag_cols.items()]
    for side in "ab":
        totals = totals.select(
            "*", stack_rows(models, f"model_{side} string, right_{side} bigint")
        )
    return totals.where("model_a < model_b")


def _hash_to_uniform(key: Sequence[str]) -> Column:
    return expr(f"shiftrightunsigned(xxhash64({', '.join(key)}), 11) / {2**53}D")


def _poisson_inverse_cdf(uniform: str) -> Column:
    cases = (
        f"WHEN {uniform} < {double_literal(p)} THEN {k}"
        for k, p in enumerate(_POISSON_CDF)
    )
    return expr(f"CASE {' '.join(cases)} ELSE {len(_POISSON_CDF)} END")
