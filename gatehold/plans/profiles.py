"""Profiling jobs for the eleven features: predictive power, correlation, drift and distribution."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, max_by, struct, try_divide

from gatehold.columns import ALL_FEATURES
from gatehold.functions.statistics import bin_lower_bound, gini_gain
from gatehold.operators.features import filter_years
from gatehold.operators.moments import correlation_matrix
from gatehold.operators.running import running_totals
from gatehold.plans.inputs import read_joined_examples
from gatehold.runtime import cut_lineage
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.tables import create_local_dataframe

# Features that are not listed use a bin width of 1.
BAND_WIDTHS = {"distance": 250, "awnd": 5, "prcp": 0.25, "tmax": 10, "tmin": 10}
N_BINS = 100


def late_rate_by_feature(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the late rate per equal-width feature bin and its ``lift`` over the overall rate."""
    binned = read_joined_examples(spark, data_dir, settings).withColumns(
        {name: bin_lower_bound(name, BAND_WIDTHS.get(name, 1)) for name in ALL_FEATURES}
    )
    counts = _count_values(
        binned, ALL_FEATURES, {"n_rows": "true", "n_late": "label = 1"}
    )
    bins = cut_lineage(counts.withColumnRenamed("value", "band_start"))
    overall_rate = bins.selectExpr("sum(n_late) / sum(n_rows)").scalar()
    rates = bins.withColumn("late_rate", expr("n_late / n_rows"))
    return rates.withColumn("lift", try_divide("late_rate", overall_rate))


def feature_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise Pearson correlations of the features, delay and label in the training year.

    The correlation is null if either column is constant.
    """
    columns = sorted([*ALL_FEATURES, "dep_delay", "label"])
    train = filter_years(
        read_joined_examples(spark, data_dir, settings), settings.train_year
    )
    n_rows, matrix = correlation_matrix(train, columns)
    rows = [
        (
            columns[i],
            columns[j],
            n_rows,
            None if math.isnan(matrix[i, j]) else matrix[i, j],
        )
        for i, j in combinations(range(len(columns)), 2)
    ]
    schema = "column_a string, column_b string, n_rows bigint, correlation double"
    return create_local_dataframe(spark, rows, schema)


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift in each feature and the label between the training and test years.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance. ``n_outside`` counts test values
    outside the training range, where a model can only extrapolate.
    """
    columns = [*ALL_FEATURES, "label"]
    years = {"train": settings.train_year, "test": settings.test_year}
    examples = filter_years(
        read_joined_examples(spark, data_dir, settings), *years.values()
    )
    histogram = _count_values(
        examples,
        columns,
        {split: f"flight_year = {year}" for split, year in years.items()},
    )
    cdf_diff = "abs(try_divide(running_train, total_train) - try_divide(running_test, total_test))"
    out_of_range_count = (
        "sum(IF(train = 0 AND running_train IN (0, total_train), test, 0))"
    )
    drift = (
        running_totals(histogram, ["feature"], "value", list(years))
        .groupBy("feature")
        .agg(
            expr("sum(train) AS n_train"),
            expr("sum(test) AS n_test"),
            expr("try_divide(sum(train * value), sum(train)) AS train_mean"),
            expr("try_divide(sum(test * value), sum(test)) AS test_mean"),
            expr(f"max({cdf_diff}) AS ks_distance"),
            expr(
                f"IF(sum(train) > 0 AND sum(test) > 0, {out_of_range_count}, NULL) AS n_outside"
            ),
        )
    )
    feature_names_df = create_local_dataframe(
        spark, [(name,) for name in columns], "feature string"
    )
    return feature_names_df.join(drift, "feature", "left").fillna(
        0, ["n_train", "n_test"]
    )


def best_gini_splits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each feature's split threshold with the highest Gini gain in the training year.

    Every midpoint between adjacent values is evaluated; ties go to the lowest threshold.
    """
    train = filter_years(
        read_joined_examples(spark, data_dir, settings), settings.train_year
    )
    histogram = _count_values(train, ALL_FEATURES, {"n": "true", "late": "label = 1"})
    count_cols = ("n_left", "late_left", "n_right", "late_right")
    splits = (
        running_totals(histogram, ["feature"], "value", ["n", "late"])
        .where("next_value IS NOT NULL")
        .selectExpr(
            "feature",
            "(value + next_value) / 2 AS threshold",
            "running_n AS n_left",
            "running_late AS late_left",
            "total_n - running_n AS n_right",
            "total_late - running_late AS late_right",
        )
        .withColumn("gain", gini_gain(*count_cols) / expr("n_left + n_right"))
    )
    best_split = max_by(
        struct("threshold", "gain", *count_cols), expr("struct(gain, -threshold)")
    )
    return (
        splits.groupBy("feature")
        .agg(best_split.alias("best"))
        .select("feature", "best.*")
    )


def feature_bin_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the 99 percentiles that split each training feature into 100 quantile bins.

    Percentiles are computed exactly from value counts. An approximate quantile sketch would
    require merging every task's partial result in a single task.
    """
    train = filter_years(
        read_joined_examples(spark, data_dir, settings), settings.train_year
    )
    histogram = _count_values(train, ALL_FEATURES, {"n": "true"})
    first_edge = f"(running_n - n) * {N_BINS} DIV total_n + 1"
    last_edge = f"least(running_n * {N_BINS} DIV total_n, {N_BINS - 1})"
    return (
        running_totals(histogram, ["feature"], "value", ["n"])
        .where(f"{first_edge} <= {last_edge}")
        .withColumn(
            "edge_no", expr(f"explode(sequence(int({first_edge}), int({last_edge})))")
        )
        .selectExpr("feature", "edge_no", "value AS edge", "total_n AS n_train")
    )


def _count_values(
    examples: DataFrame, columns: Sequence[str], counts: Mapping[str, str]
) -> DataFrame:
    """Count the examples matching each SQL condition, grouped by ``feature`` and ``value``."""
    flagged = examples.selectExpr(
        *columns, *[f"{condition} AS {name}" for name, condition in counts.items()]
    )
    unpivoted = flagged.unpivot(list(counts), list(columns), "feature", "value")
    agg_exprs = [count_if(name).alias(name) for name in counts]
    return unpivoted.groupBy("feature", "value").agg(*agg_exprs)
