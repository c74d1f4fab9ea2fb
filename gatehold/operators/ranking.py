"""Score-based model evaluation: ranking metrics, threshold curves and calibration.

The input has one row per example and ``model_name``, with ``label``, ``margin`` and
``probability``. Rows are weighted by ``copies`` if that column is present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gatehold.operators.features import row_weight_sql
from gatehold.operators.metrics import confusion_counts, with_ratios
from gatehold.operators.running import running_totals


def compute_ranking_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision, without binning."""
    histogram = scored_df.groupBy("model_name", "margin").agg(
        expr(f"sum(IF(label = 1, {row_weight_sql(scored_df)}, 0L)) AS late"),
        expr(f"sum(IF(label = 0, {row_weight_sql(scored_df)}, 0L)) AS on_time"),
    )
    cumulative_df = running_totals(
        histogram, ["model_name"], "margin", ["late", "on_time"]
    )
    concordant = "late * (running_on_time - on_time / 2)"
    true_positives = "(total_late - running_late + late)"
    false_positives = "(total_on_time - running_on_time + on_time)"
    precision = f"{true_positives} / ({true_positives} + {false_positives})"
    return cumulative_df.groupBy("model_name").agg(
        expr("sum(late) AS n_late"),
        expr("sum(on_time) AS n_on_time"),
        expr(
            f"try_divide(sum({concordant}), double(sum(late)) * sum(on_time)) AS roc_auc"
        ),
        expr(f"try_divide(sum(late * ({precision})), sum(late)) AS average_precision"),
    )


def compute_threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Compute each model's confusion counts and ratios at probability thresholds of 1% to 99%.

    An example is predicted late if its probability exceeds the threshold. Examples are
    pre-aggregated by the highest threshold they exceed, so only the counts are exploded.
    """
    rounded = "int(rint(probability * 100))"
    last_exceeded = expr(
        f"{rounded} - IF(probability > {rounded} / 100, 0, 1) AS last_exceeded"
    )
    total_weight = expr(f"sum({row_weight_sql(scored_df)}) AS copies")
    counts = scored_df.groupBy("model_name", "label", last_exceeded).agg(total_weight)
    predictions = counts.withColumn(
        "cutoff_percent", expr("explode(sequence(1, 99))")
    ).withColumn("prediction", expr("double(cutoff_percent <= last_exceeded)"))
    return with_ratios(
        confusion_counts(predictions, by=["model_name", "cutoff_percent"])
    )


def compute_calibration(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed late rates in ten probability bins (``band`` 0 to 9)."""
    probability_bin = expr("int(least(floor(probability * 10), 9)) AS band")
    weight = row_weight_sql(scored_df)
    return scored_df.groupBy("model_name", probability_bin).agg(
        expr(f"sum({weight}) AS n_rows"),
        expr(f"sum(IF(label = 1, {weight}, 0L)) AS n_late"),
        expr(f"sum({weight} * label) / sum({weight}) AS late_rate"),
        expr(f"sum({weight} * probability) / sum({weight}) AS mean_probability"),
        expr(
            f"sum({weight} * pow(probability - label, 2)) / sum({weight}) AS brier_score"
        ),
    )
