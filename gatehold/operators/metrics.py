"""Confusion matrix counts and derived metrics. Late (1) is the positive class."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gatehold.functions.numbers import format_ratio
from gatehold.functions.shapes import stack_rows
from gatehold.operators.features import row_weight_sql

# (prediction, label) for each confusion matrix cell.
_CONFUSION_CELLS = {"tp": (1, 1), "tn": (0, 0), "fp": (1, 0), "fn": (0, 1)}
# (numerator, denominator) for each ratio. F1 is undefined without a true positive.
_RATIOS = {
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "IF(tp > 0, 2 * tp + fp + fn, 0)"),
    "accuracy": ("tp + tn", "tp + tn + fp + fn"),
}
COUNTS = tuple(_CONFUSION_CELLS)
METRICS = (*_CONFUSION_CELLS, *_RATIOS)


def confusion_counts(
    scored_df: DataFrame, by: Sequence[str | Column] = ()
) -> DataFrame:
    """Count ``tp``, ``tn``, ``fp`` and ``fn`` from the ``prediction`` and ``label`` columns."""
    cells = _count_confusion_cells(scored_df, "prediction")
    return scored_df.groupBy(*by).agg(
        *[cell.alias(name) for name, cell in zip(COUNTS, cells)]
    )


def confusion_by_model(
    examples: DataFrame,
    predictions: Mapping[tuple, Column],
    key_schema: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts in a single aggregation, with one row per model and ``by`` group.

    ``predictions`` maps each model key to its prediction. ``key_schema`` defines the key columns.
    """
    aliases = {key: f"prediction_{i}" for i, key in enumerate(predictions)}
    scored_df = examples.withColumns(
        {aliases[key]: column for key, column in predictions.items()}
    )
    rows = [
        (*key, *_count_confusion_cells(examples, name)) for key, name in aliases.items()
    ]
    schema = ", ".join([key_schema, *[f"{count} bigint" for count in COUNTS]])
    return scored_df.groupBy(*by).agg(stack_rows(rows, schema))


def with_test_size(counts: DataFrame) -> DataFrame:
    """Add ``n_test`` and ``n_late``: how many examples were scored, and how many were late."""
    return counts.withColumns(
        {"n_test": expr("tp + tn + fp + fn"), "n_late": expr("tp + fn")}
    )


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall``, ``f1`` and ``accuracy``. An undefined ratio is null."""
    return counts.withColumns(
        {
            name: expr(f"try_divide({num}, {denom})")
            for name, (num, denom) in _RATIOS.items()
        }
    )


def format_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format metrics to two decimal places, producing one row per input row and ``style``.

    ``percent`` shows the counts and the ratios as percentages; ``fraction`` shows the plain ratios.
    """
    percent_row = [
        "percent",
        *[format_ratio(count) for count in COUNTS],
        *[format_ratio(f"100 * ({num})", denom) for num, denom in _RATIOS.values()],
    ]
    fraction_row = [
        "fraction",
        *[None for _ in COUNTS],
        *[format_ratio(num, denom) for num, denom in _RATIOS.values()],
    ]
    schema = ", ".join(f"{name} string" for name in ("style", *METRICS))
    return counts.select(*keys, stack_rows([percent_row, fraction_row], schema))


def _count_confusion_cells(examples: DataFrame, pred_col: str) -> list[Column]:
    weight = row_weight_sql(examples)
    return [
        expr(
            f"coalesce(sum(IF({pred_col} = {predicted} AND label = {label}, {weight}, 0L)), 0L)"
        )
        for predicted, label in _CONFUSION_CELLS.values()
    ]
