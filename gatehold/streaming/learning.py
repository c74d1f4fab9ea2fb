"""Streaming jobs that apply, monitor and train classifiers. Weather and model inputs are static."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, date_sub, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from gatehold.columns import ALL_FEATURES
from gatehold.functions.dates import format_year_month
from gatehold.functions.statistics import log_loss
from gatehold.models.linear import LinearModel
from gatehold.models.scoring import score_linear
from gatehold.models.store import ModelStore
from gatehold.operators.cleaning import clean_weather
from gatehold.operators.features import build_examples, filter_years
from gatehold.operators.metrics import COUNTS, confusion_counts, with_ratios
from gatehold.operators.scaling import Scaler
from gatehold.operators.weather import join_weather, with_prior_weather
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.tables import create_local_dataframe
from gatehold.streaming.sinks import for_each_batch, open_output_table

_PREDICTION_SCHEMA = (
    "model_name string, record_id bigint, obs_id bigint,"
    " label double, probability double, prediction double"
)
_WINDOW_SCHEMA = (
    "model_name string, window_start date, tp bigint, tn bigint, fp bigint, fn bigint,"
    " precision double, recall double, f1 double, accuracy double"
)


def stream_score_flights(
    flights: DataFrame,
    weather: DataFrame,
    models: ModelStore,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each linear model's prediction for each flight, using weather known at departure.

    Flights without such weather are kept with a null prediction. The job is stateless.
    """
    reports = clean_weather(weather, settings.airports, settings.strict)
    examples = with_prior_weather(build_examples(flights, settings), reports)
    table = open_output_table(flights.sparkSession, output, _PREDICTION_SCHEMA)

    def write_batch(rows: DataFrame, batch_name: str) -> None:
        predictions = models.apply(
            lambda chunk: score_linear(rows, chunk.linear())
        ).selectExpr(
            "model_name",
            "record_id",
            "obs_id",
            "label",
            "IF(obs_id IS NULL, NULL, probability) AS probability",
            "IF(obs_id IS NULL, NULL, prediction) AS prediction",
        )
        table.append(predictions, batch_name)

    inputs = examples.select("record_id", "obs_id", "label", *ALL_FEATURES)
    return for_each_batch(inputs, write_batch, output, interval)


def stream_model_monitor(
    flights: DataFrame,
    weather: DataFrame,
    models: ModelStore,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain each linear model's metrics over ``received_at`` windows that slide by one day.

    Each batch's confusion counts are added to those in the table, so the job needs no other state.
    """
    reports = clean_weather(weather, settings.airports, settings.strict)
    examples = join_weather(build_examples(flights, settings), reports)
    table = open_output_table(
        flights.sparkSession, output, _WINDOW_SCHEMA, "window_start"
    )

    def aggregate_metrics(counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in COUNTS]
        return with_ratios(counts.groupBy("model_name", "window_start").agg(*sums))

    def write_batch(rows: DataFrame, batch_name: str) -> None:
        daily_counts = models.apply(
            lambda chunk: confusion_counts(
                score_linear(rows, chunk.linear()), ["model_name", "day"]
            )
        )
        window_starts = explode(sequence(date_sub("day", window_days - 1), "day"))
        metrics = with_ratios(
            daily_counts.withColumn("window_start", window_starts).drop("day")
        )
        months = table.months_of(rows.select(window_starts.alias("window_start")))
        table.merge(metrics, months, aggregate_metrics, batch_name)

    inputs = examples.selectExpr("date(received_at) AS day", "label", *ALL_FEATURES)
    return for_each_batch(inputs, write_batch, output, interval)


class _MonthState(NamedTuple):
    """The running training state for one month. All its rows are scored with ``start_weights``."""

    received_month: str
    n_rows: int
    log_loss: float
    weights: list[float]
    start_weights: list[float]


_MONTH_SCHEMA = (
    "received_month string, n_rows bigint, log_loss double,"
    " weights array<double>, start_weights array<double>"
)


def stream_online_logistic(
    flights: DataFrame,
    weather: DataFrame,
    scaler: Scaler,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Train a logistic regression model with one gradient step per month of ``received_at``.

    The table has one row per month: the ``log_loss`` of its flights before the gradient step, and
    the ``weights`` after it. The latest row is updated until its month ends. The feed must arrive
    in month order; the job fails rather than skip a late record from a closed month.
    """
    spark = flights.sparkSession
    table = open_output_table(spark, output, _MONTH_SCHEMA)

    def train(rows: DataFrame, batch_name: str) -> None:
        if batch_name in table.batches:
            return
        history = sorted(_MonthState(*row) for row in table.read().collect())
        for year_month in sorted(
            rows.agg(collect_set("received_month")).collect()[0][0]
        ):
            if history and year_month < history[-1].received_month:
                raise ValueError(
                    f"flights of {year_month} came after {history[-1].received_month}"
                )
            if not history or year_month > history[-1].received_month:
                weights = (
                    history[-1].weights if history else [0.0] * len(scaler.features)
                )
                history.append(_MonthState(year_month, 0, 0.0, weights, weights))
            month_df = rows.where(f"received_month = '{year_month}'")
            history[-1] = _update_month_state(month_df, history[-1], scaler.features)
        table.overwrite(
            create_local_dataframe(spark, history, _MONTH_SCHEMA).coalesce(1),
            batch_name,
        )

    examples = filter_years(
        build_examples(flights, settings), settings.train_year, settings.test_year
    )
    reports = clean_weather(weather, settings.airports, settings.strict)
    scaled = scaler.transform(join_weather(examples, reports))
    month = format_year_month("received_at").alias("received_month")
    return for_each_batch(
        scaled.select(month, "label", *scaler.features), train, output, interval
    )


def _update_month_state(
    rows: DataFrame, state: _MonthState, features: tuple[str, ...]
) -> _MonthState:
    """Update a month's running mean loss and mean gradient step with new rows."""
    margin = LinearModel(features, tuple(state.start_weights)).margin_sql()
    scored = rows.selectExpr(
        "*", f"{margin} AS margin", "label - 1 / (1 + exp(-margin)) AS error"
    )
    gradient_expr = expr(
        f"array({', '.join(f'sum(error * {name})' for name in features)})"
    )
    sums = scored.agg(count("*"), F.sum(log_loss("margin", "label")), gradient_expr)
    n_new, loss_sum, gradient_sum = sums.collect()[0]

    n_rows = state.n_rows + n_new
    start_weights = np.array(state.start_weights)
    step = (state.n_rows * (state.weights - start_weights) + gradient_sum) / n_rows
    return state._replace(
        n_rows=n_rows,
        log_loss=(state.n_rows * state.log_loss + loss_sum) / n_rows,
        weights=(start_weights + step).tolist(),
    )
