"""Cleaned views of the input tables, shared by the reporting jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gatehold.columns import ALL_FEATURES
from gatehold.models.runs import build_counted_feature_sets
from gatehold.operators.cleaning import clean_flights, clean_weather
from gatehold.operators.features import build_examples, filter_years, label_delays
from gatehold.operators.scaling import Scaler, fit_scaler
from gatehold.operators.weather import get_latest_weather, join_weather
from gatehold.runtime import cut_lineage
from gatehold.settings import Settings
from gatehold.sources.tables import read_table


def read_reports(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the valid weather reports for all airports."""
    return clean_weather(read_table(spark, data_dir, "weather"), strict=settings.strict)


def read_study_reports(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the valid weather reports for the study airports."""
    return clean_weather(
        read_table(spark, data_dir, "weather"), settings.airports, settings.strict
    )


def read_daily_weather(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the latest report per airport and day, materialized once for downstream reuse."""
    return cut_lineage(get_latest_weather(read_reports(spark, data_dir, settings)))


def read_flown_flights(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read and label the flown flights for all airports, including those outside the study."""
    flights = clean_flights(
        read_table(spark, data_dir, "flights"), strict=settings.strict
    )
    return label_delays(flights, settings.late_minutes)


def read_examples(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the labelled examples for the study airports, with the six flight features."""
    return build_examples(read_table(spark, data_dir, "flights"), settings)


def read_joined_examples(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the examples joined to same-day weather reports, with all eleven features."""
    reports = read_study_reports(spark, data_dir, settings)
    return join_weather(
        read_examples(spark, data_dir, settings), reports, carry=["obs_id"]
    )


def read_counted_feature_sets(
    spark: SparkSession, data_dir: str, settings: Settings, years: Sequence[int]
) -> dict[str, DataFrame]:
    """Read the examples for ``years`` as count-weighted training rows, keyed by feature set."""
    examples = filter_years(read_examples(spark, data_dir, settings), *years)
    return build_counted_feature_sets(
        examples, read_study_reports(spark, data_dir, settings)
    )


def read_scaler(spark: SparkSession, data_dir: str, settings: Settings) -> Scaler:
    """Fit a scaler for all eleven features on the training year's joined examples."""
    train = filter_years(
        read_joined_examples(spark, data_dir, settings), settings.train_year
    )
    return fit_scaler(train, ALL_FEATURES)
