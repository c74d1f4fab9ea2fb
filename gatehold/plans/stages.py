"""Individual preprocessing stages, each run over a full table so its output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehold.columns import (
    ALL_FEATURES,
    FLIGHT_FEATURES,
    FLIGHT_INTEGER_FIELDS,
    FLIGHT_DOUBLE_FIELDS,
    STUDY_FLIGHT_FIELDS,
    WEATHER_MEASURES,
)
from gatehold.functions import dates
from gatehold.operators import cleaning, features, scaling
from gatehold.operators.preview import first_rows
from gatehold.plans.inputs import (
    read_examples,
    read_flown_flights,
    read_joined_examples,
    read_reports,
)
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.tables import read_table


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight study fields as raw strings, excluding repeated header rows."""
    flights_df = read_table(spark, data_dir, "flights").select(
        "record_id", *STUDY_FLIGHT_FIELDS
    )
    return cleaning.drop_header_rows(flights_df, cleaning.FLIGHT_HEADER)


def drop_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from ``drop_header_rows`` whose cancellation flag is exactly ``0``."""
    return cleaning.drop_cancelled(drop_header_rows(spark, data_dir))


def filter_origins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows from ``drop_cancelled`` that depart from a configured airport."""
    return cleaning.filter_origins(drop_cancelled(spark, data_dir), settings.airports)


def cast_numeric(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cast the numeric fields from ``filter_origins`` and add a ``reason`` to invalid rows."""
    validated_df = cleaning.validate_flights(
        filter_origins(spark, data_dir, settings), settings.strict
    )
    return validated_df.select(
        "record_id", *FLIGHT_INTEGER_FIELDS, *FLIGHT_DOUBLE_FIELDS, "reason"
    )


def departure_hour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each flown flight's scheduled ``hhmm`` time and the hour extracted from it."""
    hour = dates.departure_hour("dep_time").alias("dep_hour")
    return read_flown_flights(spark, data_dir, settings).select(
        "record_id", "dep_time", hour
    )


def date_key(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each flown flight's date and the date string used as its weather join key."""
    join_key = dates.date_key("flight_date").alias("date_key")
    return read_flown_flights(spark, data_dir, settings).select(
        "record_id", "flight_date", join_key
    )


def days_to_holiday(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each flown flight's date and the number of days to the nearest holiday."""
    days = dates.days_to_holiday("flight_date", settings.holidays).alias(
        "days_to_holiday"
    )
    return read_flown_flights(spark, data_dir, settings).select(
        "record_id", "flight_date", days
    )


def label_delays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each flown flight's departure delay and its late/on-time label."""
    return read_flown_flights(spark, data_dir, settings).select(
        "record_id", "dep_delay", "label"
    )


def flight_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the flight side of the weather join: join keys, delay and six features."""
    examples_df = read_examples(spark, data_dir, settings)
    return examples_df.select(
        "record_id", "origin", "date_key", "dep_delay", *FLIGHT_FEATURES
    )


def weather_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weather side of the weather join: join keys and five measures."""
    reports_df = read_reports(spark, data_dir, settings)
    return reports_df.select("obs_id", "airport", "date_key", *WEATHER_MEASURES)


def join_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join flights to weather and return the delay and eleven features, without the label."""
    joined_df = read_joined_examples(spark, data_dir, settings)
    return joined_df.select("record_id", "obs_id", "dep_delay", *ALL_FEATURES)


def assemble_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each joined example's label and feature array. The array never includes the delay."""
    assembled_df = features.assemble_features(
        read_joined_examples(spark, data_dir, settings)
    )
    return assembled_df.select("record_id", "obs_id", "label", "features")


def apply_scaler(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return flight feature arrays for all years, standardised with training-year statistics."""
    examples_df = read_examples(spark, data_dir, settings)
    scaler = scaling.fit_scaler(
        features.filter_years(examples_df, settings.train_year), FLIGHT_FEATURES
    )
    scaled_df = features.assemble_features(
        scaler.transform(examples_df), FLIGHT_FEATURES
    )
    return scaled_df.select("record_id", "flight_year", "label", "features")


def preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, n_rows: int = 50
) -> DataFrame:
    """Return the first training-year rows from ``apply_scaler``, ordered by ``record_id``."""
    train_df = features.filter_years(
        apply_scaler(spark, data_dir, settings), settings.train_year
    )
    return first_rows(train_df.drop("flight_year"), ["record_id"], n_rows)
