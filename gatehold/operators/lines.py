"""CSV line filtering and validation, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gatehold.operators.cleaning import (
    validate_flights,
    validate_weather,
    filter_invalid_rows,
    select_departures,
)
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.csv_files import split_flight_lines, split_weather_lines

QUARANTINE_SCHEMA = "file_name string, reason string, raw_line string"


def validate_flight_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse operated flights from the configured airports, setting ``reason`` on invalid rows."""
    departures = select_departures(split_flight_lines(lines), settings.airports)
    return _nullify_valid_raw_lines(validate_flights(departures, settings.strict))


def validate_weather_lines(
    lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse weather lines, skipping blanks and headers and setting ``reason`` on invalid rows."""
    return _nullify_valid_raw_lines(
        validate_weather(split_weather_lines(lines), settings.strict)
    )


def select_quarantine_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid raw lines with their source file and rejection reason."""
    return filter_invalid_rows(validated_df).select("file_name", "reason", "raw_line")


def _nullify_valid_raw_lines(validated_df: DataFrame) -> DataFrame:
    """Null out ``raw_line`` on valid rows. It dominates row size and only quarantine needs it."""
    return validated_df.withColumn(
        "raw_line", expr("IF(reason IS NULL, NULL, raw_line)")
    )
