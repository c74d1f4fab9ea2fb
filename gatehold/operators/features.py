"""Labels, features and the out-of-time split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from gatehold.columns import ALL_FEATURES, FLIGHT_FEATURES
from gatehold.functions.dates import date_key, days_to_holiday, departure_hour
from gatehold.operators.cleaning import clean_flights
from gatehold.settings import DEFAULTS, Settings

# Source metadata columns, passed through to the examples when present.
_PROVENANCE_COLUMNS = ("record_id", "received_at", "file_name", "file_year")
_DEPARTURE_COLUMNS = (
    "flight_year",
    "flight_date",
    "dep_time",
    "origin",
    "date_key",
    "dep_delay",
)


def label_delays(
    flights: DataFrame, late_minutes: float = DEFAULTS.late_minutes
) -> DataFrame:
    """Add ``label``: 1 for a departure delay of at least ``late_minutes``, else 0."""
    return flights.withColumn(
        "label", (col("dep_delay") >= late_minutes).cast("double")
    )


def extract_flight_features(
    flights: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the join key, delay and six features (cast to DOUBLE) from valid flights."""
    enriched_df = flights.withColumns(
        {
            # Make the key non-nullable so a join's null check does not format every date again.
            "date_key": coalesce(date_key("flight_date"), lit("")),
            "dep_hour": departure_hour("dep_time"),
            "days_to_holiday": days_to_holiday("flight_date", settings.holidays),
        }
    )
    return enriched_df.selectExpr(
        *[name for name in _PROVENANCE_COLUMNS if name in flights.columns],
        *_DEPARTURE_COLUMNS,
        *[f"double({feature}) AS {feature}" for feature in FLIGHT_FEATURES],
    )


def to_examples(flights: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert valid, typed flights to labelled examples."""
    return label_delays(
        extract_flight_features(flights, settings), settings.late_minutes
    )


def build_examples(flights: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build labelled examples from raw flight records without a shuffle. Supports streaming."""
    return to_examples(
        clean_flights(flights, settings.airports, settings.strict), settings
    )


def assemble_features(
    examples: DataFrame, features: Sequence[str] = ALL_FEATURES, as_vector: bool = False
) -> DataFrame:
    """Add ``features``: the given columns in order, as an array or as an MLlib vector."""
    values = array(*features)
    return examples.withColumn(
        "features", array_to_vector(values) if as_vector else values
    )


def with_split(examples: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``split`` (``train``, ``test`` or ``unused``) based on the flight year."""
    year = col("flight_year")
    split = when(year == settings.train_year, "train").when(
        year == settings.test_year, "test"
    )
    return examples.withColumn("split", split.otherwise("unused"))


def filter_years(examples: DataFrame, *years: int) -> DataFrame:
    """Filter examples by flight year. The predicate is pushed down for partition pruning."""
    return examples.where(col("flight_year").isin(*years))


def row_weight_sql(examples: DataFrame) -> str:
    """Return SQL for a row's frequency weight: ``copies`` if that column exists, else 1."""
    return "copies" if "copies" in examples.columns else "1L"
