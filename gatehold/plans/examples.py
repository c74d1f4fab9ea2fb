"""Jobs that prepare labelled examples: flight-only, joined to weather, scaled, split and exported."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gatehold.columns import (
    ALL_FEATURES,
    FEATURE_SETS,
    FLIGHT_FEATURES,
    WEATHER_MEASURES,
)
from gatehold.functions.numbers import format_doubles_as_csv
from gatehold.operators import scaling
from gatehold.operators.features import filter_years, with_split
from gatehold.operators.holidays import with_calendar_distances
from gatehold.operators.preview import first_rows
from gatehold.operators.weather import (
    join_weather,
    with_daily_weather,
    with_prior_weather,
)
from gatehold.plans.inputs import (
    read_daily_weather,
    read_examples,
    read_flown_flights,
    read_joined_examples,
    read_reports,
    read_study_reports,
)
from gatehold.runtime import cut_lineage, make_temp_path
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.tables import create_local_dataframe, read_table, write_table

_EXAMPLE_COLUMNS = ("flight_year", "origin", "date_key", "dep_delay", "label")
_SPLITS = ("train", "test", "unused")


def flight_examples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one labelled example with six features per flown flight from the study airports."""
    examples = read_examples(spark, data_dir, settings)
    return examples.select("record_id", *_EXAMPLE_COLUMNS, *FLIGHT_FEATURES)


def weather_examples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one eleven-feature example per flight and weather report, joined on origin and date."""
    joined = read_joined_examples(spark, data_dir, settings)
    return joined.select("record_id", "obs_id", *_EXAMPLE_COLUMNS, *ALL_FEATURES)


def join_weather_by_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join each flown flight to the latest weather report for its origin and date."""
    flown_flights = read_flown_flights(spark, data_dir, settings)
    flights = flown_flights.select(
        "record_id", "origin", "flight_date", "dep_delay", "label"
    )
    return with_daily_weather(flights, read_daily_weather(spark, data_dir, settings))


def join_prior_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join each flown flight to the latest weather known as of its scheduled departure."""
    flown_flights = read_flown_flights(spark, data_dir, settings)
    flights = flown_flights.select("record_id", "origin", "flight_date", "dep_time")
    return with_prior_weather(flights, read_reports(spark, data_dir, settings)).drop(
        "dep_time"
    )


def holiday_distance_by_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute days to the nearest holiday for each example and calendar in ``holiday_calendars``."""
    flights = read_examples(spark, data_dir, settings).select(
        "record_id", "flight_date"
    )
    distances = with_calendar_distances(
        flights, read_table(spark, data_dir, "holiday_calendars")
    )
    return distances.select(
        "record_id", "calendar_name", "flight_date", "days_to_holiday"
    )


def fit_scaler(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the training mean and standard deviation of each feature, per feature set."""

    def compute_train_stats(feature_set: str, examples: DataFrame) -> DataFrame:
        train = filter_years(examples, settings.train_year)
        stats = scaling.feature_statistics(train, FEATURE_SETS[feature_set])
        return stats.withColumns(
            {"feature_set": lit(feature_set), "n_train": col("n_rows")}
        )

    flight_stats = compute_train_stats(
        "flight", read_examples(spark, data_dir, settings)
    )
    all_stats = flight_stats.unionByName(
        compute_train_stats("weather", read_joined_examples(spark, data_dir, settings))
    )
    return all_stats.select(
        "feature_set", "feature", "feature_no", "n_train", "mean", "std"
    )


def scaled_flight_examples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return training and test flight examples, standardised with training-year statistics."""
    scaled = _standardise(
        read_examples(spark, data_dir, settings), FLIGHT_FEATURES, settings
    )
    return scaled.select("record_id", "split", "label", *FLIGHT_FEATURES)


def scaled_weather_examples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return joined training and test examples, standardised with post-join training statistics."""
    scaled = _standardise(
        read_joined_examples(spark, data_dir, settings), ALL_FEATURES, settings
    )
    return scaled.select("record_id", "obs_id", "split", "label", *ALL_FEATURES)


def split_by_year(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the training and test sets, and return their size and class balance.

    The examples are written to ``<output>/<feature set>/split=<train|test|unused>``.
    """
    output = output or make_temp_path(spark, "splits")
    examples = with_split(
        read_examples(spark, data_dir, settings).drop("received_at"), settings
    )
    flight_df = write_table(examples, f"{output}/flight", ["split"])
    joined = join_weather(
        flight_df, read_study_reports(spark, data_dir, settings), carry=["obs_id"]
    )
    weather_df = write_table(joined, f"{output}/weather", ["split"])

    def summarise_splits(
        feature_set: str, df: DataFrame, record_count_sql: str
    ) -> DataFrame:
        return df.groupBy(lit(feature_set).alias("feature_set"), "split").agg(
            expr("count(*) AS n_rows"),
            expr(f"{record_count_sql} AS n_records"),
            expr("count_if(label = 1) AS n_late"),
            expr("avg(label) AS late_rate"),
            expr("min(flight_date) AS first_date"),
            expr("max(flight_date) AS last_date"),
        )

    # Only the join can duplicate a record, so skip the distinct count's shuffle for the flight set.
    split_stats = summarise_splits("flight", flight_df, "count(*)").unionByName(
        summarise_splits("weather", weather_df, "count(DISTINCT record_id)")
    )
    split_keys = [
        (feature_set, split) for feature_set in FEATURE_SETS for split in _SPLITS
    ]
    all_splits = create_local_dataframe(
        spark, split_keys, "feature_set string, split string"
    )
    report = all_splits.join(split_stats, ["feature_set", "split"], "left")
    return report.fillna(0, ["n_rows", "n_records", "n_late"])


def render_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Export each joined example as a comma-separated line: the delay, then the features.

    The text files are written to ``<output>/flight_year=<year>``.
    """
    feature_text = format_doubles_as_csv(["dep_delay", *ALL_FEATURES]).alias(
        "feature_text"
    )
    joined = read_joined_examples(spark, data_dir, settings)
    lines = cut_lineage(
        joined.select("record_id", "obs_id", "flight_year", feature_text)
    )
    writer = lines.select("flight_year", "feature_text").write.partitionBy(
        "flight_year"
    )
    writer.text(output or make_temp_path(spark, "feature-lines"))
    return lines


def preview_stages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a deterministic text preview of the first rows of each preparation stage."""

    def preview_stage(
        name: str,
        df: DataFrame,
        order_by: Sequence[str],
        n_rows: int,
        value_columns: Sequence[str],
    ) -> DataFrame:
        renamed = df.withColumnRenamed("origin", "airport")
        preview = first_rows(
            renamed.select(*order_by, "airport", "date_key", *value_columns),
            order_by,
            n_rows,
        )
        feature_text = format_doubles_as_csv(value_columns).alias("feature_text")
        return preview.select(
            lit(name).alias("stage"), "row_no", "airport", "date_key", feature_text
        )

    examples = read_examples(spark, data_dir, settings)
    reports = read_reports(spark, data_dir, settings)
    joined = read_joined_examples(spark, data_dir, settings)
    flight_columns = ["dep_delay", *FLIGHT_FEATURES]
    joined_columns = ["dep_delay", *ALL_FEATURES]
    train = filter_years(examples, settings.train_year)
    previews = [
        preview_stage(
            f"flight_{settings.train_year}", train, ["record_id"], 5, flight_columns
        ),
        preview_stage("weather", reports, ["obs_id"], 50, WEATHER_MEASURES),
    ]
    for year in (settings.train_year, settings.test_year):
        year_df = filter_years(joined, year)
        previews.append(
            preview_stage(
                f"joined_{year}", year_df, ["record_id", "obs_id"], 50, joined_columns
            )
        )
    return reduce(DataFrame.unionByName, previews)


def _standardise(
    examples: DataFrame, features: Sequence[str], settings: Settings
) -> DataFrame:
    scaler = scaling.fit_scaler(filter_years(examples, settings.train_year), features)
    train_and_test = filter_years(examples, settings.train_year, settings.test_year)
    return scaler.transform(with_split(train_and_test, settings))
