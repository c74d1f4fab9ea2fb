"""Jobs that extend the study with schedule-based forecasts, extra features and more models."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from gatehold.columns import FEATURE_SETS, FLIGHT_INTEGER_FIELDS, WEATHER_MEASURES
from gatehold.functions.dates import days_to_holiday, departure_hour
from gatehold.functions.shapes import stack_rows
from gatehold.functions.statistics import root_mean_square
from gatehold.models.pipelines import (
    fit_boosted_trees,
    fit_categorical_logistic,
    has_both_labels,
    with_probability,
)
from gatehold.models.regression import fit_least_squares
from gatehold.models.scoring import score_linear
from gatehold.models.store import ModelStore
from gatehold.models.training_set import (
    TrainingSet,
    count_duplicates,
    count_flight_examples,
)
from gatehold.operators.cleaning import validate_flights
from gatehold.operators.features import extract_flight_features, filter_years
from gatehold.operators.history import (
    compute_history_stats,
    with_event_minutes,
    with_previous_delay,
    with_recent_late_rate,
)
from gatehold.operators.versions import (
    FLIGHT_KEY,
    FLIGHT_VERSION,
    get_latest_versions,
    filter_valid_flight_keys,
)
from gatehold.operators.weather import (
    join_weather,
    with_daily_weather,
    with_prior_weather,
)
from gatehold.operators.weather_series import fill_gaps, get_daily_observations
from gatehold.plans.inputs import (
    read_counted_feature_sets,
    read_daily_weather,
    read_examples,
    read_flown_flights,
    read_joined_examples,
    read_reports,
    read_study_reports,
)
from gatehold.runtime import (
    cached,
    cut_lineage,
    map_concurrently,
    make_temp_path,
    scratch_folder,
)
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.tables import create_local_dataframe, read_table, write_table

CATEGORICAL_FEATURES = (
    "origin",
    "dest",
    "carrier",
    "flight_month",
    "day_of_week",
    "dep_hour",
)
_NUMERIC_FLIGHT_FEATURES = ("distance", "days_to_holiday")
_NUMERIC_FEATURE_SETS = {
    "flight": _NUMERIC_FLIGHT_FEATURES,
    "weather": (*_NUMERIC_FLIGHT_FEATURES, *WEATHER_MEASURES),
}
_PREDICTION_SCHEMA = "label double, probability double, prediction double"


def daily_delay_outlook(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Forecast late departures per airport and day from the schedule and prior weather.

    The schedule is the latest version of every flight, including cancelled ones; no outcome column
    is read. Flights with no weather available at departure are left unscored. Writes per-flight
    probabilities for each stored linear model to ``<output>/flights`` and the daily aggregates to
    ``<output>/days``.
    """
    output = output or make_temp_path(spark, "outlook")
    masked_flights = read_table(spark, data_dir, "flights").withColumn(
        "dep_delay", lit("0")
    )
    records = filter_valid_flight_keys(validate_flights(masked_flights)).selectExpr(
        *FLIGHT_KEY,
        *FLIGHT_VERSION,
        *FLIGHT_INTEGER_FIELDS,
        "distance",
        "reason IS NULL AS is_valid",
    )
    schedule = get_latest_versions(records, FLIGHT_KEY, FLIGHT_VERSION).where(
        "is_valid"
    )
    examples = with_prior_weather(
        extract_flight_features(schedule.withColumn("dep_delay", lit(None)), settings),
        read_reports(spark, data_dir, settings),
    )
    models = ModelStore.in_tables(spark, data_dir)
    scored = models.apply(
        lambda model_batch: score_linear(examples, model_batch.linear())
    ).selectExpr(
        "model_name",
        "record_id",
        "origin",
        "flight_date",
        "IF(obs_id IS NULL, NULL, probability) AS probability",
        "IF(obs_id IS NULL, NULL, prediction) AS prediction",
    )
    flight_scores = write_table(scored, f"{output}/flights")
    daily_forecast = flight_scores.groupBy("model_name", "origin", "flight_date").agg(
        expr("count(*) AS n_scheduled"),
        expr("count(probability) AS n_scored"),
        expr("count_if(prediction = 1) AS n_warned"),
        expr("sum(probability) AS expected_late"),
        expr("max(probability) AS max_probability"),
    )
    return write_table(daily_forecast, f"{output}/days")


def recent_delay_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    origin_period: timedelta = timedelta(hours=24),
    carrier_period: timedelta = timedelta(days=7),
    route_period: timedelta = timedelta(days=28),
    aircraft_period: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Write recent-delay features by origin, carrier, route and aircraft for each flown flight.

    To avoid data leakage, features only use earlier-scheduled flights within the lookback period
    that were received by the flight's own scheduled departure. Null, empty and ``NA`` keys never
    match.
    """
    key_cols = ("origin", "dest", "carrier", "tail_num")
    flight_events = with_event_minutes(
        read_flown_flights(spark, data_dir, settings)
    ).select(*FLIGHT_VERSION, *key_cols, "due", "known", "dep_delay", "label")
    lookbacks = {
        "aircraft": (["tail_num"], aircraft_period),
        "carrier": (["carrier"], carrier_period),
        "route": (["origin", "dest"], route_period),
        "origin": (["origin"], origin_period),
    }
    with scratch_folder(spark, "history") as scratch_dir:
        flights = write_table(flight_events, f"{scratch_dir}/flights")
        history_stats = compute_history_stats(flights, lookbacks)
        features = with_previous_delay(
            flights,
            *lookbacks["aircraft"],
            flights,
            same_rows=True,
            traffic=history_stats["aircraft"],
        ).drop("tail_num", "received_at", "dep_delay")
        for name in ("carrier", "route", "origin"):
            keys, period = lookbacks[name]
            features = with_recent_late_rate(
                features,
                keys,
                period,
                name,
                flights,
                same_rows=True,
                traffic=history_stats[name],
            ).drop(keys[-1])
        feature_cols = [
            f"{name}_{metric}"
            for name in ("origin", "carrier", "route")
            for metric in ("flights", "late_rate")
        ]
        result = features.select("record_id", "label", *feature_cols, "previous_delay")
        return write_table(result, output or make_temp_path(spark, "recent-delays"))


def repair_weather_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    first_day: date = date(2007, 1, 1),
    last_day: date = date(2008, 12, 31),
) -> DataFrame:
    """Write a gap-filled daily weather series per airport, with daily flight counts.

    The stored table also flags imputed values in ``<measure>_filled`` columns.
    """
    series = fill_gaps(
        get_daily_observations(read_table(spark, data_dir, "weather")),
        first_day,
        last_day,
    )
    flight_counts = (
        read_flown_flights(spark, data_dir, settings)
        .groupBy(col("origin").alias("airport"), col("flight_date").alias("obs_date"))
        .agg(count("*").alias("n_flights"))
    )
    flag_cols = [f"{name}_filled" for name in WEATHER_MEASURES]
    with_fill_count = series.withColumn(
        "n_filled", expr(" + ".join(f"int({flag})" for flag in flag_cols))
    )
    result = with_fill_count.join(
        flight_counts, ["airport", "obs_date"], "left"
    ).fillna(0, "n_flights")
    return write_table(result, output or make_temp_path(spark, "weather-series")).drop(
        *flag_cols
    )


def categorical_delay_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each test flight's delay probability with a logistic regression over all airports.

    Origin, destination, carrier, month, weekday and hour are categorical. The ``feature_set``
    ``flight`` adds distance and days to a holiday, and ``weather`` also adds the daily measures.
    Both use only flights with weather. Returns no rows unless the training data has both labels.
    """
    flights = read_flown_flights(spark, data_dir, settings).withColumns(
        {
            "dep_hour": departure_hour("dep_time"),
            "days_to_holiday": days_to_holiday("flight_date", settings.holidays).cast(
                "double"
            ),
        }
    )
    daily_weather = read_daily_weather(spark, data_dir, settings)
    input_cols = ["flight_date", *CATEGORICAL_FEATURES, *_NUMERIC_FLIGHT_FEATURES]
    train_counts = count_duplicates(
        filter_years(flights, settings.train_year), input_cols
    )
    test_flights = filter_years(flights, settings.test_year).select(
        "record_id", "label", *input_cols
    )
    train, test = (
        with_daily_weather(df, daily_weather).where("obs_id IS NOT NULL")
        for df in (train_counts, test_flights)
    )

    def fit_and_predict(feature_set: str) -> DataFrame:
        model = fit_categorical_logistic(
            train, CATEGORICAL_FEATURES, _NUMERIC_FEATURE_SETS[feature_set]
        )
        return with_probability(test, model).withColumn("feature_set", lit(feature_set))

    with cached(train):
        results = map_concurrently(
            spark,
            fit_and_predict,
            _NUMERIC_FEATURE_SETS if has_both_labels(train) else [],
        )
    return _union_results(
        spark, results, f"feature_set string, record_id bigint, {_PREDICTION_SCHEMA}"
    )


def regress_delay_minutes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and evaluate least-squares models of the delay in minutes, with and without weather.

    Both feature sets use the same joined rows. ``baseline_rmse`` is the test error of always
    predicting the mean training delay. Returns no rows if the training set is empty.
    """
    schema = (
        "feature_set string, n_train bigint, n_test bigint, intercept double,"
        " weights array<double>, train_rmse double, test_rmse double, test_mae double,"
        " baseline_rmse double"
    )
    years = (settings.train_year, settings.test_year)
    flights = filter_years(read_examples(spark, data_dir, settings), *years)
    weighted_flights = count_flight_examples(flights, keep=["flight_year", "dep_delay"])
    examples = cut_lineage(
        join_weather(weighted_flights, read_study_reports(spark, data_dir, settings))
    )
    train = filter_years(examples, settings.train_year)
    mean_delay = train.selectExpr("sum(copies * dep_delay) / sum(copies)").collect()[0][
        0
    ]
    if mean_delay is None:
        return create_local_dataframe(spark, [], schema)
    train_weight, test_weight = (
        expr(f"IF(flight_year = {year}, copies, NULL)") for year in years
    )

    def fit_and_evaluate(feature_set: str) -> tuple[str | float | Column, ...]:
        model = fit_least_squares(train, FEATURE_SETS[feature_set], "dep_delay")
        residual = col("dep_delay") - model.margin()
        return (
            feature_set,
            F.sum(train_weight),
            coalesce(F.sum(test_weight), lit(0)),
            model.intercept,
            lit(list(model.weights)),
            root_mean_square(residual, train_weight),
            root_mean_square(residual, test_weight),
            F.sum(test_weight * F.abs(residual)) / F.sum(test_weight),
            root_mean_square(col("dep_delay") - mean_delay, test_weight),
        )

    return examples.agg(
        stack_rows(map_concurrently(spark, fit_and_evaluate, FEATURE_SETS), schema)
    )


def predict_boosted_trees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict test flights' delay probabilities using 20 boosted trees, with and without weather.

    A ``run`` is skipped unless its training data has both labels.
    """
    train = read_counted_feature_sets(spark, data_dir, settings, [settings.train_year])
    test = {
        "flight": read_examples(spark, data_dir, settings).selectExpr(
            "*", "0L AS obs_id"
        ),
        "weather": read_joined_examples(spark, data_dir, settings),
    }

    def fit_and_predict(run: str) -> DataFrame:
        training_set = TrainingSet.of(train[run], FEATURE_SETS[run])
        model = fit_boosted_trees(training_set, n_bundles=settings.models.tree_bundles)
        scored = with_probability(filter_years(test[run], settings.test_year), model)
        return scored.withColumn("run", lit(run))

    runs = [run for run in train if has_both_labels(train[run])]
    results = map_concurrently(spark, fit_and_predict, runs)
    return _union_results(
        spark,
        results,
        f"run string, record_id bigint, obs_id bigint, {_PREDICTION_SCHEMA}",
    )


def _union_results(
    spark: SparkSession, results: list[DataFrame], schema: str
) -> DataFrame:
    empty_df = create_local_dataframe(spark, [], schema)
    return reduce(
        DataFrame.union, [df.select(empty_df.columns) for df in results], empty_df
    )
