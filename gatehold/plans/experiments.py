"""Experiments that measure the effect of weather using sets of logistic regression models.

All models in an experiment are fitted together, sharing a few passes over deduplicated,
count-weighted rows. They use unscaled features and no regularisation.
"""

from __future__ import annotations

from collections.abc import Collection, Hashable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from gatehold.columns import (
    ALL_FEATURES,
    FEATURE_SETS,
    FLIGHT_FEATURES,
    WEATHER_MEASURES,
)
from gatehold.models.newton import INTERCEPT, Objective, FitSpec, fit_models
from gatehold.models.training_set import TrainingSet, count_duplicates
from gatehold.models.uncertainty import compute_clustered_standard_errors
from gatehold.operators.features import filter_years
from gatehold.operators.metrics import (
    METRICS,
    confusion_by_model,
    with_ratios,
    with_test_size,
)
from gatehold.operators.parts import collect_bounded, run_in_key_chunks
from gatehold.operators.weather import (
    get_latest_weather,
    with_daily_weather,
    with_prior_weather,
)
from gatehold.plans.inputs import (
    read_counted_feature_sets,
    read_examples,
    read_study_reports,
)
from gatehold.runtime import cached, cut_lineage
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.tables import create_local_dataframe

# An experiment's models are sent to every task, so above these limits airports are run in chunks.
MAX_SEGMENTS = 50_000
MAX_FOLDS = 100

_FOLD_COLUMNS = ("n_train", "n_test", "n_late", "train_loss", *METRICS)


def weather_ablation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit on the same flights with weather measures dropped, to estimate their contribution.

    ``likelihood_ratio`` compares each variant with the full model. If the dropped measures carry
    no signal, it follows a chi-square distribution with one degree of freedom per dropped measure.
    Every variant includes an intercept, so that no measure can act as a proxy for it.
    """
    variants = {"all": ALL_FEATURES, "no_weather": FLIGHT_FEATURES}
    for measure in WEATHER_MEASURES:
        variants[f"no_{measure}"] = tuple(
            name for name in ALL_FEATURES if name != measure
        )
    fit_specs = {
        name: FitSpec((*features, INTERCEPT)) for name, features in variants.items()
    }

    train = read_counted_feature_sets(spark, data_dir, settings, [settings.train_year])[
        "weather"
    ]
    with cached(train):
        n_train = TrainingSet.of(train, ALL_FEATURES).n_rows
        # Use a tight tolerance: the likelihood ratio scales any mean loss error by the row count.
        objective = Objective(tolerance=0.01 / max(n_train, 1_000_000))
        models = fit_models(train, fit_specs, objective=objective)
    losses = {name: model.loss for name, model in models.items()}
    rows = [
        (name, len(variants[name]), n_train, loss, 2 * n_train * (loss - losses["all"]))
        for name, loss in losses.items()
    ]
    schema = "variant string, n_features int, n_train bigint, train_loss double, likelihood_ratio double"
    return create_local_dataframe(spark, rows, schema)


def weather_odds_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the odds ratio of a late departure for a one-unit increase in each feature.

    The ratios come from one regression with an intercept, fitted on the training year; ``low`` and
    ``high`` bound their 95% confidence intervals. Flights from the same airport on the same day
    share weather and disruptions, so standard errors are clustered by airport and day.
    """
    train = read_counted_feature_sets(spark, data_dir, settings, [settings.train_year])[
        "weather"
    ]
    with cached(train):
        model = fit_models(train, {"all": FitSpec((*ALL_FEATURES, INTERCEPT))}).get(
            "all"
        )
        std_errors = (
            compute_clustered_standard_errors(model, train, ["origin", "date_key"])
            if model
            else []
        )
    rows = zip(ALL_FEATURES, model.weights if model else [], std_errors)
    return create_local_dataframe(
        spark, rows, "feature string, weight double, std_error double"
    ).selectExpr(
        "*",
        "exp(weight) AS odds_ratio",
        "exp(weight - 1.96 * std_error) AS low",
        "exp(weight + 1.96 * std_error) AS high",
        "coalesce(low > 1 OR high < 1, false) AS significant",
    )


def logistic_per_airport(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit one flight-and-weather model per airport that has both late and on-time flights.

    Covers all origins, not just the study airports, without shuffling an airport's rows to a
    single task.
    """
    all_airport_settings = replace(settings, airports=None)
    train = read_counted_feature_sets(
        spark, data_dir, all_airport_settings, [settings.train_year]
    )["weather"]
    with cached(train):
        return run_in_key_chunks(
            lambda chunk_filter: _fit_per_airport(train.where(chunk_filter)),
            key="origin",
        )


def airport_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether weather helps at unseen airports with leave-one-airport-out cross-validation.

    For each ``held_out`` airport, models are fitted on the other airports' training year and
    evaluated on its test year. Both feature sets use the same joined rows.
    """
    years = [settings.train_year, settings.test_year]
    examples = read_counted_feature_sets(spark, data_dir, settings, years)["weather"]

    def cross_validate_chunk(chunk_filter: Column) -> DataFrame:
        origins = examples.where(chunk_filter).select("origin").distinct()
        airports = {
            row.origin for row in collect_bounded(origins, MAX_FOLDS, "airports")
        }
        # Airport codes are never empty, so "" is a safe sentinel for airports outside this chunk.
        segmented = examples.withColumn(
            "segment", when(chunk_filter, col("origin")).otherwise("")
        )
        folds = {airport: airports - {airport} | {""} for airport in sorted(airports)}
        train, test = (filter_years(segmented, year) for year in years)
        return _cross_validate(train, test, "segment", "string", folds, FEATURE_SETS)

    results = run_in_key_chunks(cross_validate_chunk, key="origin")
    return results.selectExpr(
        "fold AS held_out", "variant AS feature_set", *_FOLD_COLUMNS
    )


def rolling_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether weather helps in all seasons with a rolling-window backtest.

    Each month of the test year is scored by models trained on the preceding twelve months. Both
    feature sets use the same joined rows.
    """
    years = [settings.test_year - 1, settings.test_year]
    examples = read_counted_feature_sets(spark, data_dir, settings, years)["weather"]
    month_index_sql = f"(flight_year - {settings.test_year}) * 12 + int(flight_month)"
    folds = {month: range(month - 12, month) for month in range(1, 13)}
    test = filter_years(examples, settings.test_year)
    results = _cross_validate(
        examples, test, month_index_sql, "int", folds, FEATURE_SETS
    )
    return results.selectExpr(
        "fold AS test_month", "variant AS feature_set", *_FOLD_COLUMNS
    )


def forecast_vs_hindsight(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much of the gain from weather features remains without look-ahead bias.

    Compares three variants on the same flights: ``flight`` uses no weather, ``same_day`` uses the
    weather on the flight date, and ``prior`` uses the latest weather known at departure.
    """
    years = [settings.train_year, settings.test_year]
    reports = read_study_reports(spark, data_dir, settings)
    prior_names = {measure: f"prior_{measure}" for measure in WEATHER_MEASURES}
    prior_features = (*FLIGHT_FEATURES, *prior_names.values())

    examples = filter_years(read_examples(spark, data_dir, settings), *years)
    prior_df = with_prior_weather(examples, reports).where("obs_id IS NOT NULL")
    counted_df = count_duplicates(
        prior_df.withColumnsRenamed(prior_names),
        ["flight_year", "origin", "flight_date", *prior_features],
    )
    same_day_df = with_daily_weather(counted_df, get_latest_weather(reports))
    matched_df = cut_lineage(same_day_df.where("obs_id IS NOT NULL"))

    train, test = (filter_years(matched_df, year) for year in years)
    variants = {
        "flight": FLIGHT_FEATURES,
        "same_day": ALL_FEATURES,
        "prior": prior_features,
    }
    folds = {settings.test_year: [settings.train_year]}
    results = _cross_validate(train, test, "flight_year", "int", folds, variants)
    return results.select("variant", *_FOLD_COLUMNS)


def _fit_per_airport(train: DataFrame) -> DataFrame:
    airport_counts = train.groupBy("origin").agg(
        expr("sum(copies) AS n_train"), expr("sum(IF(label = 1, copies, 0)) AS n_late")
    )
    two_class_airports = airport_counts.where("n_late > 0 AND n_late < n_train")
    airports = collect_bounded(two_class_airports, MAX_SEGMENTS, "airports")
    fit_specs = {row.origin: FitSpec(ALL_FEATURES, [row.origin]) for row in airports}
    models = fit_models(train, fit_specs, segment="origin")
    return create_local_dataframe(
        train.sparkSession,
        [
            (*row, list(models[row.origin].weights), models[row.origin].loss)
            for row in airports
        ],
        "origin string, n_train bigint, n_late bigint, weights array<double>, train_loss double",
    )


def _cross_validate(
    train: DataFrame,
    test: DataFrame,
    segment: str,
    segment_type: str,
    folds: Mapping[Hashable, Collection[Hashable]],
    variants: Mapping[str, tuple[str, ...]],
) -> DataFrame:
    """Fit and evaluate one model per ``fold`` and feature ``variant``.

    ``segment`` is a SQL expression that assigns rows to a small number of groups. ``folds`` maps
    each ``test`` segment to the ``train`` segments its models are fitted on. Folds with no
    training rows or no test rows are omitted.
    """
    fit_specs = {
        (fold, variant): FitSpec(features, segments)
        for fold, segments in folds.items()
        for variant, features in variants.items()
    }
    with cached(train):
        segment_sizes = dict(
            train.groupBy(expr(segment)).agg(F.sum("copies")).collect()
        )
        models = fit_models(train, fit_specs, segment)
    train_stats = create_local_dataframe(
        train.sparkSession,
        [
            (
                fold,
                variant,
                sum(segment_sizes.get(key, 0) for key in folds[fold]),
                model.loss,
            )
            for (fold, variant), model in models.items()
        ],
        f"fold {segment_type}, variant string, n_train bigint, train_loss double",
    )

    def predict_by_fold(variant: str) -> Column:
        fold_predictions = [
            when(col("fold") == fold, models[fold, variant].prediction())
            for fold in folds
            if (fold, variant) in models
        ]
        return coalesce(*fold_predictions, lit(None))

    predictions = {(variant,): predict_by_fold(variant) for variant in variants}
    counts = confusion_by_model(
        test.withColumn("fold", expr(segment)),
        predictions,
        "variant string",
        by=["fold"],
    )
    return train_stats.join(with_ratios(with_test_size(counts)), ["fold", "variant"])
