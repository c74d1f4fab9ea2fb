"""Check every report that can be expressed in SQL against its DuckDB reference query."""

import re

import pytest

from gatehold.plans import (
    delays,
    delays_sql,
    evaluation,
    evaluation_sql,
    examples,
    examples_sql,
    forecasting,
    forecasting_sql,
    incremental,
    incremental_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    stages,
    stages_sql,
)
from gatehold.runtime import map_concurrently
from tests.support.compare import assert_matches_sql, get_physical_plan
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_tables

REFERENCE_SQL = {
    forecasting.daily_delay_outlook: forecasting_sql.DAILY_DELAY_OUTLOOK,
    forecasting.recent_delay_features: forecasting_sql.RECENT_DELAY_FEATURES,
    forecasting.repair_weather_series: forecasting_sql.REPAIR_WEATHER_SERIES,
    stages.drop_header_rows: stages_sql.DROP_HEADER_ROWS,
    stages.drop_cancelled: stages_sql.DROP_CANCELLED,
    stages.filter_origins: stages_sql.FILTER_ORIGINS,
    stages.cast_numeric: stages_sql.CAST_NUMERIC,
    stages.departure_hour: stages_sql.DEPARTURE_HOUR,
    stages.date_key: stages_sql.DATE_KEY,
    stages.days_to_holiday: stages_sql.DAYS_TO_HOLIDAY,
    stages.label_delays: stages_sql.LABEL_DELAYS,
    stages.flight_features: stages_sql.KEYED_FLIGHT_FEATURES,
    stages.weather_features: stages_sql.KEYED_WEATHER_FEATURES,
    stages.join_weather: stages_sql.JOIN_WEATHER,
    stages.assemble_features: stages_sql.ASSEMBLE_FEATURES,
    stages.apply_scaler: stages_sql.APPLY_SCALER,
    stages.preview: stages_sql.PREVIEW,
    examples.flight_examples: examples_sql.FLIGHT_EXAMPLES,
    examples.weather_examples: examples_sql.WEATHER_EXAMPLES,
    examples.scaled_flight_examples: examples_sql.SCALED_FLIGHT_EXAMPLES,
    examples.scaled_weather_examples: examples_sql.SCALED_WEATHER_EXAMPLES,
    examples.split_by_year: examples_sql.SPLIT_BY_YEAR,
    examples.fit_scaler: examples_sql.FIT_SCALER,
    examples.holiday_distance_by_calendar: examples_sql.HOLIDAY_DISTANCE_BY_CALENDAR,
    examples.render_features: examples_sql.RENDER_FEATURES,
    examples.preview_stages: examples_sql.PREVIEW_STAGES,
    examples.join_weather_by_date: examples_sql.JOIN_WEATHER_BY_DATE,
    examples.join_prior_weather: examples_sql.JOIN_PRIOR_WEATHER,
    evaluation.score: evaluation_sql.SCORE,
    evaluation.score_linear_models: evaluation_sql.SCORE_LINEAR_MODELS,
    evaluation.score_tree_models: evaluation_sql.SCORE_TREE_MODELS,
    evaluation.confusion_counts: evaluation_sql.CONFUSION_COUNTS,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.metrics_report: evaluation_sql.METRICS_REPORT,
    evaluation.metrics_by_segment: evaluation_sql.METRICS_BY_SEGMENT,
    evaluation.ranking_quality: evaluation_sql.RANKING_QUALITY,
    evaluation.decision_threshold_curve: evaluation_sql.DECISION_THRESHOLD_CURVE,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_TABLE,
    evaluation.paired_model_test: evaluation_sql.PAIRED_MODEL_TEST,
    quality.filter_funnel: quality_sql.FILTER_FUNNEL,
    quality.invalid_field_report: quality_sql.INVALID_FIELD_REPORT,
    quality.weather_join_coverage: quality_sql.WEATHER_JOIN_COVERAGE,
    quality.weather_key_conflicts: quality_sql.WEATHER_KEY_CONFLICTS,
    quality.weather_gaps: quality_sql.WEATHER_GAPS,
    delays.airport_day_summary: delays_sql.AIRPORT_DAY_SUMMARY,
    delays.late_rate_cube: delays_sql.LATE_RATE_CUBE,
    delays.weather_significance: delays_sql.WEATHER_SIGNIFICANCE,
    delays.delay_threshold_sweep: delays_sql.DELAY_THRESHOLD_SWEEP,
    delays.delay_quantiles: delays_sql.DELAY_QUANTILES,
    delays.cancellations_by_weather: delays_sql.CANCELLATIONS_BY_WEATHER,
    delays.delay_causes_by_weather: delays_sql.DELAY_CAUSES_BY_WEATHER,
    delays.route_weather_effect: delays_sql.ROUTE_WEATHER_EFFECT,
    delays.knock_on_chains: delays_sql.KNOCK_ON_CHAINS,
    profiles.late_rate_by_feature: profiles_sql.LATE_RATE_BY_FEATURE,
    profiles.feature_correlations: profiles_sql.FEATURE_CORRELATIONS,
    profiles.feature_drift: profiles_sql.FEATURE_DRIFT,
    profiles.best_gini_splits: profiles_sql.BEST_GINI_SPLITS,
    profiles.feature_bin_edges: profiles_sql.FEATURE_BIN_EDGES,
    incremental.upsert_flights: incremental_sql.UPSERT_FLIGHTS,
    incremental.upsert_weather: incremental_sql.UPSERT_WEATHER,
    incremental.refresh_weather_examples: incremental_sql.REFRESH_WEATHER_EXAMPLES,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_report_matches_reference_sql(spark, small_dir, messy_dir, no_flights_dir, job):
    def check_report(data_dir):
        result_df = job(spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )
        assert_matches_sql(result_df, data_dir, REFERENCE_SQL[job])

    map_concurrently(spark, check_report, [small_dir, messy_dir, no_flights_dir])


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "job",
    [
        examples.weather_examples,
        examples.join_weather_by_date,
        examples.join_prior_weather,
        examples.holiday_distance_by_calendar,
        delays.airport_day_summary,
        delays.knock_on_chains,
        delays.route_weather_effect,
        evaluation.ranking_quality,
        profiles.best_gini_splits,
        profiles.feature_drift,
    ],
)
def test_salted_joins_and_range_partitioned_groups_match_reference_sql(
    spark, messy_dir, job
):
    assert_matches_sql(job(spark, messy_dir), messy_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize(
    "job", [examples.join_prior_weather, quality.invalid_field_report]
)
def test_results_do_not_depend_on_ansi_mode(spark, configure, messy_dir, job):
    configure({"spark.sql.ansi.enabled": "false"})
    assert_matches_sql(job(spark, messy_dir), messy_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize(
    "job",
    [
        evaluation.score_linear_models,
        evaluation.score_tree_models,
        evaluation.metrics_report,
        evaluation.paired_model_test,
        examples.join_prior_weather,
        examples.holiday_distance_by_calendar,
        quality.weather_gaps,
    ],
)
def test_flights_without_weather_models_or_calendars(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, flights=generate_messy_tables()["flights"])
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job])
