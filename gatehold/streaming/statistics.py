"""Streaming jobs that maintain running statistics of delays and features.

Records may arrive months late and must still be counted, so these jobs set no watermark. Their
state grows with the number of airports and time periods, never with the number of flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from gatehold.columns import FLIGHT_FEATURES
from gatehold.functions.dates import format_year_month, scheduled_departure
from gatehold.operators.cleaning import clean_flights, clean_weather
from gatehold.operators.episodes import late_minutes, merge_episodes
from gatehold.operators.features import build_examples, label_delays
from gatehold.operators.scaling import feature_statistics
from gatehold.operators.weather import get_latest_weather, with_day_type
from gatehold.runtime import cut_lineage
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.stored_table import StoredTable
from gatehold.streaming.sinks import for_each_batch, open_output_table, upsert_to_table

_EPISODE_SCHEMA = (
    "origin string, first_departure timestamp_ntz, last_departure timestamp_ntz,"
    " n_flights bigint, total_delay double, day_type string"
)


def stream_hourly_delays(
    flights: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts and delays per airport and scheduled hour, updating past hours as needed."""
    hour_start = scheduled_departure("flight_date", "dep_time", step_minutes=60)
    hourly_stats = (
        _label_flights(flights, settings)
        .groupBy("origin", hour_start.alias("hour_start"))
        .agg(
            expr("count(*) AS n_flights"),
            expr("count_if(label = 1) AS n_late"),
            expr("avg(dep_delay) AS mean_delay"),
            expr("max(dep_delay) AS max_delay"),
        )
    )
    return upsert_to_table(
        hourly_stats, ["origin", "hour_start"], "hour_start", output, interval
    )


def stream_delay_episodes(
    flights: DataFrame,
    weather: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Sessionize each airport's delayed departures into episodes with gaps up to ``gap_minutes``.

    ``day_type`` is the weather, from the static table, on the day an episode began. A late-arriving
    record may extend an episode or merge two, and the result replaces the stored episodes.
    """
    table = open_output_table(
        flights.sparkSession, output, _EPISODE_SCHEMA, "first_departure"
    )
    daily_weather = cut_lineage(
        get_latest_weather(clean_weather(weather, strict=settings.strict))
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_df = late_minutes(batch_df)
        months = _find_affected_months(table, new_df, gap_minutes)
        merged = merge_episodes(
            table.read(months).drop("day_type").unionByName(new_df), gap_minutes
        )
        episodes = merged.withColumn("flight_date", to_date("first_departure"))
        table.replace(with_day_type(episodes, daily_weather), months, batch_name)

    delayed_flights = _label_flights(flights, settings).where("label = 1")
    departures = delayed_flights.select(
        "origin", "flight_date", "dep_time", "dep_delay", "label"
    )
    return for_each_batch(departures, write_batch, output, interval)


def stream_scaler_stats(
    flights: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each flight feature's mean, standard deviation and range per flight year.

    The state is a few running moments per year, so old flights are never read again.
    """
    examples = build_examples(flights, settings)
    statistics = feature_statistics(examples, FLIGHT_FEATURES, ["flight_year"]).drop(
        "feature_no"
    )
    table = open_output_table(flights.sparkSession, output, statistics.schema)
    return for_each_batch(
        statistics, table.overwrite, output, interval, mode="complete"
    )


def _label_flights(flights: DataFrame, settings: Settings) -> DataFrame:
    return label_delays(
        clean_flights(flights, strict=settings.strict), settings.late_minutes
    )


def _find_affected_months(
    table: StoredTable, new_df: DataFrame, gap_minutes: int
) -> list[str]:
    """Return months within the gap of new departures, plus start months of overlapping episodes."""
    gap = f"INTERVAL {gap_minutes} MINUTES"
    timestamps = (
        f"array(first_departure - {gap}, first_departure, first_departure + {gap})"
    )
    nearby_months = table.months_of(
        new_df.selectExpr(f"explode({timestamps}) AS first_departure")
    )
    start = format_year_month("first_departure")
    end = format_year_month("last_departure")
    multi_month = table.read().where(
        "trunc(first_departure, 'MM') < trunc(last_departure, 'MM')"
    )
    overlapping = multi_month.where(
        exists(lit(nearby_months), lambda m: m.between(start, end))
    )
    return sorted({*nearby_months, *table.months_of(overlapping)})
