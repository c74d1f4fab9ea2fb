"""Three ways to join weather reports to flights.

* ``join_weather`` joins on the date string and keeps every report. It builds training examples.
* ``with_daily_weather`` joins on the parsed date and uses the latest report, so it neither drops
  nor duplicates flights.
* ``with_prior_weather`` is an as-of join to the latest report known before departure, which avoids
  data leakage.

``reports`` must already be validated and typed (see ``cleaning.clean_weather``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, expr, greatest, lead, lit, pmod, struct

from gatehold.columns import WEATHER_MEASURES
from gatehold.functions.dates import (
    epoch_micros,
    scheduled_departure,
    parse_weather_date,
)
from gatehold.operators.lookup import lookup_join, date_range_join
from gatehold.operators.versions import (
    WEATHER_KEY,
    WEATHER_VERSION,
    get_latest_versions,
)
from gatehold.runtime import cut_lineage, map_concurrently

# The maximum dep_time, 9999, means 99 hours and 99 minutes: four days after the flight date.
_MAX_DEPARTURE_DAYS = 4
_MINUTE_MICROS = 60_000_000


def join_weather(
    examples: DataFrame,
    reports: DataFrame,
    also_on: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Inner join examples to reports on airport and the ``date_key`` string.

    Unmatched examples are dropped, and multiple reports for one day each produce a row. Adds the
    five measures and the report columns listed in ``carry``. ``also_on`` lists extra join keys.
    """
    join_keys = {"origin": "airport", "date_key": "date_key"} | {
        name: name for name in also_on
    }
    return lookup_join(
        examples,
        reports.select(*join_keys.values(), *carry, *WEATHER_MEASURES),
        join_keys,
    )


def parse_report_dates(reports: DataFrame) -> DataFrame:
    """Parse ``date_key`` into ``obs_date`` and drop reports with an invalid date."""
    parsed = reports.withColumn("obs_date", parse_weather_date("date_key")).where(
        "obs_date IS NOT NULL"
    )
    return parsed.select(*WEATHER_KEY, "obs_id", "received_at", *WEATHER_MEASURES)


def get_latest_weather(reports: DataFrame) -> DataFrame:
    """Return the last report received per airport and day, breaking ties by highest ``obs_id``."""
    return get_latest_versions(
        parse_report_dates(reports), WEATHER_KEY, WEATHER_VERSION
    )


def day_type() -> Column:
    """Classify a day as ``unknown`` (no weather), ``snow``, ``rain`` or ``dry``, in that order."""
    return expr("""CASE WHEN snow IS NULL THEN 'unknown' WHEN snow > 0 THEN 'snow'
                WHEN prcp > 0 THEN 'rain' ELSE 'dry' END""")


def with_daily_weather(
    flights: DataFrame, daily_weather: DataFrame, airport_col: str = "origin"
) -> DataFrame:
    """Add ``obs_id``, the measures and ``day_type`` for ``airport_col`` on the ``flight_date``.

    ``daily_weather`` must have one report per airport and day: the result of
    ``get_latest_weather``, or its stored table.
    """
    join_keys = {airport_col: "airport", "flight_date": "obs_date"}
    joined = lookup_join(flights, daily_weather.drop("received_at"), join_keys, "left")
    return joined.withColumn("day_type", day_type())


def with_day_type(
    flights: DataFrame, daily_weather: DataFrame, airport_col: str = "origin"
) -> DataFrame:
    """Add only the ``day_type`` column from ``with_daily_weather``."""
    return with_daily_weather(flights, daily_weather, airport_col).select(
        *flights.columns, "day_type"
    )


def with_prior_weather(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``obs_id``, ``age_days`` and the measures of the latest weather known at departure.

    A report qualifies if its observation date precedes the flight date and it was received by the
    scheduled departure. Reports are ranked by observation date, then version, with no maximum age.
    Flights without a qualifying report get nulls.

    ``flights`` may be a stream, so it is never sorted or aggregated. Instead, the reports are
    converted into two range lookup tables of the latest report so far. Each flight matches at most
    one row in each and uses the higher-ranked report.
    """
    candidates = parse_report_dates(reports).select(
        *WEATHER_KEY,
        "received_at",
        struct("obs_date", *WEATHER_VERSION, *WEATHER_MEASURES).alias("report"),
    )
    range_tables = [
        _build_prior_report_ranges(candidates),
        _build_intraday_report_ranges(candidates),
    ]
    prior_ranges, intraday_ranges = map_concurrently(
        reports.sparkSession, cut_lineage, range_tables
    )

    departures = flights.withColumn(
        "departure", scheduled_departure("flight_date", "dep_time")
    )
    departures = departures.withColumn("departure", epoch_micros("departure"))
    joined = lookup_join(
        date_range_join(departures, prior_ranges, {"origin": "airport"}, "left"),
        intraday_ranges,
        {"origin": "airport", "flight_date": "flight_date"},
        "left",
        "departure >= known_from AND (known_until IS NULL OR departure < known_until)",
    )
    return joined.withColumn(
        "report", greatest("settled_report", "fresh_report")
    ).selectExpr(
        *flights.columns,
        "report.obs_id",
        "datediff(flight_date, report.obs_date) AS age_days",
        *[f"report.{measure}" for measure in WEATHER_MEASURES],
    )


def _build_prior_report_ranges(candidates: DataFrame) -> DataFrame:
    """Build flight date ranges, each with the top-ranked report received before the range starts.

    The window input has one row per airport and day, so the number of days bounds partition size.
    """
    valid_from = expr("date_add(greatest(obs_date, date(received_at)), 1)").alias(
        "first_date"
    )
    daily = candidates.groupBy("airport", valid_from).agg(
        F.max("report").alias("report")
    )
    window = Window.partitionBy("airport").orderBy("first_date")
    return daily.select(
        "airport",
        "first_date",
        date_sub(lead("first_date").over(window), 1).alias("last_date"),
        F.max("report").over(window).alias("settled_report"),
    )


def _build_intraday_report_ranges(candidates: DataFrame) -> DataFrame:
    """Build departure time ranges with the top-ranked report received since the flight date began.

    Departures fall on whole minutes, so ``received_at`` is rounded up to the minute. This limits
    each airport and date to a few thousand ranges, regardless of the number of reports.
    """
    received_date = "date(received_at)"
    flight_dates = expr(
        f"explode(sequence(date_sub({received_date}, {_MAX_DEPARTURE_DAYS}), {received_date}))"
    )
    received_micros = epoch_micros("received_at")
    known_from = (received_micros + pmod(-received_micros, lit(_MINUTE_MICROS))).alias(
        "known_from"
    )
    by_minute = (
        candidates.withColumn("flight_date", flight_dates)
        .where("obs_date < flight_date")
        .groupBy("airport", "flight_date", known_from)
        .agg(F.max("report").alias("report"))
    )
    window = Window.partitionBy("airport", "flight_date").orderBy("known_from")
    return by_minute.select(
        "airport",
        "flight_date",
        "known_from",
        lead("known_from").over(window).alias("known_until"),
        F.max("report").over(window).alias("fresh_report"),
    )
