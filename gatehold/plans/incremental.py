"""Incremental jobs that update stored tables with late-arriving, duplicate or corrected records.

Rerun a job with the same ``output`` to resume after an interruption or to ingest new records.
Batches already committed are skipped. The results are ``StoredTable`` directories under ``output``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from gatehold.columns import WEATHER_MEASURES
from gatehold.functions.dates import parse_weather_date
from gatehold.operators.cleaning import (
    cast_numeric,
    validate_weather,
    clean_weather,
    with_flight_date,
)
from gatehold.operators.deliveries import (
    find_pending_months,
    filter_received_between,
    staged_by_month,
    upsert_monthly,
)
from gatehold.operators.features import assemble_features, build_examples
from gatehold.operators.versions import (
    FLIGHT_KEY,
    WEATHER_KEY,
    flight_key_rejection_reason,
)
from gatehold.operators.weather import join_weather
from gatehold.runtime import make_temp_path
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.stored_table import StoredTable
from gatehold.sources.tables import read_table

_EXAMPLE_SCHEMA = "record_id bigint, obs_id bigint, added_in string, label double, features array<double>"


def upsert_flights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each flight into ``<output>/current`` and return the table.

    The key is date, carrier, flight number and origin; records missing any of these are quarantined
    in ``<output>/set_aside``. A newer record overwrites the whole row, even with nulls.
    """
    flights = read_table(spark, data_dir, "flights")
    output = output or make_temp_path(spark, "current-flights")
    return upsert_monthly(
        flights, _prepare_flight_updates, FLIGHT_KEY, "flight_date", "record_id", output
    )


def upsert_weather(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest report per airport and day into ``<output>/current`` and return the table.

    Invalid and undated reports are quarantined in ``<output>/set_aside`` and never overwrite a
    valid report.
    """
    weather = read_table(spark, data_dir, "weather")
    output = output or make_temp_path(spark, "current-weather")
    return upsert_monthly(
        weather, _prepare_weather_updates, WEATHER_KEY, "obs_date", "obs_id", output
    )


def refresh_weather_examples(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    through: str | None = None,
) -> DataFrame:
    """Incrementally refresh the joined examples in ``<output>/examples`` and return the table.

    An example's ``added_in`` is the month in which its flight or its weather report arrived,
    whichever is later, so either side may be arbitrarily late. Each month is committed separately,
    up to and including ``through`` (``yyyy-MM``) if given. A committed month is reprocessed only if
    the source tables have since gained records received in or before that month.

    Flights are parsed once and stored in ``<output>/flights``, partitioned by flight month. A run
    joins only the partitions affected by new flights or new reports.
    """
    output = output or make_temp_path(spark, "refreshed-examples")
    examples_table = StoredTable(
        spark, f"{output}/examples", _EXAMPLE_SCHEMA, "added_in"
    )
    flights, weather = (
        filter_received_between(read_table(spark, data_dir, name), last=through)
        for name in ("flights", "weather")
    )
    arrivals = flights.selectExpr(
        "xxhash64('flight', record_id) AS id", "received_at"
    ).union(weather.selectExpr("xxhash64('report', obs_id)", "received_at"))
    pending_months = find_pending_months(
        arrivals, "id", examples_table, cumulative=True
    )
    if not pending_months:
        return examples_table.read()

    first_month = min(pending_months)
    last_month = max(pending_months)
    incoming = build_examples(filter_received_between(flights, first_month), settings)
    flights_table = StoredTable(
        spark, f"{output}/flights", incoming.schema, "flight_date"
    )
    existing = filter_received_between(flights_table.read(), first_month)
    flights_table.append(
        incoming.join(existing, "record_id", "left_anti"), pending_months[last_month]
    )

    reports = clean_weather(weather, settings.airports, settings.strict)
    with staged_by_month(
        _join_examples_since(first_month, flights_table, reports), "received_at"
    ) as staged:
        new_examples = staged.withColumnRenamed("delivery", "added_in")
        for month, batch in pending_months.items():
            examples_table.replace(
                new_examples.where(f"added_in = '{month}'"), [month], batch
            )
    return examples_table.read()


def _prepare_flight_updates(flights: DataFrame) -> DataFrame:
    typed_flights = cast_numeric(with_flight_date(flights), numbers=["dep_delay"])
    value_columns = ("record_id", "received_at", "dest", "cancelled", "dep_delay")
    return typed_flights.select(
        *FLIGHT_KEY, *value_columns, flight_key_rejection_reason().alias("reason")
    )


def _prepare_weather_updates(weather: DataFrame) -> DataFrame:
    validated = validate_weather(weather).withColumn(
        "obs_date", parse_weather_date("date_key")
    )
    reason_expr = (
        "coalesce(reason, IF(obs_date IS NULL, 'invalid date_key', NULL)) AS reason"
    )
    return validated.selectExpr(
        *WEATHER_KEY, "obs_id", "received_at", *WEATHER_MEASURES, reason_expr
    )


def _join_examples_since(
    start_month: str, flights: StoredTable, reports: DataFrame
) -> DataFrame:
    """Return the joined examples whose flight or report was received in ``start_month`` or later."""
    report_dates = filter_received_between(reports, start_month).select(
        parse_weather_date("date_key").alias("day")
    )
    # Two-digit years are ambiguous, so a report can match flights in either century.
    affected_dates = report_dates.selectExpr(
        "explode(array(day, add_months(day, -1200))) AS flight_date"
    ).union(filter_received_between(flights.read(), start_month).select("flight_date"))
    joined = join_weather(
        flights.read(flights.months_of(affected_dates)),
        reports.withColumnRenamed("received_at", "reported_at"),
        carry=["obs_id", "reported_at"],
    )
    examples = joined.withColumn("received_at", greatest("received_at", "reported_at"))
    return assemble_features(filter_received_between(examples, start_month)).select(
        "record_id", "obs_id", "label", "features", "received_at"
    )
