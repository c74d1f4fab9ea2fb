"""Departure delay reports by location, time and weather, covering all airports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, year

from gatehold.functions.dates import departure_hour
from gatehold.functions.shapes import stack_rows
from gatehold.functions.statistics import is_significant
from gatehold.operators.chains import find_skewed_aircraft_days, find_delay_chains
from gatehold.operators.cleaning import (
    cast_numeric,
    validate_flights,
    add_pushdown_barrier,
    with_flight_date,
)
from gatehold.operators.features import label_delays
from gatehold.operators.running import running_totals, value_at_rank
from gatehold.operators.versions import (
    FLIGHT_KEY,
    FLIGHT_VERSION,
    get_latest_versions,
    filter_valid_flight_keys,
)
from gatehold.operators.weather import with_day_type, with_daily_weather
from gatehold.plans.examples import join_weather_by_date
from gatehold.plans.inputs import read_daily_weather, read_flown_flights
from gatehold.runtime import make_temp_path
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.tables import read_table, write_table

# Wind is in miles per hour and temperature in degrees Fahrenheit.
HAZARDS = {
    "rain": "prcp > 0",
    "snow": "snow > 0",
    "wind": "awnd >= 15",
    "frost": "tmin <= 32",
}
DELAY_CAUSES = ("carrier", "weather", "traffic", "security", "aircraft")
SWEEP_MINUTES = (1, 5, 10, 15, 30, 45, 60, 120, 180)


def airport_day_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write a daily summary of flights, delays and weather per airport.

    The table is written to ``<output>/flight_year=<year>``. The exact median is computed from a
    histogram of delays, so no task has to hold a full day of flights.
    """
    group_cols = ["origin", "flight_date"]
    histogram = (
        read_flown_flights(spark, data_dir, settings)
        .groupBy(*group_cols, "dep_delay")
        .agg(expr("count(*) AS n"), expr("count_if(label = 1) AS late"))
    )
    lower, upper = (
        value_at_rank("dep_delay", "n", rank)
        for rank in ("(total_n + 1) DIV 2", "total_n DIV 2 + 1")
    )
    daily_stats = (
        running_totals(histogram, group_cols, "dep_delay", ["n"])
        .groupBy(*group_cols)
        .agg(
            expr("sum(n) AS n_flights"),
            expr("sum(late) AS n_late"),
            expr("sum(late) / sum(n) AS late_rate"),
            expr("sum(n * dep_delay) / sum(n) AS mean_delay"),
            ((lower + upper) / 2).alias("median_delay"),
            expr("max(dep_delay) AS max_delay"),
        )
    )
    summary = with_daily_weather(
        daily_stats, read_daily_weather(spark, data_dir, settings)
    )
    by_year = summary.drop("obs_id", "day_type").withColumn(
        "flight_year", year("flight_date")
    )
    stored = write_table(
        by_year, output or make_temp_path(spark, "airport-days"), ["flight_year"]
    )
    return stored.drop("flight_year")


def late_rate_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cube of late rates by airport, month, weekday and hour. Null marks a subtotal."""
    dimensions = ["origin", "flight_month", "day_of_week", "dep_hour"]
    flights = read_flown_flights(spark, data_dir, settings).withColumn(
        "dep_hour", departure_hour("dep_time")
    )
    # Pre-aggregate to the finest grain because the cube expands each input row into sixteen.
    return _compute_late_rates(
        _aggregate_delay_totals(flights, *dimensions).cube(*dimensions)
    )


def weather_significance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run per-airport chi-square tests of delays against rain, snow, strong wind and frost."""
    daily_counts = _count_per_day(
        read_flown_flights(spark, data_dir, settings), "label"
    )
    joined = with_daily_weather(
        daily_counts, read_daily_weather(spark, data_dir, settings)
    )
    cells = ("late_with", "on_time_with", "late_without", "on_time_without")

    def count_cells(hazard_condition: str) -> list[Column]:
        exposures = (hazard_condition, f"NOT {hazard_condition}")
        return [
            _count_flights_if(f"{exposure} AND label = {label}")
            for exposure in exposures
            for label in (1, 0)
        ]

    rows = [(name, *count_cells(condition)) for name, condition in HAZARDS.items()]
    schema = ", ".join(["hazard string", *[f"{cell} bigint" for cell in cells]])
    contingency = (
        joined.where("obs_id IS NOT NULL")
        .groupBy("origin")
        .agg(stack_rows(rows, schema))
    )

    # Cast to double: products of counts can overflow 64-bit integers at a few thousand flights.
    a, b, c, d = (col(cell).cast("double") for cell in cells)
    chi_square = try_divide(
        (a + b + c + d) * (a * d - b * c) ** 2, (a + b) * (c + d) * (a + c) * (b + d)
    )
    results = contingency.withColumns(
        {"odds_ratio": try_divide(a * d, b * c), "chi_square": chi_square}
    )
    return results.withColumn("significant", is_significant("chi_square"))


def delay_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute late rates by day type and delay threshold, with risk ratios relative to dry days."""
    when_clauses = " ".join(
        f"WHEN dep_delay >= {m} THEN {m}" for m in reversed(SWEEP_MINUTES)
    )
    flights = read_flown_flights(spark, data_dir, settings)
    daily_counts = _count_per_day(flights, expr(f"CASE {when_clauses} END AS reached"))
    joined = with_day_type(daily_counts, read_daily_weather(spark, data_dir, settings))

    rows = [
        (m, F.sum("n"), _count_flights_if(f"reached >= {m}")) for m in SWEEP_MINUTES
    ]
    schema = "threshold int, n_flights bigint, n_late bigint"
    threshold_counts = joined.groupBy("day_type").agg(stack_rows(rows, schema))
    rates = threshold_counts.withColumn("late_rate", expr("n_late / n_flights"))
    dry_rate = _late_rate_where("day_type = 'dry'", "threshold")
    return rates.withColumn("risk_ratio", try_divide("late_rate", dry_rate))


def delay_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact 50th, 90th and 99th delay percentiles per airport and day type."""
    group_cols = ["origin", "day_type"]
    flights = join_weather_by_date(spark, data_dir, settings)
    histogram = flights.groupBy(*group_cols, "dep_delay").agg(count("*").alias("n"))
    percentiles = [
        value_at_rank("dep_delay", "n", f"(total_n * {percent} + 99) DIV 100").alias(
            f"p{percent}"
        )
        for percent in (50, 90, 99)
    ]
    cumulative = running_totals(histogram, group_cols, "dep_delay", ["n"])
    return cumulative.groupBy(*group_cols).agg(
        F.sum("n").alias("n_flights"), *percentiles
    )


def cancellations_by_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cancellation rates by airport and day type.

    This shows the weather impact that is missed when cancelled flights are filtered out.
    ``n_weather_coded`` counts the cancellations that the airline attributed to weather.
    """
    scheduled = with_flight_date(read_table(spark, data_dir, "flights")).where(
        "flight_date IS NOT NULL AND origin != '' AND cancelled IN ('0', '1')"
    )
    flags = [
        expr("cancelled = '1' AS dropped"),
        expr("cancellation_code = 'B' AS coded"),
    ]
    return (
        with_day_type(
            _count_per_day(scheduled, *flags),
            read_daily_weather(spark, data_dir, settings),
        )
        .groupBy("origin", "day_type")
        .agg(
            F.sum("n").alias("n_scheduled"),
            _count_flights_if("dropped").alias("n_cancelled"),
            _count_flights_if("dropped AND coded").alias("n_weather_coded"),
        )
        .withColumn("cancel_rate", expr("n_cancelled / n_scheduled"))
    )


def delay_causes_by_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate airline-reported delay causes by the day type at the origin.

    This cross-checks the station reports against an independent source and shows how much delay on
    bad-weather days is attributed to other causes. ``n_flights`` counts the flights with delay
    minutes for a cause, and ``share`` is that cause's fraction of the day type's total minutes.
    """
    cause_cols = {cause: f"{cause}_delay" for cause in DELAY_CAUSES}
    flights = cast_numeric(
        read_flown_flights(spark, data_dir, settings), numbers=list(cause_cols.values())
    )
    group_cols = ["origin", "flight_date"]
    cause_minutes = flights.select(
        *group_cols, *[col(name).alias(cause) for cause, name in cause_cols.items()]
    )
    daily = (
        add_pushdown_barrier(cause_minutes, DELAY_CAUSES)
        .unpivot(group_cols, list(DELAY_CAUSES), "cause", "minutes")
        .where("minutes > 0")
        .groupBy(*group_cols, "cause")
        .agg(expr("count(*) AS n"), expr("sum(minutes) AS minutes"))
    )
    totals = (
        with_day_type(daily, read_daily_weather(spark, data_dir, settings))
        .groupBy("day_type", "cause")
        .agg(expr("sum(n) AS n_flights"), expr("sum(minutes) AS minutes"))
    )
    return totals.withColumn(
        "share", expr("minutes / sum(minutes) OVER (PARTITION BY day_type)")
    )


def route_weather_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute late rates by route and weather at each end, with the both-dry rate as a baseline."""
    daily_weather = read_daily_weather(spark, data_dir, settings)
    flights = read_flown_flights(spark, data_dir, settings).where("dest != ''")
    totals = _aggregate_delay_totals(flights, "origin", "dest", "flight_date")
    for airport_col in ("origin", "dest"):
        totals = with_day_type(totals, daily_weather, airport_col).withColumnRenamed(
            "day_type", f"{airport_col}_type"
        )
    rates = _compute_late_rates(
        totals.groupBy("origin", "dest", "origin_type", "dest_type")
    )
    both_dry = "origin_type = 'dry' AND dest_type = 'dry'"
    return rates.withColumn(
        "dry_late_rate", _late_rate_where(both_dry, "origin", "dest")
    )


def knock_on_chains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find consecutive late departures per aircraft and day, with the weather at the first origin.

    Flights are deduplicated to their latest version; otherwise a re-sent record would break its
    own chain. Invalid versions are dropped, even in strict mode, since a correction may replace them.
    """
    records = filter_valid_flight_keys(
        validate_flights(read_table(spark, data_dir, "flights"))
    )
    usable_expr = (
        "reason IS NULL AND cancelled = '0' AND tail_num NOT IN ('', 'NA') AS usable"
    )
    flight_versions = records.selectExpr(
        *FLIGHT_KEY,
        *FLIGHT_VERSION,
        "tail_num",
        "dep_time",
        "dest",
        "dep_delay",
        usable_expr,
    )
    legs = get_latest_versions(flight_versions, FLIGHT_KEY, FLIGHT_VERSION).where(
        "usable"
    )
    skewed_days = find_skewed_aircraft_days(flight_versions.where("usable"))
    chains = find_delay_chains(label_delays(legs, settings.late_minutes), skewed_days)
    return with_day_type(
        chains, read_daily_weather(spark, data_dir, settings), "first_origin"
    ).select(
        "first_record_id",
        "tail_num",
        "flight_date",
        "first_origin",
        "day_type",
        "n_flights",
        "knock_on_delay",
    )


def _count_per_day(flights: DataFrame, *by: str | Column) -> DataFrame:
    """Count flights as ``n`` per airport, day and ``by`` to reduce the weather join's input."""
    return flights.groupBy("origin", "flight_date", *by).agg(count("*").alias("n"))


def _count_flights_if(condition: str) -> Column:
    return expr(f"sum(IF({condition}, n, 0))")


def _aggregate_delay_totals(flights: DataFrame, *by: str) -> DataFrame:
    return flights.groupBy(*by).agg(
        expr("count(*) AS n"),
        expr("count_if(label = 1) AS late"),
        expr("sum(dep_delay) AS delay"),
    )


def _compute_late_rates(totals: GroupedData) -> DataFrame:
    return totals.agg(
        expr("sum(n) AS n_flights"),
        expr("sum(late) AS n_late"),
        expr("sum(late) / sum(n) AS late_rate"),
        expr("sum(delay) / sum(n) AS mean_delay"),
    )


def _late_rate_where(condition: str, *group_cols: str) -> Column:
    """Return the ``late_rate`` of the single summary row in the group matching ``condition``."""
    return expr(f"max(IF({condition}, late_rate, NULL))").over(
        Window.partitionBy(*group_cols)
    )
