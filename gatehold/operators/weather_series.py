"""Build a gap-filled daily weather series from reports with missing or unparseable values."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    explode,
    expr,
    last,
    lit,
    sequence,
    translate,
    trim,
    try_divide,
    when,
)

from gatehold.columns import WEATHER_MEASURES
from gatehold.functions.dates import parse_weather_date
from gatehold.functions.numbers import parse_number

# Stations report T for a trace of rain or snow that is too small to measure.
TRACE, TRACE_MEASURES = "T", ("prcp", "snow")


def get_daily_observations(weather: DataFrame) -> DataFrame:
    """Return the latest non-null value of each measure per ``airport`` and ``obs_date``.

    Airport codes are trimmed and uppercased. A value from a raw report is used even if the report's
    other measures cannot be parsed.
    """
    airport = translate(trim("airport"), string.ascii_lowercase, string.ascii_uppercase)
    measure_exprs = {name: parse_number(name) for name in WEATHER_MEASURES}
    for name in TRACE_MEASURES:
        measure_exprs[name] = when(col(name) == TRACE, 0.0).otherwise(
            measure_exprs[name]
        )
    key_exprs = {"airport": airport, "obs_date": parse_weather_date("date_key")}
    latest = [
        expr(f"max(IF({name} IS NULL, NULL, struct(received_at, obs_id, {name})))")[
            name
        ]
        for name in WEATHER_MEASURES
    ]
    return (
        weather.withColumns(key_exprs | measure_exprs)
        .where("airport != '' AND obs_date IS NOT NULL")
        .groupBy("airport", "obs_date")
        .agg(
            *[
                value.alias(name)
                for name, value in zip(WEATHER_MEASURES, latest, strict=True)
            ]
        )
    )


def fill_gaps(observations: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return one row per airport and day in the range, with a ``<measure>_filled`` flag per measure.

    Missing values are linearly interpolated between the airport's previous and next observations,
    which may be outside the range. If only one exists, it is forward- or backfilled; if neither
    exists, the value stays null. Each airport has one row per day, so the number of days bounds
    window partition size.
    """
    if start_date > end_date:
        raise ValueError("the first day must not be after the last")
    dates = explode(sequence(lit(start_date), lit(end_date))).alias("obs_date")
    date_spine = observations.select("airport").distinct().select("airport", dates)
    daily = observations.join(date_spine, ["airport", "obs_date"], "full")

    by_airport = Window.partitionBy("airport")
    windows = {
        "before": by_airport.orderBy("obs_date"),
        "after": by_airport.orderBy(desc("obs_date")),
    }
    neighbour_exprs, fill_exprs = {}, {}
    for name in WEATHER_MEASURES:
        observation = expr(
            f"IF({name} IS NULL, NULL, struct(obs_date AS day, {name} AS value))"
        )
        for side, window in windows.items():
            neighbour_exprs[f"{name}_{side}"] = last(
                observation, ignorenulls=True
            ).over(window)
        before = col(f"{name}_before")
        after = col(f"{name}_after")
        weight = try_divide(
            datediff("obs_date", before.day), datediff(after.day, before.day)
        )
        interpolated = before.value + (after.value * weight - before.value * weight)
        fill_exprs[name] = coalesce(name, interpolated, before.value, after.value)
        fill_exprs[f"{name}_filled"] = col(name).isNull() & fill_exprs[name].isNotNull()
    filled = (
        daily.withColumns(neighbour_exprs)
        .withColumns(fill_exprs)
        .drop(*neighbour_exprs)
    )
    return filled.where(col("obs_date").between(start_date, end_date))
