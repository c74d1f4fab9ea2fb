"""Distance to the nearest holiday for each calendar in a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, expr, lag, lead

from gatehold.functions.dates import MAX_HOLIDAY_DISTANCE, parse_holiday_date
from gatehold.operators.lookup import date_range_join


def with_calendar_distances(flights: DataFrame, calendars: DataFrame) -> DataFrame:
    """Return one row per flight and ``calendar_name``, with that calendar's ``days_to_holiday``.

    A calendar with no parseable date yields ``MAX_HOLIDAY_DISTANCE``. To avoid a cross join, each
    holiday is assigned the range of dates nearest to it, and each flight is joined to the one range
    per calendar that contains its date.
    """
    distance = expr(
        f"least(abs(datediff(flight_date, holiday)), {MAX_HOLIDAY_DISTANCE})"
    )
    joined_df = date_range_join(
        flights, _build_nearest_holiday_ranges(calendars), on={}
    )
    return joined_df.withColumn("days_to_holiday", distance).drop("holiday")


def _build_nearest_holiday_ranges(calendars: DataFrame) -> DataFrame:
    holidays = calendars.select(
        "calendar_name", parse_holiday_date("holiday_text").alias("holiday")
    )
    window = Window.partitionBy("calendar_name").orderBy(asc_nulls_first("holiday"))
    neighbours_df = holidays.distinct().withColumns(
        {"earlier": lag("holiday").over(window), "later": lead("holiday").over(window)}
    )
    # Keep a null (unparseable) date only if the calendar has no valid ones. Its range is unbounded.
    return neighbours_df.where("holiday IS NOT NULL OR later IS NULL").selectExpr(
        "calendar_name",
        "holiday",
        "date_add(earlier, int(datediff(holiday, earlier) DIV 2) + 1) AS first_date",
        "date_add(holiday, int(datediff(later, holiday) DIV 2)) AS last_date",
    )
