"""Sessionize each airport's late departures into delay episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, session_window

from gatehold.functions.dates import scheduled_departure


def late_minutes(flights: DataFrame) -> DataFrame:
    """Aggregate flights labelled late into one episode per airport and scheduled minute.

    This caps each airport at one row per minute, regardless of its flight volume.
    """
    departure = scheduled_departure("flight_date", "dep_time").alias("first_departure")
    minute_totals = (
        flights.where("label = 1")
        .groupBy("origin", departure)
        .agg(expr("count(*) AS n_flights"), expr("sum(dep_delay) AS total_delay"))
    )
    return minute_totals.withColumn("last_departure", col("first_departure"))


def merge_episodes(episodes: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge episodes at the same airport that overlap or are at most ``gap_minutes`` apart."""
    minutes_sql = (
        f"int(timestampdiff(MINUTE, first_departure, last_departure)) + {gap_minutes}"
    )
    # Session windows are end-exclusive, so add a second to include a departure exactly at the gap.
    gap_duration = expr(f"make_interval(0, 0, 0, 0, 0, {minutes_sql}, 1)")
    sessions = episodes.groupBy(
        "origin", session_window("first_departure", gap_duration)
    ).agg(
        expr("min(first_departure) AS first_departure"),
        expr("max(last_departure) AS last_departure"),
        expr("sum(n_flights) AS n_flights"),
        expr("sum(total_delay) AS total_delay"),
    )
    return sessions.drop("session_window")
