"""DuckDB SQL for the ``forecasting`` results that do not require model training."""

from gatehold.plans.evaluation_sql import linear_scores_sql
from gatehold.plans.inputs_sql import (
    CURRENT_FLIGHTS,
    DATED_REPORTS,
    DAYS_TO_HOLIDAY,
    FLOWN,
    MEASURES,
    parse_report_dates_sql,
    format_each,
    number,
)

_SCHEDULE = f"""
    SELECT record_id, origin, flight_date, flight_month, day_of_month, day_of_week,
        dep_time // 100 AS dep_hour, distance, {DAYS_TO_HOLIDAY} AS days_to_holiday,
        flight_date::TIMESTAMP + to_hours(dep_time // 100) + to_minutes(dep_time % 100) AS departure
    FROM ({CURRENT_FLIGHTS})
    WHERE day_of_week IS NOT NULL AND dep_time BETWEEN 0 AND 9999 AND distance IS NOT NULL"""

_SCHEDULE_WITH_WEATHER = f"""
    SELECT f.*, obs_id, {MEASURES}
    FROM ({_SCHEDULE}) f LEFT JOIN ({DATED_REPORTS}) w
        ON origin = airport AND obs_date < flight_date AND w.received_at <= departure
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY obs_date DESC, w.received_at DESC, obs_id DESC) = 1"""

DAILY_DELAY_OUTLOOK = f"""
    SELECT model_name, origin, flight_date, count(*) AS n_scheduled, count(obs_id) AS n_scored,
        count(obs_id) FILTER (prediction = 1) AS n_warned,
        sum(probability) FILTER (obs_id IS NOT NULL) AS expected_late,
        max(probability) FILTER (obs_id IS NOT NULL) AS max_probability
    FROM ({linear_scores_sql(_SCHEDULE_WITH_WEATHER)}) GROUP BY ALL"""


def _history_subquery_sql(agg_expr: str, key_cols: list[str], period: str) -> str:
    join_condition = " AND ".join(
        f"h.{name} = f.{name} AND h.{name} NOT IN ('', 'NA')" for name in key_cols
    )
    return f"""(
        SELECT {agg_expr} FROM flown h
        WHERE {join_condition} AND h.departure < f.departure AND h.received_at <= f.departure
            AND h.departure >= f.departure - INTERVAL {period})"""


def _late_rate_sql(prefix: str, key_cols: list[str], period: str) -> str:
    return f"""{_history_subquery_sql("count(*)", key_cols, period)} AS {prefix}_flights,
        {_history_subquery_sql("avg(h.label)", key_cols, period)} AS {prefix}_late_rate"""


_LATEST_DELAY = "last(h.dep_delay ORDER BY h.departure, h.received_at, h.record_id)"

RECENT_DELAY_FEATURES = f"""
    WITH flown AS MATERIALIZED ({FLOWN})
    SELECT record_id, label, {_late_rate_sql("origin", ["origin"], "24 HOURS")},
        {_late_rate_sql("carrier", ["carrier"], "7 DAYS")},
        {_late_rate_sql("route", ["origin", "dest"], "28 DAYS")},
        {_history_subquery_sql(_LATEST_DELAY, ["tail_num"], "24 HOURS")} AS previous_delay
    FROM flown f"""

REPAIR_WEATHER_SERIES = f"""
    WITH reports AS MATERIALIZED (
        SELECT * REPLACE (translate(trim(airport, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS airport)
        FROM ({parse_report_dates_sql("weather")}) WHERE trim(airport, ' ') != ''),
    observed AS MATERIALIZED (
        SELECT airport, obs_date, measure,
            if(text = 'T' AND measure IN ('prcp', 'snow'), 0, {number("text")}) AS value
        FROM (UNPIVOT reports ON {MEASURES} INTO NAME measure VALUE text)
        WHERE value IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY airport, obs_date, measure ORDER BY received_at DESC, obs_id DESC) = 1),
    cells AS (
        SELECT *, unnest([{format_each("'{}'", MEASURES)}]) AS measure
        FROM (SELECT airport, DATE '2007-01-01' + unnest(range(731))::INT AS obs_date
              FROM (SELECT DISTINCT airport FROM reports))),
    filled AS (
        SELECT c.*, a.obs_date IS DISTINCT FROM c.obs_date AS is_gap,
            coalesce(a.value + (b.value - a.value) * (c.obs_date - a.obs_date)
                / nullif(b.obs_date - a.obs_date, 0), a.value, b.value) AS value
        FROM cells c
        ASOF LEFT JOIN observed a
            ON a.airport = c.airport AND a.measure = c.measure AND c.obs_date >= a.obs_date
        ASOF LEFT JOIN observed b
            ON b.airport = c.airport AND b.measure = c.measure AND c.obs_date <= b.obs_date),
    traffic AS (
        SELECT origin AS airport, flight_date AS obs_date, count(*) AS n
        FROM ({FLOWN}) GROUP BY ALL)
    SELECT airport, obs_date, {format_each("max(value) FILTER (measure = '{}') AS {}", MEASURES)},
        (count(value) FILTER (is_gap))::INT AS n_filled, coalesce(max(n), 0) AS n_flights
    FROM filled LEFT JOIN traffic USING (airport, obs_date) GROUP BY ALL"""
