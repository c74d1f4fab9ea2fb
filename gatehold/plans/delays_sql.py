"""DuckDB reference queries for ``delays``."""

from gatehold.plans.examples_sql import JOIN_WEATHER_BY_DATE
from gatehold.plans.inputs_sql import (
    CURRENT_FLIGHTS,
    CURRENT_WEATHER,
    DAY_TYPE,
    FLOWN,
    MEASURES,
    TYPED_FLIGHTS,
    format_each,
    number,
)

DAY_TYPES = f"SELECT airport, obs_date, {DAY_TYPE} AS day_type FROM ({CURRENT_WEATHER})"
_CAUSES = "carrier, weather, traffic, security, aircraft"
_LATE_RATE = """
    count(*) AS n_flights, count(*) FILTER (label = 1) AS n_late, avg(label) AS late_rate,
    avg(dep_delay) AS mean_delay"""

AIRPORT_DAY_SUMMARY = f"""
    SELECT origin, flight_date, {_LATE_RATE}, median(dep_delay) AS median_delay,
        max(dep_delay) AS max_delay, {MEASURES}
    FROM ({JOIN_WEATHER_BY_DATE}) GROUP BY ALL"""

LATE_RATE_CUBE = f"""
    SELECT origin, flight_month, day_of_week, dep_hour, {_LATE_RATE} FROM ({FLOWN})
    GROUP BY CUBE (origin, flight_month, day_of_week, dep_hour) HAVING count(*) > 0"""

WEATHER_SIGNIFICANCE = f"""
    WITH exposures AS (
        SELECT origin, label, unnest(['rain', 'snow', 'wind', 'frost']) AS hazard,
            unnest([prcp > 0, snow > 0, awnd >= 15, tmin <= 32]) AS exposed
        FROM ({JOIN_WEATHER_BY_DATE}) WHERE obs_id IS NOT NULL),
    cells AS (
        SELECT origin, hazard,
            count_if(exposed AND label = 1)::HUGEINT AS a,
            count_if(exposed AND label = 0)::HUGEINT AS b,
            count_if(NOT exposed AND label = 1)::HUGEINT AS c,
            count_if(NOT exposed AND label = 0)::HUGEINT AS d
        FROM exposures GROUP BY ALL)
    SELECT origin, hazard, a::BIGINT AS late_with, b::BIGINT AS on_time_with,
        c::BIGINT AS late_without, d::BIGINT AS on_time_without,
        a * d / nullif(b * c, 0) AS odds_ratio,
        (a + b + c + d) * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0)
            AS chi_square,
        coalesce(chi_square > 3.841, false) AS significant
    FROM cells"""

DELAY_THRESHOLD_SWEEP = f"""
    WITH rates AS (
        SELECT day_type, threshold, count(*) AS n_flights,
            count(*) FILTER (dep_delay >= threshold) AS n_late, n_late / n_flights AS late_rate
        FROM (SELECT *, unnest([1, 5, 10, 15, 30, 45, 60, 120, 180]) AS threshold
              FROM ({JOIN_WEATHER_BY_DATE}))
        GROUP BY day_type, threshold)
    SELECT rates.*, rates.late_rate / nullif(dry.late_rate, 0) AS risk_ratio
    FROM rates LEFT JOIN rates dry ON dry.day_type = 'dry' AND dry.threshold = rates.threshold"""

DELAY_QUANTILES = f"""
    SELECT origin, day_type, len(delays) AS n_flights,
        {format_each("delays[ceil(n_flights * {} / 100)::BIGINT] AS p{}", "50, 90, 99")}
    FROM (SELECT origin, day_type, list(dep_delay ORDER BY dep_delay) AS delays
          FROM ({JOIN_WEATHER_BY_DATE}) GROUP BY ALL)"""

CANCELLATIONS_BY_WEATHER = f"""
    SELECT origin, coalesce(day_type, 'unknown') AS day_type, count(*) AS n_scheduled,
        count(*) FILTER (cancelled = '1') AS n_cancelled,
        count(*) FILTER (cancelled = '1' AND cancellation_code = 'B') AS n_weather_coded,
        avg((cancelled = '1')::INT) AS cancel_rate
    FROM ({TYPED_FLIGHTS}) LEFT JOIN ({DAY_TYPES}) ON origin = airport AND flight_date = obs_date
    WHERE flight_date IS NOT NULL AND origin != '' AND cancelled IN ('0', '1') GROUP BY ALL"""

DELAY_CAUSES_BY_WEATHER = f"""
    WITH blamed AS (
        SELECT coalesce(day_type, 'unknown') AS day_type,
            unnest([{format_each("'{}'", _CAUSES)}]) AS cause,
            unnest([{format_each(number("{}_delay"), _CAUSES)}]) AS blamed_minutes
        FROM ({FLOWN}) LEFT JOIN ({DAY_TYPES}) ON origin = airport AND flight_date = obs_date)
    SELECT day_type, cause, count(*) AS n_flights, sum(blamed_minutes) AS minutes,
        minutes / sum(minutes) OVER (PARTITION BY day_type) AS share
    FROM blamed WHERE blamed_minutes > 0 GROUP BY day_type, cause"""

ROUTE_WEATHER_EFFECT = f"""
    WITH days AS MATERIALIZED ({DAY_TYPES}),
    rates AS (
        SELECT origin, dest, coalesce(here.day_type, 'unknown') AS origin_type,
            coalesce(there.day_type, 'unknown') AS dest_type, {_LATE_RATE}
        FROM ({FLOWN})
        LEFT JOIN days here ON here.airport = origin AND here.obs_date = flight_date
        LEFT JOIN days there ON there.airport = dest AND there.obs_date = flight_date
        WHERE dest != '' GROUP BY ALL)
    SELECT rates.*, dry.late_rate AS dry_late_rate
    FROM rates LEFT JOIN (FROM rates WHERE origin_type = 'dry' AND dest_type = 'dry') dry
        USING (origin, dest)"""

KNOCK_ON_CHAINS = f"""
    WITH legs AS (
        SELECT *, coalesce(dep_delay >= 15 AND lag(dep_delay) OVER day >= 15
                           AND origin = lag(dest) OVER day, false) AS continues
        FROM ({CURRENT_FLIGHTS}) WHERE is_valid AND cancelled = '0' AND tail_num NOT IN ('', 'NA')
        WINDOW day AS (PARTITION BY tail_num, flight_date ORDER BY dep_time, record_id)),
    numbered AS (
        SELECT *, count_if(NOT continues) OVER (
            PARTITION BY tail_num, flight_date ORDER BY dep_time, record_id) AS chain_no
        FROM legs),
    chains AS (
        SELECT min(record_id) FILTER (NOT continues) AS first_record_id, tail_num, flight_date,
            min(origin) FILTER (NOT continues) AS first_origin, count(*) AS n_flights,
            sum(dep_delay) FILTER (continues) AS knock_on_delay
        FROM numbered GROUP BY tail_num, flight_date, chain_no HAVING count(*) > 1)
    SELECT first_record_id, tail_num, flight_date, first_origin,
        coalesce(day_type, 'unknown') AS day_type, n_flights, knock_on_delay
    FROM chains LEFT JOIN ({DAY_TYPES}) ON first_origin = airport AND flight_date = obs_date"""
