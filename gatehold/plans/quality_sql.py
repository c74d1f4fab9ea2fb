"""DuckDB SQL equivalents of the reports in ``quality``."""

from gatehold.plans.inputs_sql import (
    DATED_REPORTS,
    EXAMPLES,
    FLIGHT_LINE_FIELDS,
    FLOWN,
    MEASURES,
    REPORTS,
    STUDY_AIRPORTS,
    format_each,
    parse_integer_sql,
    number,
    typed_flights_sql,
)

_FLIGHT_FIELDS = "flight_year, flight_month, day_of_month, day_of_week, dep_time, dep_delay, distance"
_OUTCOMES = "header, short, cancelled, other_airport, invalid, kept"

FILTER_FUNNEL = f"""
    WITH lines AS (
        SELECT file_name, file_year, CASE
            WHEN is_header THEN 'header' WHEN n_fields < 22 THEN 'short'
            WHEN cancelled != '0' THEN 'cancelled'
            WHEN origin NOT IN {STUDY_AIRPORTS} THEN 'other_airport'
            WHEN NOT is_valid THEN 'invalid' ELSE 'kept' END AS outcome
        FROM ({typed_flights_sql(
            f"(SELECT *, flight_year = 'Year' AS is_header FROM ({FLIGHT_LINE_FIELDS}))"
        )}))
    SELECT file_name, file_year, count(*) AS n_lines,
        {format_each("count(*) FILTER (outcome = '{}') AS n_{}", _OUTCOMES)}, n_invalid = 0 AS strict_ok
    FROM lines GROUP BY file_name, file_year"""

INVALID_FIELD_REPORT = f"""
    WITH fields AS (
        SELECT 'flights' AS source, unnest([{format_each("'{}'", _FLIGHT_FIELDS)}]) AS field,
            unnest([{_FLIGHT_FIELDS}]) AS text,
            {parse_integer_sql("flight_year")} AS y, {parse_integer_sql("flight_month")} AS m
        FROM flights WHERE flight_year IS DISTINCT FROM 'Year' AND cancelled = '0'
        UNION ALL
        SELECT 'weather', unnest([{format_each("'{}'", MEASURES)}]), unnest([{MEASURES}]), NULL, NULL
        FROM weather WHERE date_key IS DISTINCT FROM 'DATE'),
    checked AS (
        SELECT *,
            CASE WHEN source = 'weather' OR field IN ('dep_delay', 'distance')
                 THEN {number("text")} ELSE {parse_integer_sql("text")} END AS value,
            CASE WHEN text IS NULL OR text IN ('', 'NA') THEN 'missing'
                 WHEN value IS NULL THEN 'malformed'
                 WHEN field = 'flight_year' AND value NOT BETWEEN 1900 AND 2099
                     OR field = 'flight_month' AND value NOT BETWEEN 1 AND 12
                     OR field = 'day_of_month' AND value NOT BETWEEN 1 AND 31
                     OR field = 'dep_time' AND value NOT BETWEEN 0 AND 9999 THEN 'out_of_range'
                 WHEN field = 'day_of_month' AND y BETWEEN 1900 AND 2099 AND m BETWEEN 1 AND 12
                     AND try(make_date(y, m, value::INT)) IS NULL THEN 'no_such_day'
            END AS problem
        FROM fields)
    SELECT source, field, problem, count(*) AS n_rows, count(DISTINCT text) AS n_spellings,
        min(text) AS example
    FROM checked WHERE problem IS NOT NULL GROUP BY ALL"""

WEATHER_JOIN_COVERAGE = f"""
    WITH per_flight AS (
        SELECT *,
            (SELECT count(*) FROM ({REPORTS}) w
             WHERE w.airport = e.origin AND w.date_key = e.date_key) AS matches,
            EXISTS (FROM ({DATED_REPORTS}) w
                    WHERE w.airport = e.origin AND w.obs_date = e.flight_date) AS has_weather
        FROM ({EXAMPLES}) e)
    SELECT origin, flight_year, flight_month::INT AS flight_month, count(*) AS n_flights,
        count(*) FILTER (matches = 0) AS n_unmatched, count(*) FILTER (matches > 1) AS n_multiplied,
        sum(matches)::BIGINT AS n_joined,
        count(*) FILTER (matches = 0 AND has_weather) AS n_recoverable,
        avg(label) FILTER (matches > 0) AS matched_late_rate,
        avg(label) FILTER (matches = 0) AS unmatched_late_rate
    FROM per_flight GROUP BY ALL"""

WEATHER_KEY_CONFLICTS = f"""
    WITH conflicts AS (
        SELECT airport, date_key, count(*) AS n_reports, count(DISTINCT station) AS n_stations,
            count(DISTINCT ({MEASURES})) AS n_versions
        FROM ({REPORTS}) GROUP BY ALL HAVING count(*) > 1),
    traffic AS (SELECT origin AS airport, date_key, count(*) AS n FROM ({EXAMPLES}) GROUP BY ALL)
    SELECT conflicts.*, coalesce(n, 0) AS n_flights, n_flights * (n_reports - 1) AS extra_rows
    FROM conflicts LEFT JOIN traffic USING (airport, date_key)"""

WEATHER_GAPS = f"""
    WITH traffic AS (
        SELECT origin AS airport, flight_date AS obs_date, count(*) AS n
        FROM ({FLOWN}) GROUP BY ALL),
    days AS (
        SELECT airport, DATE '2007-01-01' + unnest(range(731))::INT AS obs_date
        FROM (SELECT DISTINCT airport FROM traffic)),
    marked AS (
        SELECT *, count(covered) OVER (PARTITION BY airport ORDER BY obs_date) AS run
        FROM days LEFT JOIN traffic USING (airport, obs_date)
        LEFT JOIN (SELECT DISTINCT airport, obs_date, true AS covered FROM ({DATED_REPORTS}))
            USING (airport, obs_date))
    SELECT airport, min(obs_date) AS first_date, max(obs_date) AS last_date,
        count(*)::INT AS n_days, coalesce(sum(n), 0)::BIGINT AS n_flights
    FROM marked WHERE covered IS NULL GROUP BY airport, run"""
