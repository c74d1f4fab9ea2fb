"""DuckDB SQL equivalents of the preprocessing steps in ``stages``."""

from gatehold.plans import inputs_sql
from gatehold.plans.examples_sql import standardise_sql
from gatehold.plans.inputs_sql import (
    ALL_FEATURES,
    EXAMPLES,
    FLIGHT_FEATURES,
    FLOWN,
    JOINED,
    MEASURES,
    REPORTS,
    STUDY_AIRPORTS,
    STUDY_FIELDS,
    typed_flights_sql,
)

DROP_HEADER_ROWS = f"""
    SELECT record_id, {STUDY_FIELDS} FROM flights WHERE flight_year IS DISTINCT FROM 'Year'"""

DROP_CANCELLED = f"{DROP_HEADER_ROWS} AND cancelled = '0'"

FILTER_ORIGINS = f"{DROP_CANCELLED} AND origin IN {STUDY_AIRPORTS}"

CAST_NUMERIC = f"""
    SELECT record_id, flight_year, flight_month, day_of_month, day_of_week, dep_time, dep_delay,
        distance, CASE
            WHEN flight_date IS NULL THEN 'invalid flight date'
            WHEN day_of_week IS NULL THEN 'invalid day_of_week'
            WHEN (dep_time BETWEEN 0 AND 9999) IS NOT TRUE THEN 'invalid dep_time'
            WHEN dep_delay IS NULL THEN 'invalid dep_delay'
            WHEN distance IS NULL THEN 'invalid distance' END AS reason
    FROM ({typed_flights_sql(f"({FILTER_ORIGINS})")})"""

DEPARTURE_HOUR = f"SELECT record_id, dep_time, dep_hour FROM ({FLOWN})"

DATE_KEY = (
    f"SELECT record_id, flight_date, {inputs_sql.DATE_KEY} AS date_key FROM ({FLOWN})"
)

DAYS_TO_HOLIDAY = f"""
    SELECT record_id, flight_date, {inputs_sql.DAYS_TO_HOLIDAY} AS days_to_holiday FROM ({FLOWN})"""

LABEL_DELAYS = f"SELECT record_id, dep_delay, label FROM ({FLOWN})"

KEYED_FLIGHT_FEATURES = f"""
    SELECT record_id, origin, date_key, dep_delay, {FLIGHT_FEATURES} FROM ({EXAMPLES})"""

KEYED_WEATHER_FEATURES = (
    f"SELECT obs_id, airport, date_key, {MEASURES} FROM ({REPORTS})"
)

JOIN_WEATHER = f"SELECT record_id, obs_id, dep_delay, {ALL_FEATURES} FROM ({JOINED})"

ASSEMBLE_FEATURES = (
    f"SELECT record_id, obs_id, label, [{ALL_FEATURES}] AS features FROM ({JOINED})"
)

APPLY_SCALER = f"""
    SELECT record_id, flight_year, label, [{FLIGHT_FEATURES}] AS features
    FROM ({standardise_sql(EXAMPLES, FLIGHT_FEATURES)})"""

PREVIEW = f"""
    SELECT (row_number() OVER (ORDER BY record_id))::INT AS row_no, record_id, label, features
    FROM ({APPLY_SCALER}) WHERE flight_year = 2007 QUALIFY row_no <= 50"""
