"""DuckDB SQL for the final tables of ``incremental``."""

from gatehold.plans.inputs_sql import (
    ALL_FEATURES,
    CURRENT_FLIGHTS,
    CURRENT_WEATHER,
    JOINED,
)

UPSERT_FLIGHTS = f"""
    SELECT flight_date, carrier, flight_num, origin, record_id, received_at, dest, cancelled,
        dep_delay
    FROM ({CURRENT_FLIGHTS})"""

UPSERT_WEATHER = CURRENT_WEATHER

REFRESH_WEATHER_EXAMPLES = f"""
    SELECT record_id, obs_id, strftime(greatest(received_at, reported_at), '%Y-%m') AS added_in,
        label, [{ALL_FEATURES}] AS features
    FROM ({JOINED})"""
