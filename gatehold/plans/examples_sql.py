"""DuckDB SQL for the results of ``examples``."""

from gatehold.plans.inputs_sql import (
    ALL_FEATURES,
    CURRENT_WEATHER,
    DATED_REPORTS,
    DAY_TYPE,
    EXAMPLES,
    FLIGHT_FEATURES,
    FLOWN,
    JOINED,
    MEASURES,
    REPORTS,
    format_each,
)


def standardise_sql(source: str, features: str) -> str:
    """Return SQL that standardises all rows of ``source`` with training-year (2007) statistics."""
    stats_template = (
        "avg({}) AS mean_{}, if(min({}) < max({}), stddev_samp({}), NULL) AS std_{}"
    )
    return f"""
        WITH train AS (SELECT {format_each(stats_template, features)} FROM ({source}) WHERE flight_year = 2007)
        SELECT * REPLACE ({format_each("coalesce(({} - fit.mean_{}) / fit.std_{}, 0) AS {}", features)})
        FROM (SELECT *, (SELECT train FROM train) AS fit FROM ({source}))"""


def _render_features_sql(columns: str) -> str:
    candidates = "[printf('%.' || digits || 'e', x) FOR digits IN range(1, 17)]"
    shortest_round_trip = (
        f"[attempt FOR attempt IN {candidates} IF attempt::DOUBLE = x][1]"
    )
    formatted = rf"""CASE WHEN x = 0 OR abs(x) >= 0.001 AND abs(x) < 1e7 THEN x::VARCHAR
                     ELSE regexp_replace({shortest_round_trip}, 'e\+?(-?)0*', 'E\1') END"""
    return f"array_to_string([{formatted} FOR x IN [{columns}]], ',')"


def _preview_sql(source: str, order: str, n_rows: int, value_columns: str) -> str:
    return f"""
        SELECT (row_number() OVER (ORDER BY {order}))::INT AS row_no, airport, date_key,
            {_render_features_sql(value_columns)} AS feature_text
        FROM (SELECT * FROM {source} ORDER BY {order} LIMIT {n_rows})"""


def _training_statistics_sql(feature_set: str, source: str, features: str) -> str:
    quoted_names = format_each("'{}'", features)
    std_exprs = format_each(
        "CASE WHEN min({}) < max({}) THEN stddev_samp({}) ELSE 0 END", features
    )
    return f"""
        SELECT '{feature_set}' AS feature_set, unnest([{quoted_names}]) AS feature,
            unnest(range(len([{quoted_names}])))::INT AS feature_no, count(*) AS n_train,
            unnest([{format_each("avg({})", features)}]) AS mean, unnest([{std_exprs}]) AS std
        FROM ({source}) WHERE flight_year = 2007"""


_SPLIT = (
    "CASE flight_year WHEN 2007 THEN 'train' WHEN 2008 THEN 'test' ELSE 'unused' END"
)

FLIGHT_EXAMPLES = f"""
    SELECT record_id, flight_year, origin, date_key, dep_delay, label, {FLIGHT_FEATURES}
    FROM ({EXAMPLES})"""

WEATHER_EXAMPLES = f"""
    SELECT record_id, obs_id, flight_year, origin, date_key, dep_delay, label, {ALL_FEATURES}
    FROM ({JOINED})"""

JOIN_WEATHER_BY_DATE = f"""
    SELECT record_id, origin, flight_date, dep_delay, label, obs_id, {MEASURES},
        {DAY_TYPE} AS day_type
    FROM ({FLOWN}) LEFT JOIN ({CURRENT_WEATHER}) ON origin = airport AND flight_date = obs_date"""

JOIN_PRIOR_WEATHER = f"""
    SELECT record_id, origin, flight_date, obs_id, (flight_date - obs_date)::INT AS age_days,
        {MEASURES}
    FROM ({FLOWN}) f LEFT JOIN ({DATED_REPORTS}) w
        ON origin = airport AND obs_date < flight_date AND w.received_at <= departure
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY obs_date DESC, w.received_at DESC, obs_id DESC) = 1"""

HOLIDAY_DISTANCE_BY_CALENDAR = f"""
    WITH holidays AS (
        SELECT calendar_name, CASE
            WHEN regexp_full_match(holiday_text, '[0-9]{{2}}/[0-9]{{2}}/(19|20)[0-9]{{2}}')
            THEN try_strptime(holiday_text, '%m/%d/%Y')::DATE END AS holiday
        FROM holiday_calendars),
    calendars AS (SELECT calendar_name, list(holiday) AS days FROM holidays GROUP BY ALL)
    SELECT record_id, calendar.calendar_name, flight_date,
        least(3000, list_min([abs(flight_date - day) FOR day IN calendar.days]))::INT
            AS days_to_holiday
    FROM (SELECT *, unnest((SELECT list(calendars) FROM calendars)) AS calendar
          FROM ({EXAMPLES}))"""

FIT_SCALER = f"""
    {_training_statistics_sql("flight", EXAMPLES, FLIGHT_FEATURES)}
    UNION ALL {_training_statistics_sql("weather", JOINED, ALL_FEATURES)}"""

SCALED_FLIGHT_EXAMPLES = f"""
    SELECT record_id, {_SPLIT} AS split, label, {FLIGHT_FEATURES}
    FROM ({standardise_sql(EXAMPLES, FLIGHT_FEATURES)}) WHERE split != 'unused'"""

SCALED_WEATHER_EXAMPLES = f"""
    SELECT record_id, obs_id, {_SPLIT} AS split, label, {ALL_FEATURES}
    FROM ({standardise_sql(JOINED, ALL_FEATURES)}) WHERE split != 'unused'"""

SPLIT_BY_YEAR = f"""
    WITH wanted AS (
        SELECT feature_set, unnest(['train', 'test', 'unused']) AS split
        FROM (VALUES ('flight'), ('weather')) sets(feature_set)),
    examples AS (
        SELECT 'flight' AS feature_set, {_SPLIT} AS split, record_id, label, flight_date
        FROM ({EXAMPLES})
        UNION ALL SELECT 'weather', {_SPLIT}, record_id, label, flight_date FROM ({JOINED}))
    SELECT feature_set, split, count(record_id) AS n_rows, count(DISTINCT record_id) AS n_records,
        count(*) FILTER (label = 1) AS n_late, avg(label) AS late_rate,
        min(flight_date) AS first_date, max(flight_date) AS last_date
    FROM wanted LEFT JOIN examples USING (feature_set, split) GROUP BY ALL"""

RENDER_FEATURES = f"""
    SELECT record_id, obs_id, flight_year, {_render_features_sql("dep_delay, " + ALL_FEATURES)} AS feature_text
    FROM ({JOINED})"""

PREVIEW_STAGES = f"""
    WITH flight_2007 AS (SELECT *, origin AS airport FROM ({EXAMPLES}) WHERE flight_year = 2007),
    reports AS ({REPORTS}),
    joined_2007 AS (SELECT *, origin AS airport FROM ({JOINED}) WHERE flight_year = 2007),
    joined_2008 AS (SELECT *, origin AS airport FROM ({JOINED}) WHERE flight_year = 2008)
    SELECT 'flight_2007' AS stage, *
    FROM ({_preview_sql("flight_2007", "record_id", 5, f"dep_delay, {FLIGHT_FEATURES}")})
    UNION ALL SELECT 'weather', * FROM ({_preview_sql("reports", "obs_id", 50, MEASURES)})
    UNION ALL SELECT 'joined_2007', *
    FROM ({_preview_sql("joined_2007", "record_id, obs_id", 50, f"dep_delay, {ALL_FEATURES}")})
    UNION ALL SELECT 'joined_2008', *
    FROM ({_preview_sql("joined_2008", "record_id, obs_id", 50, f"dep_delay, {ALL_FEATURES}")})"""
