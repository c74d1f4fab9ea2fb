"""DuckDB SQL for the cleaned views of the input tables, under the default settings."""

FLIGHT_FEATURES = (
    "flight_month, day_of_month, day_of_week, dep_hour, distance, days_to_holiday"
)
MEASURES = "awnd, prcp, snow, tmax, tmin"
ALL_FEATURES = f"{FLIGHT_FEATURES}, {MEASURES}"
STUDY_FIELDS = (
    "flight_year, flight_month, day_of_month, day_of_week, dep_time,"
    " dep_delay, origin, distance, cancelled"
)

STUDY_AIRPORTS = "('ORD', 'JFK', 'ATL', 'DFW', 'LAX')"
DATE_KEY = "strftime(flight_date, '%-m/%-d/%y')"
# Uses the default holiday calendar.
DAYS_TO_HOLIDAY = """least(3000, list_min([abs(flight_date - holiday::DATE) FOR holiday IN [
    '2007-01-01', '2007-01-15', '2007-02-19', '2007-05-28', '2007-06-07', '2007-07-04',
    '2007-09-03', '2007-10-08', '2007-11-11', '2007-11-22', '2007-12-25',
    '2008-01-01', '2008-01-21', '2008-02-18', '2008-05-22', '2008-05-26', '2008-07-04',
    '2008-09-01', '2008-10-13', '2008-11-11', '2008-11-27', '2008-12-25']]))::INT"""
DAY_TYPE = """CASE WHEN obs_id IS NULL THEN 'unknown' WHEN snow > 0 THEN 'snow'
                   WHEN prcp > 0 THEN 'rain' ELSE 'dry' END"""


def format_each(template: str, names: str) -> str:
    """Apply ``template`` to each of the comma-separated ``names`` and join them with commas."""
    return ", ".join(template.replace("{}", name) for name in names.split(", "))


def parse_integer_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]{{1,9}}') THEN {expr}::INT END"
    )


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def typed_flights_sql(source: str) -> str:
    """Build SQL that casts numeric fields and adds ``flight_date`` and ``is_valid`` to all rows."""
    integer_cols = "flight_year, flight_month, day_of_month, day_of_week, dep_time"
    return f"""
        SELECT *,
            CASE WHEN flight_year BETWEEN 1900 AND 2099
                 THEN try(make_date(flight_year, flight_month, day_of_month)) END AS flight_date,
            coalesce(flight_date IS NOT NULL AND day_of_week IS NOT NULL
                     AND dep_time BETWEEN 0 AND 9999 AND dep_delay IS NOT NULL
                     AND distance IS NOT NULL AND origin != '', false) AS is_valid
        FROM (SELECT * REPLACE ({format_each(parse_integer_sql("{}") + " AS {}", integer_cols)},
                                {format_each(number("{}") + " AS {}", "dep_delay, distance")})
              FROM {source})"""


def flown_flights_sql(source: str) -> str:
    return f"""
        SELECT *, (dep_delay >= 15)::DOUBLE AS label, dep_time // 100 AS dep_hour,
            flight_date::TIMESTAMP + to_hours(dep_time // 100) + to_minutes(dep_time % 100)
                AS departure
        FROM ({typed_flights_sql(source)}) WHERE is_valid AND cancelled = '0'"""


def examples_sql(source: str) -> str:
    return f"""
        SELECT * REPLACE ({format_each("{}::DOUBLE AS {}", FLIGHT_FEATURES)})
        FROM (SELECT *, {DATE_KEY} AS date_key, {DAYS_TO_HOLIDAY} AS days_to_holiday
              FROM ({flown_flights_sql(source)}) WHERE origin IN {STUDY_AIRPORTS})"""


def valid_reports_sql(source: str) -> str:
    return f"""
        SELECT * FROM (SELECT * REPLACE ({format_each(number("{}") + " AS {}", MEASURES)}) FROM {source})
        WHERE date_key NOT IN ('', 'DATE') AND airport != ''
            AND list_count([{MEASURES}]) = 5"""


def parse_report_dates_sql(source: str) -> str:
    """Build SQL that parses ``date_key`` into ``obs_date`` and drops rows with invalid dates."""
    return f"""
        SELECT * FROM (
            SELECT *, string_split(date_key, '/') AS parts, CASE
                WHEN regexp_full_match(date_key, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
                    THEN try_cast('20' || parts[3] || '-' || parts[1] || '-' || parts[2] AS DATE)
                WHEN regexp_full_match(date_key, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN try_cast(date_key AS DATE) END AS obs_date
            FROM {source})
        WHERE year(obs_date) BETWEEN 1900 AND 2099"""


def split_lines_sql(table: str, positions: dict[str, int]) -> str:
    """Build SQL to parse CSV lines into ``n_fields`` and the fields at zero-based ``positions``."""
    quoted_pattern = """'^"((?:[^"]|"")*)"?(.*)$'"""
    unquote_expr = f"""CASE WHEN field LIKE '"%'
        THEN replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"')
            || regexp_extract(field, {quoted_pattern}, 2) ELSE field END"""
    raw_fields = (
        """regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1)"""
    )
    projection = ", ".join(
        f"fields[{index + 1}] AS {name}" for name, index in positions.items()
    )
    return f"""
        SELECT file_name, file_year, raw_line, len(fields) AS n_fields, {projection}
        FROM (SELECT *, [{unquote_expr} FOR field IN {raw_fields}] AS fields FROM {table})"""


TYPED_FLIGHTS = typed_flights_sql("flights")
FLOWN = flown_flights_sql("flights")
EXAMPLES = examples_sql("flights")
REPORTS = valid_reports_sql("weather")

JOINED = f"""
    SELECT e.*, w.obs_id, w.received_at AS reported_at, {MEASURES}
    FROM ({EXAMPLES}) e JOIN ({REPORTS}) w ON e.origin = w.airport AND e.date_key = w.date_key"""

DATED_REPORTS = parse_report_dates_sql(f"({REPORTS})")

CURRENT_WEATHER = f"""
    SELECT airport, obs_date, obs_id, received_at, {MEASURES} FROM ({DATED_REPORTS})
    QUALIFY row_number() OVER (
        PARTITION BY airport, obs_date ORDER BY received_at DESC, obs_id DESC) = 1"""

CURRENT_FLIGHTS = f"""
    SELECT * FROM ({TYPED_FLIGHTS})
    WHERE flight_date IS NOT NULL AND carrier != '' AND flight_num != '' AND origin != ''
    QUALIFY row_number() OVER (
        PARTITION BY flight_date, carrier, flight_num, origin
        ORDER BY received_at DESC, record_id DESC) = 1"""

FLIGHT_LINE_FIELDS = split_lines_sql(
    "flight_lines", dict(zip(STUDY_FIELDS.split(", "), (0, 1, 2, 3, 5, 15, 16, 18, 21)))
)
