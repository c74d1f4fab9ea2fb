"""Date and time expressions that never raise and are independent of the time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

# Dates outside this year range are treated as data entry errors.
FIRST_YEAR, LAST_YEAR = 1900, 2099
FIRST_DAY = date(FIRST_YEAR, 1, 1)
LAST_DAY = date(LAST_YEAR, 12, 31)

MAX_DEP_TIME = 9999
MAX_HOLIDAY_DISTANCE = 3000


def try_make_date(year: str, month: str, day: str) -> Column:
    """Build a date from three INT columns, returning null if the date is invalid."""
    month_start = (
        f"make_date(IF({year} >= {FIRST_YEAR} AND {year} <= {LAST_YEAR}, {year}, NULL),"
        f" IF({month} >= 1 AND {month} <= 12, {month}, NULL), 1)"
    )
    is_valid_day = (
        f"{day} >= 1 AND ({day} <= 28 OR {day} <= day(last_day({month_start})))"
    )
    return expr(f"IF({is_valid_day}, date_add({month_start}, {day} - 1), NULL)")


def parse_weather_date(column: str) -> Column:
    """Parse a date such as ``4/9/07``, ``04/09/07`` or ``2007-04-09``; return null if invalid."""
    us_pattern = r"r'\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z'"
    iso_pattern = r"r'\A(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\z'"
    return expr(
        f"""try_cast(CASE WHEN {column} RLIKE {us_pattern}
                          THEN regexp_replace({column}, {us_pattern}, '20$3-$1-$2')
                          WHEN {column} RLIKE {iso_pattern} THEN {column} END AS DATE)"""
    )


def parse_holiday_date(column: str) -> Column:
    """Parse a date in strict ``MM/dd/yyyy`` format; return null if invalid."""
    pattern = r"r'\A([0-9]{2})/([0-9]{2})/((?:19|20)[0-9]{2})\z'"
    iso_date = f"regexp_replace({column}, {pattern}, '$3-$1-$2')"
    return expr(f"IF({column} RLIKE {pattern}, try_cast({iso_date} AS DATE), NULL)")


def date_key(column: str) -> Column:
    """Format a date to match the weather files, e.g. ``1/5/07``."""
    month, day, year = (
        f"string({part}({column}))" for part in ("month", "day", "year")
    )
    return expr(f"concat({month}, '/', {day}, '/', substring({year}, 3))")


def format_year_month(column: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``, which sorts chronologically."""
    return expr(f"substring(string(date({column})), 1, 7)")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a date is in ``dates``, using a predicate that supports file pruning."""
    date_literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates))
    return expr(f"{column} IN ({date_literals})") if date_literals else lit(False)


def departure_hour(dep_time: str) -> Column:
    """Extract the hour from an ``hhmm`` integer. Midnight encoded as 2400 returns 24."""
    return expr(f"int({dep_time} DIV 100)")


def scheduled_departure(
    flight_date: str, dep_time: str, step_minutes: int = 1
) -> Column:
    """Combine a date and an ``hhmm`` time into a timestamp, rounded down to ``step_minutes``.

    A time of 2400 rolls over to the next day.
    """
    minutes = f"({dep_time} DIV 100 * 60 + {dep_time} % 100) DIV {step_minutes} * {step_minutes}"
    return expr(
        f"timestampadd(MINUTE, {minutes}, CAST({flight_date} AS TIMESTAMP_NTZ))"
    )


def epoch_micros(column: str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since 1970-01-01, without time zone conversion."""
    return expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})"
    )


def days_to_holiday(column: str, holidays: Iterable[date]) -> Column:
    """Return the days to the nearest past or future holiday, capped at ``MAX_HOLIDAY_DISTANCE``.

    Distances are precomputed for all dates between the first and last holiday, so each row needs
    one array lookup regardless of the number of holidays.
    """
    holiday_dates = sorted(set(holidays))
    if not holiday_dates:
        return expr(f"IF({column} IS NULL, NULL, {MAX_HOLIDAY_DISTANCE})")
    gaps = [(later - earlier).days for earlier, later in pairwise(holiday_dates)]
    distances = [
        min(elapsed, gap - elapsed) for gap in gaps for elapsed in range(gap)
    ] + [0]
    lookup = f"CAST(split('{','.join(map(str, distances))}', ',') AS ARRAY<INT>)"

    offset = f"datediff({column}, DATE'{holiday_dates[0].isoformat()}')"
    clamped_offset = f"least(greatest({offset}, 0), {len(distances) - 1})"
    distance = f"get({lookup}, {clamped_offset}) + abs({offset} - {clamped_offset})"
    return expr(
        f"IF({column} IS NULL, NULL, least({distance}, {MAX_HOLIDAY_DISTANCE}))"
    )
