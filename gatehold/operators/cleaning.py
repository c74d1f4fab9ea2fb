"""Parse and validate raw text records.

Filters run first, on the raw text, so the ``NA`` in a cancelled flight is never an error.
Validation then casts the fields and adds ``reason``: the rejection reason, or null if valid.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from gatehold.columns import (
    FLIGHT_INTEGER_FIELDS,
    FLIGHT_DOUBLE_FIELDS,
    WEATHER_MEASURES,
)
from gatehold.functions.dates import MAX_DEP_TIME, try_make_date
from gatehold.functions.numbers import parse_integer, parse_number

# (column, value) pairs that identify a header row anywhere in a file.
FLIGHT_HEADER = ("flight_year", "Year")
WEATHER_HEADER = ("date_key", "DATE")

_FLIGHT_REJECTION_RULES = {
    "invalid flight date": "flight_date IS NULL",
    "invalid day_of_week": "day_of_week IS NULL",
    "invalid dep_time": f"dep_time IS NULL OR dep_time < 0 OR dep_time > {MAX_DEP_TIME}",
    "invalid dep_delay": "dep_delay IS NULL",
    "invalid distance": "distance IS NULL",
    "missing origin": "origin IS NULL OR origin = ''",
}
_WEATHER_REJECTION_RULES = {
    "missing date_key": "date_key IS NULL OR date_key = ''",
    "missing airport": "airport IS NULL OR airport = ''",
    **{f"invalid {measure}": f"{measure} IS NULL" for measure in WEATHER_MEASURES},
}
# Columns included in strict-mode error messages, when present.
_IDENTIFYING_COLUMNS = (
    "record_id",
    "obs_id",
    "file_name",
    "raw_line",
    "origin",
    "airport",
)


def is_header(header: tuple[str, str]) -> Column:
    column, value = header
    return col(column).eqNullSafe(value)


def drop_header_rows(records: DataFrame, header: tuple[str, str]) -> DataFrame:
    return records.where(~is_header(header))


def drop_cancelled(flights: DataFrame) -> DataFrame:
    """Keep flights whose ``cancelled`` flag is exactly ``0``; ``0.00`` and null are dropped."""
    return flights.where("cancelled = '0'")


def is_in_airports(column: str, airports: Collection[str] | None) -> Column:
    """Build a predicate for an exact match with one of ``airports``; always true for ``None``."""
    return lit(True) if airports is None else col(column).isin(list(airports))


def filter_origins(flights: DataFrame, airports: Collection[str] | None) -> DataFrame:
    return flights.where(is_in_airports("origin", airports))


def select_departures(
    flights: DataFrame, airports: Collection[str] | None = None
) -> DataFrame:
    """Drop headers, cancelled flights and other airports, without validating any other field."""
    return filter_origins(
        drop_cancelled(drop_header_rows(flights, FLIGHT_HEADER)), airports
    )


def cast_numeric(
    records: DataFrame, integers: Sequence[str] = (), numbers: Sequence[str] = ()
) -> DataFrame:
    """Cast ``integers`` to INT and ``numbers`` to DOUBLE. Unparseable values become null."""
    return records.withColumns(
        {name: parse_integer(name) for name in integers}
        | {name: parse_number(name) for name in numbers}
    )


def first_rejection_reason(rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule whose SQL condition is true, or null."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return expr(f"CASE {branches} END")


def add_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` so that they are evaluated only once.

    Spark pushes a filter down by inlining the expressions it references, which would parse a
    field again for every condition on it. A filter cannot be pushed below the generator that
    produces its input. Filters on the other columns are still pushed down to the scan.
    """
    other_columns = [f"`{name}`" for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")


def with_flight_date(flights: DataFrame) -> DataFrame:
    """Cast the three date fields and add ``flight_date``, which is null for invalid dates."""
    return add_pushdown_barrier(
        _cast_flight_fields(flights, FLIGHT_INTEGER_FIELDS[:3], ()), ["flight_date"]
    )


def validate_flights(flights: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the fields used in the study, and add ``flight_date`` and ``reason``.

    In ``strict`` mode, any Spark action that encounters an invalid flight fails.
    """
    typed = _cast_flight_fields(flights, FLIGHT_INTEGER_FIELDS, FLIGHT_DOUBLE_FIELDS)
    fields = [*FLIGHT_INTEGER_FIELDS[1:], *FLIGHT_DOUBLE_FIELDS, "flight_date"]
    return _with_rejection_reason(
        typed, _FLIGHT_REJECTION_RULES, fields, ["flight_year", "origin"], strict
    )


def validate_weather(weather: DataFrame, strict: bool = False) -> DataFrame:
    """Drop headers, cast the measures and add ``reason``. Key columns are left unchanged.

    In ``strict`` mode, any Spark action that encounters an invalid report fails.
    """
    typed = cast_numeric(
        drop_header_rows(weather, WEATHER_HEADER), numbers=WEATHER_MEASURES
    )
    fields = ["date_key", *WEATHER_MEASURES]
    return _with_rejection_reason(
        typed, _WEATHER_REJECTION_RULES, fields, ["airport"], strict
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where("reason IS NULL").drop("reason")


def filter_invalid_rows(validated: DataFrame) -> DataFrame:
    return validated.where("reason IS NOT NULL")


def clean_flights(
    flights: DataFrame, airports: Collection[str] | None = None, strict: bool = False
) -> DataFrame:
    """Return typed, valid, non-cancelled flights. Duplicates and corrections are retained."""
    return filter_valid_rows(
        validate_flights(select_departures(flights, airports), strict)
    )


def clean_weather(
    weather: DataFrame, airports: Collection[str] | None = None, strict: bool = False
) -> DataFrame:
    """Return typed weather reports that have an airport, a date key and five numeric measures.

    Filtering by ``airports`` keeps a worldwide table small enough to broadcast. Strict mode still
    validates the reports of all airports.
    """
    return filter_valid_rows(validate_weather(weather, strict)).where(
        is_in_airports("airport", airports)
    )


def _cast_flight_fields(
    flights: DataFrame, integers: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    flight_date = try_make_date("flight_year", "flight_month", "day_of_month")
    return cast_numeric(flights, integers, numbers).withColumn(
        "flight_date", flight_date
    )


def _with_rejection_reason(
    typed: DataFrame,
    rules: Mapping[str, str],
    barrier_columns: Sequence[str],
    pushdown_columns: Sequence[str],
    strict: bool,
) -> DataFrame:
    """Add ``reason``, blocking pushdown on ``barrier_columns`` but not ``pushdown_columns``."""
    reason = first_rejection_reason(rules)
    if not strict:
        return add_pushdown_barrier(
            typed.withColumn("reason", reason), [*barrier_columns, "reason"]
        )
    record_json = to_json(
        struct(*[name for name in _IDENTIFYING_COLUMNS if name in typed.columns])
    )
    error = raise_error(concat(reason, lit(" in "), record_json)).cast("string")
    validated = typed.withColumn("reason", when(reason.isNotNull(), error))
    # Strict mode must see every invalid record, so no downstream filter may run before validation.
    return add_pushdown_barrier(
        validated, [*barrier_columns, *pushdown_columns, "reason"]
    )
