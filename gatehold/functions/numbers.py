"""Number parsing and formatting, independent of locale and ANSI mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Stricter than a cast, which would also accept padded integers, 'NaN', '0x1p3' or '15d'.
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,9}\z"
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_integer(column: str) -> Column:
    """Parse an optional sign and up to nine digits as an INT; return null if invalid."""
    return expr(
        f"IF({column} RLIKE r'{INTEGER_PATTERN}', try_cast({column} AS INT), NULL)"
    )


def parse_number(column: str) -> Column:
    """Parse a finite number in decimal or scientific notation as a DOUBLE; return null if invalid.

    Leading and trailing spaces are allowed.
    """
    value = f"try_cast({column} AS DOUBLE)"
    is_valid = f"{column} RLIKE r'{NUMBER_PATTERN}' AND abs({value}) < double('inf')"
    return expr(f"IF({is_valid}, {value}, NULL)")


def double_literal(value: float) -> str:
    """Return a SQL expression that represents this 64-bit float exactly."""
    return f"double('{float(value)!r}')"


def format_doubles_as_csv(columns: Sequence[str]) -> Column:
    """Format DOUBLE columns as one comma-separated line, such as ``15.0,0.25,1.2E7``.

    Each value uses the shortest decimal representation that round-trips. The JVM's default
    formatting does this except for some values in scientific notation (2e23 prints with 17 digits),
    so only values with an exponent are reformatted with increasing precision.
    """
    default_csv = (
        f"concat_ws(',', {', '.join(f'string({column})' for column in columns)})"
    )
    candidates = "transform(sequence(1, 16), digits -> format_string(concat('%.', digits, 'E'), x))"
    shortest = f"get(filter({candidates}, attempt -> double(attempt) = x), 0)"
    scientific = rf"regexp_replace({shortest}, r'E\+?(-?)0*', 'E$1')"
    formatted = (
        f"transform(array({', '.join(columns)}),"
        f" x -> IF(contains(string(x), 'E'), {scientific}, string(x)))"
    )
    no_exponent = " AND ".join(
        f"({column} = 0 OR abs({column}) >= 1E-3 AND abs({column}) < 1E7)"
        for column in columns
    )
    return expr(f"IF({no_exponent}, {default_csv}, array_join({formatted}, ','))")


def format_ratio(numerator: str, denominator: str = "1") -> Column:
    """Format the ratio of two counts to two decimal places; return null if the denominator is 0.

    Rounds half up using integer arithmetic, since a float cannot always represent the exact ratio.
    """
    hundredths = (
        f"((200 * ({numerator}) + ({denominator})) DIV nullif(2 * ({denominator}), 0))"
    )
    return expr(
        f"concat(string({hundredths} DIV 100), '.', lpad(string({hundredths} % 100), 2, '0'))"
    )
