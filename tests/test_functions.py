"""Test column expressions on fixed cases, and against Python's parsers on random inputs."""

import csv
import random
import struct
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col

from gatehold.functions import dates, numbers, statistics
from gatehold.functions.csv_fields import split_fields
from gatehold.settings import HOLIDAYS
from gatehold.sources.tables import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression and keys results by input (scalar or tuple)."""

    def evaluate_expression(expression, schema, inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        results = (
            create_local_dataframe(spark, rows, schema)
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )
        return dict(zip(inputs, results, strict=True))

    return evaluate_expression


def test_parse_integer_accepts_optional_sign_and_up_to_nine_digits(evaluate):
    expected = {"0950": 950, "+7": 7, "-0": 0, "-999999999": -999999999}
    expected |= dict.fromkeys(
        [None, "", " 5", "5\n", "930.0", "9:50", "0000000001", "１２", "+"]
    )
    assert evaluate(numbers.parse_integer("x"), "x string", expected) == expected


def test_parse_number_accepts_only_finite_decimals(evaluate):
    expected = {
        " 15.00 ": 15.0,
        "+.25": 0.25,
        "3.": 3.0,
        "-1.5E1": -15.0,
        "1e-999": 0.0,
    }
    expected |= dict.fromkeys(
        [None, "", "NA", "T", "NaN", "inf", "1e999", "1,024", "15d", "\t1"]
    )
    expected["1" * 50_000 + "x"] = None
    assert evaluate(numbers.parse_number("x"), "x string", expected) == expected


def test_format_doubles_uses_decimal_or_scientific_notation(evaluate):
    expected = {
        (15.0, -3.0): "15.0,-3.0",
        (0.001, 9999999.0): "0.001,9999999.0",
        (0.0005, 0.25): "5.0E-4,0.25",
        (1.2e7, -0.0): "1.2E7,-0.0",
        (2e23, -1e100): "2.0E23,-1.0E100",
    }
    assert (
        evaluate(
            numbers.format_doubles_as_csv(["a", "b"]), "a double, b double", expected
        )
        == expected
    )


def test_format_doubles_round_trips_with_same_digit_count_as_repr(evaluate):
    rng = random.Random(0)
    values = [
        struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(500)
    ]
    values += [rng.random() * 10 ** rng.randrange(-4, 19) for _ in range(3000)]
    values += [2.0**power for power in range(-20, 64)]
    for value, text in evaluate(
        numbers.format_doubles_as_csv(["x"]), "x double", values
    ).items():
        digits, repr_digits = (
            Decimal(t).normalize().as_tuple().digits for t in (text, repr(value))
        )
        assert float(text) == value and len(digits) == len(repr_digits)


def test_format_ratio_rounds_half_up_exactly(evaluate):
    expected = {
        (1, 8): "0.13",
        (201, 200): "1.01",
        (200, 3): "66.67",
        (0, 5): "0.00",
        (1, 0): None,
    }
    expected[10**14, 1] = "100000000000000.00"
    assert (
        evaluate(numbers.format_ratio("a", "b"), "a bigint, b bigint", expected)
        == expected
    )


def test_split_fields_matches_python_csv_reader(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('",,ab \\é', k=rng.randrange(1, 14))) for _ in range(3000)
    ]
    lines.append('a,"' + 'x""' * 20_000 + '",b')
    df = create_local_dataframe(spark, zip(lines), "line string")
    for line, fields in df.select("line", split_fields("line", 4)).collect():
        assert fields[:4] == next(csv.reader([line]))[:4]


def test_try_make_date_accepts_only_valid_dates_from_1900_to_2099(evaluate):
    expected = {
        day: date(*day) for day in [(2008, 2, 29), (1900, 1, 1), (2099, 12, 31)]
    }
    expected |= dict.fromkeys(
        [(2007, 2, 29), (1900, 2, 29), (2007, 4, 31), (1899, 12, 31)]
    )
    expected |= dict.fromkeys(
        [(2007, 13, 1), (2007, 1, 0), (2007, 1, 999999999), (None, 1, 1)]
    )
    assert (
        evaluate(dates.try_make_date("y", "m", "d"), "y int, m int, d int", expected)
        == expected
    )


def test_parse_weather_date_accepts_three_formats(evaluate):
    expected = dict.fromkeys(["4/9/07", "04/09/07", "2007-04-09"], date(2007, 4, 9))
    expected["1/5/99"] = date(2099, 1, 5)
    expected |= dict.fromkeys(
        ["2/30/07", "4/9/2007", "2007-4-9", " 4/9/07", "2100-01-01", None]
    )
    assert evaluate(dates.parse_weather_date("x"), "x string", expected) == expected


def test_date_keys_are_unpadded_with_a_two_digit_year(evaluate):
    expected = {date(2007, 1, 5): "1/5/07", date(1900, 12, 31): "12/31/00", None: None}
    assert evaluate(dates.date_key("x"), "x date", expected) == expected


def test_departure_hour_is_extracted_from_hhmm(evaluate):
    expected = {0: 0, 5: 0, 59: 0, 100: 1, 930: 9, 1200: 12, 2359: 23, 2400: 24}
    assert evaluate(dates.departure_hour("x"), "x int", expected) == expected


def test_scheduled_departure_rolls_over_and_ignores_daylight_saving(evaluate):
    day = date(2007, 3, 11)
    expected = {
        (day, 230): datetime(2007, 3, 11, 2, 30),
        (day, 2400): datetime(2007, 3, 12),
        (day, 9999): datetime(2007, 3, 15, 4, 39),
    }
    assert (
        evaluate(dates.scheduled_departure("d", "t"), "d date, t int", expected)
        == expected
    )


def test_days_to_holiday_uses_nearest_holiday_and_is_capped(evaluate):
    days = [date(2006, 12, 1) + timedelta(n) for n in range(800)] + [date(1995, 1, 1)]
    expected = {
        day: min(3000, *[abs((day - holiday).days) for holiday in HOLIDAYS])
        for day in days
    }
    actual = evaluate(dates.days_to_holiday("x", HOLIDAYS), "x date", [*days, None])
    assert actual == expected | {None: None}
    assert [
        actual[date(*day)] for day in [(2007, 6, 7), (2007, 4, 9), (2008, 12, 31)]
    ] == [0, 49, 6]
    assert evaluate(dates.days_to_holiday("x", []), "x date", days[:1]) == {
        days[0]: 3000
    }


def test_bin_lower_bound_rounds_down(evaluate):
    expected = {
        -3.0: -10.0,
        -10.0: -10.0,
        -1e-300: -10.0,
        0.0: 0.0,
        9.999: 0.0,
        1e30: 1e30,
    }
    assert (
        evaluate(statistics.bin_lower_bound("x", 10), "x double", expected) == expected
    )


def test_extreme_margins_do_not_overflow(evaluate):
    loss_and_probability = array(
        statistics.log_loss("m", "1"), statistics.sigmoid(col("m"))
    )
    expected = {5000.0: [0.0, 1.0], -5000.0: [5000.0, 0.0]}
    assert evaluate(loss_and_probability, "m double", expected) == expected
