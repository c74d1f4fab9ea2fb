"""Small test tables with frequent invalid values, ties and boundary values.

All data, including the corrupted text, is synthetic. Days and airports have low cardinality to
force duplicate keys, and the data is skewed: one airport-day holds a third of the flights.
"""

from __future__ import annotations

import csv
import math
import random
from datetime import date, datetime, timedelta

from gatehold.columns import STUDY_FLIGHT_FIELDS, STUDY_WEATHER_FIELDS
from tests.support.tables import to_csv_line, make_flight, make_weather_report

# Month and year boundaries, a leap day, and daylight saving time transitions in Chicago.
DAYS = """
    2007-01-01 2007-01-31 2007-02-01 2007-03-10 2007-03-11 2007-06-07 2007-10-31 2007-11-04
    2007-12-31 2008-01-01 2008-02-29 2008-03-01 2008-03-09 2008-05-24 2008-12-31
""".split()
OUT_OF_RANGE_DAYS = [
    "1900-01-01",
    "1907-01-31",
    "2006-12-31",
    "2009-01-01",
    "2099-12-31",
]
AIRPORTS = [
    "ORD",
    "ORD",
    "JFK",
    "JFK",
    "ATL",
    "DFW",
    "LAX",
    "SFO",
    "ord",
    "ORD ",
    "ÖRD",
]
DEP_TIMES = (
    "0 5 99 530 600 +600 0600 630 631 1200 1730 2330 2359 2400 2430 4800 9999".split()
)
DELAYS = [
    "-3",
    "-0",
    "0",
    "5",
    "14",
    "14.99",
    "15",
    "+15",
    " 15.00 ",
    "1.5e1",
    "30",
    "60.",
    "180",
]
INVALID_VALUES = [
    None,
    "",
    "NA",
    "NaN",
    "Infinity",
    "1e999",
    "12 min",
    "1,024",
    "9:50",
    "0x1p3",
    "15d",
    ".",
]
INVALID_VALUES += [" 0", "0.00", "5\t", "-1", "0", "13", "31"]
INVALID_FLIGHT_VALUES = [*INVALID_VALUES, "12345", "1234567890", "１２", 'a"b', "Year"]
ARRIVAL_LAG_HOURS = [
    -30,
    0,
    6,
    6,
    6 + 1e-9,
    23,
    24,
    24.5,
    30,
    30,
    48,
    100,
    168,
    174,
    175,
    198,
    1500,
]


def generate_messy_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    flights = _generate_flights(rng)
    weather = _generate_weather(rng)
    return {
        "flights": flights,
        "weather": weather,
        "flight_lines": _generate_csv_lines(
            rng, flights, ["a.csv", "b +%20 ü.csv", "007", "", "_x=1:2/3.gz"]
        ),
        "weather_lines": _generate_csv_lines(rng, weather, ["weather.csv"]),
        "holiday_calendars": _CALENDARS,
        "linear_models": _LINEAR_MODELS,
        "tree_nodes": _TREE_NODES,
    }


def _generate_received_at(rng: random.Random, day: str) -> str:
    base_time = datetime.fromisoformat(day if day in DAYS else rng.choice(DAYS))
    return (base_time + timedelta(hours=rng.choice(ARRIVAL_LAG_HOURS))).isoformat()


def _generate_flights(rng: random.Random) -> list[dict]:
    rows = []
    for record_id in rng.sample(range(-50, 5000), 1500):
        is_hot_key = rng.random() < 1 / 3
        day = (
            "2007-03-11"
            if is_hot_key
            else rng.choice(DAYS if rng.random() < 0.93 else OUT_OF_RANGE_DAYS)
        )
        row = make_flight(
            record_id,
            day,
            _generate_received_at(rng, day),
            origin="ORD" if is_hot_key else rng.choice(AIRPORTS),
            dest=rng.choice(["ORD", "ORD", "ORD", "JFK", "SFO", "", None]),
            dep_time=rng.choice(DEP_TIMES),
            dep_delay=rng.choice(DELAYS),
            distance=rng.choice(["80", "250", "499.5", "733", "733.0", "1500", "2475"]),
            carrier=rng.choice(["XX", "XX", "X,X", 'X"Y', "É\\"]),
            flight_num=str(rng.randrange(150 if is_hot_key else 6)),
            tail_num=rng.choice(["T1", "T1", "T1", "T1", "T2", "t1", "NA", "", None]),
            cancelled=rng.choice("0000000001"),
            cancellation_code=rng.choice(["", "B", "b", None]),
        )
        if rng.random() < 0.15:
            invalid_value = rng.choice(INVALID_FLIGHT_VALUES)
            row[rng.choice([*STUDY_FLIGHT_FIELDS, "carrier", "flight_num"])] = (
                invalid_value
            )
        if rows and rng.random() < 0.1:
            row = rng.choice(rows) | {
                "record_id": record_id,
                "received_at": row["received_at"],
            }
        rows.append(row)
    return [
        *rows,
        make_flight(9001, flight_year="Year"),
        make_flight(9002, flight_month="2", day_of_month="30"),
        make_flight(9003, flight_month="01", dep_delay="15\n"),
        make_flight(9004, "2009-01-01", origin="ONLY IN 2009"),
        make_flight(9005, "2008-07-01", received="1970-01-01"),
        make_flight(9006, "2008-01-01", dep_delay="2e23", distance="0.0005"),
        make_flight(
            9007,
            "2009-01-01",
            weather_delay="30",
            carrier_delay="NA",
            traffic_delay="-5",
        ),
        make_flight(
            9008,
            "2009-01-01",
            weather_delay=" 7.5",
            carrier_delay="12",
            traffic_delay="0",
        ),
    ]


def _generate_weather(rng: random.Random) -> list[dict]:
    rows = []
    for obs_id in rng.sample(range(1, 5000), 320):
        day = rng.choice(DAYS if rng.random() < 0.95 else OUT_OF_RANGE_DAYS)
        row = make_weather_report(
            obs_id,
            day,
            _generate_received_at(rng, day),
            airport=rng.choice([*AIRPORTS[:-1], "NO FLIGHTS"]),
            station=rng.choice(["S1", "S2", None]),
            awnd=rng.choice(["3.2", "  9.5", "15", "22.75"]),
            prcp=rng.choice(["0", "0", "-0", ".25", "0.25", "1.1"]),
            snow=rng.choice(["0", "0", "0", "2.5"]),
            tmax=rng.choice(["30", "50", "88"]),
            tmin=rng.choice(["-10", "-3", "32", "33"]),
        )
        if rng.random() < 0.25:
            obs_date = date.fromisoformat(day)
            row["date_key"] = rng.choice(
                [day, f"{obs_date:%m/%d/%y}", "2/30/07", "1899-12-31", "DATE"]
            )
        if rng.random() < 0.1:
            row[rng.choice(STUDY_WEATHER_FIELDS)] = rng.choice(INVALID_VALUES)
        if rows and rng.random() < 0.1:
            row = rng.choice(rows) | {"obs_id": obs_id}
        rows.append(row)
    return [
        *rows,
        make_weather_report(9001, "2008-07-01", prcp="0"),
        make_weather_report(9002, "2008-07-01", received="1969-12-31", prcp="-0"),
    ]


def _generate_csv_lines(
    rng: random.Random, records: list[dict], file_names: list[str]
) -> list[tuple]:
    lines = []
    for record in records:
        line = to_csv_line(
            record, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).replace("\n", "")
        truncated = line[: rng.randrange(len(line))]
        line = rng.choices(
            [line, truncated, f"{line},extra", "", "  "], [40, 5, 2, 1, 1]
        )[0]
        year = min(max(record["received_at"].year, 2007), 2008)
        lines.append((rng.choice(file_names), year, line))
    return lines


_CALENDARS = [
    ("school", "03/09/2007", "two days before a flight day"),
    ("school", "03/12/2007", "one day after it"),
    ("school", "03/12/2007", "repeated"),
    ("school", "01/01/2008", "on a flight day"),
    ("school", "3/1/2008", "not padded"),
    ("school", None, None),
    ("School", "01/01/1900", "the first day"),
    ("School", "12/31/2099", "the last day"),
    ("School", "12/31/1899", "too early"),
    ("unreadable", "02/30/2008", "no such day"),
    ("", "07/04/1999", "about 3000 days before"),
]

_LINEAR_MODELS = [
    ("flight", -1.0, [0.0, 0.01, 0.05, 0.0625, 0.0001, -0.01]),
    (
        "it's \\ ${weather}",
        -2.0,
        [0.0, 0.0, 0.1, 0.03, 0.0, 0.0, 0.08, 1.5, 0.4, 0.01, -0.02],
    ),
    ("gaps", 0.5, [None, -0.125]),
    ("too long", 0.0, [0.0] * 10 + [0.5, 99.0]),
    ("no weights", 0.0, []),
    ("saturated", -1500.0, [0.0, 0.0, 0.0, 0.0, 2.0]),
    ("not a number", 0.0, [math.nan]),
    ("infinite", math.inf, [1.0]),
]

_TREE_NODES = [
    ("flight", 0, 3, None, None, 1.0),
    ("flight", 0, 1, 3, 6.0, 0.0),
    ("flight", 0, 2, 4, 733.0, 1.0),
    ("flight", 0, 4, None, None, 0.0),
    ("tied", 5, 1, 7, 0.25, 0.0),
    ("tied", 5, 2, 11, 1.0, 0.0),
    ("tied", 5, 3, 0, math.nan, 1.0),
    ("tied", 5, 4, None, None, 1.0),
    ("tied", 5, 7, None, None, 0.0),
    ("tied", 9, 1, 10, 32.0, 0.0),
    ("tied", 9, 2, -1, 0.0, 1.0),
    ("tied", 9, 3, 2, None, 0.5),
    ("tied", 9, 5, None, None, 0.0),
    ("tied", 12, 2, None, None, 1.0),
    ("rootless", 0, 2, None, None, 1.0),
    *[
        ("deep", 0, 2**depth, 4, 2500.0 - 35 * depth, float(depth % 3 == 0))
        for depth in range(63)
    ],
]
