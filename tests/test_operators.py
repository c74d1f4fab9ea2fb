"""Unit tests for the operators, using hand-computed expected results."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from gatehold import Settings
from gatehold.columns import FLIGHT_FEATURES
from gatehold.operators.chains import find_skewed_aircraft_days, find_delay_chains
from gatehold.operators.cleaning import clean_flights, clean_weather
from gatehold.operators.features import build_examples, filter_years, label_delays
from gatehold.operators.metrics import confusion_counts, format_report, with_ratios
from gatehold.operators.running import running_totals
from gatehold.operators.scaling import fit_scaler
from gatehold.operators.weather import join_weather, with_prior_weather
from gatehold.sources.tables import create_local_dataframe
from tests.support.compare import assert_same_rows
from tests.support.tables import make_flight, make_dataframe, make_weather_report

STRICT_SETTINGS = Settings(strict=True)


def run_weather_join(spark, flights, weather, settings):
    examples_df = build_examples(make_dataframe(spark, "flights", flights), settings)
    weather_df = clean_weather(
        make_dataframe(spark, "weather", weather), settings.airports, settings.strict
    )
    return join_weather(examples_df, weather_df, carry=["obs_id"])


def test_examples_contain_label_and_six_features(spark):
    flights = [
        make_flight(1, "2007-01-01", dep_time="5", dep_delay="15"),
        make_flight(
            2,
            "2007-01-08",
            dep_delay="14",
            origin="JFK",
            distance="2475",
            day_of_week="7",
        ),
        make_flight(3, "2007-04-09", dep_time="2400", dep_delay="-3", origin="ATL"),
        make_flight(4, "2008-02-29", dep_time="2359", dep_delay="120", diverted="1"),
    ]
    examples_df = build_examples(make_dataframe(spark, "flights", flights))
    assert_same_rows(
        examples_df.select("date_key", "label", *FLIGHT_FEATURES),
        [
            ("1/1/07", 1, 1, 1, 1, 0, 733, 0),
            ("1/8/07", 0, 1, 8, 7, 9, 2475, 7),
            ("4/9/07", 0, 4, 9, 1, 24, 733, 49),
            ("2/29/08", 1, 2, 29, 5, 23, 733, 11),
        ],
    )


def test_airports_holidays_and_delay_threshold_are_configurable(spark):
    flights_df = make_dataframe(
        spark, "flights", [make_flight(1, origin="SFO", dep_delay="5"), make_flight(2)]
    )
    settings = Settings(airports=("SFO",), holidays=(date(2007, 1, 7),), late_minutes=5)
    examples_df = build_examples(flights_df, settings).select(
        "record_id", "label", "days_to_holiday"
    )
    assert examples_df.collect() == [(1, 1.0, 2.0)]


def test_filtered_records_are_not_validated_even_in_strict_mode(spark):
    flights = [
        make_flight(1),
        make_flight(2, dep_delay="NA", cancelled="1"),
        make_flight(3, dep_delay="NA", cancelled="0.00"),
        make_flight(4, dep_delay="NA", origin="ord"),
        make_flight(5, flight_year="Year"),
    ]
    weather = [
        make_weather_report(1),
        make_weather_report(2, date_key="DATE", snow="SNOW"),
    ]
    assert run_weather_join(spark, flights, weather, STRICT_SETTINGS).select(
        "record_id"
    ).collect() == [(1,)]


@pytest.mark.parametrize(
    ("flight_fields", "report_fields", "message"),
    [
        ({"dep_delay": "NaN"}, {}, 'invalid dep_delay in {"record_id":2'),
        ({"dep_time": "12345"}, {}, "invalid dep_time"),
        ({"flight_year": "07"}, {}, "invalid flight date"),
        ({}, {"snow": ""}, 'invalid snow in {"obs_id":2'),
        ({}, {"airport": None}, "missing airport"),
    ],
)
def test_invalid_record_is_dropped_by_default_and_raises_in_strict_mode(
    spark, flight_fields, report_fields, message
):
    flights = [make_flight(1), make_flight(2, "2007-01-06", **flight_fields)]
    weather = [
        make_weather_report(1),
        make_weather_report(2, "2007-01-06", **report_fields),
    ]
    assert run_weather_join(spark, flights, weather, Settings()).count() == 1
    with pytest.raises(SparkRuntimeException, match=message):
        filter_years(
            run_weather_join(spark, flights, weather, STRICT_SETTINGS), 2007
        ).count()


def test_weather_join_uses_exact_string_keys_and_keeps_all_matches(spark):
    flights = [
        make_flight(1),
        make_flight(2, "1907-01-05"),
        make_flight(3, "2007-04-09"),
        make_flight(4, origin="JFK"),
    ]
    weather = [
        make_weather_report(1),
        make_weather_report(2),
        make_weather_report(3, date_key="04/09/07"),
        make_weather_report(4, airport="jfk"),
    ]
    joined_df = run_weather_join(spark, flights, weather, Settings()).select(
        "record_id", "obs_id"
    )
    assert_same_rows(joined_df, [(1, 1), (1, 2), (2, 1), (2, 2)])


def test_prior_weather_is_joined_as_of_departure_time(spark):
    weather = [
        make_weather_report(1, "2007-01-03", "2007-01-04 06:00"),
        make_weather_report(2, "2007-01-04", "2007-01-05 09:50"),
        make_weather_report(3, "2007-01-04", "2007-01-05 09:50:00.000001"),
        make_weather_report(4, "2007-01-03", "2007-01-05 11:00"),
        make_weather_report(5, "2007-01-05", "2007-01-05 08:00"),
        make_weather_report(6, "2007-01-04", "2007-01-09 04:39"),
    ]
    expected_by_departure = {
        ("2007-01-04", "559"): (None, None),
        ("2007-01-05", "949"): (1, 2),
        ("2007-01-05", "950"): (2, 1),
        ("2007-01-05", "1200"): (3, 1),
        ("2007-01-05", "2400"): (3, 1),
        ("2007-01-05", "9999"): (6, 1),
        ("2007-01-06", "0"): (5, 1),
        ("2017-01-05", "0"): (5, 3653),
    }
    flights = [
        make_flight(n, day, dep_time=time)
        for n, (day, time) in enumerate(expected_by_departure)
    ]
    joined_df = with_prior_weather(
        clean_flights(make_dataframe(spark, "flights", flights)),
        clean_weather(make_dataframe(spark, "weather", weather)),
    )
    rows = joined_df.orderBy("record_id").select("obs_id", "age_days").collect()
    assert rows == list(expected_by_departure.values())


def test_scaler_uses_training_statistics_and_zeroes_constant_features(spark):
    train_df = create_local_dataframe(
        spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "a double, b double"
    )
    test_df = create_local_dataframe(spark, [(4.0, 9.0)], "a double, b double")
    scaler = fit_scaler(train_df, ["a", "b"])
    assert_same_rows(
        scaler.transform(train_df.union(test_df)), [(-1, 0), (0, 0), (1, 0), (2, 0)]
    )
    assert fit_scaler(test_df, ["a", "b"]).transform(train_df).distinct().collect() == [
        (0, 0)
    ]


@pytest.mark.parametrize(
    "expected",
    [
        (3, 4, 1, 2, 0.75, 0.6, 2 / 3, 0.7),
        (0, 3, 0, 2, None, 0.0, None, 0.6),
        (0, 0, 1, 1, 0.0, 0.0, None, 0.0),
        (0, 0, 0, 0, None, None, None, None),
    ],
)
def test_metrics_are_computed_from_confusion_counts(spark, expected):
    outcomes = [(1.0, 1.0), (0.0, 0.0), (1.0, 0.0), (0.0, 1.0)]
    rows = [outcome for outcome, count in zip(outcomes, expected) for _ in range(count)]
    scored_df = create_local_dataframe(spark, rows, "prediction double, label double")
    assert_same_rows(with_ratios(confusion_counts(scored_df)), [expected])


def test_report_shows_percentages_and_fractions(spark):
    counts_df = create_local_dataframe(
        spark, [(1, 0, 7, 2)], "tp bigint, tn bigint, fp bigint, fn bigint"
    )
    assert format_report(counts_df, keys=[]).collect() == [
        ("percent", "1.00", "0.00", "7.00", "2.00", "12.50", "33.33", "18.18", "10.00"),
        ("fraction", None, None, None, None, "0.13", "0.33", "0.18", "0.10"),
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_running_totals_accumulate_across_partitions(spark):
    histogram_df = spark.range(1, 201).selectExpr(
        "id < 200 AS big", "id AS value", "id AS n"
    )
    totals_df = running_totals(histogram_df, ["big"], "value", ["n"])
    expected = [
        (n, n * (n + 1) // 2, 19900, n + 1 if n < 199 else None) for n in range(1, 200)
    ]
    assert_same_rows(
        totals_df.select("value", "running_n", "total_n", "next_value"),
        [*expected, (200, 200, 200, None)],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_delay_chains_span_partitions_and_end_at_on_time_legs(spark, monkeypatch):
    monkeypatch.setattr("gatehold.operators.chains.CROWDED_LEGS", 100)
    delays = [20] * 150 + [0] * 150 + [30] * 100
    legs = [
        make_flight(n, dep_delay=str(delay), dest="ORD")
        for n, delay in enumerate(delays)
    ]
    legs += [
        make_flight(n, dep_delay="40", dest="ORD", tail_num="T2") for n in (500, 501)
    ]
    flights_df = label_delays(clean_flights(make_dataframe(spark, "flights", legs)))
    skewed_days_df = find_skewed_aircraft_days(flights_df)
    assert [row.tail_num for row in skewed_days_df.collect()] == ["T1"]
    chains_df = find_delay_chains(flights_df, skewed_days_df)
    assert_same_rows(
        chains_df.select("first_record_id", "n_flights", "knock_on_delay"),
        [(0, 150, 149 * 20), (300, 100, 99 * 30), (500, 2, 40)],
    )
