"""Test reports against hand-computed results for ten flights and check invariants on messy data.

The joined examples are flights 1, 2, 3 and 6 on dry days, and flight 4 twice on a rainy one.
Flights 3 and 4 are late. The linear model gives margin -1 to dry days and 1 to the rainy one.
"""

import math
from datetime import date

import pytest

from gatehold.plans import delays, evaluation, examples, profiles, quality
from tests.support.compare import assert_same_rows
from tests.support.messy import generate_messy_tables
from tests.support.tables import make_flight, make_weather_report, write_tables

DRY = "2007-01-05"
RAINY = "2007-01-06"
SNOWY = "2007-01-07"
NEXT_YEAR = "2008-01-05"
LOW_PROBABILITY = 1 / (1 + math.e)
day = date.fromisoformat


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        flights=[
            make_flight(1, DRY),
            make_flight(2, DRY, dep_delay="-4"),
            make_flight(3, DRY, dep_delay="20", carrier_delay="20"),
            make_flight(
                4, RAINY, dep_delay="30", carrier_delay="6", weather_delay="24"
            ),
            make_flight(5, SNOWY, dep_delay="60", weather_delay="60"),
            make_flight(6, NEXT_YEAR, dep_delay="10"),
            make_flight(7, SNOWY, dep_delay="NA", cancelled="1", cancellation_code="B"),
            make_flight(8, DRY, dep_delay="12 min"),
            make_flight(9, "2007-02-01", day_of_month="30"),
            make_flight(10, "2007-03-01", dep_delay="5", origin="SFO"),
        ],
        weather=[
            make_weather_report(1, DRY),
            make_weather_report(2, RAINY, prcp="1", awnd="20"),
            make_weather_report(3, RAINY, prcp="1.00", awnd="20", station="S2"),
            make_weather_report(4, SNOWY, date_key="01/07/07", snow="2", tmin="20"),
            make_weather_report(5, NEXT_YEAR, awnd="15", tmax="60"),
            make_weather_report(6, DRY, airport="JFK"),
            make_weather_report(7, "2007-01-08", prcp="T"),
        ],
        linear_models=[("rain", -1.0, [0.0] * 7 + [2.0])],
        tree_nodes=[("always", 0, 1, None, None, 1.0)],
        holiday_calendars=[
            ("own", "01/06/2007", "Feast"),
            ("Own", "6 January", "Feast"),
        ],
    )


# Each case is (job, filter condition, columns to select, expected rows).
WORKED_EXAMPLES = [
    (evaluation.ranking_quality, "true", "*", [("rain", 3, 3, 7.5 / 9, 2.5 / 3)]),
    (
        evaluation.decision_threshold_curve,
        "cutoff_percent IN (26, 27, 73, 74)",
        "cutoff_percent tp tn fp fn f1",
        [(26, 3, 0, 3, 0, 2 / 3), (27, 2, 3, 0, 1, 0.8), (73, 2, 3, 0, 1, 0.8)]
        + [(74, 0, 3, 0, 3, None)],
    ),
    (
        evaluation.calibration_table,
        "true",
        "*",
        [
            (
                "rain",
                2,
                4,
                1,
                0.25,
                LOW_PROBABILITY,
                (3 * LOW_PROBABILITY**2 + (1 - LOW_PROBABILITY) ** 2) / 4,
            ),
            ("rain", 7, 2, 2, 1, 1 - LOW_PROBABILITY, LOW_PROBABILITY**2),
        ],
    ),
    (
        evaluation.metrics_by_segment,
        "true",
        "model_name flight_year tp tn fp fn baseline_accuracy",
        [("rain", 2007, 2, 2, 0, 1, 0.6), ("rain", 2008, 0, 1, 0, 0, 1)]
        + [("always", 2007, 3, 0, 2, 0, 0.6), ("always", 2008, 0, 0, 1, 0, 1)],
    ),
    (
        evaluation.paired_model_test,
        "true",
        "*",
        [("linear:rain", "tree:always", 2, 3, 1, 0, 1, False)],
    ),
    (
        quality.invalid_field_report,
        "true",
        "*",
        [
            ("flights", "dep_delay", "malformed", 1, 1, "12 min"),
            ("flights", "day_of_month", "no_such_day", 1, 1, "30"),
            ("weather", "prcp", "malformed", 1, 1, "T"),
        ],
    ),
    (
        quality.weather_join_coverage,
        "true",
        "*",
        [
            ("ORD", 2007, 1, 5, 1, 1, 5, 1, 0.5, 1),
            ("ORD", 2008, 1, 1, 0, 0, 1, 0, 0, None),
        ],
    ),
    (quality.weather_key_conflicts, "true", "*", [("ORD", "1/6/07", 2, 2, 1, 1, 1)]),
    (
        quality.weather_gaps,
        "true",
        "*",
        [
            ("ORD", day("2007-01-01"), day("2007-01-04"), 4, 0),
            ("ORD", day("2007-01-08"), day("2008-01-04"), 362, 0),
            ("ORD", day("2008-01-06"), day("2008-12-31"), 361, 0),
            ("SFO", day("2007-01-01"), day("2008-12-31"), 731, 1),
        ],
    ),
    (
        delays.airport_day_summary,
        f"flight_date IN ('{DRY}', '{SNOWY}') OR origin = 'SFO'",
        "n_flights n_late mean_delay median_delay max_delay snow",
        [(3, 1, 16 / 3, 0, 20, 0), (1, 1, 60, 60, 60, 2), (1, 0, 5, 5, 5, None)],
    ),
    (
        delays.late_rate_cube,
        "origin IS NULL AND flight_month IS NULL AND dep_hour IS NULL",
        "day_of_week n_flights n_late mean_delay",
        [
            (None, 7, 3, 121 / 7),
            (4, 1, 0, 5),
            (5, 3, 1, 16 / 3),
            (6, 2, 1, 20),
            (7, 1, 1, 60),
        ],
    ),
    (
        delays.weather_significance,
        "true",
        "*",
        [
            ("ORD", hazard, 1, 0, 2, 3, None, 1.2, False)
            for hazard in ("rain", "snow", "frost")
        ]
        + [("ORD", "wind", 1, 1, 2, 2, 1, 0, False)],
    ),
    (
        delays.delay_threshold_sweep,
        "day_type IN ('dry', 'rain') AND threshold IN (10, 15, 30)",
        "day_type threshold n_late risk_ratio",
        [("dry", 10, 2, 1), ("dry", 15, 1, 1), ("dry", 30, 0, None)]
        + [("rain", 10, 1, 2), ("rain", 15, 1, 4), ("rain", 30, 1, None)],
    ),
    (
        delays.cancellations_by_weather,
        "true",
        "*",
        [
            ("ORD", "dry", 5, 0, 0, 0),
            ("ORD", "rain", 1, 0, 0, 0),
            ("ORD", "snow", 2, 1, 1, 0.5),
        ]
        + [("SFO", "unknown", 1, 0, 0, 0)],
    ),
    (
        delays.delay_causes_by_weather,
        "true",
        "*",
        [("dry", "carrier", 1, 20, 1), ("rain", "carrier", 1, 6, 0.2)]
        + [("rain", "weather", 1, 24, 0.8), ("snow", "weather", 1, 60, 1)],
    ),
    (
        delays.route_weather_effect,
        "true",
        "origin_type dest_type n_flights n_late dry_late_rate",
        [("dry", "dry", 3, 1, 1 / 3), ("dry", "unknown", 1, 0, 1 / 3)]
        + [("rain", "unknown", 1, 1, 1 / 3), ("snow", "unknown", 1, 1, 1 / 3)]
        + [("unknown", "unknown", 1, 0, None)],
    ),
    (
        profiles.late_rate_by_feature,
        "feature IN ('prcp', 'distance')",
        "*",
        [
            ("prcp", 0, 4, 1, 0.25, 0.5),
            ("prcp", 1, 2, 2, 1, 2),
            ("distance", 500, 6, 3, 0.5, 1),
        ],
    ),
    (
        profiles.feature_correlations,
        "column_a IN ('awnd', 'distance', 'label') AND column_b = 'prcp'",
        "column_a n_rows correlation",
        [("awnd", 5, 1), ("distance", 5, None), ("label", 5, 2 / 3)],
    ),
    (
        profiles.feature_drift,
        "feature IN ('prcp', 'tmax', 'label')",
        "*",
        [("prcp", 5, 1, 0.4, 0, 0.4, 0), ("tmax", 5, 1, 50, 60, 1, 1)]
        + [("label", 5, 1, 0.6, 0, 0.6, 0)],
    ),
    (
        profiles.best_gini_splits,
        "feature IN ('awnd', 'prcp', 'distance')",
        "*",
        [("awnd", 14.75, 16 / 75, 3, 1, 2, 2), ("prcp", 0.5, 16 / 75, 3, 1, 2, 2)],
    ),
    (
        examples.holiday_distance_by_calendar,
        "record_id > 2",
        "record_id calendar_name days_to_holiday",
        [(3, "own", 1), (4, "own", 0), (5, "own", 1), (6, "own", 364)]
        + [(record_id, "Own", 3000) for record_id in (3, 4, 5, 6)],
    ),
    (
        examples.preview_stages,
        "row_no >= 5",
        "stage row_no airport feature_text",
        [
            ("flight_2007", 5, "ORD", "60.0,1.0,7.0,7.0,9.0,733.0,6.0"),
            ("weather", 5, "ORD", "15.0,0.0,0.0,60.0,38.0"),
            ("weather", 6, "JFK", "9.5,0.0,0.0,50.0,38.0"),
            (
                "joined_2007",
                5,
                "ORD",
                "30.0,1.0,6.0,6.0,9.0,733.0,5.0,20.0,1.0,0.0,50.0,38.0",
            ),
        ],
    ),
    (
        examples.split_by_year,
        "feature_set = 'weather'",
        "split n_rows n_records n_late late_rate last_date",
        [("train", 5, 4, 3, 0.6, day(RAINY)), ("test", 1, 1, 0, 0, day(NEXT_YEAR))]
        + [("unused", 0, 0, 0, None, None)],
    ),
]


@pytest.mark.parametrize(
    ("job", "condition", "columns", "expected"),
    WORKED_EXAMPLES,
    ids=[case[0].__name__ for case in WORKED_EXAMPLES],
)
def test_report_matches_hand_computed_result(
    spark, worked_dir, job, condition, columns, expected
):
    assert_same_rows(
        job(spark, worked_dir).where(condition).select(*columns.split()), expected
    )


def test_features_are_written_as_text_partitioned_by_year(spark, worked_dir, tmp_path):
    examples.render_features(spark, worked_dir, output=str(tmp_path / "lines"))
    lines = {
        partition.name: sorted(
            line for part in partition.glob("part-*") for line in part.open()
        )
        for partition in (tmp_path / "lines").glob("flight_year=*")
    }
    assert lines.keys() == {"flight_year=2007", "flight_year=2008"}
    assert lines["flight_year=2008"] == [
        "10.0,1.0,5.0,6.0,9.0,733.0,4.0,15.0,0.0,0.0,60.0,38.0\n"
    ]
    dep_delays = [line.partition(",")[0] for line in lines["flight_year=2007"]]
    assert dep_delays == ["-4.0", "0.0", "20.0", "30.0", "30.0"]


def test_splits_and_airport_days_are_written_as_partitioned_parquet(
    spark, worked_dir, tmp_path
):
    examples.split_by_year(spark, worked_dir, output=f"{tmp_path}/sets")
    delays.airport_day_summary(spark, worked_dir, output=f"{tmp_path}/days")
    for partition, column, values in (
        ("sets/flight/split=train", "record_id", [1, 2, 3, 4, 5]),
        ("sets/flight/split=test", "record_id", [6]),
        ("sets/weather/split=train", "obs_id", [1, 1, 1, 2, 3]),
        ("sets/weather/split=test", "obs_id", [5]),
        ("days/flight_year=2007", "max_delay", [5, 20, 30, 60]),
        ("days/flight_year=2008", "max_delay", [10]),
    ):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{partition}").select(column), zip(values)
        )


def test_ranking_metrics_are_invariant_to_intercept(spark, tmp_path):
    weights = [0.1, 0.01, -0.03, 0.07, 1e-4, -0.02, 0.01, 0.3, 0.2, -0.01, 0.01]
    models = [(str(intercept), intercept, weights) for intercept in (0.0, 100.0, 1e17)]
    tables = generate_messy_tables() | {
        "linear_models": [*models, ("broken", math.inf, weights)]
    }
    rows = evaluation.ranking_quality(spark, write_tables(tmp_path, **tables)).collect()
    assert rows[0].roc_auc != 0.5
    assert_same_rows([row[1:] for row in rows], [rows[0][1:]] * 3, tolerance=1e-14)


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    """Return a function that runs a job on the messy tables and collects the result to pandas."""
    return lambda job: job(spark, messy_dir).toPandas()


@pytest.fixture(scope="module")
def joined(messy):
    return messy(examples.weather_examples)


def test_evaluation_report_invariants(messy, joined):
    count_cols = ["tp", "tn", "fp", "fn"]
    keys = ["kind", "model_name"]
    curve = messy(evaluation.decision_threshold_curve).sort_values("cutoff_percent")
    assert set(curve[count_cols].sum(axis=1)) == {len(joined)}
    assert curve.groupby("model_name")[["tp", "fp"]].diff().max(axis=None) <= 0

    calibration = messy(evaluation.calibration_table)
    assert set(calibration.groupby("model_name").n_rows.sum()) == {len(joined)}
    assert (
        (calibration.mean_probability * 10 - calibration.band)
        .between(-1e-9, 1 + 1e-9)
        .all()
    )

    segments = messy(evaluation.metrics_by_segment).groupby(keys)[count_cols].sum()
    assert segments.equals(
        messy(evaluation.confusion_counts).groupby(keys)[count_cols].sum()
    )
    pairs = messy(evaluation.paired_model_test)
    assert set(pairs.eval("both_right + only_a + only_b + both_wrong")) == {len(joined)}
    ranking = messy(evaluation.ranking_quality)
    assert (
        ranking.roc_auc.between(0, 1).all()
        and ranking.average_precision.between(0, 1).all()
    )


def test_quality_report_invariants(messy, joined):
    assert messy(quality.weather_join_coverage).n_joined.sum() == len(joined)
    extra_rows = messy(quality.weather_key_conflicts).extra_rows.sum()
    assert extra_rows == len(joined) - joined.record_id.nunique()
    assert messy(quality.invalid_field_report).eval("n_spellings <= n_rows").all()
    for _, gaps in (
        messy(quality.weather_gaps).sort_values("first_date").groupby("airport")
    ):
        gap_boundaries = zip(gaps.last_date, gaps.first_date[1:], strict=False)
        assert all(
            (next_start - prev_end).days > 1 for prev_end, next_start in gap_boundaries
        )


def test_delay_report_invariants(spark, messy, messy_dir, tmp_path):
    flights = messy(examples.join_weather_by_date)
    assert messy(delays.airport_day_summary).n_flights.sum() == len(flights)
    cube = messy(delays.late_rate_cube)
    grouping_sets = cube.groupby([cube[name].isna() for name in cube.columns[:4]])
    assert grouping_sets.n_flights.sum().tolist() == [len(flights)] * 16

    tables = (
        messy(delays.weather_significance).set_index("origin").iloc[:, 1:5].sum(axis=1)
    )
    assert (tables == flights.groupby("origin").obs_id.count()[tables.index]).all()
    sweep = messy(delays.delay_threshold_sweep).sort_values("threshold")
    assert sweep.groupby("day_type").n_late.diff().max() <= 0
    assert sweep.query("threshold == 15").n_late.sum() == flights.label.sum()
    shares = messy(delays.delay_causes_by_weather).groupby("day_type").share.sum()
    assert shares.tolist() == pytest.approx([1] * len(shares))

    tables = generate_messy_tables()
    sorted_weather = sorted(tables["weather"] * 2, key=lambda row: row["obs_id"])
    duplicated_weather = [
        row | {"obs_id": obs_id} for obs_id, row in enumerate(sorted_weather)
    ]
    duplicated_dir = write_tables(tmp_path, **tables | {"weather": duplicated_weather})
    for job in (delays.cancellations_by_weather, delays.route_weather_effect):
        assert_same_rows(job(spark, duplicated_dir), job(spark, messy_dir))


def test_profile_and_split_invariants(messy, joined):
    feature_bins = messy(profiles.late_rate_by_feature)
    assert set(feature_bins.groupby("feature").n_rows.sum()) == {len(joined)}
    correlations = messy(profiles.feature_correlations)
    assert len(correlations) == 78 and correlations.correlation.abs().max() <= 1
    assert (
        messy(profiles.feature_drift).ks_distance.between(0, 1).tolist() == [True] * 12
    )
    assert messy(profiles.best_gini_splits).gain.min() >= 0
    splits = messy(examples.split_by_year).query("feature_set == 'weather'")
    assert splits.n_rows.sum() == len(joined)
    assert splits.n_records.sum() == joined.record_id.nunique()
    distances = messy(examples.holiday_distance_by_calendar).sort_values("flight_date")
    for _, calendar_rows in distances.groupby("calendar_name"):
        elapsed_days = calendar_rows.flight_date.map(date.toordinal).diff()
        assert calendar_rows.days_to_holiday.min() >= 0
        assert not (calendar_rows.days_to_holiday.diff().abs() > elapsed_days).any()
