"""Tests for the jobs that read CSV files. All input lines, valid or malformed, are synthetic."""

import csv

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from gatehold import ModelSettings, Settings
from gatehold.models.linear import LinearModel
from gatehold.models.run_store import load_runs
from gatehold.models.runs import RUN_KEY, Run
from gatehold.models.store import ModelStore
from gatehold.plans import file_jobs
from gatehold.plans.quality import count_line_outcomes
from gatehold.sources import csv_files
from gatehold.sources.stored_table import StoredTable
from tests.support.compare import assert_same_rows
from tests.support.failures import SimulatedCrash, stop_at_commit
from tests.support.tables import (
    to_csv_line,
    make_flight,
    make_dataframe,
    make_weather_report,
    write_lines,
)

INVALID_FLIGHT_LINE = to_csv_line(make_flight(7, dep_delay="NA"))
INVALID_WEATHER_LINE = to_csv_line(make_weather_report(6, snow="T"))


@pytest.fixture
def flight_paths(tmp_path):
    lines = [
        "Year,Month,DayofMonth",
        make_flight(1, dep_delay="15", carrier='X,"X'),
        to_csv_line(make_flight(1, dep_delay="15"), csv.QUOTE_ALL) + ",extra",
        "",
        to_csv_line(make_flight(2))[:40],
        make_flight(3, dep_delay="NA", cancelled="1"),
        make_flight(4, dep_delay="NA", origin="ord"),
        make_flight(5, flight_year="Year"),
        make_flight(6, "2008-02-29", origin="LAX"),
        INVALID_FLIGHT_LINE,
    ]
    write_lines(tmp_path / "flights" / "jan + 5% ü.csv", lines)
    write_lines(
        tmp_path / "flights" / "april.csv",
        [make_flight(8, "2007-04-09"), make_flight(9)],
    )
    leap_day_path = write_lines(
        tmp_path / "2008.csv", [make_flight(10, "2008-02-29", origin="LAX")]
    )
    return {2007: str(tmp_path / "flights"), 2008: [leap_day_path]}


@pytest.fixture
def weather_paths(tmp_path):
    lines = [
        "STATION,NAME,DATE",
        make_weather_report(1),
        " ",
        make_weather_report(2, date_key="04/09/07"),
        INVALID_WEATHER_LINE,
        "a,b",
    ]
    same_day_reports = [
        make_weather_report(3, "2008-02-29", airport="LAX", prcp=prcp)
        for prcp in ("0", ".25")
    ]
    return {
        2007: write_lines(tmp_path / "w07.csv", lines),
        2008: write_lines(tmp_path / "w08.csv", same_day_reports),
    }


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_flights_are_partitioned_by_year_and_invalid_lines_quarantined(
    spark, flight_paths, output
):
    loaded = file_jobs.load_flight_files(spark, flight_paths, output)
    assert_same_rows(
        loaded.select("file_name", "file_year", "flight_year", "dep_delay"),
        [("jan + 5% ü.csv", 2007, 2007, 15)] * 2
        + [("april.csv", 2007, 2007, 0)] * 2
        + [("jan + 5% ü.csv", 2007, 2008, 0), ("2008.csv", 2008, 2008, 0)],
    )
    assert (
        spark.read.parquet(f"{output}/flights/status=valid/file_year=2008").count() == 1
    )
    assert spark.read.parquet(f"{output}/quarantine/flights").collect() == [
        ("jan + 5% ü.csv", "invalid dep_delay", INVALID_FLIGHT_LINE)
    ]


def test_weather_load_preserves_raw_date_keys(spark, weather_paths, output):
    loaded = file_jobs.load_weather_files(spark, weather_paths, output)
    assert_same_rows(
        loaded.select("date_key", "prcp"),
        [("1/5/07", 0), ("04/09/07", 0), ("2/29/08", 0), ("2/29/08", 0.25)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine/weather"),
        [
            ("w07.csv", "invalid snow", INVALID_WEATHER_LINE),
            ("w07.csv", "missing date_key", "a,b"),
        ],
    )


def test_strict_load_error_includes_invalid_line(spark, flight_paths, output):
    with pytest.raises(SparkRuntimeException, match="invalid dep_delay.*jan.*NA,ORD"):
        file_jobs.load_flight_files(spark, flight_paths, output, Settings(strict=True))


def test_existing_output_is_not_overwritten(spark, weather_paths, output):
    loaded = file_jobs.load_weather_files(spark, weather_paths, output)
    with pytest.raises(AnalysisException, match="already exists"):
        file_jobs.load_weather_files(spark, {}, output)
    assert loaded.count() == 4


def test_line_outcome_counts_cover_every_input_line(spark, flight_paths):
    outcome_counts = count_line_outcomes(
        csv_files.read_lines_by_year(spark, flight_paths)
    )
    assert outcome_counts.where("NOT strict_ok").collect() == [
        ("jan + 5% ü.csv", 2007, 10, 2, 2, 1, 1, 1, 3, False)
    ]


def test_flights_join_only_weather_with_same_file_year(
    spark, flight_paths, weather_paths, output
):
    joined = file_jobs.join_year_files(spark, flight_paths, weather_paths, output)
    january_features = [1, 5, 5, 9, 733, 4, 9.5, 0, 0, 50, 38]
    assert_same_rows(
        joined.select("file_year", "label", "features"),
        [(2007, label, january_features) for label in (1, 1, 0)]
        + [
            (2008, 0, [2, 29, 5, 9, 733, 11, 9.5, prcp, 0, 50, 38])
            for prcp in (0, 0.25)
        ],
    )


def test_delay_study_detects_synthetic_weather_effect(spark, tmp_path, output):
    flights, weather = {}, {}
    for year, wet_days in ((2007, range(1, 11)), (2008, range(6, 14))):
        departures, reports = [], []
        for day_of_month in range(1, 25):
            day = f"{year}-03-{day_of_month:02d}"
            is_wet = day_of_month in wet_days
            departures += [make_flight(1, day, dep_delay=str(40 * is_wet))] * 2
            departures += [make_flight(2, day, origin="JFK")]
            reports += [
                make_weather_report(1, day, prcp=str(2 * is_wet)),
                make_weather_report(2, day, airport="JFK"),
            ]
        flights[year] = write_lines(tmp_path / f"f{year}.csv", departures)
        weather[year] = write_lines(tmp_path / f"w{year}.csv", reports)
    runs = [
        Run("tree", "flight"),
        Run("tree", "flight", scaled=True),
        Run("tree", "weather"),
    ]
    results = file_jobs.delay_study(spark, flights, weather, output, runs=runs)
    assert_same_rows(
        results.select(
            "feature_set", "n_train", "n_test", "n_late", "tp", "tn", "fp", "fn"
        ),
        [("flight", 72, 72, 16, 10, 36, 20, 6)] * 2
        + [("weather", 72, 72, 16, 16, 56, 0, 0)],
    )
    report_df = spark.read.csv(f"{output}/report", header=True).where("scaled = 'true'")
    assert_same_rows(
        report_df.select("style", "tp", "recall"),
        [("percent", "10.00", "62.50"), ("fraction", None, "0.63")],
    )


@pytest.mark.parametrize("stop_at", [4, 5])
def test_scoring_resumes_with_unprocessed_files_after_crash(
    spark, flight_paths, weather_paths, tmp_path, output, stop_at
):
    models = ModelStore(
        make_dataframe(spark, "linear_models", [("always", 1.0, [])]),
        make_dataframe(
            spark,
            "tree_nodes",
            [("rain", 0, 1, 7, 0.0, 0.0), ("rain", 0, 3, None, None, 1.0)],
        ),
    )
    job_args = (spark, flight_paths, weather_paths, models, output)
    with pytest.raises(SimulatedCrash), stop_at_commit(stop_at):
        file_jobs.score_flight_files(*job_args, files_per_batch=1)
    write_lines(
        tmp_path / "flights" / "late arrival.csv", [make_flight(11, dep_delay="99")]
    )

    assert_same_rows(
        file_jobs.score_flight_files(*job_args).drop("kind"),
        [
            ("april.csv", "always", 1, 1, 0),
            ("april.csv", "rain", 1, 0, 1),
            ("jan + 5% ü.csv", "always", 2, 2, 2),
            ("jan + 5% ü.csv", "rain", 2, 0, 0),
            ("late arrival.csv", "always", 1, 1, 1),
            ("late arrival.csv", "rain", 1, 0, 0),
            ("2008.csv", "always", 2, 2, 0),
            ("2008.csv", "rain", 2, 1, 1),
        ],
    )
    assert StoredTable(spark, f"{output}/quarantine/flights").read().count() == 1
    assert StoredTable(spark, f"{output}/quarantine/weather").read().count() == 2


def test_scores_all_files_and_part_files_with_same_name(
    spark, weather_paths, tmp_path, output
):
    models = ModelStore.empty(spark).merged_with({"always": LinearModel((), (), 1.0)})
    job_args = (spark, {2007: str(tmp_path / "inbox")}, weather_paths, models)
    for batch in (["h1/a.csv", "file_name=b.csv/1"], ["h2/a.csv", "file_name=b.csv/2"]):
        for path in batch:
            write_lines(
                tmp_path / "inbox" / path, [make_flight(1), INVALID_FLIGHT_LINE]
            )
        resumed = file_jobs.score_flight_files(*job_args, output)
    assert_same_rows(
        resumed, file_jobs.score_flight_files(*job_args, f"{output}-unbroken")
    )
    assert_same_rows(
        resumed.select("file_name", "n_scored"), [("a.csv", 2), ("b.csv", 2)]
    )
    assert StoredTable(spark, f"{output}/quarantine/flights").read().count() == 4


def test_reloaded_runs_reproduce_results_with_saved_settings(spark, tmp_path, output):
    flights, weather = {}, {}
    for year in (2007, 2008):
        days = [f"{year}-03-{day_of_month:02d}" for day_of_month in range(1, 29)]
        departures = [
            make_flight(
                n, day, origin="SFO", dep_delay=str(n * year % 11), distance=str(n % 5)
            )
            for n, day in enumerate(days * 2)
        ]
        reports = [
            make_weather_report(1, day, airport="SFO", prcp=day[-1]) for day in days
        ]
        flights[year] = write_lines(tmp_path / f"f{year}.csv", departures)
        weather[year] = write_lines(tmp_path / f"w{year}.csv", reports)
    model_settings = ModelSettings(
        tree_depth=3, forest_trees=3, forest_depth=2, tree_bundles=None
    )
    settings = Settings(airports=None, late_minutes=5, models=model_settings)
    runs = [
        Run("svm", "flight", True),
        Run("tree", "flight", True),
        Run("forest", "weather"),
    ]
    trained = file_jobs.delay_study(spark, flights, weather, output, settings, runs)
    assert load_runs(spark, f"{output}/models")[1] == settings

    reloaded = file_jobs.score_files_with_runs(
        spark, {2008: flights[2008]}, weather, f"{output}/models", f"{output}/later"
    )
    columns = [*RUN_KEY, "n_train", "tp", "tn", "fp", "fn"]
    assert_same_rows(reloaded.select(columns), trained.select(columns))
    assert_same_rows(
        reloaded.select("n_trees", "depth"), [(None, None), (1, 3), (3, 2)]
    )
    assert spark.read.parquet(f"{output}/later/predictions").count() == 3 * 56
