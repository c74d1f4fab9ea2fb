"""Tests for the CLI, run in the shared test SparkSession."""

from pathlib import Path

import pytest

from gatehold.cli import main, get_streaming_jobs, get_batch_jobs
from gatehold.models.store import ModelStore
from gatehold.sources.stored_table import StoredTable
from gatehold.streaming.sinks import read_output
from tests.support.tables import (
    make_flight,
    make_dataframe,
    make_weather_report,
    write_lines,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "tables",
        flights=[make_flight(1, dep_delay="7"), make_flight(2, origin="SFO")],
        weather=[make_weather_report(1, "2007-01-04")],
        linear_models=[("always", 1.0, [])],
    )


def test_list_describes_batch_and_streaming_jobs(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {
        "compare_weather",
        "upsert_flights",
        "stream_weather_join",
    } <= descriptions.keys()


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name in get_batch_jobs() | get_streaming_jobs()
        if f"| `{name}` |" not in jobs_doc
    ] == []


def test_run_applies_settings_and_writes_output(spark, data_dir, tmp_path):
    options = (
        f"--tables {data_dir} --output {tmp_path}/out --airports all --late-minutes 5"
    )
    main(["run", "flight_examples", *options.split()])
    output_df = spark.read.parquet(f"{tmp_path}/out").select("origin", "label")
    assert sorted(output_df.collect()) == [("ORD", 1), ("SFO", 0)]


def test_score_accepts_input_files_by_year(spark, data_dir, tmp_path):
    flight_args = [
        f"2007={write_lines(tmp_path / f'{n}.csv', [make_flight(n)])}" for n in (1, 2)
    ]
    weather_path = write_lines(tmp_path / "weather.csv", [make_weather_report(1)])
    options = (
        f"--weather 2007={weather_path} --tables {data_dir} --output {tmp_path}/out"
    )
    main(["score", "--flights", *flight_args, *options.split()])
    assert StoredTable(spark, f"{tmp_path}/out/predictions").read().count() == 2


def test_study_publishes_models_for_score_and_test_commands(spark, tmp_path):
    flights = [
        make_flight(n, dep_time=str(100 * n), dep_delay=str(20 * (n // 5 % 2)))
        for n in range(20)
    ]
    flights_path = write_lines(tmp_path / "flights.csv", flights)
    weather_path = write_lines(tmp_path / "weather.csv", [make_weather_report(1)])
    options = f"--flights 2007={flights_path} --weather 2007={weather_path} --output {tmp_path}"
    main(
        f"study {options}/study --tree-depth 2 --forest-trees 3 --tree-bundles none".split()
    )
    trees = ModelStore.published_at(spark, f"{tmp_path}/study/models").trees()
    assert max(node.depth for node in trees["tree_flight"].nodes) == 2
    assert trees["forest_weather"].n_trees == 3

    main(f"score {options}/scores --published {tmp_path}/study/models".split())
    assert StoredTable(spark, f"{tmp_path}/scores/predictions").read().count() == 8 * 20
    main(f"test {options}/test --published {tmp_path}/study/models".split())
    assert spark.read.parquet(f"{tmp_path}/test/predictions").count() == 11 * 20


def test_stream_validates_required_job_inputs(spark, data_dir, tmp_path):
    make_dataframe(spark, "flights", [make_flight(9)]).write.parquet(f"{tmp_path}/feed")
    command = f"stream stream_score_flights --feed {tmp_path}/feed --output {tmp_path}/out".split()
    with pytest.raises(SystemExit, match="needs --tables"):
        main(command)
    main([*command, "--tables", data_dir])
    scored_df = read_output(spark, f"{tmp_path}/out").select(
        "record_id", "obs_id", "prediction"
    )
    assert scored_df.collect() == [(9, 1, 1)]
