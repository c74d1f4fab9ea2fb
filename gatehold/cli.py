"""Command-line interface. Run ``python -m gatehold`` or pass ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gatehold.models.runs import RUN_KEY
from gatehold.models.store import ModelStore
from gatehold.operators.metrics import format_report
from gatehold.plans import (
    comparisons,
    delays,
    evaluation,
    examples,
    experiments,
    file_jobs,
    forecasting,
    incremental,
    profiles,
    quality,
    stages,
    training,
)
from gatehold.plans.inputs import read_scaler
from gatehold.runtime import session_builder
from gatehold.settings import DEFAULTS, ModelSettings, Settings
from gatehold.sources.csv_files import read_lines_stream
from gatehold.sources.tables import read_table, read_table_stream, write_table
from gatehold.streaming import ingest, learning, statistics
from gatehold.streaming.sinks import read_output, count_dropped_late_rows

_MAX_DISPLAY_ROWS = 50
_JOB_MODULES = (
    stages,
    examples,
    quality,
    delays,
    profiles,
    training,
    comparisons,
    experiments,
    evaluation,
    forecasting,
    incremental,
)


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public jobs that take ``(spark, data_dir)``, keyed by name."""
    return _find_functions_with_parameter("data_dir", _JOB_MODULES)


def get_streaming_jobs() -> dict[str, Callable[..., StreamingQuery]]:
    """Return all streaming jobs, keyed by name."""
    return _find_functions_with_parameter("interval", [ingest, statistics, learning])


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in (get_batch_jobs() | get_streaming_jobs()).items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return
    try:
        model_settings = ModelSettings(**_filter_kwargs(ModelSettings, **vars(options)))
        settings = Settings(
            **_filter_kwargs(Settings, **vars(options)), models=model_settings
        )
    except ValueError as error:
        parser.error(str(error))
    result = options.action(session_builder().getOrCreate(), options, settings)
    result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _find_functions_with_parameter(
    parameter: str, modules: Sequence[ModuleType]
) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and parameter in inspect.signature(member).parameters
    }


def _run(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    job = get_batch_jobs()[options.job]
    kwargs = _filter_kwargs(
        job, settings=settings, output=options.output, through=options.through
    )
    result = job(spark, options.tables, **kwargs)
    if options.output and "output" not in kwargs:
        return write_table(result, options.output)
    return result


def _stream(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    def read_weather() -> DataFrame:
        if job is not ingest.stream_weather_join:
            return read_table(spark, require_option("tables"), "weather")
        return read_table_stream(
            spark, require_option("weather_feed"), "weather", options.files_per_batch
        )

    def require_option(name: str) -> str:
        if not getattr(options, name):
            raise SystemExit(f"{options.job} needs --{name.replace('_', '-')}")
        return getattr(options, name)

    job = get_streaming_jobs()[options.job]
    loaders = {
        "lines": lambda: read_lines_stream(
            spark, options.feed, options.files_per_batch
        ),
        "flights": lambda: read_table_stream(
            spark, options.feed, "flights", options.files_per_batch
        ),
        "weather": read_weather,
        "models": lambda: ModelStore.in_tables(spark, require_option("tables")),
        "scaler": lambda: read_scaler(spark, require_option("tables"), settings),
    }
    inputs = [
        loaders[name]() for name in inspect.signature(job).parameters if name in loaders
    ]
    kwargs = _filter_kwargs(job, settings=settings, interval=options.interval)
    query = job(*inputs, options.output, **kwargs)
    query.awaitTermination()
    if n_dropped := count_dropped_late_rows(query):
        print(
            f"warning: {n_dropped} rows came too far out of order to count",
            file=sys.stderr,
        )
    return read_output(spark, options.output)


def _study(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    paths = _group_paths_by_year(options.flights), _group_paths_by_year(options.weather)
    results = file_jobs.delay_study(spark, *paths, options.output, settings)
    return (
        format_report(results, RUN_KEY)
        .where("style = 'percent'")
        .drop("style")
        .sort(*RUN_KEY)
    )


def _train(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    paths = _group_paths_by_year(options.flights), _group_paths_by_year(options.weather)
    runs = file_jobs.train_on_files(spark, *paths, options.output, settings)
    return runs.select(*RUN_KEY, "n_train", "n_trees", "depth").sort(*RUN_KEY)


def _test(spark: SparkSession, options: argparse.Namespace, _: Settings) -> DataFrame:
    paths = _group_paths_by_year(options.flights), _group_paths_by_year(options.weather)
    results = file_jobs.score_files_with_runs(
        spark, *paths, options.published, options.output
    )
    return results.drop("weights").sort(*RUN_KEY)


def _score(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    if options.published:
        model_store = ModelStore.published_at(spark, options.published)
    else:
        model_store = ModelStore.in_tables(spark, options.tables)
    paths = _group_paths_by_year(options.flights), _group_paths_by_year(options.weather)
    return file_jobs.score_flight_files(
        spark, *paths, model_store, options.output, settings
    )


def _filter_kwargs(function: Callable, /, **kwargs: object) -> dict[str, object]:
    parameters = inspect.signature(function).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}


def _group_paths_by_year(pairs: Sequence[tuple[int, str]]) -> dict[int, list[str]]:
    paths_by_year: dict[int, list[str]] = {}
    for year, path in pairs:
        paths_by_year.setdefault(year, []).append(path)
    return paths_by_year


def _year_and_path(text: str) -> tuple[int, str]:
    year, _, path = text.partition("=")
    if not (year.isdigit() and path):
        raise argparse.ArgumentTypeError(f"expected YEAR=PATH, not {text!r}")
    return int(year), path


def _airports(text: str) -> tuple[str, ...] | None:
    return None if text == "all" else tuple(text.split(","))


def _dates(text: str) -> tuple[date, ...]:
    return tuple(map(date.fromisoformat, text.split(",")))


def _count_or_none(text: str) -> int | None:
    return None if text == "none" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    study_args = argparse.ArgumentParser(add_help=False)
    add = study_args.add_argument_group("study settings").add_argument
    add(
        "--airports",
        type=_airports,
        default=DEFAULTS.airports,
        help="comma-separated, or 'all'",
    )
    add(
        "--holidays",
        type=_dates,
        default=DEFAULTS.holidays,
        help="comma-separated yyyy-mm-dd",
    )
    add("--late-minutes", type=float, default=DEFAULTS.late_minutes)
    add("--train-year", type=int, default=DEFAULTS.train_year)
    add("--test-year", type=int, default=DEFAULTS.test_year)
    add(
        "--strict",
        action="store_true",
        help="fail on invalid records instead of skipping them",
    )

    model_args = argparse.ArgumentParser(add_help=False, parents=[study_args])
    add = model_args.add_argument_group("model settings").add_argument
    for name, default in asdict(DEFAULTS.models).items():
        arg_type, hint = (
            (_count_or_none, "or 'none'; ") if name == "tree_bundles" else (None, "")
        )
        flag = f"--{name.replace('_', '-')}"
        add(
            flag,
            type=arg_type or type(default),
            default=default,
            help=f"{hint}default {default}",
        )

    file_args = argparse.ArgumentParser(add_help=False)
    for name in ("--flights", "--weather"):
        file_args.add_argument(
            name, type=_year_and_path, nargs="+", required=True, metavar="YEAR=PATH"
        )
    file_args.add_argument(
        "--output", required=True, help="folder for everything the job stores"
    )

    parser = argparse.ArgumentParser(
        prog="gatehold", description="Flight delay studies on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs that 'run' knows")

    run = commands.add_parser(
        "run", parents=[model_args], help="run a job on the Parquet tables"
    )
    run.add_argument("job", choices=get_batch_jobs(), metavar="JOB")
    run.add_argument("--tables", required=True, help="folder of the Parquet tables")
    run.add_argument("--output", help="folder to store the result in")
    run.add_argument(
        "--through", metavar="YYYY-MM", help="last complete month, for a refresh"
    )
    run.set_defaults(action=_run)

    stream = commands.add_parser(
        "stream", parents=[study_args], help="run a job on a live feed"
    )
    stream.add_argument("job", choices=get_streaming_jobs(), metavar="JOB")
    stream.add_argument(
        "--feed", required=True, help="folder in which the flight files appear"
    )
    stream.add_argument(
        "--weather-feed", help="folder in which the weather files appear"
    )
    stream.add_argument(
        "--tables", help="folder of the Parquet tables, for weather and models"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the result and the checkpoint"
    )
    stream.add_argument(
        "--interval", help="keep running with this pause, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.set_defaults(action=_stream)

    for name, action, help_text in (
        ("study", _study, "run the whole study on CSV files"),
        ("train", _train, "train the study's models on CSV files and store them"),
    ):
        command = commands.add_parser(
            name, parents=[file_args, model_args], help=help_text
        )
        command.set_defaults(action=action)

    test = commands.add_parser(
        "test", parents=[file_args], help="test stored runs on CSV files"
    )
    test.add_argument(
        "--published", required=True, help="'models' folder of 'study' or 'train'"
    )
    test.set_defaults(action=_test)

    score = commands.add_parser(
        "score", parents=[file_args, study_args], help="score CSV files, resumably"
    )
    model_source = score.add_mutually_exclusive_group(required=True)
    model_source.add_argument(
        "--tables", help="folder of the Parquet tables, for its stored models"
    )
    model_source.add_argument(
        "--published", help="output of publish_models, or a 'models' folder"
    )
    score.set_defaults(action=_score)
    return parser
