"""Jobs that read raw CSV files.

``flight_paths`` and ``weather_paths`` map each file year (the year the files were delivered for)
to its paths. The file year, not the date on a line, determines a flight's train/test split and is
part of the weather join key. Invalid lines are written to ``<output>/quarantine`` with their file
name and rejection reason; with ``Settings(strict=True)`` they fail the job instead.

Nothing is overwritten, so ``output`` must be a new path unless resuming ``score_flight_files``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gatehold.columns import FLIGHT_INTEGER_FIELDS, WEATHER_MEASURES
from gatehold.functions.dates import try_make_date
from gatehold.models.run_store import describe_runs, load_runs, store_runs
from gatehold.models.runs import (
    RUN_KEY,
    STUDY_RUNS,
    Run,
    build_counted_feature_sets,
    evaluate_runs,
    fit_runs,
    filter_feature_sets,
)
from gatehold.models.scoring import score, score_runs
from gatehold.models.store import ModelStore
from gatehold.operators.cleaning import is_in_airports, filter_valid_rows
from gatehold.operators.features import assemble_features, to_examples
from gatehold.operators.lines import (
    QUARANTINE_SCHEMA,
    validate_flight_lines,
    validate_weather_lines,
    select_quarantine_rows,
)
from gatehold.operators.metrics import (
    COUNTS,
    confusion_counts,
    format_report,
    with_ratios,
    with_test_size,
)
from gatehold.operators.weather import join_weather
from gatehold.runtime import cached, cut_lineage, map_concurrently
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.csv_files import (
    Paths,
    list_files,
    read_lines_with_path,
    read_lines_by_year,
)
from gatehold.sources.stored_table import StoredTable
from gatehold.sources.tables import write_table

PathsByYear = Mapping[int, Paths]

_PREDICTION_SCHEMA = (
    "file_name string, origin string, date_key string,"
    " kind string, model_name string, label double, prediction double"
)


def load_flight_files(
    spark: SparkSession,
    flight_paths: PathsByYear,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load flown flights from the study airports into a typed table.

    The table is ``<output>/flights/status=valid``, partitioned by ``file_year``. Only lines that
    pass the filters are validated.
    """
    validated = validate_flight_lines(read_lines_by_year(spark, flight_paths), settings)
    columns = [*FLIGHT_INTEGER_FIELDS, "dep_delay", "origin", "distance"]
    return _write_validated_lines(validated, columns, output, "flights")


def load_weather_files(
    spark: SparkSession,
    weather_paths: PathsByYear,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load weather reports into ``<output>/weather/status=valid``, leaving their keys unchanged."""
    validated = validate_weather_lines(
        read_lines_by_year(spark, weather_paths), settings
    )
    return _write_validated_lines(
        validated, ["airport", "date_key", *WEATHER_MEASURES], output, "weather"
    )


def join_year_files(
    spark: SparkSession,
    flight_paths: PathsByYear,
    weather_paths: PathsByYear,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write labelled vectors of eleven features to ``<output>/examples/file_year=<year>``."""
    examples, reports = _load_flights_and_weather(
        spark, flight_paths, weather_paths, output, settings
    )
    vectors = assemble_features(
        join_weather(examples, reports, also_on=["file_year"])
    ).select(
        "file_name", "file_year", "origin", "date_key", "dep_delay", "label", "features"
    )
    return write_table(vectors, f"{output}/examples", ["file_year"])


def delay_study(
    spark: SparkSession,
    flight_paths: PathsByYear,
    weather_paths: PathsByYear,
    output: str,
    settings: Settings = DEFAULTS,
    runs: Sequence[Run] = STUDY_RUNS,
) -> DataFrame:
    """Run the full study: load the files, fit on the training year and evaluate on the test year.

    Returns one row per run and writes the rows to ``<output>/results``. The same metrics, rounded
    to two decimals, are written as CSV to ``<output>/report``, and the trained models are saved
    to ``<output>/models``.
    """
    years = (settings.train_year, settings.test_year)
    paths = _filter_paths_by_year(flight_paths, *years), _filter_paths_by_year(
        weather_paths, *years
    )
    examples, reports = _load_flights_and_weather(spark, *paths, output, settings)
    feature_sets = build_counted_feature_sets(
        examples, reports, year="file_year", also_on=["file_year"]
    )
    train, test = (
        filter_feature_sets(feature_sets, f"file_year = {year}") for year in years
    )
    fitted_runs = fit_runs(train, runs, settings.models)
    write_tasks = [
        lambda: write_table(evaluate_runs(test, fitted_runs), f"{output}/results"),
        lambda: store_runs(spark, fitted_runs, settings, f"{output}/models"),
    ]
    results, _ = map_concurrently(spark, lambda task: task(), write_tasks)

    report = (
        format_report(results, RUN_KEY)
        .coalesce(1)
        .sortWithinPartitions("style", *RUN_KEY)
    )
    report.write.csv(f"{output}/report", header=True)
    return results


def train_on_files(
    spark: SparkSession,
    flight_paths: PathsByYear,
    weather_paths: PathsByYear,
    output: str,
    settings: Settings = DEFAULTS,
    runs: Sequence[Run] = STUDY_RUNS,
) -> DataFrame:
    """Train the runs on all given files, save them to ``<output>/models``, and return a summary."""
    examples, reports = _load_flights_and_weather(
        spark, flight_paths, weather_paths, output, settings
    )
    train = build_counted_feature_sets(
        examples, reports, year="file_year", also_on=["file_year"]
    )
    store_runs(
        spark, fit_runs(train, runs, settings.models), settings, f"{output}/models"
    )
    return describe_runs(spark, f"{output}/models")


def score_files_with_runs(
    spark: SparkSession,
    flight_paths: PathsByYear,
    weather_paths: PathsByYear,
    models_dir: str,
    output: str,
) -> DataFrame:
    """Score all given files with the runs stored in ``models_dir``, using their saved settings.

    Predictions and labels are written to ``<output>/predictions``. Returns each run's
    description, confusion counts and accuracy.
    """
    fitted_runs, settings = load_runs(spark, models_dir)
    examples, reports = _load_flights_and_weather(
        spark, flight_paths, weather_paths, output, settings
    )
    feature_sets = {
        "flight": examples,
        "weather": join_weather(examples, reports, also_on=["file_year"]),
    }
    predictions = score_runs(
        feature_sets,
        fitted_runs,
        ["file_name", "origin", "flight_date", "dep_time", "label"],
    )
    counts = confusion_counts(
        write_table(predictions, f"{output}/predictions"), by=RUN_KEY
    )
    run_summary = (
        describe_runs(spark, models_dir)
        .join(counts, list(RUN_KEY), "left")
        .fillna(0, COUNTS)
    )
    return with_ratios(with_test_size(run_summary)).select(
        *RUN_KEY,
        "n_train",
        "n_test",
        "n_late",
        "weights",
        "n_trees",
        "depth",
        *COUNTS,
        "accuracy",
    )


def train_and_score_files(
    spark: SparkSession,
    flight_paths: PathsByYear,
    weather_paths: PathsByYear,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ``train_on_files`` on the training year, then ``score_files_with_runs`` on the test year.

    The two steps write to ``<output>/train`` and ``<output>/test``.
    """
    train_paths, test_paths = (
        (
            _filter_paths_by_year(flight_paths, year),
            _filter_paths_by_year(weather_paths, year),
        )
        for year in (settings.train_year, settings.test_year)
    )
    train_on_files(spark, *train_paths, f"{output}/train", settings)
    return score_files_with_runs(
        spark, *test_paths, f"{output}/train/models", f"{output}/test"
    )


def score_flight_files(
    spark: SparkSession,
    flight_paths: PathsByYear,
    weather_paths: PathsByYear,
    model_store: ModelStore,
    output: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int = 500,
) -> DataFrame:
    """Score flight files with all stored models, and summarise per file and model.

    Predictions and labels are appended to the ``StoredTable`` at ``<output>/predictions``. Each
    batch of files is committed atomically, so rerunning the job after an interruption or after new
    files arrive scores only the unprocessed files. Files are identified by year and full path, so
    files and part files may share a name, but must not be moved between runs.
    """
    predictions = StoredTable(spark, f"{output}/predictions", _PREDICTION_SCHEMA)
    flight_quarantine = StoredTable(
        spark, f"{output}/quarantine/flights", QUARANTINE_SCHEMA
    )
    weather_quarantine = StoredTable(
        spark, f"{output}/quarantine/weather", QUARANTINE_SCHEMA
    )

    weather = cut_lineage(
        validate_weather_lines(read_lines_by_year(spark, weather_paths), settings)
    )
    weather_quarantine.overwrite(
        select_quarantine_rows(weather), f"run-{uuid.uuid4().hex}"
    )
    reports = filter_valid_rows(weather).where(
        is_in_airports("airport", settings.airports)
    )

    for year, paths in flight_paths.items():
        if not paths:
            continue
        pending_files = _find_unprocessed_files(
            predictions, year, list_files(spark, paths)
        )
        lines = read_lines_with_path(spark, paths).withColumn("file_year", lit(year))
        for start in range(0, len(pending_files), files_per_batch):
            batch_files = pending_files[start : start + files_per_batch]
            batch_lines = lines.where(col("address").isin(batch_files))
            with cached(validate_flight_lines(batch_lines, settings)) as validated:
                # An earlier run with different batch boundaries may have stopped between the
                # quarantine and prediction commits, so check the quarantine table separately.
                if unprocessed_files := _find_unprocessed_files(
                    flight_quarantine, year, batch_files
                ):
                    invalid_rows = select_quarantine_rows(
                        validated.where(col("address").isin(unprocessed_files))
                    )
                    flight_quarantine.append(
                        invalid_rows, *_batch_names(year, unprocessed_files)
                    )
                examples = to_examples(filter_valid_rows(validated), settings)
                joined = join_weather(examples, reports, also_on=["file_year"])
                predictions.append(
                    _score_with_all_models(joined, model_store),
                    *_batch_names(year, batch_files),
                )

    return (
        predictions.read()
        .groupBy("file_name", "kind", "model_name")
        .agg(
            expr("count(*) AS n_scored"),
            expr("count_if(prediction = 1) AS n_predicted_late"),
            expr("count_if(prediction = label) AS n_correct"),
        )
    )


def _write_validated_lines(
    validated: DataFrame, columns: Sequence[str], output: str, table_name: str
) -> DataFrame:
    """Parse and write the lines once, partitioned by ``status``; only invalid rows are re-read."""
    output_columns = ["file_name", "file_year", *columns]
    status = expr("IF(reason IS NULL, 'valid', 'invalid') AS status")
    output_df = validated.select(*output_columns, "reason", "raw_line", status)
    written_df = write_table(
        output_df, f"{output}/{table_name}", ["status", "file_year"]
    )
    write_table(
        select_quarantine_rows(written_df.where("status = 'invalid'")),
        f"{output}/quarantine/{table_name}",
    )
    return written_df.where("status = 'valid'").select(*output_columns)


def _filter_paths_by_year(paths: PathsByYear, *years: int) -> PathsByYear:
    return {year: paths[year] for year in years if year in paths}


def _load_flights_and_weather(
    spark: SparkSession,
    flight_paths: PathsByYear,
    weather_paths: PathsByYear,
    output: str,
    settings: Settings,
) -> tuple[DataFrame, DataFrame]:
    paths_by_loader = {
        load_flight_files: flight_paths,
        load_weather_files: weather_paths,
    }
    flights, reports = map_concurrently(
        spark,
        lambda loader: loader(spark, paths_by_loader[loader], output, settings),
        paths_by_loader,
    )
    flight_date = try_make_date("flight_year", "flight_month", "day_of_month")
    examples = to_examples(flights.withColumn("flight_date", flight_date), settings)
    return examples, reports.where(is_in_airports("airport", settings.airports))


def _score_with_all_models(examples: DataFrame, model_store: ModelStore) -> DataFrame:
    return model_store.apply(lambda chunk: score(examples, chunk.all()))


def _batch_names(year: int, files: Sequence[str]) -> list[str]:
    return [f"{year}/{path}" for path in files]


def _find_unprocessed_files(
    table: StoredTable, year: int, files: Sequence[str]
) -> list[str]:
    file_batch_pairs = zip(files, _batch_names(year, files), strict=True)
    return [
        path for path, batch_name in file_batch_pairs if batch_name not in table.batches
    ]
