"""Data quality reports: filtered rows, cast failures, and weather join coverage and fan-out."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    date_sub,
    expr,
    inline,
    lit,
    struct,
    when,
)

from gatehold.columns import (
    FLIGHT_INTEGER_FIELDS,
    FLIGHT_DOUBLE_FIELDS,
    WEATHER_MEASURES,
)
from gatehold.functions.dates import (
    FIRST_YEAR,
    LAST_YEAR,
    MAX_DEP_TIME,
    try_make_date,
    date_key,
)
from gatehold.operators.cleaning import (
    FLIGHT_HEADER,
    WEATHER_HEADER,
    cast_numeric,
    validate_flights,
    drop_header_rows,
    first_rejection_reason,
    is_in_airports,
    is_header,
    select_departures,
)
from gatehold.operators.weather import parse_report_dates
from gatehold.plans.inputs import (
    read_examples,
    read_flown_flights,
    read_reports,
    read_study_reports,
)
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.csv_files import split_flight_lines
from gatehold.sources.tables import read_table

_FUNNEL_STAGES = ("header", "short", "cancelled", "other_airport", "invalid", "kept")
_FIELD_RANGES = {
    "flight_year": (FIRST_YEAR, LAST_YEAR),
    "flight_month": (1, 12),
    "day_of_month": (1, 31),
    "dep_time": (0, MAX_DEP_TIME),
}


def filter_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each flight file's lines by filter outcome; see ``count_line_outcomes``."""
    return count_line_outcomes(read_table(spark, data_dir, "flight_lines"), settings)


def count_line_outcomes(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the lines each filter drops per flight file, and flag whether a strict load would pass.

    Each line is attributed to the first filter that drops it. ``lines`` may come from the
    ``flight_lines`` table or directly from files via ``csv_files.read_lines_by_year``.
    """
    parsed_df = split_flight_lines(lines).withColumn(
        "is_header", is_header(FLIGHT_HEADER)
    )
    # ``cancelled`` is the last field used, so it is null if and only if the line is too short.
    outcome = (
        when(expr("is_header"), "header")
        .when(expr("cancelled IS NULL"), "short")
        .when(expr("cancelled != '0'"), "cancelled")
        .when(~is_in_airports("origin", settings.airports), "other_airport")
        .when(expr("reason IS NOT NULL"), "invalid")
        .otherwise("kept")
    )
    validated_df = validate_flights(parsed_df).withColumn("outcome", outcome)
    counts_df = validated_df.groupBy("file_name", "file_year").agg(
        expr("count(*) AS n_lines"),
        *[
            expr(f"count_if(outcome = '{stage}') AS n_{stage}")
            for stage in _FUNNEL_STAGES
        ],
    )
    return counts_df.withColumn("strict_ok", expr("n_invalid = 0"))


def invalid_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values in non-cancelled flights and weather reports by field and problem.

    ``problem`` is ``missing``, ``malformed``, ``out_of_range`` or, for the day of a date like
    February 30, ``no_such_day``. ``example`` is the lexicographically smallest invalid raw value.
    """
    departures_df = select_departures(read_table(spark, data_dir, "flights"))
    flights_df = cast_numeric(
        _select_with_raw_text(
            departures_df, FLIGHT_INTEGER_FIELDS + FLIGHT_DOUBLE_FIELDS
        ),
        FLIGHT_INTEGER_FIELDS,
        FLIGHT_DOUBLE_FIELDS,
    ).withColumn(
        "flight_date", try_make_date("flight_year", "flight_month", "day_of_month")
    )
    invalid_day_sql = (
        f"flight_date IS NULL AND {_in_range_sql('flight_year', 'flight_month')}"
    )
    flight_rules = {name: {} for name in FLIGHT_INTEGER_FIELDS + FLIGHT_DOUBLE_FIELDS}
    for name in _FIELD_RANGES:
        flight_rules[name]["out_of_range"] = f"NOT ({_in_range_sql(name)})"
    flight_rules["day_of_month"]["no_such_day"] = invalid_day_sql

    reports_df = drop_header_rows(
        read_table(spark, data_dir, "weather"), WEATHER_HEADER
    )
    weather_df = cast_numeric(
        _select_with_raw_text(reports_df, WEATHER_MEASURES), numbers=WEATHER_MEASURES
    )

    invalid_fields_df = _find_invalid_fields(
        "flights", flights_df, flight_rules
    ).unionByName(
        _find_invalid_fields(
            "weather", weather_df, {name: {} for name in WEATHER_MEASURES}
        )
    )
    return invalid_fields_df.groupBy("source", "field", "problem").agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT text) AS n_spellings"),
        expr("min(DISTINCT text) AS example"),
    )


def weather_join_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the flights that the weather join drops or duplicates, per airport and month.

    ``n_recoverable`` counts unmatched flights whose weather report uses a different date format.
    The two late rates show whether unmatched flights differ from matched ones.
    """
    reports_df = read_study_reports(spark, data_dir, settings)
    report_counts_df = reports_df.groupBy("airport", "date_key").agg(
        expr("count(*) AS n_reports")
    )
    report_dates_df = parse_report_dates(reports_df).selectExpr(
        "airport", "obs_date AS flight_date", "true AS dated"
    )
    daily_coverage_df = (
        _count_flights_per_day(read_examples(spark, data_dir, settings))
        .join(report_counts_df, ["airport", "date_key"], "left")
        .join(report_dates_df.distinct(), ["airport", "flight_date"], "left")
        .fillna({"n_reports": 0})
    )

    def sum_if_sql(condition: str, count_col: str = "n_flights") -> str:
        return f"sum(IF({condition}, {count_col}, 0))"

    def late_rate_sql(condition: str) -> str:
        return f"try_divide({sum_if_sql(condition, 'n_late')}, {sum_if_sql(condition)})"

    return daily_coverage_df.groupBy(
        expr("airport AS origin"),
        expr("year(flight_date) AS flight_year"),
        expr("month(flight_date) AS flight_month"),
    ).agg(
        expr("sum(n_flights) AS n_flights"),
        expr(f"{sum_if_sql('n_reports = 0')} AS n_unmatched"),
        expr(f"{sum_if_sql('n_reports > 1')} AS n_multiplied"),
        expr("sum(n_flights * n_reports) AS n_joined"),
        expr(f"{sum_if_sql('n_reports = 0 AND dated')} AS n_recoverable"),
        expr(f"{late_rate_sql('n_reports > 0')} AS matched_late_rate"),
        expr(f"{late_rate_sql('n_reports = 0')} AS unmatched_late_rate"),
    )


def weather_key_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report duplicate weather join keys (airport and date) and the extra rows they produce.

    ``n_versions`` counts distinct sets of measures; 1 means that the duplicate reports all agree.
    """
    join_keys = ["airport", "date_key"]
    conflicts_df = (
        read_reports(spark, data_dir, settings)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("n_reports"),
            count_distinct("station").alias("n_stations"),
            count_distinct(*WEATHER_MEASURES).alias("n_versions"),
        )
        .where("n_reports > 1")
    )
    daily_counts_df = _count_flights_per_day(read_examples(spark, data_dir, settings))
    flight_counts_df = daily_counts_df.groupBy(*join_keys).agg(
        expr("sum(n_flights) AS n_flights")
    )
    joined_df = conflicts_df.join(flight_counts_df, join_keys, "left").fillna(
        {"n_flights": 0}
    )
    return joined_df.withColumn("extra_rows", expr("n_flights * (n_reports - 1)"))


def weather_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each origin's date ranges without valid weather data and count the affected flights.

    Covers the start of the earlier study year through the end of the later one.
    """
    first_year, last_year = sorted([settings.train_year, settings.test_year])
    start_date = f"DATE'{first_year}-01-01'"
    end_date = f"DATE'{last_year}-12-31'"

    # Collect the period's daily counts into one map per airport so flights are scanned only once.
    map_entry_sql = f"IF(flight_date BETWEEN {start_date} AND {end_date}, struct(flight_date, n_flights), NULL)"
    airports_df = (
        _count_flights_per_day(read_flown_flights(spark, data_dir, settings))
        .groupBy("airport")
        .agg(expr(f"map_from_entries(collect_list({map_entry_sql})) AS flights"))
    )
    date_spine_df = airports_df.withColumn(
        "obs_date", expr(f"explode(sequence({start_date}, {end_date}))")
    )
    daily_counts_df = date_spine_df.selectExpr(
        "airport", "obs_date", "coalesce(flights[obs_date], 0) AS n_flights"
    )
    report_dates_df = parse_report_dates(
        read_reports(spark, data_dir, settings)
    ).select("airport", "obs_date")
    missing_dates_df = daily_counts_df.join(
        report_dates_df.distinct(), ["airport", "obs_date"], "left_anti"
    )

    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("airport").orderBy("obs_date"))
    gap_groups = missing_dates_df.withColumn(
        "run", date_sub("obs_date", row_number)
    ).groupBy("airport", "run")
    return gap_groups.agg(
        expr("min(obs_date) AS first_date"),
        expr("max(obs_date) AS last_date"),
        expr("int(count(*)) AS n_days"),
        expr("sum(n_flights) AS n_flights"),
    ).drop("run")


def _count_flights_per_day(flights: DataFrame) -> DataFrame:
    daily_counts_df = flights.groupBy(expr("origin AS airport"), "flight_date").agg(
        expr("count(*) AS n_flights"), expr("count_if(label = 1) AS n_late")
    )
    return daily_counts_df.withColumn("date_key", date_key("flight_date"))


def _select_with_raw_text(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    return df.selectExpr(*fields, *[f"{name} AS {name}_text" for name in fields])


def _in_range_sql(*fields: str) -> str:
    ranges = [(name, *_FIELD_RANGES[name]) for name in fields]
    return " AND ".join(
        f"{name} BETWEEN {low} AND {high}" for name, low, high in ranges
    )


def _find_invalid_fields(
    source: str, typed_df: DataFrame, rules: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row per invalid value. ``rules`` adds per-field checks to missing/malformed."""
    field_results = []
    for name, field_rules in rules.items():
        raw_col = f"{name}_text"
        base_rules = {
            "missing": f"coalesce({raw_col}, '') IN ('', 'NA')",
            "malformed": f"{name} IS NULL",
        }
        problem = first_rejection_reason({**base_rules, **field_rules}).alias("problem")
        field_results.append(
            struct(expr(f"'{name}' AS field"), problem, expr(f"{raw_col} AS text"))
        )
    exploded_df = typed_df.select(
        lit(source).alias("source"), inline(array(*field_results))
    )
    return exploded_df.where("problem IS NOT NULL")
