"""Readers for flight and weather CSV files, parsed by field position.

Header names are ignored and the schema is never inferred. A path may be a file, directory or glob.
A large file may also be split into part files under a ``file_name=<name>`` partition directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from gatehold.columns import (
    FLIGHT_FIELDS,
    STUDY_FLIGHT_FIELDS,
    STUDY_WEATHER_FIELDS,
    WEATHER_FIELDS,
)
from gatehold.functions.csv_fields import split_fields
from gatehold.sources.tables import (
    LINES_SCHEMA,
    create_file_stream_reader,
    create_local_dataframe,
)

Paths = str | list[str]

_FILE_PARTITION_PREFIX = "file_name="
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read all lines, including blank ones, into ``file_name`` and ``raw_line`` columns."""
    return _select_line_columns(spark.read.text(paths, recursiveFileLookup=True))


def read_lines_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in a directory, with the same schema as ``read_lines``."""
    return _select_line_columns(
        create_file_stream_reader(spark, files_per_batch).text(input_dir)
    )


def read_lines_by_year(
    spark: SparkSession, paths_by_year: Mapping[int, Paths]
) -> DataFrame:
    """Read and union the lines of each year's files, adding that year as ``file_year``."""
    yearly_dfs = [
        read_lines(spark, paths).select(
            "file_name", lit(year).alias("file_year"), "raw_line"
        )
        for year, paths in paths_by_year.items()
        if paths
    ]
    return reduce(
        DataFrame.unionByName,
        yearly_dfs,
        create_local_dataframe(spark, [], LINES_SCHEMA),
    )


def list_files(spark: SparkSession, paths: Paths) -> list[str]:
    """Return the sorted URIs of the non-empty files under ``paths`` without opening them."""
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return sorted({uri for (uri,) in files_df.select("_metadata.file_path").collect()})


def read_lines_with_path(spark: SparkSession, paths: Paths) -> DataFrame:
    """Like ``read_lines``, but add the file URI as ``address``. Filtering on it prunes files."""
    text_df = spark.read.text(paths, recursiveFileLookup=True)
    return _select_line_columns(text_df, col("_metadata.file_path").alias("address"))


def split_flight_lines(lines: DataFrame) -> DataFrame:
    """Add the nine flight study fields as string columns. Missing fields are null."""
    return _split_lines(lines, FLIGHT_FIELDS, STUDY_FLIGHT_FIELDS)


def split_weather_lines(lines: DataFrame) -> DataFrame:
    """Add date, measures and airport as strings, and skip blank lines. Missing fields are null."""
    return _split_lines(
        lines.where(r"raw_line RLIKE r'\S'"), WEATHER_FIELDS, STUDY_WEATHER_FIELDS
    )


def read_flights(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read flight files as unvalidated string columns, including header rows."""
    return split_flight_lines(read_lines(spark, paths)).drop("raw_line")


def read_weather(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read weather files as unvalidated string columns, including header rows."""
    return split_weather_lines(read_lines(spark, paths)).drop("raw_line")


def _split_lines(
    lines: DataFrame, all_fields: Sequence[str], selected_fields: Sequence[str]
) -> DataFrame:
    positions = {name: all_fields.index(name) for name in selected_fields}
    fields = split_fields("raw_line", max(positions.values()) + 1)
    # The generator blocks predicate pushdown, so each line is split once, not once per filter.
    split_df = lines.withColumn("fields", explode(array(fields)))
    field_cols = {
        name: F.expr(f"get(fields, {position})") for name, position in positions.items()
    }
    return split_df.withColumns(field_cols).drop("fields")


def _select_line_columns(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    file_name = _extract_file_name("_metadata.file_path")
    return text_df.select(
        file_name.alias("file_name"), col("value").alias("raw_line"), *extra_cols
    )


def _extract_file_name(uri_col: str) -> Column:
    def url_decode_sql(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    basename = url_decode_sql(f"substring_index({uri_col}, '/', -1)")
    parent_dir = f"substring_index(substring_index({uri_col}, '/', -2), '/', 1)"
    encoded_value = f"replace(substring({parent_dir}, {len(_FILE_PARTITION_PREFIX) + 1}), '{_HIVE_DEFAULT_PARTITION}', '')"
    # Decode twice: the name is escaped once as a partition value and again as part of the URI.
    partition_value = url_decode_sql(url_decode_sql(encoded_value))
    return F.expr(
        f"IF(startswith({parent_dir}, '{_FILE_PARTITION_PREFIX}'), {partition_value}, {basename})"
    )
